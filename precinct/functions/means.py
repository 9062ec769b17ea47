"""Exact means, rounded half away from zero.

A floating-point ``avg`` depends on the order in which partitions are
summed, and rounding it can land on the wrong side of a tie. Here values are
summed as decimals at a fixed scale (exact and order-independent), and the
rounded mean is an integer division, so every partitioning gives the same
digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(value: Column, digits: int, scale: int = 0) -> Column:
    """Aggregate expression: mean of ``value`` to ``digits`` decimals, as a double.

    ``scale`` is the number of decimals each value carries exactly: 0 for
    integers, 3 for a score in thousandths, 9 for coordinates. Nulls are
    skipped; an empty group gives null.
    """
    # 19 integer digits cover any bigint; the sum adds 10 more digits of headroom.
    precision = min(19 + scale, 28)
    return rounded_ratio(F.sum(value.cast(f"decimal({precision},{scale})")), F.count(value), digits)


def rounded_ratio(total: Column, n: Column, digits: int) -> Column:
    """``total / n`` rounded half away from zero to ``digits`` decimals, exactly.

    ``total`` is an exact integral or decimal sum (for example a running sum
    kept as streaming state) and ``n`` a count; n = 0 gives null.
    """
    if digits > 8:
        raise ValueError("at most 8 decimals")
    # floor((2*|S|*10^d + n) / (2n)) is |S|/n rounded half up at d decimals;
    # ``div`` on decimals is an exact integral division.
    numer = F.abs(total) * F.lit(2 * 10 ** digits) + n
    magnitude = F.call_function("div", numer, n * F.lit(2))
    rounded = F.signum(total) * magnitude.cast("double") / F.lit(float(10 ** digits))
    return F.when(n > 0, rounded)
