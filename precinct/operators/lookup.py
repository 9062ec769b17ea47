"""Size-checked broadcast of small lookup tables.

A lookup (one row per key) is first written once as a reliable checkpoint
in the shared folder, so its rows never pass through the driver and later
reads do not recompute it. Its row count is then known exactly; a table
within the bound is hinted for broadcast, a larger one is joined with a
shuffle, which adaptive execution splits on skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.session import materialize


def broadcast_if_small(table: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """``(table, broadcast)``: the checkpointed table, hinted for broadcast if it has at most ``max_rows`` rows."""
    stored = materialize(table)
    if stored.count() <= max_rows:
        return F.broadcast(stored), True
    return stored, False
