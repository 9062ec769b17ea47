"""Outputs at a fixed place that each run replaces as a whole.

A place holds two versions of its tables and two small pointer tables. A run writes the version that
is not current, and only then a pointer to it with the next number, over the older of the two
pointers. So readers see the last complete version at any time, and a run that stops leaves it untouched.
Runs of one place go one after another. Tables read from a version stay readable until the next run but one.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

Result = TypeVar("Result")
Pointers = list[tuple[int, str]]


def _pointers(spark: SparkSession, place: str) -> Pointers:
    """Number and target of both pointers; (-1, "") for one that is missing. A pointer is one file, so it is never half there."""
    found = []
    for side in "ab":
        try:
            row = spark.read.schema("number long, path string").json(f"{place}/pointer-{side}").first()
        except AnalysisException:
            row = None
        found.append(tuple(row) if row else (-1, ""))
    return found


def _point(spark: SparkSession, place: str, pointers: Pointers, folder: str) -> None:
    number, older = max(pointers)[0] + 1, "ab"[pointers.index(min(pointers))]
    row = spark.range(number, number + 1, 1, 1).select(F.col("id").alias("number"), F.lit(folder).alias("path"))
    row.write.mode("overwrite").json(f"{place}/pointer-{older}")


def current(spark: SparkSession, place: str) -> str | None:
    """The folder of the last complete version at ``place``."""
    return max(_pointers(spark, place))[1] or None


def point_to(spark: SparkSession, place: str, folder: str) -> None:
    """Make ``folder``, which is completely written, the current version of ``place``."""
    _point(spark, place, _pointers(spark, place), folder)


def replace(spark: SparkSession, place: str, job: Callable[[str], Result]) -> Result:
    """Run ``job`` with the folder of the version that is not current, then make it current."""
    pointers = _pointers(spark, place)
    folder = f"{place}/version-{'b' if max(pointers)[1] == f'{place}/version-a' else 'a'}"
    result = job(folder)
    _point(spark, place, pointers, folder)
    return result
