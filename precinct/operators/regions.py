"""Hotspot regions: dense cells of the density grid that touch, whatever district they lie in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precinct.functions.means import rounded_ratio
from precinct.operators.components import connected_components
from precinct.operators.features import INCIDENT_FEATURES_SQL
from precinct.operators.summaries import sql_mean
from precinct.session import materialize

# Each pair of touching cells is met once, from the cell below or left of the other.
_NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))


def _node(lat_cell: Column, lon_cell: Column) -> Column:
    """A number for a cell that sorts by latitude cell, then longitude cell."""
    return F.shiftleft(lat_cell.cast("bigint"), 32) + lon_cell.cast("bigint") + F.lit(1 << 31)


def hotspot_regions(features: DataFrame, cells_per_degree: int = 100, times_mean: int = 2) -> DataFrame:
    """One row per group of dense cells that share an edge or a corner, through any chain of them.

    A cell is dense when it has at least ``times_mean`` times the mean count of all occupied cells.
    A region is named by its first cell (smallest latitude cell, then longitude cell). Incidents are
    reduced to exact sums per cell in one aggregate; only cells take part in the grouping. Without
    incidents there are no regions.
    """
    cells = materialize(
        features.groupBy(F.floor(F.col("latitude") * cells_per_degree).cast("int").alias("lat_cell"),
                         F.floor(F.col("longitude") * cells_per_degree).cast("int").alias("lon_cell"))
        .agg(F.count("*").alias("n"),
             F.sum(F.col("risk_score").cast("decimal(22,3)")).alias("risk"),
             F.sum(F.col("latitude").cast("decimal(28,9)")).alias("lat"),
             F.sum(F.col("longitude").cast("decimal(28,9)")).alias("lon"))
        .withColumn("node", _node(F.col("lat_cell"), F.col("lon_cell"))))
    total, occupied = cells.agg(F.sum("n"), F.count("*")).first()
    dense = cells.where(F.col("n") * occupied >= times_mean * (total or 0))
    steps = F.array(*[_node(F.col("lat_cell") + up, F.col("lon_cell") + right) for up, right in _NEIGHBOURS])
    near = dense.select(F.col("node").alias("a"), F.explode(steps).alias("b"))
    links = near.join(dense.select(F.col("node").alias("b")), "b").select("a", "b")
    region = F.coalesce("component", "node").alias("region")
    joined = dense.join(connected_components(links).withColumnRenamed("node", "_node"),
                        F.col("node") == F.col("_node"), "left")
    sums = joined.groupBy(region).agg(
        F.count("*").alias("n_cells"), F.sum("n").alias("crime_count"),
        *[F.sum(c).alias(c) for c in ("risk", "lat", "lon")])
    count = F.col("crime_count")
    return sums.select(
        F.shiftright("region", 32).cast("int").alias("lat_cell"),
        (F.col("region").bitwiseAND(F.lit((1 << 32) - 1)) - F.lit(1 << 31)).cast("int").alias("lon_cell"),
        "n_cells", "crime_count",
        rounded_ratio(F.col("risk"), count, 3).alias("avg_risk_score"),
        rounded_ratio(F.col("lat"), count, 6).alias("center_latitude"),
        rounded_ratio(F.col("lon"), count, 6).alias("center_longitude"))


# Reference SQL (DuckDB dialect) over a table named ``incidents``.
HOTSPOT_REGIONS_SQL = f"""
WITH RECURSIVE placed AS (
  SELECT *, CAST(floor(latitude * 100) AS INTEGER) AS y, CAST(floor(longitude * 100) AS INTEGER) AS x
  FROM ({INCIDENT_FEATURES_SQL})),
counted AS (SELECT y, x, count(*) AS n FROM placed GROUP BY y, x),
dense AS (SELECT y, x FROM counted WHERE n >= 2 * (SELECT avg(n) FROM counted)),
reach AS (
  SELECT y, x, y AS y0, x AS x0 FROM dense
  UNION
  SELECT d.y, d.x, r.y0, r.x0 FROM reach r JOIN dense d ON abs(d.y - r.y) <= 1 AND abs(d.x - r.x) <= 1),
named AS (SELECT y, x, min((y0, x0)) AS first_cell FROM reach GROUP BY y, x)
SELECT first_cell[1] AS lat_cell, first_cell[2] AS lon_cell,
       CAST(count(DISTINCT (y, x)) AS BIGINT) AS n_cells, CAST(count(*) AS BIGINT) AS crime_count,
       {sql_mean("risk_score", 3, 3)} AS avg_risk_score,
       {sql_mean("latitude", 6, 9)} AS center_latitude, {sql_mean("longitude", 6, 9)} AS center_longitude
FROM placed JOIN named USING (y, x) GROUP BY first_cell
"""
