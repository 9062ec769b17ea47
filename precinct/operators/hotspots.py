"""Which places are hotspots: significance of density cells, cells that adapt to density, and how well hotspots foretell."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precinct.operators.cleaning import CLEANED_INCIDENTS_SQL
from precinct.operators.selection import at_or_below, group_sizes, lexicographic_cuts
from precinct.session import materialize

DEEPEST = 12


def hotspot_significance(cleaned: DataFrame, cells_per_degree: int = 100, level: float = 2.58) -> DataFrame:
    """The Getis-Ord Gi* z-score of every occupied density cell, judged with the occupied cells around it.

    A cell is a hotspot when its score is at least ``level`` (2.58: 99%). Incidents are counted per cell
    first; each cell then sends its count to its nine neighbours, itself included, so no pairs are
    searched. Only three sums reach the driver. Without incidents there are no rows.
    """
    cells = materialize(cleaned.groupBy(
        F.floor(F.col("latitude") * cells_per_degree).cast("int").alias("lat_cell"),
        F.floor(F.col("longitude") * cells_per_degree).cast("int").alias("lon_cell")).agg(F.count("*").alias("crime_count")))
    n = F.col("crime_count").cast("decimal(38,0)")
    cell_count, total, squares = cells.agg(F.count("*"), F.sum(n), F.sum(n * n)).first()
    step = F.array(*map(F.lit, (-1, 0, 1)))
    around = (cells.withColumn("up", F.explode(step)).withColumn("right", F.explode(step))
              .groupBy((F.col("lat_cell") + F.col("up")).alias("lat_cell"), (F.col("lon_cell") + F.col("right")).alias("lon_cell"))
              .agg(F.count("*").alias("w"), F.sum("crime_count").alias("s")))
    mean = float(total or 0) / max(cell_count, 1)
    deviation = math.sqrt(max(cell_count * int(squares or 0) - int(total or 0) ** 2, 0)) / max(cell_count, 1)
    w = F.col("w").cast("double")
    below = deviation * F.sqrt((cell_count * w - w * w) / max(cell_count - 1, 1))
    score = F.when(below > 0, (F.col("s") - w * mean) / below).otherwise(0.0)
    return (cells.join(around, ["lat_cell", "lon_cell"]).select("lat_cell", "lon_cell", "crime_count", score.alias("z_score"))
            .withColumn("is_hotspot", F.col("z_score") >= level))


def adaptive_density_cells(cleaned: DataFrame, percent: int = 1, deepest: int = DEEPEST) -> DataFrame:
    """Cells that hold at most ``percent`` of all incidents, as large as that allows.

    A cell of level L has sides of 1 / 2^L degree, and one that is too full is replaced by its
    quarters, down to level ``deepest``. Incidents are counted once, per cell of the deepest level;
    the cells above are found by dropping bits of its number. A cell stays when its parent is too
    full and it is not. Repeated rows count each time.
    """
    finest = cleaned.groupBy(*[F.floor(F.col(c) * (1 << deepest)).cast("int").alias(k)
                               for c, k in (("latitude", "lat_cell"), ("longitude", "lon_cell"))]).agg(F.count("*").alias("n"))
    levels = materialize(
        finest.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(deepest))))
        .groupBy("level", *[F.call_function("shiftright", F.col(k), F.lit(deepest) - F.col("level")).alias(k)
                            for k in ("lat_cell", "lon_cell")])
        .agg(F.sum("n").alias("crime_count")))
    total = levels.where("level = 0").agg(F.sum("crime_count")).first()[0] or 0
    full = F.col("crime_count") * 100 > total * percent
    parents = levels.where(full & (F.col("level") < deepest)).select(
        (F.col("level") + 1).alias("level"), F.col("lat_cell").alias("up"), F.col("lon_cell").alias("left"))
    inside = levels.withColumns({"up": F.expr("shiftright(lat_cell, 1)"), "left": F.expr("shiftright(lon_cell, 1)")}).join(
        parents, ["level", "up", "left"], "left_semi")
    return levels.where("level = 0").unionByName(inside.select(levels.columns)).where(
        ~full | (F.col("level") == deepest)).select("level", "lat_cell", "lon_cell", "crime_count")


BACKTEST = ("month date, n_cells bigint, n_hotspots bigint, n_incidents bigint, n_hits bigint, hit_rate double, "
            "accuracy_index double")


def hotspot_backtest(cleaned: DataFrame, months: int = 12, one_in: int = 20, cells_per_degree: int = 100) -> DataFrame:
    """How many of a month's incidents fall into the cells that the ``months`` before it name as hotspots.

    Tests each of the last ``months`` complete months. Hotspots are one in ``one_in`` of the cells with
    incidents, rounded up, those with the most; ties go to the smaller cell numbers. Each id counts once.
    ``accuracy_index`` compares the hit rate with the hotspots' share of the cells: 1 is no better than chance.
    Incidents are counted per cell and month first, and each count then serves the months it can bear on. The hotspots are
    cut off by counting passes, so no task ranks all cells of a month. Without incidents there are no rows.
    """
    spark = cleaned.sparkSession
    number = F.year("date_ts") * 12 + F.month("date_ts") - 1
    latest = cleaned.agg(F.max(number)).first()[0]
    if latest is None:
        return spark.createDataFrame([], BACKTEST)
    cell = [F.floor(F.col(c) * cells_per_degree).cast("int").alias(k) for c, k in (("latitude", "lat_cell"), ("longitude", "lon_cell"))]
    counted = (cleaned.where(number.between(latest - 2 * months, latest - 1))
               .select("id", *cell, number.alias("seen")).distinct().groupBy("lat_cell", "lon_cell", "seen").count())
    served = F.sequence(F.greatest("seen", F.lit(latest - months)), F.least(F.col("seen") + months, F.lit(latest - 1)))
    own = F.col("seen") == F.col("tested")
    cells = materialize(
        counted.withColumn("tested", F.explode(served)).groupBy("tested", "lat_cell", "lon_cell")
        .agg((-F.sum(F.when(own, 0).otherwise(F.col("count")))).alias("before"), F.sum(F.when(own, F.col("count")).otherwise(0)).alias("n")))
    # ``before`` is negative, so that the cells with the most incidents come first.
    named, keys = cells.where("before < 0"), ["before", "lat_cell", "lon_cell"]
    sizes = group_sizes(named, "tested", "before")
    cuts = lexicographic_cuts(named, "tested", keys, {t: -(-n // one_in) for t, (_, _, n) in sizes.items()}, sizes=sizes)
    hot = F.lit(False)
    for tested, (cut, _) in cuts.items():
        hot |= (F.col("tested") == tested) & at_or_below([F.col(k) for k in keys], cut)
    sums = cells.groupBy("tested").agg(
        F.count_if(F.col("before") < 0).alias("n_cells"), F.count_if(hot).alias("n_hotspots"),
        F.sum("n").alias("n_incidents"), F.sum(F.when(hot, F.col("n")).otherwise(0)).alias("n_hits"))
    every = spark.range(latest - months, latest).withColumnRenamed("id", "tested").join(F.broadcast(sums), "tested", "left").fillna(0)

    def ratio(part: str, whole: str) -> Column:
        return F.coalesce(F.col(part) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))

    rates = every.withColumns({"hit_rate": ratio("n_hits", "n_incidents"), "share": ratio("n_hotspots", "n_cells")})
    month = F.make_date(F.floor(F.col("tested") / 12).cast("int"), (F.col("tested") % 12 + 1).cast("int"), F.lit(1))
    return rates.select(month.alias("month"), "n_cells", "n_hotspots", "n_incidents", "n_hits", "hit_rate",
                        ratio("hit_rate", "share").alias("accuracy_index"))


HOTSPOT_SIGNIFICANCE_SQL = f"""
WITH cells AS (SELECT CAST(floor(latitude * 100) AS INTEGER) AS lat_cell, CAST(floor(longitude * 100) AS INTEGER) AS lon_cell,
                      CAST(count(*) AS BIGINT) AS crime_count FROM ({CLEANED_INCIDENTS_SQL}) GROUP BY ALL),
stats AS (SELECT CAST(count(*) AS DOUBLE) AS n, avg(crime_count) AS m, stddev_pop(crime_count) AS d FROM cells),
around AS (SELECT a.lat_cell, a.lon_cell, any_value(a.crime_count) AS crime_count, CAST(count(*) AS DOUBLE) AS w, sum(b.crime_count) AS s
           FROM cells a JOIN cells b ON b.lat_cell BETWEEN a.lat_cell - 1 AND a.lat_cell + 1
                                    AND b.lon_cell BETWEEN a.lon_cell - 1 AND a.lon_cell + 1 GROUP BY ALL),
scored AS (SELECT *, CASE WHEN n = 1 OR d * sqrt((n * w - w * w) / greatest(n - 1, 1)) = 0 THEN 0.0
                     ELSE (s - w * m) / (d * sqrt((n * w - w * w) / greatest(n - 1, 1))) END AS z_score FROM around, stats)
SELECT lat_cell, lon_cell, crime_count, z_score, z_score >= 2.58 AS is_hotspot FROM scored
"""

ADAPTIVE_DENSITY_CELLS_SQL = f"""
WITH RECURSIVE places AS (SELECT latitude, longitude FROM ({CLEANED_INCIDENTS_SQL})),
counted AS (SELECT level, CAST(floor(latitude * pow(2, level)) AS INTEGER) AS lat_cell,
                   CAST(floor(longitude * pow(2, level)) AS INTEGER) AS lon_cell, CAST(count(*) AS BIGINT) AS crime_count
            FROM places, (SELECT CAST(unnest(range(13)) AS INTEGER) AS level) GROUP BY ALL),
limits AS (SELECT count(*) AS total FROM places),
reached AS (SELECT * FROM counted WHERE level = 0
            UNION ALL
            SELECT c.* FROM reached r, limits, counted c
            WHERE r.crime_count * 100 > total AND c.level = r.level + 1
              AND floor(c.lat_cell / 2.0) = r.lat_cell AND floor(c.lon_cell / 2.0) = r.lon_cell)
SELECT level, lat_cell, lon_cell, crime_count FROM reached, limits WHERE crime_count * 100 <= total OR level = 12
"""

HOTSPOT_BACKTEST_SQL = f"""
WITH places AS (SELECT DISTINCT id, CAST(floor(latitude * 100) AS INTEGER) AS lat_cell, CAST(floor(longitude * 100) AS INTEGER) AS lon_cell,
                       CAST(date_trunc('month', date_ts) AS DATE) AS seen FROM ({CLEANED_INCIDENTS_SQL})),
months AS (SELECT CAST(latest - to_months(CAST(back AS INTEGER)) AS DATE) AS month
           FROM (SELECT max(seen) AS latest FROM places), range(1, 13) AS r(back) WHERE latest IS NOT NULL),
before AS (SELECT month, lat_cell, lon_cell, count(*) AS n FROM months JOIN places ON seen < month AND seen >= month - INTERVAL 12 MONTH GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY n DESC, lat_cell, lon_cell) AS place,
                  count(*) OVER (PARTITION BY month) AS n_cells FROM before),
hot AS (SELECT * FROM ranked WHERE place <= (n_cells + 19) // 20),
named AS (SELECT month, any_value(n_cells) AS n_cells, count(*) AS n_hotspots FROM hot GROUP BY month),
hits AS (SELECT m.month, count(p.id) AS n_incidents, count(h.month) AS n_hits FROM months m LEFT JOIN places p ON p.seen = m.month
         LEFT JOIN hot h ON h.month = m.month AND h.lat_cell = p.lat_cell AND h.lon_cell = p.lon_cell GROUP BY m.month),
rates AS (SELECT month, coalesce(n_cells, 0) AS n_cells, coalesce(n_hotspots, 0) AS n_hotspots, n_incidents, n_hits,
                 coalesce(n_hits / nullif(n_incidents, 0), 0.0) AS hit_rate FROM hits LEFT JOIN named USING (month))
SELECT *, coalesce(hit_rate / nullif(n_hotspots / nullif(n_cells, 0), 0), 0.0) AS accuracy_index FROM rates
"""
