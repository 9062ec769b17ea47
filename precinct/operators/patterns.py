"""Offense categories that occur together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.operators.cleaning import CLEANED_INCIDENTS_SQL
from precinct.session import materialize


def offence_patterns(cleaned: DataFrame, percent: int = 1) -> DataFrame:
    """Sets of two or three categories found together in at least ``percent`` of all baskets, with their lift.

    A basket is the set of categories in one community area and one week from Monday. A set can only be
    frequent when all its parts are, so pairs are made of frequent categories, and triples by adding a
    frequent category to frequent pairs. Baskets stay small however many incidents there are: they hold each
    category once. Rows without an area do not count.
    """
    baskets = cleaned.where("community_area is not null").select(
        "community_area", F.trunc("date_ts", "week").alias("week"), "primary_type").distinct()
    grouped = materialize(baskets.groupBy("community_area", "week").agg(F.collect_set("primary_type").alias("items")))
    total = grouped.count()
    often = F.col("n_baskets") * 100 >= total * percent
    singles = materialize(grouped.select(F.explode("items").alias("item")).groupBy("item").agg(
        F.count("*").alias("n_baskets")).where(often))
    frequent = F.lit([r.item for r in singles.select("item").collect()] or [""])
    items = grouped.select(F.array_sort(F.array_intersect("items", frequent)).alias("items"))
    pair = items.select("items", F.posexplode("items").alias("at", "category_1")).select(
        "category_1", F.explode(F.expr("slice(items, at + 2, size(items))")).alias("category_2"), "items")
    pairs = materialize(pair.groupBy("category_1", "category_2").agg(F.count("*").alias("n_baskets")).where(often))
    triples = (pair.join(F.broadcast(pairs.select("category_1", "category_2")), ["category_1", "category_2"])
               .select("category_1", "category_2", F.explode("items").alias("category_3")).where("category_3 > category_2")
               .groupBy("category_1", "category_2", "category_3").agg(F.count("*").alias("n_baskets")).where(often))
    found = pairs.select("category_1", "category_2", F.lit(None).cast("string").alias("category_3"), "n_baskets").union(triples)
    lift = F.col("n_baskets") / total
    for k in (1, 2, 3):
        share = singles.select(F.col("item").alias(f"category_{k}"), (F.col("n_baskets") / total).alias(f"share_{k}"))
        found = found.join(F.broadcast(share), f"category_{k}", "left")
        lift = lift / F.coalesce(f"share_{k}", F.lit(1.0))
    return found.select("category_1", "category_2", "category_3", "n_baskets", (F.col("n_baskets") / total).alias("support"),
                        lift.alias("lift"))


OFFENCE_PATTERNS_SQL = f"""
WITH baskets AS (SELECT DISTINCT community_area AS area, date_trunc('week', date_ts) AS week, primary_type AS item
                 FROM ({CLEANED_INCIDENTS_SQL}) WHERE community_area IS NOT NULL),
total AS (SELECT CAST(count(*) AS DOUBLE) AS total FROM (SELECT DISTINCT area, week FROM baskets)),
shares AS (SELECT item, count(*) / any_value(total) AS share FROM baskets, total GROUP BY item),
sets AS (SELECT a.item AS c1, b.item AS c2, NULL AS c3, count(*) AS n FROM baskets a JOIN baskets b
           ON a.area = b.area AND a.week = b.week AND a.item < b.item GROUP BY ALL
         UNION ALL
         SELECT a.item, b.item, c.item, count(*) FROM baskets a JOIN baskets b ON a.area = b.area AND a.week = b.week AND a.item < b.item
           JOIN baskets c ON a.area = c.area AND a.week = c.week AND b.item < c.item GROUP BY ALL)
SELECT c1 AS category_1, c2 AS category_2, c3 AS category_3, CAST(n AS BIGINT) AS n_baskets, n / total AS support,
       n / total / (x.share * y.share * coalesce(z.share, 1)) AS lift
FROM total, sets JOIN shares x ON x.item = c1 JOIN shares y ON y.item = c2 LEFT JOIN shares z ON z.item = c3
WHERE n * 100 >= total
"""
