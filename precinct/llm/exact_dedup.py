"""Exact deduplication by a 128-bit content hash, with a byte comparison inside each group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.llm.texts import MAX_BROADCAST_ROWS, id_and_text, known_rows, read_documents, without
from precinct.operators.lookup import broadcast_if_small
from precinct.session import materialize


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep: str = "smallest") -> DataFrame:
    """Decide for every document whether it stays among its exact copies.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the id that stays), ``group_size``,
    ``kept`` and ``text_sha256``. ``keep`` names the id that stays: ``smallest`` or ``largest``.

    Documents are grouped by the MD5 of their text. Only where a hash occurs more than once are the
    bytes of the texts compared, so two texts that share a hash stay apart and all other texts stay where they were
    read. Every task first combines its own copies, so a text that fills a third of the table shuffles
    one row per task.

    A null text counts as an empty one, and all empty texts are copies of each other. Rows that
    repeat an id are counted each, and ``kept`` says whether their id is the one that stays. Rows without an id have
    a null ``kept``. An empty table gives an empty result. Other columns are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep is smallest or largest, not {keep}")
    best = F.min if keep == "smallest" else F.max
    texts = id_and_text(docs, id_col, text_col).withColumn("hash", F.unhex(F.md5("text")))
    repeated = texts.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    classes = (texts.join(broadcast_if_small(repeated, MAX_BROADCAST_ROWS)[0], "hash", "left_semi")
               .groupBy("hash", "text").agg(best("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
               .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    found = texts.select("doc_id", F.sha2("text", 256).alias("text_sha256")).join(classes, "text_sha256", "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select("doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                        (F.col("doc_id") == keep_id).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep: str = "smallest") -> DataFrame:
    """One row of each distinct text, with all its columns; rows without an id stay.

    A row goes when another row with the same text has a better id, or the same id and text: then any one of
    them stays. Rows that share only an id are told apart by their text.
    """
    found = materialize(find_copies(docs, id_col, text_col, keep).where("doc_id is not null"))
    key = ["doc_id", "text_sha256"]
    rows = known_rows(docs, id_col, text_col).withColumn("text_sha256", F.sha2("text", 256)).select("row", *key)
    kept = without(rows, found.where("not kept").select(key).distinct(), key)
    twice, _ = broadcast_if_small(found.where("kept and group_size > 1").groupBy(key).count().where("count > 1").select(key),
                                  MAX_BROADCAST_ROWS)
    one = kept.join(twice, key, "left_semi").groupBy(key).agg(F.first("row").alias("row"))
    return kept.join(twice, key, "left_anti").select("row").union(one.select("row")).select("row.*")


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Copy groups of the documents table; the largest id of each group stays."""
    return find_copies(read_documents(spark, tables), keep="largest")
