"""Sharding on a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

import zlib
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from precinct.llm.texts import id_and_text, read_documents

CELLS = 1 << 14


def ring_nodes(shards: int, virtual_nodes: int, cells: int = CELLS) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise. A node owns the cells from its predecessor to its own."""
    taken: dict[int, int] = {}
    for shard in range(shards):
        for node in range(virtual_nodes):
            cell = zlib.crc32(f"{shard}/{node}".encode()) % cells
            while cell in taken:
                cell = (cell + 1) % cells
            taken[cell] = shard
    return sorted(taken.items())


def place_on_ring(loads: dict[int, int], nodes: list[tuple[int, int]],
                  room: list[int]) -> list[tuple[int, int, int, int]]:
    """Give every key of every cell a shard: (cell, first rank, end rank, shard).

    ``loads`` counts the keys of each cell, ``room`` is what each shard may hold. A shard first
    takes keys of its own cells until it is full; the rest continue clockwise to the next virtual
    node whose shard has room.
    """
    room, placed, waiting = list(room), [], [[] for _ in nodes]
    at = [cell for cell, _ in nodes]
    for cell in sorted(loads):
        node = bisect_left(at, cell) % len(nodes)
        own = min(loads[cell], room[nodes[node][1]])
        if own:
            placed.append((cell, 0, own, nodes[node][1]))
            room[nodes[node][1]] -= own
        if own < loads[cell]:
            waiting[node].append((cell, own, loads[cell]))
    moving: list[tuple[int, int, int]] = []
    for step in range(2 * len(nodes)):
        node = step % len(nodes)
        shard = nodes[node][1]
        if step < len(nodes):
            moving += waiting[node]
        while moving and room[shard]:
            cell, start, end = moving.pop(0)
            taken = min(end - start, room[shard])
            placed.append((cell, start, start + taken, shard))
            room[shard] -= taken
            if start + taken < end:
                moving.insert(0, (cell, start + taken, end))
    return placed


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                  virtual_nodes: int = 64, slack: float = 0.0) -> DataFrame:
    """Put every document into one of ``shards`` shards of bounded row counts.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16),
    ``text_crc32``, ``shard`` and ``slot`` (its place in the shard, gapless from 0).

    The ring has ``CELLS`` cells; the hash of a document's id names its cell and its order there.
    No shard takes more than (1 + ``slack``) times its even share. With no slack the shares are
    exact, so row counts differ by one at most; with slack fewer documents leave their own shard
    when shards are added. Only the row count of each cell reaches Spark's driver, and the
    placement table has at most ``CELLS`` + 2 x virtual nodes rows, which bounds its broadcast.

    A null text has no bytes. Rows that repeat an id lie next to each other on the ring, and a full
    shard may part them. Shards beyond the number of rows stay empty. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = (id_and_text(docs, id_col, text_col)
            .select("doc_id", (F.octet_length("text") + 16).cast("long").alias("size"),
                    F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
                    F.xxhash64("doc_id").alias("point"))
            .withColumn("cell", F.pmod(F.shiftrightunsigned("point", 20), F.lit(CELLS)).cast("int")))
    loads = {cell: n for cell, n in rows.groupBy("cell").count().collect()}
    total = sum(loads.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    room = [int(share * (1 + slack)) for share in room]
    placed = place_on_ring(loads, ring_nodes(shards, virtual_nodes), room)
    filled, ranges = [0] * shards, []
    for cell, start, end, shard in placed:
        ranges.append((cell, start, end, shard, filled[shard] - start))
        filled[shard] += end - start
    plan = spark.createDataFrame(ranges, "cell int, start long, end long, shard int, shift long")
    order = Window.partitionBy("cell").orderBy("point", "doc_id", "text_crc32", "size")
    ranked = rows.withColumn("rank", F.row_number().over(order) - 1)
    return (ranked.join(F.broadcast(plan), "cell")
            .where("rank >= start and rank < end")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("rank") + F.col("shift")).alias("slot")))


def document_shards(spark: SparkSession, tables: str, shards: int = 40) -> DataFrame:
    """Shards of the documents table with row counts at most one apart."""
    placed = assign_shards(read_documents(spark, tables), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
