"""Shards of near-equal size through fixed virtual slots.

Records hash into thousands of slots that never change. A small, versioned map
says which shard holds each slot; rebalancing edits that map and moves few
slots, not single records.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Slots of any data set; bounds the map, which is the only thing the driver sees.
SLOTS = 8192


def first_map(shards: int, slots: int = SLOTS) -> list[int]:
    """Shard of each slot before any data are known: dealt out in turn."""
    return [slot % shards for slot in range(slots)]


def rebalance(slot_map: list[int], slot_bytes: list[int], shards: int) -> list[int]:
    """An edited copy of ``slot_map`` under which the ``shards`` hold nearly the same number of bytes.

    Shards above their share give up slots, the largest that fit the excess
    first; those, and slots of shards that are no more, go to whichever shard
    holds least, again the largest first. Everything else stays where it is.
    """
    share = sum(slot_bytes) / shards
    held = [0] * shards
    new, loose = list(slot_map), []
    for slot in sorted(range(len(slot_map)), key=lambda s: (-slot_bytes[s], s)):
        shard = slot_map[slot]
        if shard < shards and held[shard] + slot_bytes[slot] <= share:
            held[shard] += slot_bytes[slot]
        else:
            loose.append(slot)
    least = [(size, shard) for shard, size in enumerate(held)]
    heapq.heapify(least)
    for slot in loose:
        size, shard = heapq.heappop(least)
        new[slot] = shard
        heapq.heappush(least, (size + slot_bytes[slot], shard))
    return new


def write_map(spark: SparkSession, slot_map: list[int], path: str, version: int) -> None:
    """Adds a version of the map to its table; earlier versions stay readable."""
    rows = spark.createDataFrame(list(enumerate(slot_map)), "virtual_slot int, shard int")
    rows.withColumn("version", F.lit(version)).coalesce(1).write.mode("append").partitionBy("version").parquet(path)


def read_map(spark: SparkSession, path: str) -> DataFrame:
    """The latest version of a map: ``virtual_slot``, ``shard``, ``version``."""
    versions = spark.read.schema("virtual_slot int, shard int, version int").parquet(path)
    latest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == latest)


def record_sizes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """Id, ``size`` (UTF-8 bytes of the text and 16), ``text_crc32``, ``virtual_slot`` and ``place`` of every row.

    The slot follows from the row alone: a hash of the id and the text. Rows that
    repeat both are alike, and the first, second and further copies have slots of
    their own, so that very many copies still spread. More rows or other files
    therefore move no row to another slot. A null text is empty. ``place`` is the
    row's place in the files that ``docs`` is read from.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(doc_id),
        (F.octet_length(body) + F.lit(16)).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        F.xxhash64(F.col(doc_id), body).alias("key"),
        F.monotonically_increasing_id().alias("place"),
    )
    slot = F.pmod(F.xxhash64("key", "copy"), F.lit(slots)).cast("int")
    return _numbered(rows, "key", "copy").withColumn("virtual_slot", slot).drop("key", "copy")


def _numbered(rows: DataFrame, group: str, name: str) -> DataFrame:
    """``rows`` with numbers from 0 without gaps inside each group, in the order of ``place``.

    Rows are numbered by the input partition they came from, so that no group
    passes through one task.
    """
    rows = rows.withColumn("part", F.shiftright("place", 33))
    parts = rows.groupBy(group, "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = parts.select(group, "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    inside = F.row_number().over(Window.partitionBy(group, "part").orderBy("place")) - 1
    numbered = rows.withColumn("inside", inside).join(first, [group, "part"])
    return numbered.withColumn(name, F.col("first") + F.col("inside")).drop("part", "inside", "first")


def assign_shards(records: DataFrame, shards: int, map_path: str, slots: int = SLOTS) -> DataFrame:
    """``records`` with their ``shard`` and their ``slot``, a number without gaps inside the shard.

    ``records`` (columns size, virtual_slot, place) should be stored, since they
    are read several times. Bytes are summed for each virtual slot, the latest
    map in the folder ``map_path`` (a new one if it is empty) is rebalanced and
    added as its next version, and rows follow the map. A later run with the same
    ``map_path`` thus moves few slots. Without rows there are no shards.
    """
    spark = records.sparkSession
    totals = {r.virtual_slot: r.n for r in records.groupBy("virtual_slot").agg(F.sum("size").alias("n")).collect()}
    slot_bytes = [totals.get(slot, 0) for slot in range(slots)]
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(map_path)
    known = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)
    version = 0
    if not known:
        write_map(spark, first_map(shards, slots), map_path, version)
    latest = sorted(read_map(spark, map_path).collect())  # one row for each slot
    version = latest[0].version + 1
    write_map(spark, rebalance([r.shard for r in latest], slot_bytes, shards), map_path, version)
    placed = records.join(F.broadcast(read_map(spark, map_path).select("virtual_slot", "shard")), "virtual_slot")
    return _numbered(placed, "shard", "slot")
