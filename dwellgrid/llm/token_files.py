"""Binary files of token ids: frequency-ranked, variable-length, with separate control bytes.

A file is a Parquet table of blocks in document order. A block lists its
documents' ids and lengths and its distinct token ids, the most frequent
first. A token is stored as its rank in that list: one to four bytes, low byte
first, in ``data``; two bits in ``control`` say how many, four tokens to a
byte. Most tokens take a single byte, and whole blocks decode by table lookup.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from dwellgrid.llm.wordcache import word_cache

#: Ids after which a block is closed, at the end of a document.
BLOCK_IDS = 1 << 20

#: Byte counts of the four values that a control byte describes.
_SIZES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of an array of numbers below 2**32."""
    ranks = ranks.astype("<u4")
    size = 1 + (ranks > 0xFF) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < size[:, None]]
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[: len(ranks)] = size - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return control.tobytes(), data.tobytes()


def decode_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The numbers that ``encode_ranks`` was given."""
    size = _SIZES[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    at = np.cumsum(size) - size
    raw = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(3, np.uint8)])
    ranks = raw[at].astype(np.uint32)
    for k in range(1, 4):
        longer = size > k
        if not longer.any():
            break
        ranks[longer] |= raw[at[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return ranks


def _block(part: int, number: int, keys: list, ids: list[np.ndarray]) -> dict:
    tokens = np.concatenate(ids)
    distinct, place, count = np.unique(tokens, return_inverse=True, return_counts=True)
    order = np.argsort(-count, kind="stable")
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order))
    control, data = encode_ranks(rank[place])
    lengths = [len(x) for x in ids]
    return {
        "part": part, "block": number, "n_ids": len(tokens), "keys": keys, "lengths": lengths,
        "vocabulary": distinct[order].astype("<u4").tobytes(), "control": control, "data": data,
    }


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encodes every whole text, closes it by ``end_id`` and writes all to a new folder in ascending order of ids.

    A null text is empty; null ids come first; rows that share an id stay side
    by side. Documents are dealt out by ranges of their ids, and rows of one id
    can be split between ranges. An empty table gives a folder without blocks.
    """
    id_type = docs.schema[doc_id].dataType
    schema = StructType([
        StructField("part", IntegerType()), StructField("block", IntegerType()), StructField("n_ids", LongType()),
        StructField("keys", ArrayType(id_type)), StructField("lengths", ArrayType(LongType())),
        StructField("vocabulary", BinaryType()), StructField("control", BinaryType()), StructField("data", BinaryType()),
    ])
    arrow = pa.schema([(f.name, to_arrow_type(f.dataType)) for f in schema])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, part = word_cache(tokenizer), TaskContext.get().partitionId()
        number = held = 0
        keys: list = []
        ids: list[np.ndarray] = []
        for batch in batches:
            for key, tokens in zip(batch.column(0).to_pylist(), cache.encode(batch.column(1))):
                keys.append(key)
                ids.append(np.append(tokens, np.uint32(end_id)))
                held += len(ids[-1])
                if held >= BLOCK_IDS:
                    yield pa.RecordBatch.from_pylist([_block(part, number, keys, ids)], schema=arrow)
                    number, held, keys, ids = number + 1, 0, [], []
        if keys:
            yield pa.RecordBatch.from_pylist([_block(part, number, keys, ids)], schema=arrow)

    place = F.monotonically_increasing_id().alias("place")
    ordered = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"), place)
    ordered = ordered.repartitionByRange("id", "place").sortWithinPartitions("id", "place").select("id", "text")
    ordered.mapInArrow(blocks, schema).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, doc_id: str = "doc_id") -> DataFrame:
    """Every document of a token folder: its id, ``part``, ``block``, ``before`` (ids before it in the block) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, the end id included.
    """
    files = spark.read.parquet(path)
    id_type = files.schema["keys"].dataType.elementType
    schema = StructType([
        StructField(doc_id, id_type), StructField("part", IntegerType()), StructField("block", IntegerType()),
        StructField("before", LongType()), StructField("ids", BinaryType()),
    ])
    arrow = pa.schema([(f.name, to_arrow_type(f.dataType)) for f in schema])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                b = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                vocabulary = np.frombuffer(b["vocabulary"], "<u4")
                tokens = vocabulary[decode_ranks(b["control"], b["data"], b["n_ids"])]
                ends = np.cumsum(b["lengths"])
                starts = ends - b["lengths"]
                n = len(ends)
                ids = [tokens[s:e].tobytes() for s, e in zip(starts, ends)]
                columns = [b["keys"], [b["part"]] * n, [b["block"]] * n, starts, ids]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, arrow.types)], schema=arrow)

    return files.mapInArrow(documents, schema)


def block_starts(spark: SparkSession, path: str) -> DataFrame:
    """Ids of all blocks before each block: ``part``, ``block``, ``first``.

    The running sum goes over the parts, of which there is one per written
    file, and then over the blocks inside each.
    """
    blocks = spark.read.parquet(path).select("part", "block", "n_ids")
    until = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(until(Window.orderBy("part"))), F.lit(0)).alias("earlier"))
    inside = F.coalesce(F.sum("n_ids").over(until(Window.partitionBy("part").orderBy("block"))), F.lit(0))
    return blocks.withColumn("inside", inside).join(parts, "part").select("part", "block", (F.col("earlier") + F.col("inside")).alias("first"))
