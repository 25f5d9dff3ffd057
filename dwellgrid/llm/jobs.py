"""One ready-made job per operator over a folder of corpus tables.

Each function takes a session and the folder that holds ``documents``,
``labels``, ``embeddings`` and ``pages`` as Parquet tables, and reads its table
whole. Vocabulary files are those of the folder in the environment variable
``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellgrid.llm import collocations, grouped_packing, licenses, packing, pieces, quality, sharding, simhash, token_files, toxicity, urls, vectors
from dwellgrid.session import checkpoint_root, work_dir
from dwellgrid.sources.tables import read_table

SHARDS = 40
URL_RULES = [
    urls.Rule("org", "/", "allow"),
    urls.Rule("example.org", "/es/", "block"),
    urls.Rule("example.org", "/en/1", "block"),
    urls.Rule("com", "/fr/", "allow"),
    urls.Rule("com", "/de/", "block"),
]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(doc_id: str = "doc_id"):
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence sentences and licences of every document, and sentences that no licence explains."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among its near duplicates."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_distance=3)
    return groups.select("doc_id", simhash.hex_digits("fingerprint").alias("fingerprint"), "component_id")


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels of four fifths of the ids; the others are left to measure a model by."""
    return read_table(spark, folder, "labels").where(~_held_out())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document with its toxic spans, by a model that never saw the held-out labels."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.fit_on(docs, training_labels(spark, folder))
    scored = docs.select("doc_id", _held_out().alias("held_out"), toxicity.score("text", model).alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.spans")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens, with a checksum of its ids."""
    pieces_ = packing.pack(read_table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"), end_id=1, capacity=2048)
    return pieces_.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def grouped_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in as few sequences of 2048 tokens as linear grouping finds; short documents stay whole."""
    docs = read_table(spark, folder, "documents")
    placed = grouped_packing.pack_grouped(docs, vocabulary("byte_bpe_50k.json"), end_id=0, capacity=2048)
    return placed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every document, and whether it decodes to the very same text."""
    docs = read_table(spark, folder, "documents")
    drawn = docs.select("doc_id", pieces.sample_checked_pieces("text", "doc_id", vocabulary("piece_bpe_32k.model")).alias("drawn"))
    return drawn.select("doc_id", (F.octet_length("drawn.ids") / 4).cast("long").alias("n_pieces"), "drawn.ids", "drawn.lossless")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return vectors.near_duplicate_vectors(read_table(spark, folder, "embeddings"), cosine=0.9)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of every page's url."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return urls.judge_urls(pages, URL_RULES).drop("url")


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token ids of all documents to binary files, reads them back and sums up each document."""
    path = work_dir(spark, "tokens")
    token_files.write_tokens(read_table(spark, folder, "documents"), path, vocabulary("byte_bpe_50k.json"), end_id=2)
    docs = token_files.read_tokens(spark, path).select(
        "doc_id", "part", "block", "before", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    starts = token_files.block_starts(spark, path)
    return docs.join(starts, ["part", "block"]).select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def _quality_ratios(spark: SparkSession, docs: DataFrame, folder: str) -> list[float]:
    trusted = read_table(spark, folder, "labels").where("quality = 1").select("doc_id")
    return quality.log_ratios(docs, trusted)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word and repetition counts of every document, its likelihood ratio and whether it is kept."""
    docs = read_table(spark, folder, "documents")
    judged = quality.judge_quality(docs, _quality_ratios(spark, docs, folder))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score", "kept"
    )


def document_shards(spark: SparkSession, folder: str, map_path: str | None = None) -> DataFrame:
    """Shard of every document and its place there; the shards hold nearly the same number of bytes.

    With the ``map_path`` of an earlier run, most documents keep their shard.
    """
    checkpoint_root(spark)
    records = sharding.record_sizes(read_table(spark, folder, "documents")).checkpoint()
    placed = sharding.assign_shards(records, SHARDS, map_path or work_dir(spark, "slot-map"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )


def frequent_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words attract each other most, of those that occur 100 times or more."""
    return collocations.collocations(read_table(spark, folder, "documents"), least=100, top=2000)


def _whole_rows(docs: DataFrame):
    """All columns of ``docs`` as one, so that no name clashes with an operator's own."""
    return F.struct(*[docs[c] for c in docs.columns]).alias("document")


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without those that the quality rules reject."""
    judged = quality.judge_quality(docs.select(_whole_rows(docs), "text"), _quality_ratios(spark, docs, folder))
    # A condition on a row's place stays above the judgement's steps; moved below, it would repeat them for each use.
    placed = judged.select("document", "kept", F.monotonically_increasing_id().alias("place"))
    return placed.where(F.col("kept") & (F.col("place") >= 0)).select("document.*")


def keep_civil(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without toxic ones; without labels of both kinds none is toxic."""
    model = toxicity.fit_on(docs, training_labels(spark, folder))
    scored = docs.select(_whole_rows(docs), toxicity.score("text", model).alias("toxicity"))
    return scored.where("toxicity.score < 0.5").select("document.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs, shingle_words=3, max_distance=3)


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as pieces of training sequences, token ids included."""
    return packing.pack(docs, vocabulary("word_bpe_49k.json"), end_id=1, capacity=2048)
