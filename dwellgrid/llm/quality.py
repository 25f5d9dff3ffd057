"""Quality rules: counts of words and repetition, and a likelihood ratio against trusted text.

Only Spark's own functions run here. Hashed words and word pairs of trusted
texts and of the whole corpus give two multinomial distributions; a document's
score is the mean log ratio of its n-grams between them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = r"[\x20\x09-\x0D]+"
#: Hash buckets of words and word pairs; bounds both distributions.
BUCKETS = 10_000
#: Lowest mean log ratio, in nats for each n-gram, of a document that is kept.
LEAST_SCORE = -0.06
#: Most trusted ids that are sent whole to all executors; with more, texts are shuffled to their ids.
BROADCAST_IDS = 2_000_000
_WINDOW = 8


def words_of(text: str | Column) -> Column:
    """Words between ASCII white space; none for null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.coalesce(text, F.lit("")), _SPACE), lambda w: w != "")


def _joined(hashes: str, apart: int) -> Column:
    """Hash of each element with the one ``apart`` places later."""
    later = F.slice(hashes, apart + 1, F.greatest(F.size(hashes), F.lit(0)))
    return F.filter(F.zip_with(hashes, later, lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b))), lambda h: h.isNotNull())


def _with_grams(docs: DataFrame, text: str) -> DataFrame:
    """Adds hashes of the words and of neighbouring pairs.

    Each array is a column of its own, since an expression inside a lambda would
    be computed again for every element.
    """
    return docs.withColumn("words", F.transform(words_of(text), lambda w: F.xxhash64(w))).withColumn("pairs", _joined("words", 1))


def _with_repeated_words(docs: DataFrame) -> DataFrame:
    """Adds n_repeat_words: words inside windows of eight whose sequence occurs twice or more in the text."""
    windows = docs.withColumn("fours", _joined("pairs", 2)).withColumn("eights", _joined("fours", 4))
    # Sorted by hash and place, equal windows are neighbours. Most texts have none and skip the sort.
    repeats = F.size(F.array_distinct("eights")) < F.size("eights")
    placed = F.array_sort(F.transform("eights", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    windows = windows.withColumn("sorted", F.when(repeats, placed))
    both = F.zip_with("sorted", F.slice("sorted", 2, F.greatest(F.size("sorted"), F.lit(0))), _equal_places)
    windows = windows.withColumn("again", F.array_sort(F.array_distinct(F.flatten(both))))
    # A repeated window adds as many words as lie before the next one, at most its own eight.
    covered = F.aggregate(
        "again",
        F.struct(F.lit(0).alias("n"), F.lit(-_WINDOW).alias("last")),
        lambda s, i: F.struct((s["n"] + F.least(i - s["last"], F.lit(_WINDOW))).alias("n"), i.alias("last")),
        lambda s: s["n"],
    )
    counted = windows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    return counted.drop("fours", "eights", "sorted", "again")


def _equal_places(a: Column, b: Column) -> Column:
    return F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>"))


def with_base_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, and hashed ``words`` and ``pairs``."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = _with_repeated_words(_with_grams(docs.withColumn("lines", lines), text)).withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.regexp_replace(body, _SPACE, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
    })
    counted = counted.withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    return counted.drop("lines")


def _buckets(buckets: int) -> Column:
    """Buckets of all words and of all pairs of neighbours."""
    return F.transform(F.concat("words", "pairs"), lambda h: F.pmod(h, F.lit(buckets)).cast("int"))


def log_ratios(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text", buckets: int = BUCKETS) -> list[float]:
    """Log of each bucket's share in trusted documents over its share in all, each bucket counted once more.

    ``trusted`` holds the ids of trusted documents in its only column; every one of
    them counts, however many there are. The other distribution counts all
    documents. The result has ``buckets`` numbers, whatever the data.
    """
    marked = trusted.toDF("trusted_id").where("trusted_id is not null").distinct()
    if marked.count() <= BROADCAST_IDS:
        marked = F.broadcast(marked)
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("body"))
    marked_texts = texts.join(marked, F.col("id") == F.col("trusted_id"), "left")
    per_part = (
        _with_grams(marked_texts, "body")
        .select(F.col("trusted_id").isNotNull().cast("long").alias("good"), F.explode(_buckets(buckets)).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("all"), F.sum("good").alias("good"))
    )
    counts = {r.bucket: (r["all"], r.good) for r in per_part.collect()}  # one row for each bucket
    everything = sum(n for n, _ in counts.values()) + buckets
    good = sum(n for _, n in counts.values()) + buckets
    each = (counts.get(b, (0, 0)) for b in range(buckets))
    return [math.log((g + 1) / good) - math.log((n + 1) / everything) for n, g in each]


def judge_quality(docs: DataFrame, ratios: list[float], text: str = "text", least_score: float = LEAST_SCORE) -> DataFrame:
    """``docs`` with the base counts, ``score`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30 % of the words in repeated
    windows. ``kept``: not base_failed, and a mean log ratio of ``least_score`` or
    more, the same threshold for every document. A null or empty text has no
    words, score 0, and is not kept. Columns of ``docs`` with the names of new ones
    are replaced; repeated rows stay.
    """
    table = F.split(F.lit(",".join(f"{r:.5g}" for r in ratios)), ",").cast("array<double>")
    total = F.aggregate(_buckets(len(ratios)), F.lit(0.0), lambda s, b: s + F.get(table, b))
    counted = with_base_counts(docs, text)
    scored = counted.withColumn("score", F.when(F.col("n_words") > 0, total / (2 * F.col("n_words") - 1)).otherwise(0.0))
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least_score)).drop("words", "pairs")
