"""Collocations: phrases whose words stand together more often than their parts would by chance.

Counting goes by weighted acyclic automata. Every task sorts the phrases of its
texts and builds automata of their counts, one for each range of beginnings. The
automata of a range are united, their counts summed, and rare phrases left out.
The counts of a phrase's parts come from composing these parts with the
automaton of their own range.

A phrase is at least as rare as its words and pairs of words. Hashes of these are
counted first, in a few bytes each, so that only words and phrases that can be
frequent enter tables and automata. Hashes that meet by chance let rare phrases
pass, which the exact counts then drop. Words go by labels, numbers of 64 bits,
until the best phrases are known; only their words are then looked up in the texts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellgrid.llm.automata import CountAutomaton, summed, union
from dwellgrid.llm.token_files import decode_ranks, encode_ranks
from dwellgrid.session import checkpoint_root

MAX_WORDS = 5
#: Bytes of text taken apart at once.
SLICE_BYTES = 4 << 20
#: Phrases a task collects before it hands over their automata, and hashes before it hands over their counts; both bound its memory.
SHARD_PHRASES = 1_000_000
SHARD_HASHES = 4_000_000
#: Words a task collects before it hands over their counts.
SHARD_WORDS = 1_000_000
#: Bits of a filter of words or pairs that can be frequent.
FILTER_BITS = 26
#: Lookups of one range are dealt over this many tasks, as very common words are asked for often.
SALTS = 8

_AUTOMATA = "range int, automaton binary"


def _mixed(first, second):
    """One number for the first two words of a phrase; the second is zero in a phrase of one word."""
    return first ^ (second << np.uint64(17) | second >> np.uint64(47))


def _mixed_column(phrase: Column) -> Column:
    """The same for an array of labels."""
    second = F.coalesce(F.get(phrase, F.lit(1)), F.lit(0).cast("long"))
    return F.get(phrase, F.lit(0)).bitwiseXOR(F.shiftleft(second, 17).bitwiseOR(F.shiftrightunsigned(second, 47)))


def _range_column(phrase: Column, ranges: int) -> Column:
    return (F.shiftrightunsigned(_mixed_column(phrase), 20) % ranges).cast("int")


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, pa.Array]]:
    """Language, word numbers and distinct words of some texts; piece ends have the number -1."""
    for batch in batches:
        langs, texts = pc.fill_null(batch.column(0), "und"), pc.fill_null(batch.column(1), "")
        sizes = np.cumsum(pc.binary_length(texts).to_numpy())
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SLICE_BYTES)))
            for lang in pc.unique(langs[at:to]).to_pylist():
                some = texts[at:to].filter(pc.equal(langs[at:to], lang))
                ended = pc.binary_join_element_wise(pc.ascii_lower(some), "", ".")
                spaced = pc.replace_substring_regex(ended, r"[.,;:!?\n\x0b\x0c\r]", " . ")
                words = pc.ascii_split_whitespace(spaced).values.dictionary_encode()
                numbers = words.indices.to_numpy().astype(np.int64)
                for end in ("", "."):
                    numbers[numbers == words.dictionary.index(end).as_py()] = -1
                yield lang, numbers, words.dictionary
            at = to


def _labels(lang: str, words: list[str], seed: int) -> np.ndarray:
    """A number for each word of a language, never zero."""
    of_lang = xxhash.xxh64_intdigest(lang, seed)
    return np.fromiter((xxhash.xxh64_intdigest(w, of_lang) for w in words), np.uint64, len(words)) | np.uint64(1)


def _hash_counts(hashes: np.ndarray, counts: np.ndarray, least: int, ranges: int) -> pa.RecordBatch:
    """Distinct sorted 32-bit hashes as differences, and their counts up to ``least``, for each range of hashes."""
    ends = np.searchsorted(hashes, np.arange(ranges + 1, dtype=np.uint64) * np.uint64(2**32) // np.uint64(ranges))
    rows = []
    for k in np.flatnonzero(np.diff(ends)).tolist():
        some, many = hashes[ends[k] : ends[k + 1]], np.minimum(counts[ends[k] : ends[k + 1]], least)
        rows.append((k, len(some), *encode_ranks(np.diff(some, prepend=np.uint64(0))), *encode_ranks(many)))
    columns = zip(*rows) if rows else [()] * 6
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _HASH_TYPES)], names=_HASH_NAMES)


_HASH_NAMES = ["range", "size", "control", "data", "count_control", "count_data"]
_HASH_TYPES = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.binary()]


def possible(docs: DataFrame, seed: int, least: int, ranges: int, words: np.ndarray | None = None) -> np.ndarray:
    """A filter that all words with ``least`` occurrences pass, or all such pairs of the given words, and few others."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            hashes, counts = summed(*(np.concatenate(column) for column in zip(*held)))
            return hashes[:, 0], counts

        for lang, numbers, spelled in _slices(batches):
            label = _labels(lang, spelled.to_pylist(), seed)
            if words is None:
                counts = np.bincount(numbers[numbers >= 0], minlength=len(label))
                found, counts = label[counts > 0] >> np.uint64(32), counts[counts > 0]
            else:
                label[~_passes(words, label)] = 0
                row = np.where(numbers >= 0, label[numbers], np.uint64(0))
                together = (row[:-1] != 0) & (row[1:] != 0)
                found, counts = np.unique(_mixed(row[:-1][together], row[1:][together]) >> np.uint64(32), return_counts=True)
            held.append((found[:, None], counts))
            if sum(len(counts) for _, counts in held) >= SHARD_HASHES:
                yield _hash_counts(*merged(), least, ranges)
                held.clear()
        if held:
            yield _hash_counts(*merged(), least, ranges)

    def total(group: pa.Table) -> pa.Table:
        hashes, counts = [], []
        for row in group.to_pylist():
            hashes.append(np.cumsum(decode_ranks(row["control"], row["data"], row["size"]), dtype=np.uint64))
            counts.append(decode_ranks(row["count_control"], row["count_data"], row["size"]).astype(np.int64))
        found, counts = summed(np.concatenate(hashes)[:, None], np.concatenate(counts))
        often = found[counts >= least, 0]
        return pa.table({"hash": pa.array((often << np.uint64(32)).view(np.int64))})

    rows = docs.mapInArrow(shards, "range int, size int, control binary, data binary, count_control binary, count_data binary")
    return _filter(rows.groupBy("range").applyInArrow(total, "hash long"))


_WORD_NAMES = ["label", "lang", "word", "n"]


def _summed_words(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    """One row for each word of a language."""
    summed = pa.Table.from_batches(counts).group_by(_WORD_NAMES[:3], use_threads=False).aggregate([("n", "sum")])
    return summed.select([*_WORD_NAMES[:3], "n_sum"]).rename_columns(_WORD_NAMES).combine_chunks().to_batches()


_COUNT_NAMES = ["range", "langs", "words", "counts"]
_COUNT_TYPES = [pa.int32(), pa.list_(pa.string()), pa.binary(), pa.binary()]


def _word_counts(keys: np.ndarray, counts: np.ndarray, langs: list[str], ranges: int) -> pa.RecordBatch:
    """Counts of words for each range of labels. A key is a word's label, its second label and the place of its language."""
    part = (_mixed(keys[:, 0], np.uint64(0)) >> np.uint64(20)) % np.uint64(ranges)
    rows = []
    for k in np.unique(part).tolist():
        rows.append((k, langs, keys[part == k].T.tobytes(), counts[part == k].tobytes()))
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _COUNT_TYPES)], names=_COUNT_NAMES)


def _total_counts(group: pa.Table, least: int) -> pa.Table:
    """One row for each label with ``least`` occurrences or of a whole language; ``shared`` if it stands for several words."""
    keys, counts, langs = [], [], {}
    for row in group.to_pylist():
        some = np.frombuffer(row["words"], np.uint64).reshape(3, -1).T.copy()
        places = np.array([langs.setdefault(lang, len(langs)) for lang in row["langs"]], np.uint64)
        some[:, 2] = places[some[:, 2].astype(np.int64)]
        keys.append(some)
        counts.append(np.frombuffer(row["counts"], np.int64))
    found, counts = summed(np.concatenate(keys), np.concatenate(counts))
    first = np.flatnonzero(np.r_[True, found[1:, 0] != found[:-1, 0]])
    n, shared = np.add.reduceat(counts, first), np.diff(np.r_[first, len(found)]) > 1
    whole = found[first, 1] == 0
    kept = (n >= least) | whole
    lang = pa.array(list(langs), pa.string()).take(pa.array(found[first[kept], 2].astype(np.int64)))
    columns = [pa.array(found[first[kept], 0].view(np.int64)), lang, pa.array(whole[kept]), pa.array(n[kept]), pa.array(shared[kept])]
    return pa.table(columns, ["label", "lang", "whole", "n", "shared"])


def count_words(docs: DataFrame, least: int, ranges: int) -> tuple[DataFrame, int]:
    """Label, lang, whole and n of all words with ``least`` occurrences, and the seed of their labels.

    Where ``whole`` is set, n counts all words of the language. Tasks hand over
    labels, not letters; a second label tells words apart that share the first.
    With the seed returned, no word shares the label of a frequent one.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        langs: dict[str, int] = {}
        for lang, numbers, words in _slices(batches):
            counts = np.bincount(numbers[numbers >= 0], minlength=len(words))
            label = _labels(lang, words.to_pylist(), seed)
            seen = np.flatnonzero((counts > 0) & _passes(known, label))
            keys = np.zeros((len(seen) + 1, 3), np.uint64)
            keys[:, 0] = np.r_[label[seen], _labels(lang, [""], seed)]
            keys[:-1, 1] = _labels(lang, words.take(pa.array(seen)).to_pylist(), seed + 2**32)
            keys[:, 2] = langs.setdefault(lang, len(langs))
            held.append((keys, np.r_[counts[seen], counts.sum()]))
            if sum(len(counts) for _, counts in held) >= SHARD_WORDS:
                held = [summed(*map(np.concatenate, zip(*held)))]
                if len(held[0][1]) >= SHARD_WORDS // 2:
                    yield _word_counts(*held[0], list(langs), ranges)
                    held = []
        if held:
            yield _word_counts(*summed(*map(np.concatenate, zip(*held))), list(langs), ranges)

    for seed in itertools.count():
        known = possible(docs, seed, least, ranges)
        rows = docs.mapInArrow(counted, "range int, langs array<string>, words binary, counts binary")
        totals = rows.groupBy("range").applyInArrow(
            lambda group: _total_counts(group, least), "label long, lang string, whole boolean, n long, shared boolean"
        )
        words = totals.checkpoint()
        if words.where("shared").isEmpty():
            return words.drop("shared"), seed


def spell_words(docs: DataFrame, seed: int, labels: np.ndarray) -> DataFrame:
    """Label, lang, word and n of the words that the filter ``labels`` lets pass; each task counts its own texts."""

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for lang, numbers, words in _slices(batches):
            counts = np.bincount(numbers[numbers >= 0], minlength=len(words))
            label = _labels(lang, words.to_pylist(), seed)
            seen = np.flatnonzero((counts > 0) & _passes(labels, label))
            letters = pa.array(words.take(pa.array(seen)).to_pylist(), pa.string())
            columns = [pa.array(label[seen].view(np.int64)), pa.array([lang] * len(seen), pa.string()), letters, pa.array(counts[seen])]
            held.append(pa.RecordBatch.from_arrays(columns, _WORD_NAMES))
            if sum(map(len, held)) >= SHARD_WORDS:
                held = _summed_words(held)
                if sum(map(len, held)) >= SHARD_WORDS // 2:
                    yield from held
                    held = []
        yield from _summed_words(held) if held else []

    return docs.mapInArrow(spelled, "label long, lang string, word string, n long")


def _filter(mixed: DataFrame) -> np.ndarray:
    """A bit set for each number of a one-column table, by its highest bits. Its size is fixed."""
    bit = F.shiftrightunsigned(mixed.columns[0], 64 - FILTER_BITS)
    masks = mixed.select(F.shiftright(bit, 6).alias("at"), F.expr("1L").alias("one"), bit.bitwiseAND(63).cast("int").alias("bit"))
    masks = masks.groupBy("at").agg(F.bit_or(F.call_function("shiftleft", "one", "bit")).alias("mask")).toArrow()
    bits = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    bits[masks["at"].to_numpy()] = masks["mask"].to_numpy().view(np.uint64)
    return bits


def _passes(bits: np.ndarray, mixed: np.ndarray) -> np.ndarray:
    at = mixed >> np.uint64(64 - FILTER_BITS)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _phrases(labels: np.ndarray, pairs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct phrases in a row of labels, zero for words that end phrases, and how often they occur.

    Neighbouring words of a phrase pass the filter ``pairs``.
    """
    distinct, rank = np.unique(labels, return_inverse=True)
    together = (labels[:-1] != 0) & (labels[1:] != 0)
    together[together] = _passes(pairs, _mixed(labels[:-1][together], labels[1:][together]))
    at = np.flatnonzero(together)
    name = rank[at]
    for length in range(2, MAX_WORDS + 1):
        if length > 2:
            goes = (at + length - 1 < len(labels)) & together[np.minimum(at + length - 2, len(together) - 1)]
            at, name = at[goes], name[goes]
        name = name * len(distinct) + rank[at + length - 1]
        order = np.argsort(name)
        name, at = name[order], at[order]
        first = np.flatnonzero(np.r_[True, name[1:] != name[:-1]]) if len(name) else np.zeros(0, np.int64)
        count = np.diff(np.r_[first, len(name)])
        phrases = np.zeros((len(first), MAX_WORDS), np.uint64)
        for k in range(length):
            phrases[:, k] = labels[at[first] + k]
        yield phrases, count.astype(np.uint64)
        name = np.repeat(np.arange(len(first)), count)  # small again, so that the next word fits in


def _by_range(phrases: np.ndarray, counts: np.ndarray, ranges: int) -> pa.RecordBatch:
    """Automata of distinct sorted phrases, one for each range of beginnings."""
    part = (_mixed(phrases[:, 0], phrases[:, 1]) >> np.uint64(20)) % np.uint64(ranges)
    order = np.argsort(part, kind="stable")
    ends = np.searchsorted(part[order], np.arange(ranges + 1).astype(np.uint64))
    used = np.flatnonzero(np.diff(ends))
    built = [CountAutomaton.build(phrases[order[ends[r] : ends[r + 1]]], counts[order[ends[r] : ends[r + 1]]]) for r in used]
    return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([a.to_bytes() for a in built], pa.binary())], ["range", "automaton"])


def _united(automata: DataFrame, least: int) -> DataFrame:
    """One automaton for each range."""

    def unite(group: pa.Table) -> pa.Table:
        one = union([CountAutomaton.from_bytes(data.as_py()) for data in group["automaton"]], least, MAX_WORDS)
        return pa.table({"range": group["range"][:1], "automaton": pa.array([one.to_bytes()], pa.binary())})

    return automata.groupBy("range").applyInArrow(unite, _AUTOMATA)


def count_phrases(docs: DataFrame, seed: int, ranges: int, words: np.ndarray, pairs: np.ndarray) -> DataFrame:
    """Automata of all phrases of two words or more that the filters of words and pairs let pass, one or more for each range."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for lang, numbers, spelled in _slices(batches):
            label = _labels(lang, spelled.to_pylist(), seed)
            label[~_passes(words, label)] = 0
            held += _phrases(np.where(numbers >= 0, label[numbers], np.uint64(0)), pairs)
            if sum(len(counts) for _, counts in held) >= SHARD_PHRASES:
                yield _by_range(*summed(*map(np.concatenate, zip(*held))), ranges)
                held = []
        if held:
            yield _by_range(*summed(*map(np.concatenate, zip(*held))), ranges)

    return docs.mapInArrow(shards, _AUTOMATA)


def _listed(automata: DataFrame, shortest: int = 2) -> DataFrame:
    """The phrases of automata as arrays of labels, with their counts a."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("automaton"):
                phrases, counts = CountAutomaton.from_bytes(data.as_py()).phrases()
                length = (phrases != 0).sum(axis=1)
                phrases, counts, length = phrases[length >= shortest], counts[length >= shortest], length[length >= shortest]
                ends = pa.array(np.r_[0, np.cumsum(length)].astype(np.int32))
                labels = pa.ListArray.from_arrays(ends, pa.array(phrases[phrases != 0].view(np.int64)))
                yield pa.RecordBatch.from_arrays([labels, pa.array(counts.astype(np.int64))], ["phrase", "a"])

    return automata.mapInArrow(rows, "phrase array<long>, a long")


def part_counts(phrases: DataFrame, automata: DataFrame, ranges: int) -> DataFrame:
    """Each phrase with the counts of its beginnings and ends: ``phrase``, ``a``, ``begin``, ``end``, ``count``."""
    size = F.size("phrase")
    cuts = F.sequence(F.lit(1), size - 1)
    starts = F.transform(cuts, lambda k: F.struct(F.lit(0).alias("begin"), k.alias("end")))
    rests = F.transform(cuts, lambda k: F.struct(k.alias("begin"), size.alias("end")))
    asked = phrases.select("phrase", "a", F.inline(F.concat(starts, rests)))
    part = F.slice("phrase", F.col("begin") + 1, F.col("end") - F.col("begin"))
    asked = asked.withColumns({"range": _range_column(part, ranges), "salt": F.pmod(F.hash("phrase"), F.lit(SALTS))})
    copies = automata.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))

    def compose(asked: pa.Table, automata: pa.Table) -> pa.Table:
        asked = asked.combine_chunks()
        labels = asked["phrase"].combine_chunks()
        begin, end = asked["begin"].to_numpy(), asked["end"].to_numpy()
        flat, at = labels.flatten().to_numpy().view(np.uint64), np.cumsum(np.r_[0, pc.list_value_length(labels).to_numpy()])[:-1]
        parts = np.zeros((len(begin), MAX_WORDS), np.uint64)
        for k in range(MAX_WORDS if len(begin) else 0):
            inside = begin + k < end
            parts[inside, k] = flat[(at + begin + k)[inside]]
        counts = np.zeros(len(begin), np.uint64)
        for data in automata["automaton"]:
            counts += CountAutomaton.from_bytes(data.as_py()).compose(parts)
        return asked.select(["phrase", "a", "begin", "end"]).append_column("count", pa.array(counts.astype(np.int64)))

    both = asked.groupBy("range", "salt").cogroup(copies.groupBy("range", "salt"))
    return both.applyInArrow(compose, "phrase array<long>, a long, begin int, end int, count long")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to five words of each language, best first.

    Texts, with A to Z in lower case, fall into pieces at ``. , ; : ! ?`` and line
    ends, and pieces into words at spaces and tabs. A phrase has ``least``
    occurrences within pieces. Cut in two, it scores 1000 * a * n / (l * r), for
    its own count a, those of both parts, and n words in all; its lowest cut
    counts. A phrase goes if a longer one holds it every time it occurs. Columns:
    lang, rank, phrase, a, l, r, n, score; equal scores rank by a, then phrase.

    A null language is ``und``, null texts are empty, repeated rows count again,
    other columns are ignored, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col(lang).cast("string"), F.col(text).cast("string"))
    words, seed = count_words(docs, least, ranges)
    frequent = words.where("not whole")
    known = _filter(frequent.select("label"))
    close = possible(docs, seed, least, ranges, known)
    phrases = count_phrases(docs, seed, ranges, known, close)

    def singles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            phrases = np.zeros((len(batch), 2), np.uint64)
            phrases[:, 0] = batch.column(0).to_numpy().view(np.uint64)
            yield _by_range(*summed(phrases, batch.column(1).to_numpy().astype(np.uint64)), ranges)

    alone = frequent.select("label", "n").mapInArrow(singles, _AUTOMATA)
    automata = _united(phrases.unionByName(alone), least).checkpoint()
    counted = part_counts(_listed(automata), automata, ranges).checkpoint()

    held = counted.where("count = a and end - begin = size(phrase) - 1").select(F.expr("slice(phrase, begin + 1, end - begin)").alias("phrase"))
    parts = F.sort_array(F.collect_list(F.struct("begin", "end", "count"))).alias("parts")
    kept = counted.groupBy("phrase", "a").agg(parts).join(held.distinct(), "phrase", "left_anti")
    named = kept.withColumn("label", F.get("phrase", F.lit(0))).join(frequent.select("label", "lang"), "label")
    totals = words.where("whole").select("lang", "n")
    # In their order the parts have the beginnings first, from the shortest on, and then the ends, from the longest on.
    cut = """transform(sequence(1, size(phrase) - 1), k -> struct(
        (1000BD * cast(a as decimal(16, 0)) * cast(n as decimal(18, 0)))
            div (cast(parts[k - 1].count as decimal(19, 0)) * cast(parts[size(phrase) + k - 2].count as decimal(19, 0))) as score,
        k, parts[k - 1].count as l, parts[size(phrase) + k - 2].count as r))"""
    scored = named.join(totals, "lang").withColumn("cut", F.array_min(F.expr(cut)))
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    # Only leading phrases need their letters; those equal to the last one stay until letters decide.
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    leading = scored.withColumn("rank", F.rank().over(best)).where(F.col("rank") <= top).drop("rank").checkpoint()
    letters = spell_words(docs, seed, _filter(leading.select(F.explode("phrase").alias("label"))))
    letters = letters.groupBy("label").agg(F.min("word").alias("word"))
    each = leading.select("*", F.posexplode("phrase").alias("place", "label")).join(letters, "label")
    spelled = each.groupBy(*leading.columns).agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("words"))
    spelled = spelled.withColumn("phrase", F.array_join("words.word", " "))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelled.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
