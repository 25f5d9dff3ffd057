"""Packing by linear grouping: whole documents, every id once, few sequences. All texts are made up for the tests."""

import itertools
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from dwellgrid.llm import grouped_packing
from dwellgrid.llm.grouped_packing import configurations, cut, group_pack, pack_grouped

BYTE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_configurations_reach_the_relaxed_optimum():
    # Two of 50 and one of 30 with two of 35 fill a sequence of 100 exactly.
    columns, uses = configurations(np.array([50, 35, 30]), np.array([20.0, 10.0, 5.0]), 100)
    assert uses.sum() == pytest.approx(15)
    assert (columns @ uses == pytest.approx(np.array([20, 10, 5]))) and (np.array([50, 35, 30]) @ columns <= 100).all()


def test_no_fewer_sequences_are_possible():
    rng = np.random.default_rng(4)

    def fewest(lengths, room):
        """Brute force: the fewest sequences, over all orders of next fit."""
        best = len(lengths)
        for order in set(itertools.permutations(lengths)):
            used, filled = 1, 0
            for n in order:
                used, filled = (used, filled + n) if filled + n <= room else (used + 1, n)
            best = min(best, used)
        return best

    apart = []
    for _ in range(60):
        lengths = rng.integers(1, 20, 7)
        sequences = group_pack(lengths, 20)
        assert sorted(itertools.chain(*sequences)) == list(range(7))
        assert all(lengths[s].sum() <= 20 for s in sequences)
        apart.append(len(sequences) - fewest(lengths.tolist(), 20))
    assert max(apart) <= 1 and np.mean(apart) < 0.1


def test_many_pieces_leave_hardly_any_padding():
    lengths = np.minimum(np.random.default_rng(1).lognormal(6.3, 0.9, 8000).astype(int) + 1, 2047)
    assert len(group_pack(lengths, 2048)) <= 1.005 * lengths.sum() / 2048 + 1


def test_only_long_documents_are_cut():
    assert cut(1, 8) == [(0, 1)] and cut(8, 8) == [(0, 8)] and cut(9, 8) == [(0, 1), (1, 8)] and cut(24, 8) == [(0, 8), (8, 8), (16, 8)]


@pytest.mark.parametrize("window", [8192, 40])
def test_every_id_lies_in_one_place(spark, monkeypatch, window):
    monkeypatch.setattr(grouped_packing, "WINDOW", window)
    texts = [None, "", "one", "é 漢字 👍.", "well, " * 3000] + [f"line {n} " * (n % 70) for n in range(300)]
    rows = [(None if n == 2 else min(n, 290), text, n) for n, text in enumerate(texts)]
    # An extra column named like a result, null and repeated ids.
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece int").repartition(2)
    packed = pack_grouped(docs, BYTE, 0, 256).collect()
    tokenizer = Tokenizer.from_file(BYTE)
    wanted = sorted(tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for t in texts)
    whole, sequences = [], {}
    for r in packed:
        assert len(r.ids) == 4 * r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        if r.piece == 0 and r.length < 256:
            whole.append(np.frombuffer(r.ids, "<u4").tolist())
    assert [ids for ids in wanted if len(ids) < 256] == sorted(ids for ids in whole if len(ids) < 256 and ids[-1] == 0)
    assert sum(r.length for r in packed) == sum(map(len, wanted))
    for parts in sequences.values():
        ends = [0, *itertools.accumulate(length for _, length in sorted(parts))]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 256
    assert len(sequences) <= sum(map(len, wanted)) / 256 * 1.05 + 2
    assert pack_grouped(docs.limit(0), BYTE, 0).count() == 0
