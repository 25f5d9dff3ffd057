"""Corpus operators against brute force, round trips and odd rows. All texts, urls and labels here are made up for the tests."""

import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dwellgrid.llm import licenses, packing, pieces, quality, sharding, simhash, token_files, toxicity, urls, vectors
from dwellgrid.llm.wordcache import WordCache

WORD = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

STORY = " ".join(f"word{n} stands here" for n in range(60))
TEXTS = [None, "", " ", "one", "A b\tC  d\n\ne", STORY, STORY, STORY + " end", "x" * 20_000, "é 漢字 ▁ 👍.", "well, " * 3000]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    """Stored texts with a null and a repeated id, and columns named like the operators' own."""
    rows = [(None if n == 3 else min(n, 9), text, n, "x") for n, text in enumerate(TEXTS)]
    path = str(tmp_path_factory.mktemp("docs") / "documents")
    spark.createDataFrame(rows, "doc_id long, text string, score int, kept string").repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def whole_ids(path, texts):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("path", [WORD, BYTE])
def test_word_cache_equals_whole_text_encoding(path):
    rng = np.random.default_rng(3)
    signs = list("ab'sT,.! \n\t_1²é́\xa0Σ漢👍\0\x01\x1c") + ["İ.", "'ll", "<|endoftext|>"]
    texts = TEXTS + ["".join(rng.choice(signs, rng.integers(0, 25))) for _ in range(3000)]
    assert [x.tolist() for x in WordCache(path, max_words=500).encode(pa.array(texts))] == whole_ids(path, texts)


def test_fingerprints_link_what_brute_force_links(spark):
    rng = np.random.default_rng(5)
    base = [int(x) for x in rng.integers(-(2**62), 2**62, 60)]
    prints = set(base)
    for value in base:
        for bits in (1, 2, 3, 4):
            prints.add(int(np.int64(value) ^ np.int64(sum(1 << int(b) for b in rng.choice(62, bits, replace=False)))))
    found = simhash.similar_fingerprints(spark.createDataFrame([(p,) for p in prints], "print long"), 3)
    distance = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count()
    want = {(a, b) for a in prints for b in prints if a < b and distance(a, b) <= 3}
    assert {(r.a, r.b) for r in found.collect()} == want


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "a b c d a b c".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]).encode(), 42) for k in range(5)]
    want = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > 5)
    assert simhash._fingerprint("A b C\nd a  B c", 3) % 2**64 == want
    assert simhash._fingerprint(None, 3) == simhash._fingerprint(" \t", 3) == 0


def test_near_duplicates_of_odd_rows(docs):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(TEXTS)
    assert {r.component_id for r in rows if r.fingerprint == 0} == {0}
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.where(F.col("text").startswith(STORY)).count() == 1 and kept.where("trim(coalesce(text, '')) = ''").count() == 1
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_best_fill_is_closest_to_the_room():
    rng = np.random.default_rng(1)
    for _ in range(200):
        lengths = rng.integers(1, 30, 7).tolist()
        room = int(rng.integers(1, 60))
        sums = {sum(x for k, x in enumerate(lengths) if m >> k & 1) for m in range(128)}
        chosen = packing.best_fill({n: lengths.count(n) for n in lengths}, room)
        assert sum(chosen) == max(s for s in sums if s <= room)
        assert all(chosen.count(n) <= lengths.count(n) for n in chosen)


def test_packing_keeps_every_id_once(docs):
    rows = packing.pack(docs, WORD, 1, 256).collect()
    wanted = sorted(ids + [1] for ids in whole_ids(WORD, TEXTS))
    assert sum(r.length for r in rows) == sum(map(len, wanted))
    sequences = {}
    for r in rows:
        assert len(r.ids) == 4 * r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    long = sorted((r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in rows if r.doc_tokens == len(whole_ids(WORD, [TEXTS[-1]])[0]) + 1)
    assert [i for _, ids in long for i in ids] == whole_ids(WORD, [TEXTS[-1]])[0] + [1]
    assert packing.pack(docs.limit(0), WORD, 1).count() == 0


def test_rank_codes_round_trip():
    numbers = np.array([0, 1, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1] * 3, np.uint32)
    for n in range(len(numbers)):
        assert (token_files.decode_ranks(*token_files.encode_ranks(numbers[:n]), n) == numbers[:n]).all()


def test_token_files_return_all_ids_in_order(spark, docs, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_tokens(docs, path, BYTE, 2)
    rows = token_files.read_tokens(spark, path).join(token_files.block_starts(spark, path), ["part", "block"]).collect()
    rows.sort(key=lambda r: r.first + r.before)
    at = 0
    for r in rows:
        assert r.first + r.before == at
        at += len(r.ids) // 4
    ids = [r.doc_id for r in rows]
    assert ids == sorted(ids, key=lambda i: (i is not None, i or 0))
    assert sorted(np.frombuffer(r.ids, "<u4").tolist() for r in rows) == sorted(i + [2] for i in whole_ids(BYTE, TEXTS))


def test_sampled_pieces_decode_to_the_text(docs):
    ids = pieces.sample_pieces("text", "score", PIECE)
    rows = docs.select("text", ids.alias("ids")).withColumn("back", pieces.decode_pieces("ids", PIECE)).collect()
    assert all(r.back == (r.text or "") for r in rows)
    again = docs.repartition(5).select("text", "score", ids.alias("ids")).collect()
    assert sorted(bytes(r.ids) for r in rows) == sorted(bytes(r.ids) for r in again)


def test_sampling_follows_the_weights():
    lattices = pieces.Lattices(PIECE)
    drawn = {tuple(x) for x in lattices.sample(["the then"] * 400, np.arange(400, dtype=np.uint64) * np.uint64(7919))}
    assert len(drawn) > 5


@pytest.mark.parametrize("exact", [True, False])
def test_vectors_equal_brute_force(spark, tmp_path, exact):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, 64))
    rows = np.concatenate([centres, np.repeat(centres[:12], 20, axis=0) + 0.2 * rng.standard_normal((240, 64))])
    data = [(n, [float(x) for x in v], 1) for n, v in enumerate(rows)]
    data += [(n + 300, data[n][1], 1) for n in range(20)] * 2
    rows = np.concatenate([rows, rows[:20], rows[:20]])
    ids = np.array([r[0] for r in data])
    data += [(900, None, 1), (901, [0.0] * 64, 1), (902, [float("nan")] * 64, 1), (903, [None] + [1.0] * 63, 1), (904, [], 1)]
    spark.createDataFrame(data, "vec_id long, embedding array<double>, n_links int").write.parquet(str(tmp_path / "v"))
    result = vectors.near_duplicate_vectors(spark.read.parquet(str(tmp_path / "v")), exact=exact).collect()
    got = {r.vec_id: r for r in result}
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    links = near.sum(axis=1) - 1
    found = np.array([got[n].n_links for n in ids])
    assert len(result) == len(data) and (found <= links).all() and found.sum() >= (1 if exact else 0.99) * links.sum()
    # Made-up groups are so dense that one missed link parts none.
    assert [got[n].component_id for n in ids] == [ids[row].min() for row in near @ near]
    assert all(got[n].n_links == 0 and got[n].kept for n in range(900, 905))


@pytest.mark.parametrize("dimensions", [8, 64])
def test_pairs_right_at_the_cosine_are_linked(spark, tmp_path, monkeypatch, dimensions):
    monkeypatch.setattr(vectors, "PART_ROWS", 300)
    rng = np.random.default_rng(6)
    first, aside = rng.standard_normal((2, 500, dimensions))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    aside -= (aside * first).sum(axis=1, keepdims=True) * first
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    cosines = np.linspace(0.8999, 0.902, 500)[:, None]
    rows = np.concatenate([first, cosines * first + np.sqrt(1 - cosines**2) * aside])
    data = [(n, [float(x) for x in v]) for n, v in enumerate(rows)]
    spark.createDataFrame(data, "vec_id long, embedding array<double>").write.parquet(str(tmp_path / "v"))
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(spark.read.parquet(str(tmp_path / "v")), exact=True).collect()}
    near = rows @ rows.T >= 0.9
    assert [got[n].n_links for n in range(1000)] == (near.sum(axis=1) - 1).tolist()
    reach = np.arange(1000)
    while (further := np.where(near, reach, 1000).min(axis=1)).tolist() != reach.tolist():
        reach = further
    assert [got[n].component_id for n in range(1000)] == reach.tolist()


@pytest.mark.parametrize("dimensions", [3, 64, 200])
def test_blocks_find_nine_tenths_of_pairs_near_the_limit(dimensions):
    rng = np.random.default_rng(8)
    first, aside = rng.standard_normal((2, 4000, dimensions))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    aside -= (aside * first).sum(axis=1, keepdims=True) * first
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    cosines = rng.uniform(0.9, 0.92, (4000, 1))
    one, other = (vectors.block_cells(v, 0.9) for v in (first, cosines * first + np.sqrt(1 - cosines**2) * aside))
    assert (one == other).any(axis=1).mean() >= 0.9
    if dimensions >= 64:
        assert (one == np.roll(one, 1, axis=0)).any(axis=1).mean() < 0.03


def test_pairs_that_share_no_block_are_linked_too(spark, tmp_path):
    rng = np.random.default_rng(9)
    first, aside = rng.standard_normal((2, 600, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    aside -= (aside * first).sum(axis=1, keepdims=True) * first
    second = 0.9001 * first + np.sqrt(1 - 0.9001**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    assert not (vectors.block_cells(first, 0.9) == vectors.block_cells(second, 0.9)).any(axis=1).all()
    data = [(n, [float(x) for x in v]) for n, v in enumerate(np.concatenate([first, second]))]
    spark.createDataFrame(data, "vec_id long, embedding array<double>").write.parquet(str(tmp_path / "v"))
    rows = vectors.near_duplicate_vectors(spark.read.parquet(str(tmp_path / "v"))).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in rows) == [(n, 1, n % 600) for n in range(1200)]


def test_near_duplicates_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "vec_id long, embedding array<double>").write.parquet(str(tmp_path / "v"))
    assert vectors.near_duplicate_vectors(spark.read.parquet(str(tmp_path / "v"))).isEmpty()


def test_url_rules_and_terms(spark):
    rows = ["https://A.Example.org/es/1", "http://b.org/x", "http://b.org", "http://casino.net/", "http://casinos.net/", "http://free-bets.net/", "http://free.net/", None, "casino"]
    rules = [urls.Rule("org", "/", "allow"), urls.Rule("example.org", "/es/", "block")]
    judged = urls.judge_urls(spark.createDataFrame([(u, 1) for u in rows], "url string, rule int"), rules).collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in judged] == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("b.org", "/x", "org/", "allow"), ("b.org", "", None, "allow"),
        ("casino.net", "/", None, "block"), ("casinos.net", "/", None, "allow"), ("free-bets.net", "/", None, "block"),
        ("free.net", "/", None, "allow"), ("", "", None, "allow"), ("", "", None, "block"),
    ]


def test_base_counts_equal_brute_force(docs):
    for r in quality.judge_quality(docs, [0.0] * 50).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        starts = {}
        for k in range(len(words) - 7):
            starts.setdefault(tuple(words[k : k + 8]), []).append(k)
        repeated = {k + j for ks in starts.values() if len(ks) > 1 for k in ks for j in range(8)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.kept == (len(words) >= 20 and 100 * len(repeated) <= 30 * len(words))


def test_trusted_words_score_higher(spark):
    rows = [(n, ("good fine " if n % 2 else "junk$ trash$ ") * 15) for n in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ratios = quality.log_ratios(docs, docs.where("doc_id % 4 = 1").select("doc_id"))
    scores = quality.judge_quality(docs, ratios).groupBy(F.col("doc_id") % 2).agg(F.min("score"), F.max("score")).collect()
    even, odd = sorted(tuple(r) for r in scores)
    assert even[2] < odd[1]


@pytest.mark.parametrize("broadcast_ids", [quality.BROADCAST_IDS, 100])
def test_every_trusted_document_counts(spark, monkeypatch, broadcast_ids):
    monkeypatch.setattr(quality, "BROADCAST_IDS", broadcast_ids)
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("same").alias("text"))
    docs = docs.unionByName(spark.range(30_000, 31_000).select(F.col("id").alias("doc_id"), F.lit("other").alias("text")))
    ratios = quality.log_ratios(docs, docs.where("doc_id < 30000").select("doc_id"), buckets=1000)
    same = spark.sql("select pmod(xxhash64('same'), 1000)").first()[0]
    assert ratios[same] == pytest.approx(np.log(30_001 / 31_000) - np.log(30_001 / 32_000))


def test_shards_are_even_and_slots_gapless(docs, spark, tmp_path):
    many = spark.range(5000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("é"), (F.col("id") % 90).cast("int")).alias("text"))
    many = many.unionByName(spark.range(2000).select(F.lit(7).cast("long").alias("doc_id"), F.lit("same").alias("text"))).unionByName(docs.select("doc_id", "text"))
    rows = sharding.assign_shards(sharding.record_sizes(many).checkpoint(), 10, str(tmp_path / "map")).collect()
    held = {}
    for r in rows:
        held.setdefault(r.shard, []).append(r)
    sizes = [sum(r.size for r in rs) for rs in held.values()]
    assert len(rows) == 7000 + len(TEXTS) and max(sizes) < 1.02 * min(sizes)
    assert all(sorted(r.slot for r in rs) == list(range(len(rs))) for rs in held.values())
    assert {r.text_crc32 for r in rows if r.size == 16} == {zlib.crc32(b"")}


def test_more_rows_move_no_row_to_another_slot_and_few_to_another_shard(spark, tmp_path):
    texts = F.when(F.col("id") % 3 == 0, "same").otherwise(F.repeat(F.lit("a"), (F.col("id") % 70).cast("int")))
    docs = spark.range(3000).select(F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id")).alias("doc_id"), texts.alias("text"))
    more = docs.repartition(7).unionByName(spark.range(5000, 5300).select(F.col("id").alias("doc_id"), F.lit("new").alias("text")))
    before, after = (
        sharding.assign_shards(sharding.record_sizes(rows).checkpoint(), 10, str(tmp_path / "map")).where("doc_id < 5000").collect() for rows in (docs, more)
    )
    assert sorted((r.doc_id, r.virtual_slot) for r in before) == sorted((r.doc_id, r.virtual_slot) for r in after)
    assert sharding.read_map(spark, str(tmp_path / "map")).first().version == 2
    shards = [{(r.doc_id, r.shard) for r in rows if r.doc_id > 1} for rows in (before, after)]
    assert len(shards[0] - shards[1]) < 0.1 * len(shards[0])


def test_rebalancing_moves_few_slots():
    sizes = [100 + n % 7 for n in range(1000)]
    first = sharding.rebalance(sharding.first_map(10, 1000), sizes, 10)
    grown = sharding.rebalance(first, sizes, 11)
    assert sum(a != b for a, b in zip(first, grown)) < 150


def test_license_rules_take_whole_sequences(spark):
    grant, notice, as_is = (licenses.SENTENCES[k][0] for k in ("mit-grant", "mit-notice", "as-is"))
    full = f"{grant}:\n\n{notice}.\n\n{as_is}. {licenses.SENTENCES['no-liability'][0]}."
    texts = [full, f"{notice}.", "Some text.\nReleased under the MIT License.\nMore.", "a permissive mood", None, ""]
    rows = licenses.scan_licenses(spark.createDataFrame([(n, t, 1) for n, t in enumerate(texts)], "doc_id int, text string, sentences int")).collect()
    assert [(r.licenses, r.unmatched) for r in rows] == [(["MIT"], []), ([], ["mit-notice"]), (["MIT"], []), ([], []), ([], []), ([], [])]


def test_license_sentences_count_only_whole(spark):
    gpl2 = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""
    gpl3 = gpl2.replace("software;", "software:").replace("Foundation;", "Foundation,").replace("version 2", "version 3")
    wanted = {
        gpl2: ["GPL-2.0-or-later"],
        gpl3: ["GPL-3.0-or-later"],
        "SPDX-License-Identifier: MIT": ["MIT"],
        "// Copyright A. Writer\n// SPDX-License-Identifier: Apache-2.0\n// More": ["Apache-2.0"],
        "/* SPDX-License-Identifier: GPL-2.0-only */\nint n;": ["GPL-2.0"],
        "SPDX-License-Identifier: GPL-3.0-only\n": ["GPL-3.0"],
        "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0-or-later"],
        "SPDX-License-Identifier: Zlib": ["Zlib"],
        "SPDX-License-Identifier: Beerware": [],
        "# SPDX-License-Identifier: (MIT OR Apache-2.0) AND ISC\nimport os and path": ["MIT", "Apache-2.0", "ISC"],
        "SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0": ["GPL-2.0-or-later"],
        "This program is free software: no license is named.": [],
        "SPDX-License-Identifier: see below.\n\nMIT": [],
    }
    rows = licenses.scan_licenses(spark.createDataFrame([(t, t) for t in wanted], "doc_id string, text string")).collect()
    assert {r.doc_id: r.licenses for r in rows} == wanted
    assert all(r.unmatched == [] for r in rows)


#: Notices as projects use them, names made up.
NOTICES = {
    "Apache-2.0": """# Copyright 2020 A. Writer
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
# See the License for the specific language governing permissions and
# limitations under the License.""",
    "BSD-3-Clause": """Copyright (c) 2020, Example Corp. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice,
   this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
3. Neither the name of Example Corp. nor the names of its contributors may be
   used to endorse or promote products derived from this software without
   specific prior written permission.

THIS SOFTWARE IS PROVIDED BY EXAMPLE CORP. "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.""",
    "LGPL-2.1-or-later": """ * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.
 *
 * This library is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.""",
    "AGPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Affero General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "MPL-2.0": """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS.""",
    "Zlib": """Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not
   claim that you wrote the original software.
2. Altered source versions must be plainly marked as such, and must not be
   misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution.""",
    "BSL-1.0": "// Distributed under the Boost Software License, Version 1.0.\n// (See accompanying file LICENSE_1_0.txt)",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "proprietary": "Copyright 2020 Example Corp. All rights reserved.",
}


def test_notices_of_real_licenses_leave_nothing_unmatched(spark):
    rows = licenses.scan_licenses(spark.createDataFrame(list(NOTICES.items()) * 2, "doc_id string, text string")).collect()
    assert [(r.doc_id, r.licenses, r.unmatched) for r in rows] == [(name, [name], []) for name in [*NOTICES, *NOTICES]]


def test_license_scan_of_an_empty_table_and_a_very_long_text(spark):
    texts = spark.createDataFrame([(1, "a permit \n-- \n" * 100_000 + "SPDX-License-Identifier: MIT\n")], "doc_id int, text string")
    assert licenses.scan_licenses(texts.limit(0)).isEmpty()
    assert licenses.scan_licenses(texts).first().licenses == ["MIT"]


def test_toxicity_of_held_out_texts():
    rng = np.random.default_rng(4)
    clean = [" ".join(f"w{n}" for n in rng.integers(0, 300, 80)) for _ in range(600)]
    toxic = rng.random(600) < 0.3
    texts = [f"{t} Horrid, {t[:50]} vileness" if x else t for t, x in zip(clean, toxic)]
    model = toxicity.fit(texts[:400], toxic[:400])
    reader = toxicity._Reader(model.levels)
    right = 0
    for text, label in zip(texts[400:], toxic[400:]):
        levels = reader.read(text)
        places, chance = toxicity.marginals(levels, model.emission, model.transition)
        right += ((toxicity._features(levels, chance) @ model.document >= 0) == label)
    assert right >= 190


def test_marginals_equal_all_taggings():
    emission, transition = np.array([-2.0, 0.5, 1.0, 2.0, 3.0]), np.array([[0.0, -0.7], [0.2, 0.9]])
    levels = np.array([0, 2, 0, 0, 1, 4, 0])
    total, each = 0.0, np.zeros(len(levels))
    for tags in range(2 ** len(levels)):
        y = [tags >> k & 1 for k in range(len(levels))]
        weight = np.exp(sum(transition[a, b] for a, b in zip([0] + y[:-1], y)) + emission[levels[np.array(y) == 1]].sum())
        total, each = total + weight, each + weight * np.array(y)
    places, toxic = toxicity.marginals(levels, emission, transition)
    assert np.allclose(toxic, (each / total)[places])


def test_toxic_spans_and_odd_rows(docs):
    model = toxicity.fit(["bad stuff here"] * 20 + ["good stuff here"] * 60, [1] * 20 + [0] * 60)
    rows = docs.select(toxicity.score("text", model).alias("t")).collect()
    assert len(rows) == len(TEXTS) and all(0 <= r.t.score <= 1 for r in rows)
