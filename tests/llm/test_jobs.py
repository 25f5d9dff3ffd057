"""The ready-made corpus jobs and the pipeline over small table folders. All texts and labels are made up for the tests."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from dwellgrid.llm import jobs
from dwellgrid.llm.pieces import Lattices

VOCABULARIES = os.environ["TOKENIZER_DIR"]
DOCUMENTS = "doc_id long, text string, lang string, source string, score string, toxicity double, words array<string>, kept int, document string"
LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(7)
    words = np.array("the river carries small boats past green hills toward wide harbours where old sailors mend torn nets before dawn".split())
    other = np.array([f"item{n}" for n in range(40)])  # the words of untrusted texts
    rows = [" ".join(rng.choice(words if n % 4 else other, rng.integers(30, 300))) + ".\n" for n in range(60)]
    return rows + [rows[3], rows[3], None, "", " ", "漢字 👍 ▁", "zz " * 400]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    """Documents whose other columns are named like the operators' own, some null."""
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(n, t, None if n % 7 == 0 else "en", "web", f"s{n}", n / 2, [str(n)], n, "d") for n, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS).repartition(2).write.parquet(os.path.join(path, "documents.parquet"))
    labels = [(n, int(n % 4 > 0), 0) for n in range(40)]
    spark.createDataFrame(labels, LABELS).write.parquet(os.path.join(path, "labels.parquet"))
    return path


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    for name, schema in {"documents": DOCUMENTS, "labels": LABELS, "embeddings": "vec_id long, embedding array<float>", "pages": "page_id long, url string, html string"}.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(path, f"{name}.parquet"))
    return path


def ids_of(vocabulary, texts, end):
    tokenizer = Tokenizer.from_file(os.path.join(VOCABULARIES, vocabulary))
    tokenizer.encode_special_tokens = True
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, end], "<u4") for t in texts]


def test_stages_keep_every_column_as_it_was(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    before = {r.doc_id: r for r in docs.collect()}
    for stage in (jobs.keep_quality, jobs.keep_civil, jobs.keep_distinct):
        kept = stage(spark, docs, folder)
        assert kept.schema.simpleString() == docs.schema.simpleString()
        rows = kept.collect()
        assert rows and all(before[r.doc_id] == r for r in rows)


def test_without_toxic_examples_no_document_is_toxic(spark, folder, texts):
    rows = jobs.toxicity_scores(spark, folder).collect()
    assert len(rows) == len(texts) and {r.predicted for r in rows} == {0}
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)


def test_pipeline_packs_whole_documents_of_kept_ids(spark, folder, texts):
    packed = corpus_pipeline.run(spark, folder).collect()
    kept = {}
    for r in sorted(packed, key=lambda r: r.start):
        kept[r.doc_id] = kept.get(r.doc_id, b"") + r.ids
    wanted = ids_of("word_bpe_49k.json", texts, 1)
    assert 10 < len(kept) <= 60 and all(kept[k] == wanted[k].tobytes() for k in kept)
    assert len({3, 60, 61} & kept.keys()) <= 1


def test_digests_of_packed_and_stored_tokens(spark, folder, texts):
    word, byte = ids_of("word_bpe_49k.json", texts, 1), ids_of("byte_bpe_50k.json", texts, 2)
    for r in jobs.packed_sequences(spark, folder).collect():
        assert r.doc_tokens == len(word[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(word[r.doc_id][r.start : r.start + r.length].tobytes())
    stored = sorted(jobs.token_file_digests(spark, folder).collect())
    starts = np.cumsum([0, *map(len, byte)])
    assert [tuple(r) for r in stored] == [(n, starts[n], len(ids), zlib.crc32(ids.tobytes())) for n, ids in enumerate(byte)]
    closed = ids_of("byte_bpe_50k.json", texts, 0)
    for r in jobs.grouped_sequences(spark, folder).collect():
        assert r.ids_crc32 == zlib.crc32(closed[r.doc_id][r.start : r.start + r.length].tobytes())


def test_shards_hold_every_document_in_a_place_of_its_own(spark, folder, texts):
    rows = jobs.document_shards(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        body = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(body) + 16, zlib.crc32(body), "bytes", None)
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert 0 <= shard < 40 and slots == list(range(len(slots)))


def test_jobs_accept_empty_tables(spark, empty):
    for job in (
        jobs.license_scan, jobs.similar_documents, jobs.toxicity_scores, jobs.packed_sequences, jobs.grouped_sequences, jobs.sampled_pieces,
        jobs.similar_vectors, jobs.url_verdicts, jobs.token_file_digests, jobs.quality_verdicts, jobs.document_shards, jobs.frequent_collocations,
        corpus_pipeline.run,
    ):
        assert job(spark, empty).count() == 0


def test_sampled_segmentations_have_their_exact_probabilities():
    lattices = Lattices(os.path.join(VOCABULARIES, "piece_bpe_32k.model"))
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(VOCABULARIES, "piece_bpe_32k.model"))
    known = {model.id_to_piece(i): i for i in range(model.get_piece_size()) if lattices.weight[i]}

    def ways(text):
        if not text:
            yield (), 1.0
        for n in range(1, len(text) + 1):
            if text[:n] in known:
                for rest, weight in ways(text[n:]):
                    yield (known[text[:n]], *rest), weight * np.exp(lattices.weight[known[text[:n]]])

    exact = dict(ways("▁there"))
    total, draws = sum(exact.values()), 20_000
    seeds = np.random.default_rng(1).integers(0, 2**63, draws).astype(np.uint64)
    drawn = [tuple(ids.tolist()) for ids in lattices.sample(["there"] * draws, seeds)]
    assert set(drawn) <= set(exact)
    for way, weight in exact.items():
        share = weight / total
        assert drawn.count(way) / draws == pytest.approx(share, abs=5 * np.sqrt(share / draws) + 1e-4)


def test_a_long_text_without_spaces_decodes_losslessly(spark):
    from dwellgrid.llm.pieces import decode_pieces, sample_pieces

    text = "漢字therecomesanother" * 10_000
    model = os.path.join(VOCABULARIES, "piece_bpe_32k.model")
    rows = spark.createDataFrame([(1, text), (1, text), (2, text)], "key long, text string")
    ids = rows.select("key", "text", sample_pieces("text", "key", model).alias("ids")).withColumn("back", decode_pieces("ids", model)).collect()
    assert all(r.back == text for r in ids) and ids[0].ids == ids[1].ids != ids[2].ids
