import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gigloom.llm import packing, token_archive
from gigloom.llm.range_coder import FrequencyTable, scaled_frequencies
from gigloom.llm.tokens import TextEncoder, vocabulary_path

# Made-up texts with awkward white space, marks, repeats and letters of several scripts.
TEXTS = ["", None, " a", "a ", "a  b", "\n", "\n\n", "a\nb", "a \n b", "don't  it's", "\x01x", "x\x02 y", "a  b",
         "a\tb c", "<|endoftext|> x", "x<|startoftext|>y <|endoftext|", "<|ENDOFTEXT|> X",
         "One, two. (Three), 4, it's. A., b?, e\u0301, I\u0307, ...\nEnd.\n.", " ̈a é", "١٢ 3.5 ,", "ΑΣ Σ", "\r\n x", "same words same words", "word " * 5000]


def ids_of(path, text):
    tokenizer = Tokenizer.from_file(path)
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_whole_texts(name):
    path = vocabulary_path(name)
    ids, offsets = TextEncoder(path).encode(pa.array(TEXTS), 7)
    for k, text in enumerate(TEXTS):
        assert ids[offsets[k]:offsets[k + 1]].tolist() == ids_of(path, text) + [7]


def test_encoder_reads_slices():
    path = vocabulary_path("word_bpe_49k.json")
    column = pa.array(["First, ONE.", "Second two", None, "Third, Three."]).slice(1)
    ids, offsets = TextEncoder(path).encode(column)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [ids_of(path, text) for text in column.to_pylist()]


@pytest.mark.parametrize("size", [0, 1, 5, 1000, 300_000])
def test_coder_round_trip_from_any_checkpoint(size):
    ids = (np.random.default_rng(1).pareto(1, size) * 3).astype(np.int64) % 5000
    table = FrequencyTable(scaled_frequencies(np.bincount(ids, minlength=1)))
    words, states, places = table.encode(ids, lanes=64)
    assert table.decode(words, states, places, size).tolist() == ids.tolist()
    if len(places) > 1:
        start = 256 * states.shape[1]
        assert table.decode(words, states, places, size, 1, 1).tolist() == ids[start:2 * start].tolist()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("texts")
    rows = [(100 - k, text, "x", k) for k, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, id string, start long").write.parquet(
        str(path / "documents.parquet"))
    return str(path)


def test_archive_keeps_every_token_in_order(spark, folder):
    got = sorted(tuple(r) for r in token_archive.archived_tokens_report(spark, folder).collect())
    want, start = [], 0
    for doc, text in sorted((100 - k, text) for k, text in enumerate(TEXTS)):
        ids = ids_of(vocabulary_path("word_bpe_49k.json"), text) + [2]
        want.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want


def test_packing_places_each_token_once(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = vocabulary_path("byte_bpe_50k.json")
    pieces = packing.pack_documents(docs, path, 1).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for k, text in enumerate(TEXTS):
        own = sorted(by_doc[100 - k], key=lambda p: p.start)
        ids = ids_of(path, text) + [1]
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == ids
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        total = sum(p.length for p in own)
        assert [p.offset for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        assert total <= 2048 and total & (total - 1) == 0


def test_hilbert_curve_steps_to_neighbours():
    points = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = packing.hilbert_keys(points, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert token_archive.archived_tokens_report(spark, str(tmp_path)).count() == 0
    assert packing.packed_pieces_report(spark, str(tmp_path)).count() == 0
