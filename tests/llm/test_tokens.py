"""Token ids, token files, packing and segmentations against the tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ranklens.llm import packing, queries, segmentations, token_files, tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ENCODER = tokens.WordEncoder(PATH)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from(" \n'sSé1.İß"))), min_size=1, max_size=4))
def test_ids_equal_the_library(texts):
    ids, counts = ENCODER.encode(pa.array(texts, pa.string()))
    expected = [ENCODER.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert ids.tolist() == [i for e in expected for i in e]
    assert counts.tolist() == [len(e) for e in expected]


@given(st.lists(st.integers(0, 2**32 - 1)))
def test_rank_coding_round_trip(ranks):
    control, data = token_files.pack_ranks(np.array(ranks, np.uint32))
    assert len(control) == -(-len(ranks) // 4)
    assert token_files.unpack_ranks(control, data, len(ranks)).tolist() == ranks


def test_control_strings_in_texts_have_their_own_ids():
    """Made-up texts that hold the tokenizer file's control strings."""
    texts = ["hello <|endoftext|> world", "a<|endoftext|>b\n<|startoftext|>", "<|endoftext|><|endoftext|> É<|endoftext|>é"]
    plain = Tokenizer.from_file(PATH)
    expected = [plain.encode(t, add_special_tokens=False).ids for t in texts]
    ids, lengths = ENCODER.encode(pa.array(texts))
    assert len(expected[0]) == 3 and ENCODER.splits_like_this
    assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == expected


def test_parts_of_words_are_remembered_longer_than_words(monkeypatch):
    encoder = tokens.WordEncoder(PATH)
    monkeypatch.setattr(tokens, "REMEMBERED", 100)
    encoder.encode(pa.array(["tulip " + " ".join(map(str, range(60)))]))
    encoder.encode(pa.array([" ".join(map(str, range(100, 160)))]))
    assert "tulip" not in encoder.index and "tulip" in encoder.parts
    assert encoder.encode(pa.array(["Tulip 7"]))[0].tolist() == encoder.tokenizer.encode("Tulip 7", add_special_tokens=False).ids


def _expected(docs):
    plain = Tokenizer.from_file(PATH)
    return {r["doc_id"]: [*plain.encode(r["text"] or "", add_special_tokens=False).ids, 1] for r in docs.collect()}


def test_token_files(spark, odd_docs, tmp_path):
    token_files.write_token_files(odd_docs, str(tmp_path / "files"), PATH, 1)
    before, expected = 0, _expected(odd_docs)
    for row in token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("doc_id").collect():
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert (row["start"], row["n_tokens"], ids) == (before, len(ids), expected[row["doc_id"]])
        before += len(ids)


def test_empty_tables(spark, odd_docs, tmp_path):
    none = odd_docs.limit(0)
    token_files.write_token_files(none, str(tmp_path / "files"), PATH, 1)
    assert token_files.read_token_files(spark, str(tmp_path / "files")).count() == 0
    assert packing.pack_pieces(packing.document_pieces(none, PATH, 1, 64), 64).count() == 0


def test_packing_places_every_piece(odd_docs):
    packed = packing.pack_pieces(packing.document_pieces(odd_docs, PATH, 1, 512), 512, group_pieces=16).toPandas()
    expected = _expected(odd_docs)
    assert packed.groupby("doc_id")["length"].sum().to_dict() == {i: len(x) for i, x in expected.items()}
    for row in packed.itertuples():
        part = np.array(expected[row.doc_id][row.start:row.start + row.length], "<u4")
        assert zlib.crc32(part.tobytes()) == row.ids_crc32
    for _, one in packed.sort_values("offset").groupby("sequence_id"):
        assert one["length"].sum() <= 512
        assert one["offset"].tolist() == [0, *one["length"].cumsum().tolist()[:-1]]


def test_local_search_empties_bins():
    lengths = np.array([4, 8, 2, 8, 2])
    start = np.array([0, 1, 1, 2, 2])  # 4, 10 and 10 of 12
    assert packing.improve(lengths, start, 12).max() + 1 == 2


def test_samples_are_distinct_and_decode(spark, odd_docs, tokenizer_dir):
    model = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    docs = odd_docs.where("doc_id <> 9")
    found = segmentations.sample_segmentations(docs, model, 3)
    rows, again = found.collect(), segmentations.sample_segmentations(docs, model, 3).collect()
    assert rows == again
    assert len({(r["doc_id"], tuple(r["ids"])) for r in rows}) == len(rows)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    assert {r["doc_id"] for r in rows} == set(texts)
    for row in segmentations.decode_segmentations(found, model).collect():
        assert row["text"] == texts[row["doc_id"]]


def test_sampled_documents_are_decoded(spark, odd_docs, tmp_path):
    docs = odd_docs.where("doc_id <> 9")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    rows = queries.sampled_segmentations(spark, str(tmp_path)).collect()
    assert {(r["doc_id"], r["text_sha256"]) for r in rows} == {(i, hashlib.sha256(t.encode()).hexdigest()) for i, t in texts.items()}


def test_sampling_follows_the_chances(tokenizer_dir):
    lattice = segmentations.Lattice(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), 0.3)
    n = 20000
    rows = segmentations._sampled(lattice, pa.array(range(n)), pa.array(["then"] * n), 2).to_pandas()
    chance = {tuple(i): np.exp(c) for i, c in zip(rows["ids"], rows["log_chance"])}
    assert abs(sum(chance.values()) - 1) < 0.01
    first = rows[rows["sample"] == 0]["ids"].map(tuple).value_counts(normalize=True)
    assert all(abs(first.get(i, 0) - c) < 0.02 for i, c in chance.items())
    weighted = (np.exp(rows["log_chance"]) / rows["inclusion"]).groupby(rows["doc_id"]).sum()
    assert abs(weighted.mean() - 1) < 0.03


def test_every_sample_completes_the_words_once(tokenizer_dir, monkeypatch):
    """Whether a segmentation is among the k takes the next one's value, but not the next one itself."""
    completed, complete = [], segmentations.complete
    monkeypatch.setattr(segmentations, "complete", lambda *a: completed.append(len(a[1])) or complete(*a))
    lattice = segmentations.Lattice(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), 1.0)
    rows = segmentations._sampled(lattice, pa.array([1, 2]), pa.array([" ".join(["then"] * 300), " ".join(["other words"] * 200)]), 2).to_pandas()
    assert rows["inclusion"].between(0, 1, inclusive="neither").all()
    assert sum(completed) <= 2 * 700 + 2
