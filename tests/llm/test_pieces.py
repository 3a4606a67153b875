"""Piece encoding and decoding against the library, text by text."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece

from roadplan.llm import jobs, pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def own():
    with open(MODEL, "rb") as f:
        return pieces.Pieces(f.read())


def encode(own, text: str) -> list[int]:
    return np.frombuffer(b"".join(ids for _, ids in own.encode([text])), np.int32).tolist()


def test_random_texts(own, library):
    draw = random.Random(1)
    for letters in ("abcdefgh ", "  \t\nxy▁", "éüß漢字😀a \x00", "0123456789+/ABCDEFabcdef", "�　<s>|</s>", "etaoin shrdlu"):
        for _ in range(300):
            text = "".join(draw.choice(letters) for _ in range(draw.randrange(60)))
            assert encode(own, text) == library.encode(text)


@pytest.mark.parametrize("text", [
    " " * 50_003 + "the", " " * 17, " " * 16 + "a", "x" * 100_001, "ab" * 50_000, "the" * 30_000, "漢" * 30_000, "=" * 40_000,
    "".join(random.Random(2).choices("abcdefghijklmnopqrstuvwxyz", k=100_000))])
def test_long_words(own, library, text):
    assert encode(own, text) == library.encode(text)


def test_long_texts_are_cut_between_words(own, library, monkeypatch):
    monkeypatch.setattr(pieces, "CHARACTERS_AT_ONCE", 7)
    text = "a  long text,   cut" + " " * 40 + "now and then " * 30
    assert encode(own, text) == library.encode(text)


def test_random_pieces_decode_alike(own, library):
    """Also broken characters, controls, unknown pieces and empty lists."""
    draw = random.Random(3)
    lists = [[draw.randrange(300 if draw.random() < 0.5 else 32_000) for _ in range(draw.randrange(8))] for _ in range(3000)]
    lists += [[1, 2], [1, 35], [2, 272, 3], []]
    got = own.decode(np.array([i for ids in lists for i in ids]), np.cumsum([*map(len, lists)]))
    assert list(got) == [library.decode(ids) for ids in lists]


def test_documents_and_odd_rows(spark, small_tables, odd_documents, library):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{small_tables}/documents.parquet").collect()}
    got = {r["doc_id"]: tuple(r)[1:] for r in jobs.piece_round_trip(spark, small_tables, MODEL).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert got == {
        d: (len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids))) for d, t in texts.items() for ids in [library.encode(t)]}
    named = odd_documents.withColumnRenamed("source", "piece_ids")  # replaced by the output
    back = pieces.with_decoded_text(pieces.with_piece_ids(named, MODEL), MODEL)
    assert back.columns == [*named.columns, "decoded_text"]
    assert all(r["decoded_text"] == (r["text"] or "") and r["piece_ids"] == library.encode(r["text"] or "") for r in back.collect())
    assert pieces.with_piece_ids(odd_documents.limit(0), MODEL).count() == 0
    lists = spark.createDataFrame([(None,), ([],), ([272],)], "piece_ids array<int>")
    assert [r["decoded_text"] for r in pieces.with_decoded_text(lists, MODEL).collect()] == ["", "", library.decode([272])]
