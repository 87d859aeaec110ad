"""Piece encoding is compared with the sentencepiece library; the texts are made up for the tests."""

import os
import random

import pytest
import sentencepiece

from tessera.llm import pieces
from tessera.llm.pieces import MODEL_FILE, MergeVocabulary, encode_pieces, read_model

TEXTS = ["", " ", "  ", "a", "  two  spaces ", "line\nbreak\n\n end", "\n", "\t tab\r\n", "▁marked", "x ▁ y",
         "naïve 中文 \U0001F600\U0001F600", "<s>tag</s><unk><0x0A>", "\x00\x01", "A" * 3000, "ab" * 2000,
         "https://e.example/a?b=c#d", "one " * 500, " nbsp　wide", "1234567890 12.5%", "\n x", "é‍"]


@pytest.fixture(scope="module")
def model():
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def test_same_ids_and_text_as_the_library(model):
    own, library = MergeVocabulary(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(3)
    letters = "abe ▁\n\t#é中\U0001F600 th"
    texts = TEXTS + ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(1500)]
    for _ in range(2):
        for text, ids in zip(texts, own.encode(texts), strict=True):
            assert list(ids) == library.encode(text), text
            assert own.decode(ids) == library.decode(list(ids)), text


def test_decodes_any_ids_like_the_library(model):
    own, library = MergeVocabulary(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(4)
    for _ in range(3000):
        ids = [rng.choice([rng.randrange(32000), rng.randrange(300), 28705, 0]) for _ in range(rng.randrange(1, 7))]
        assert own.decode(ids) == library.decode(ids), ids


def test_rows_with_nulls_repeats_and_extra_columns(spark, model):
    rows = [(1, None, "x"), (2, "", None), (2, "", None), (None, "the cat", "y"), (3, "z " * 20000, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = encode_pieces(df, model, decoded="back").collect()
    assert sorted((r.doc_id or 0, len(r.ids), r.back) for r in got)[:2] == [(0, 2, "the cat"), (1, 0, "")]
    assert [len(r.ids) for r in got if r.doc_id == 2] == [0, 0]
    assert [r.back for r in got if r.doc_id == 3] == ["z " * 20000]
    assert encode_pieces(df.limit(0), model).count() == 0
    assert encode_pieces(df.withColumnRenamed("lang", "IDS"), model).columns == ["doc_id", "text", "ids"]


def test_cache_stays_small_and_keeps_recurring_words(model, monkeypatch):
    monkeypatch.setattr(pieces, "CACHED_WORDS", 100)
    own, learned = MergeVocabulary(model), []
    learn = own._learn
    monkeypatch.setattr(own, "_learn", lambda words: learned.extend(words) or learn(words))
    for i in range(40):
        own.encode([f"common {' '.join('abcdefghijklmnopqrst'[k] + 'xyz'[i % 3] * (i + 2) for k in range(20))}"])
        assert len(own.cache) + len(own.older) <= 140
    assert learned.count("▁common") == 1
