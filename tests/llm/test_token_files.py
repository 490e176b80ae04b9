"""Token files against the tokenizers library, and the number coding against its input."""

import os
import random
import zlib

import numpy as np
import pytest

from homeledger.llm import token_files
from homeledger.session import new_run_dir


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    held = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return lambda text: held.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("most", [1, 255, 256, 70_000, 2**32 - 1])
def test_numbers_survive_packing(most):
    values = np.random.Generator(np.random.PCG64(most)).integers(0, most, 1001, endpoint=True, dtype=np.uint64)
    for part in (values, values[:1], values[:4], values[:0]):
        assert token_files.unpack(*token_files.pack(part), len(part)).tolist() == part.tolist()


def test_words_are_encoded_as_the_library_does(library):
    pick = random.Random(2)
    parts = ["The", "cat", "ΣΑΣ", "é", "É", "'s", "DON'T", "42", ",", ".", "!?", "<|endoftext|>", "<|ENDOFTEXT|>", " ", "\n", "\t", "\x0b", "\x1c",
             " ", " ", "\x85", "東京", "🙂", "İ", "École,", "ŒUVRE", "ß", "ẞ", "ﬁ", "ª", "ʰ", "한글", "ΔΣ.", "***", "_-", "|>", "́", "ǅ", "x" * 70, "\x00"]
    ids = token_files.WordIds(token_files.word_tokenizer())
    for _ in range(3000):
        text = "".join(pick.choices(parts, k=pick.randint(1, 12)))
        found = b"".join(map(ids.__getitem__, token_files.WORD.findall(text)))
        assert np.frombuffer(found, dtype="<u4").tolist() == library(text), repr(text)


def test_whole_texts_are_encoded_as_the_library_does(library):
    pick = random.Random(3)
    parts = ["The", "CAT", "ΣΑΣ", "é", "É", "J\u030c", "DON'T", "42", ",", "...", "<|ENDOFTEXT|>", "<|endoftext|>", "İ", "\x1c", "\x1f", "\x85", "\xa0", "\u2003", "\u2028",
             "\u3000", "\u180e", "\u200b", "東京", "🙂", "ẞ", "한글", "\u0301", "ǅ", "\n", "\t"]
    ids = token_files.WordIds(token_files.word_tokenizer())
    for _ in range(3000):
        text = "".join(part + pick.choice(["", " "]) for part in pick.choices(parts, k=pick.randint(1, 6)))
        assert np.frombuffer(ids.of_text(text), dtype="<u4").tolist() == library(text), repr(text)


def test_a_word_is_encoded_once_for_all_its_capitals():
    ids = token_files.WordIds(token_files.word_tokenizer())
    ids.of_text("Some words, SOME Words, some words,")
    assert sorted(ids) == [",", "some", "words", "words,"]


def test_large_keys_stay_exact_beside_a_missing_one(spark, table):
    path = new_run_dir(spark, "test_token_files")
    token_files.write_token_files(table([(2**60 + 1, "a"), (None, "b")], "doc_id long, text string").coalesce(1), path, token_files.word_tokenizer())
    assert {r["key"] for r in token_files.read_token_files(spark, path).collect()} == {2**60 + 1, None}


def test_files_hold_every_text_in_order(spark, table, library):
    texts = [None, "", " ", "Some words, some more words.", "a " * 5000, "naïve café 🙂"]
    rows = [(i * 7 % 41, texts[i % 6]) for i in range(40)] + [(3, "again"), (3, "again"), (None, "no id")]
    path = new_run_dir(spark, "test_token_files")
    token_files.write_token_files(table(rows, "doc_id long, text string").selectExpr("*", "1 as ids"), path, token_files.word_tokenizer(), end_id=1)
    found = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["start"])
    assert sorted((str(r["key"]), r["token_ids"]) for r in found) == sorted((str(i), np.array([*library(t), 1], "<u4").tobytes()) for i, t in rows)
    assert [r["key"] for r in found] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    at = 0
    for r in found:
        assert r["start"] == at and len(r["token_ids"]) == 4 * r["n_tokens"]
        at += r["n_tokens"]


def test_an_empty_table_makes_empty_files(spark, table):
    path = new_run_dir(spark, "test_token_files")
    token_files.write_token_files(table([], "doc_id long, text string"), path, token_files.word_tokenizer())
    assert token_files.read_token_files(spark, path).count() == 0


def test_documents_read_back_from_their_files(spark, sf0001, library):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id").collect()
    found = {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in token_files.document_token_files(spark, sf0001).collect()}
    at = 0
    for doc in docs:
        ids = np.array([*library(doc["text"]), 1], dtype="<u4")
        assert found.pop(doc["doc_id"]) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert not found
