"""Tokens, languages, fingerprints and passages of small texts, odd ones included."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from homeledger.llm import bpe, fingerprints, language, passages

ODD_TEXTS = [None, "", " ", "\n\n  a", "it's 42 naïve cafés — 東京 🙂🙂", "<|endoftext|> x", "a" * 500, "\u0000 ﻿"]


def test_tokens_equal_the_tokenizers_library(table):
    from tokenizers import Tokenizer

    pick = random.Random(1)
    letters = ["a", "b", " ", "  ", "\n", "é", "🙂", "'s", "1", "<|endoftext|>", ".", "the "]
    texts = ODD_TEXTS + ["".join(pick.choices(letters, k=n)) for n in (300, 2000, 5000)] + ["x" * 3000, " " * 3000]
    rows = [(i, t, "old") for i, t in enumerate(texts)]
    # short pieces make trees of many joins
    df = bpe.encode(table(rows, "doc_id long, text string, TOKEN_IDS string"), bpe.tokenizer_definition(), piece_chars=200, decoded="back")
    found = {r["doc_id"]: r for r in df.collect()}
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        ids = exact.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i]["token_ids"], dtype="<u4").tolist() == ids, i
        assert found[i]["n_tokens"] == len(ids) and found[i]["back"] == (text or "")


def test_decoding_a_column_of_ids(table):
    definition = bpe.tokenizer_definition()
    df = bpe.encode(table([(1, "some text"), (2, None)], "doc_id long, text string"), definition)
    assert {r[0]: r[1] for r in df.select("doc_id", bpe.decode(F.col("token_ids"), definition)).collect()} == {1: "some text", 2: ""}


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, sf001).join(docs, "doc_id").where("held_out and lang is not null and lang_pred <> 'und'")
    right, total = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert total > 100 and right >= 0.95 * total


def test_languages_of_odd_texts(table):
    rows = table([(1, None), (2, "123 !"), (3, "the cat")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in language.identify_languages(rows, {"en": b"the cat sat", "fr": "où est le chat".encode()}).collect()}
    assert [found[i]["lang_pred"] for i in (1, 2, 3)] == ["und", "und", "en"]
    assert found[1]["rejected"] and found[2]["rejected"] and not found[3]["rejected"]
    assert {r["lang_pred"] for r in language.identify_languages(rows, {}).collect()} == {"und"}


def test_one_rule_rejects_texts_of_any_length(table):
    # made-up dictionaries that are the same, so neither fits better
    same = {"en": b"the cat sat on the mat", "xx": b"the cat sat on the mat"}
    texts = table([(n, ("the cat " * n)[:n]) for n in (199, 200, 201)], "doc_id long, text string")
    assert {r["rejected"] for r in language.identify_languages(texts, same).collect()} == {False}
    source = random.Random(9)
    long = table([(1, _words(source, 2000))], "doc_id long, text string")
    assert language.identify_languages(long, same).first()["rejected"]


def test_fingerprints_estimate_generalised_jaccard(table):
    words = [f"w{i}" for i in range(3000)]
    rows = [(share, " ".join(words), " ".join(words[: int(3000 * share)])) for share in (0.25, 0.5, 0.75, 1.0)]
    prints = table(rows, "share double, a string, b string").select("share", fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))))
    for share, found in prints.collect():
        assert found == pytest.approx(share, abs=0.2)
        assert share < 1 or found == 1


def test_fingerprints_of_long_texts_with_repeats():
    source = np.random.Generator(np.random.PCG64(8))
    agree = []
    for _ in range(10):
        common, left, right = (source.integers(0, 1 << 64, n, dtype=np.uint64) for n in (2000, 16000, 16000))
        agree.append((fingerprints.sample(np.append(np.repeat(common, 5), left)) == fingerprints.sample(np.append(np.repeat(common, 5), right))).mean())
    assert np.mean(agree) == pytest.approx(10000 / 42000, abs=0.06)


@pytest.mark.parametrize(("common", "left", "right", "own"), [(50, 1, 1, 20), (100, 5, 2, 10), (30, 1, 9, 0), (1, 3, 40, 0)])
def test_samples_agree_as_often_as_the_weights(common, left, right, own):
    source = np.random.Generator(np.random.PCG64(9))
    agree = []
    for _ in range(150):
        terms, a, b = (source.integers(0, 1 << 64, n, dtype=np.uint64) for n in (common, own, own))
        agree.append((fingerprints.sample(np.append(np.repeat(terms, left), a)) == fingerprints.sample(np.append(np.repeat(terms, right), b))).mean())
    assert np.mean(agree) == pytest.approx(common * min(left, right) / (common * max(left, right) + 2 * own), abs=0.025)


def test_fingerprints_of_odd_texts(table):
    prints = [r[0] for r in table([(None,), ("",), (" ",)], "text string").select(fingerprints.fingerprint(F.col("text"))).collect()]
    assert prints == ["", "", ""]


def test_repeated_passages_are_found_and_cut(table):
    pick = random.Random(5)

    def fresh(n):
        return [f"w{pick.randrange(10**6)}" for _ in range(n)]

    shared = fresh(80)
    edited = shared[:40] + ["changed"] + shared[41:]
    first, exact, fuzzy = fresh(60) + shared + fresh(30), fresh(20) + shared + fresh(50), fresh(5) + edited + fresh(5)
    short = fresh(40) + shared[:30]
    rows = [(1, " ".join(first)), (2, " ".join(exact)), (3, " ".join(fuzzy)), (4, " ".join(short)), (5, None), (6, ""), (7, "few words")]
    docs = table(rows, "doc_id long, text string").withColumn("start", F.lit("clashes"))
    found = passages.repeated_passages(docs)
    spans = {r["doc_id"]: r for r in found.collect()}
    assert set(spans) == {2, 3}
    for i, words in ((2, shared), (3, edited)):
        assert dict(rows)[i][spans[i]["start"] : spans[i]["end"]] == " ".join(words)
    texts = {r["doc_id"]: r["text"] for r in passages.cut_passages(docs, found).collect()}
    assert texts[2].split() == exact[:20] + exact[100:] and texts[3].split() == fuzzy[:5] + fuzzy[-5:]
    assert [texts[i] for i in (1, 4, 5, 6, 7)] == [dict(rows)[i] for i in (1, 4, 5, 6, 7)]


def _words(source, n):
    return " ".join("".join(source.choices("abcdefghijklmnop", k=6)) for _ in range(n))


def _texts_of(found, docs):
    """The found passages as (document, first document, text)."""
    texts = {r["doc_id"]: r["text"].encode() for r in docs.collect()}
    return sorted((r["doc_id"], r["first_id"], texts[r["doc_id"]][r["start"] : r["end"]].decode()) for r in found.collect())


def test_passages_on_both_sides_of_a_difference(table):
    source = random.Random(3)
    header, footer = _words(source, 80), _words(source, 80)
    docs = table([(i, f"{header} {_words(source, 30)} {footer}") for i in (1, 2)], "doc_id long, text string")
    assert _texts_of(passages.repeated_passages(docs), docs) == sorted([(2, 1, header), (2, 1, footer)])


def test_a_repeated_line_is_one_long_passage(table):
    source = random.Random(4)
    lines = " ".join([_words(source, 30)] * 100)
    docs = table([(i, f"{_words(source, 60)} {lines} {_words(source, 60)}") for i in (1, 2)], "doc_id long, text string")
    assert (2, 1, lines) in _texts_of(passages.repeated_passages(docs), docs)


def test_a_passage_between_two_from_another_document(table):
    source = random.Random(6)
    before, between, after = _words(source, 400), _words(source, 60), _words(source, 400)
    rows = [(1, f"{before} {_words(source, 60)} {after}"), (2, f"{_words(source, 20)} {between} {_words(source, 20)}"), (3, f"{before} {between} {after}")]
    docs = table(rows, "doc_id long, text string")
    assert _texts_of(passages.repeated_passages(docs), docs) == sorted([(3, 1, before), (3, 2, between), (3, 1, after)])
