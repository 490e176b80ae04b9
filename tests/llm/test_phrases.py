"""Phrase counts and collocations against a count of every phrase."""

import random
import re
from collections import Counter

import pytest

from homeledger.llm import phrases


def every_count(rows):
    """All phrases of up to four words with their counts per language, the empty one for all words."""
    counts = Counter()
    for lang, text in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", low):
            words = re.findall("[^ \t]+", piece)
            for i in range(len(words)):
                counts[lang or "und", ""] += 1
                for k in range(1, 5):
                    if i + k <= len(words):
                        counts[lang or "und", " ".join(words[i : i + k])] += 1
    return counts


def every_collocation(counts, min_count, top):
    held = {(lang, tuple(p.split())): c for (lang, p), c in counts.items() if p and " " in p and c >= min_count}
    found = {}
    for (lang, words), a in held.items():
        longer = [c for (other, w), c in held.items() if other == lang and len(w) > len(words) and any(w[i : i + len(words)] == words for i in range(len(w)))]
        if any(100 * c >= 80 * a for c in longer):
            continue
        cuts = []
        for k in range(1, len(words)):
            parts = counts[lang, " ".join(words[:k])], counts[lang, " ".join(words[k:])]
            cuts.append((2000000 * a // sum(parts), k, *parts))
        score, _, left, right = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return sorted(
        (lang, i + 1, p.decode(), -a, left, right, counts[lang, ""], -score) for lang, rows in found.items() for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top])
    )


ODD = [("en", None), ("en", ""), (None, "No language, NO language"), ("en", " .. \n\t,"), ("en", "É é É é\tÉ é"), ("fr", "a b"), ("en", "x " * 500)]


def made_rows(seed):
    pick = random.Random(seed)
    words = ["The", "the", "of", "cat", "dog", "house", "new", "york", "york,", "state.", "\n", "two  spaces", "\t"]
    return ODD + [(pick.choice(["en", "en", "fr"]), " ".join(pick.choices(words, weights=range(13, 0, -1), k=pick.randint(0, 80)))) for _ in range(150)]


@pytest.mark.parametrize("group_bytes", [1 << 24, 600])
def test_counts_and_collocations_equal_brute_force(table, group_bytes, monkeypatch):
    # small enough for some prefixes to be split among groups
    monkeypatch.setattr(phrases, "SAMPLED_WORDS", 50)
    rows = made_rows(group_bytes)
    docs = table(rows, "lang string, text string").selectExpr("*", "1 as count", "2 as phrase")
    counts = phrases.phrase_counts(docs, min_count=10, group_bytes=group_bytes)
    exact = every_count(rows)
    assert {(r["lang"], r["phrase"]): r["count"] for r in counts.collect()} == {k: c for k, c in exact.items() if c >= 10 or not k[1]}
    found = sorted((r["lang"], r["phrase"], r["a"], r["l"], r["r"], r["n"], r["score"]) for r in phrases.collocations(counts).collect())
    assert found == sorted((lang, *rest) for lang, _, *rest in every_collocation(exact, 10, 10**9))


def test_top_phrases_of_all_documents(spark, sf001):
    rows = [(r["lang"], r["text"]) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    found = sorted(tuple(r) for r in phrases.document_phrases(spark, sf001, top=50).collect())
    assert found == every_collocation(every_count(rows), 30, 50)


def test_scores_of_huge_counts_are_exact(table):
    many = 9_000_000_000_000_000_000
    counts = table([("en", "", many), ("en", "a", many), ("en", "b", many), ("en", "a b", many - 1)], "lang string, phrase string, count long")
    assert [r["score"] for r in phrases.collocations(counts).collect()] == [999_999]


def test_no_documents_have_no_phrases(table):
    assert phrases.phrase_counts(table([], "lang string, text string")).count() == 0
