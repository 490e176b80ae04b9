"""Periodic runs against a search that tries every start and period."""

import random

import pytest

from homeledger.llm.runs import find_runs, periodic_runs


def every_run(words):
    """All runs, straight from their definition."""
    n, found = len(words), set()
    for q in range(1, n // 3 + 1):
        start = 0
        while start + q < n:
            end = start + q
            while end < n and words[end] == words[end - q]:
                end += 1
            length = end - start
            if length >= max(24, 3 * q) and not any(all(words[i] == words[i - p] for i in range(start + p, end)) for p in range(1, q)):
                found.add((start, length, q))
            start = max(start + 1, end - q + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("seed", range(60))
def test_runs_equal_brute_force(seed):
    pick = random.Random(seed)
    words = []
    while len(words) < 300:
        phrase = pick.choices("ab" if seed % 3 else "abcdefgh", k=pick.randint(1, 40))
        words += (phrase * pick.randint(1, 8))[: pick.randint(1, 160)]
    assert find_runs(words) == every_run(words)


def test_runs_inside_a_longer_period():
    inner = ["a", "b"] * 15
    words = (inner + ["x"]) * 4
    found = find_runs(words)
    assert (0, 124, 31) in found and [r for r in found if r[2] == 2] == [(31 * i, 30, 2) for i in range(4)]


def test_a_very_long_text_of_one_word():
    assert find_runs(["spam"] * 200_000) == [(0, 200_000, 1)]


def test_runs_of_odd_texts(table):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "a " * 23), (5, "a\t" * 24), (5, "a\t" * 24), (6, "one  two\nthree")]
    df = periodic_runs(table(rows, "doc_id long, text string").selectExpr("*", "1 as RUNS", "2 as starts"))
    found = sorted((r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"], r["starts"]) for r in df.collect())
    run = (5, [(0, 24, 1)], "a", 2)
    assert found == [(1, [], "", 2), (2, [], "", 2), (3, [], "", 2), (4, [], "a " * 22 + "a", 2), run, run, (6, [], "one two three", 2)]
    assert periodic_runs(table([], "text string")).count() == 0
