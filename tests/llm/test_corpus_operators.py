"""Sharding, URL rules, mixing, quality and neighbour search on small tables, odd rows included."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from homeledger.llm import mixing, neighbours, quality, shards, urls


def test_shards_are_even_and_slots_gapless(table):
    rows = [(i % 900 if i % 7 else None, "x") for i in range(1003)]  # repeated and missing keys
    found = shards.assign_shards(table(rows, "doc_id long, Shard string"), 40).collect()
    slots = {}
    for r in found:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sum(map(len, slots.values())) == 1003 and {len(s) for s in slots.values()} == {25, 26}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shards.assign_shards(table([], "doc_id long"), 40).count() == 0


def test_few_rows_move_when_a_shard_is_added(table):
    df = table([(i,) for i in range(4000)], "doc_id long")
    before, after = ({r["doc_id"]: r["shard"] for r in shards.assign_shards(df, n).collect()} for n in (40, 41))
    assert sum(before[i] != after[i] for i in before) < 0.5 * len(before)


@pytest.mark.parametrize(
    ("url", "host", "path", "rule", "verdict"),
    [
        ("https://A.Example.org/es/1?x#y", "a.example.org", "/es/1", "example.org/es/", "block"),
        ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://shop.com/de/", "shop.com", "/de/", "com/de/", "block"),
        ("http://org", "org", "", None, "allow"),
        ("http://spam-farm.net/a", "spam-farm.net", "/a", None, "block"),
        ("no scheme.org/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ],
)
def test_url_rules(table, url, host, path, rule, verdict):
    r = urls.judge_urls(table([(1, url, "old")], "page_id long, url string, rule string"), urls.LISTED_RULES + urls.PATTERN_RULES).first()
    assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, rule, verdict)


def test_mixing_meets_the_targets(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rates = mixing.mixing_rates(docs, mixing.LANGUAGE_WEIGHTS)
    words = F.col("rate") * F.col("n_words")
    got = rates.agg(*[F.sum(words * F.col("shares")[i]) / F.sum(words) for i in range(4)], F.min("rate"), F.min("copies"), F.count("*")).first()
    assert list(got)[:4] == pytest.approx([mixing.LANGUAGE_WEIGHTS[d] for d in sorted(mixing.LANGUAGE_WEIGHTS)], abs=0.01)
    assert got[4] >= 0 and got[5] >= 1 and got[6] == docs.count()


def test_mixing_odd_tables(table):
    schema = "doc_id long, text string, lang string"
    assert mixing.mixing_rates(table([], schema), {"en": 1.0, "fr": 1.0}).count() == 0
    found = mixing.mixing_rates(table([(1, None, "en"), (2, "", None), (3, "one two", "en")], schema), {"en": 1.0, "fr": 1.0})
    assert {r["id"]: r["n_words"] for r in found.collect()} == {1: 0, 2: 0, 3: 2}


def test_quality_agrees_with_labels_it_never_saw(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    found = quality.document_quality(spark, sf001).join(labels, "doc_id")
    assert found.agg(F.avg(((F.col("score") >= 0.5) == (F.col("quality") == 1)).cast("int"))).first()[0] >= 0.9


def test_quality_of_odd_texts(table):
    docs = table([(1, None), (2, ""), (3, "you IDIOT")], "doc_id long, text string")  # made-up insult
    weights = quality.learn_quality(docs)
    found = {r[0]: r[1] for r in docs.select("doc_id", quality.quality_of(F.col("text"), weights)).collect()}
    assert [found[i]["toxic"] for i in (1, 2, 3)] == [False, False, True] and found[1]["score"] == found[2]["score"] == 0
    assert not quality.learn_quality(docs.limit(0)).any()


def test_a_text_that_ends_in_a_loop_is_not_varied():
    start = " ".join(f"word{i} of" for i in range(150))  # made up for the test
    assert quality.votes(start)[4] == quality.GOOD
    assert quality.votes(start + " and so it goes on" * 100)[4] == quality.BAD


def test_neighbours_reach_the_recall_of_brute_force(table):
    made = np.random.Generator(np.random.PCG64(2)).standard_normal((1500, 16))
    made[100:110] = made[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    odd = [(2000, None), (2050, [0.0] * 16), (2100, [float("nan")] * 16), (2150, [None] * 16)]
    found = neighbours.nearest_neighbours(table(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    unit = made / np.linalg.norm(made, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        scores = unit @ unit[q]
        scores[q] = -2
        mine = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]
        assert [r["score"] for r in mine] == pytest.approx([scores[r["vec_id"]] for r in mine], abs=1e-12)
        hits += len({r["vec_id"] for r in mine} & set(np.argsort(-scores, kind="stable")[:5].tolist()))
    assert len(found) == 150 and hits >= 0.9 * 150
    assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == 0] == [100, 101, 102, 103, 104]


def test_neighbours_across_many_cells(table, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 128)  # so that the graph needs rounds and the search several blocks
    monkeypatch.setattr(neighbours, "CUTS", 2)
    made = np.random.Generator(np.random.PCG64(5)).standard_normal((3000, 16))
    found = neighbours.nearest_neighbours(table([(i, v.tolist()) for i, v in enumerate(made)], "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    unit = made / np.linalg.norm(made, axis=1, keepdims=True)
    nearest = {(q, int(i)) for q in range(0, 3000, 50) for i in np.argsort(-(unit @ unit[q]))[1:6]}
    assert len(found) == 300 and len({(r["query_id"], r["vec_id"]) for r in found} & nearest) >= 0.9 * 300


def test_neighbours_of_vectors_far_from_all_others(table):
    source = np.random.Generator(np.random.PCG64(3))
    made = np.array([1.0] + [0.0] * 15) + 0.01 * source.standard_normal((1500, 16))  # one tight cluster
    made[0], made[50:52] = -made[0], [0.0, 1.0] + [0.0] * 14 + 0.001 * source.standard_normal((2, 16))  # one alone, and a pair
    found = neighbours.nearest_neighbours(table([(i, v.tolist()) for i, v in enumerate(made)], "vec_id long, embedding array<double>"), F.col("vec_id").isin(0, 50)).collect()
    assert sorted((r["query_id"], r["rank"]) for r in found) == [(q, rank) for q in (0, 50) for rank in range(1, 6)]


def test_neighbours_of_tiny_tables(table):
    schema = "vec_id long, embedding array<double>"
    for rows, pairs in (([], []), ([(0, [1.0, 0.0])], []), ([(0, [1.0, 0.0]), (3, [0.0, 1.0])], [(0, 3)])):
        found = neighbours.nearest_neighbours(table(rows, schema), F.col("vec_id") % 50 == 0).collect()
        assert [(r["query_id"], r["vec_id"]) for r in found] == pairs
