"""Comparable sales on a few homes with known distances."""

import random

import pytest

from homeledger.operators.comparables import EARTH_KM, comparable_sales, distance_km

HOME = "ListingKey string, LivingArea double, Latitude double, Longitude double"


def test_only_near_and_similar_sales_count(spark):
    # made-up homes; 0.01 degrees of latitude are 1.112 km
    subjects = [("a", 1000.0, 37.0, -120.0), ("b", None, 37.0, -120.0), ("c", 0.0, 37.0, -120.0), ("d", 1000.0, None, -120.0), ("e", 1000.0, 5000.0, -120.0)]
    sales = [
        ("a", 1000.0, 37.0, -120.0, 1.0),  # the home itself
        ("s1", 1200.0, 37.05, -120.0, 240000.0),
        ("s2", 800.0, 37.0, -120.1, 240000.0),
        ("s3", 1201.0, 37.0, -120.0, 1.0),  # too large
        ("s4", 1000.0, 37.09, -120.0, 1.0),  # 10.008 km away
        ("s5", 1000.0, 36.9101, -120.0, 400000.0),  # 9.996 km away, in another map square
    ]
    sold = spark.createDataFrame(sales, HOME + ", ClosePrice double").selectExpr("*", "date'2024-05-01' AS close_date")
    found = comparable_sales(spark.createDataFrame(subjects, HOME), sold).orderBy("position").collect()
    assert [(r["ListingKey"], r["position"], r["sale_key"]) for r in found] == [("a", 1, "s1"), ("a", 2, "s2"), ("a", 3, "s5")]
    assert [r["distance_km"] for r in found] == pytest.approx([5.560, 8.880, 9.996], abs=0.001)
    assert {r["estimated_price"] for r in found} == {300000.0}
    nearest = comparable_sales(spark.createDataFrame(subjects, HOME), sold, n=1).collect()
    assert [(r["sale_key"], r["estimated_price"]) for r in nearest] == [("s1", 200000.0)]


def _most_rows(plan) -> int:
    """The most rows that any step of a finished plan gave."""
    rows = plan.metrics().get("numOutputRows")
    below = [plan.children().apply(i) for i in range(plan.children().size())]
    if plan.nodeName() == "AdaptiveSparkPlan":
        below.append(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        below.append(plan.plan())
    return max([rows.get().value() if rows.isDefined() else 0, *map(_most_rows, below)])


def test_dense_homes_find_their_nearest_sales_without_a_row_for_each_pair(spark):
    # made-up homes within a few kilometres; many share a place, and some were sold themselves
    rng = random.Random(7)

    def homes(prefix, count):
        return [(f"{prefix}{i}", float(rng.randrange(900, 1500, 20)), 37 + rng.randrange(40) / 1000, -120 + rng.randrange(40) / 1000) for i in range(count)]

    sales = homes("s", 900)
    subjects = [*homes("a", 400), *sales[:100]]
    asked = spark.createDataFrame(subjects, HOME)
    sold = spark.createDataFrame([(*home, 1000.0 * i) for i, home in enumerate(sales)], HOME + ", ClosePrice double").selectExpr("*", "date'2024-05-01' AS close_date")
    df = comparable_sales(asked, sold)
    found = {(r["ListingKey"], r["position"]): r["distance_km"] for r in df.collect()}
    assert _most_rows(df._jdf.queryExecution().executedPlan()) <= 10 * len(subjects)

    pairs = asked.toDF("subject", "area", "lat", "lon").crossJoin(sold).where("subject <> ListingKey and 5 * abs(area - LivingArea) <= area")
    away = pairs.select("subject", distance_km(*[pairs[c] for c in ("lat", "lon", "Latitude", "Longitude")]).alias("km")).where("km <= 10")
    expected = {}
    for subject, km in sorted(tuple(r) for r in away.collect()):
        expected.setdefault(subject, []).append(km)
    assert found == pytest.approx({(subject, i + 1): km for subject, kms in expected.items() for i, km in enumerate(kms[:10])}, abs=1e-9 * EARTH_KM)
