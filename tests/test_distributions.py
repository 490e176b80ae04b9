"""Quantiles, fences, histograms and kernel densities against brute-force numpy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from homeledger.operators import distributions as dist


@pytest.fixture()
def small(spark):
    rows = [(1.0, 5.0, None), (2.0, 5.0, None), (3.0, 5.0, None), (10.0, 5.0, None), (None, None, None)]
    return spark.createDataFrame(rows, "a double, c double, e double")


def test_quartiles_interpolate(small):
    d = {r["column"]: r.asDict() for r in dist.describe_numeric(small, ["a", "c", "e"]).collect()}
    assert d["a"]["n"] == 4 and d["a"]["q25"] == 1.75 and d["a"]["q50"] == 2.5 and d["a"]["q75"] == 4.75
    assert d["a"]["std"] == pytest.approx(np.std([1, 2, 3, 10], ddof=1))
    assert d["e"]["n"] == 0 and d["e"]["mean"] is None and d["e"]["q50"] is None and d["e"]["std"] is None
    p = {r["column"]: r.asDict() for r in dist.percentile_summary(small, ["a"]).collect()}
    assert p["a"]["p01"] == pytest.approx(1.03) and p["a"]["p25"] == 1.75


def test_fences_and_outliers(small):
    r = {x["column"]: x.asDict() for x in dist.outlier_rates(small, ["a", "e"]).collect()}
    assert r["a"]["lower_fence"] == -2.75 and r["a"]["upper_fence"] == 9.25
    # one outlier of five rows (the null row counts in the denominator)
    assert r["a"]["outlier_count"] == 1 and r["a"]["outlier_pct"] == 20.0
    assert r["e"]["outlier_count"] == 0 and r["e"]["q1"] is None
    b = {x["column"]: x.asDict() for x in dist.boxplot_stats(small, ["a"]).collect()}
    assert b["a"]["lower_whisker"] == 1.0 and b["a"]["upper_whisker"] == 3.0 and b["a"]["outlier_count"] == 1
    rows = dist.outlier_rows(small, "a").collect()
    assert [x["a"] for x in rows] == [10.0]


def test_suspicious_values_count_both_zeros(spark):
    df = spark.createDataFrame([(-0.0,), (0.0,), (-1.0,), (45.0,), (None,)], "x double")
    r = dist.suspicious_values(df, ["x"]).first()
    assert (r["negative_count"], r["zero_count"], r["min"], r["max"]) == (1, 2, -1.0, 45.0)


def _numpy_auto_bins(x):
    n = len(x)
    r = x.max() - x.min()
    iqr = np.percentile(x, 75) - np.percentile(x, 25)
    w = min(max(2 * iqr / n ** (1 / 3), r / (2 * math.sqrt(n))), r / (math.log2(n) + 1))
    return math.ceil(r / w)


def test_histogram_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    x = np.concatenate([rng.lognormal(12, 0.6, 400), [0.0, 0.0, 17021320.0]])
    df = spark.createDataFrame([(float(v),) for v in x] + [(None,)], "v double")
    got = sorted((r["bin"], r["count"], r["density"], r["bin_start"], r["bin_end"]) for r in dist.histogram(df, ["v"]).collect())
    k = _numpy_auto_bins(x)
    counts, edges = np.histogram(x, bins=k, range=(x.min(), x.max()))
    assert len(got) == k
    assert [g[1] for g in got] == counts.tolist()
    area = sum(g[2] * (g[4] - g[3]) for g in got)
    assert area == pytest.approx(1.0)
    assert got[0][3] == x.min()


def test_histogram_constant_and_empty(spark):
    df = spark.createDataFrame([(5.0, None), (5.0, None)], "c double, e double")
    rows = dist.histogram(df, ["c", "e"]).collect()
    assert [(r["column"], r["bin"], r["bin_start"], r["bin_end"], r["count"], r["density"]) for r in rows] == [("c", 1, 4.5, 5.5, 2, 1.0)]


def test_kde_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(50, 10, 300), [50.0] * 20, [400.0]])
    df = spark.createDataFrame([(float(v),) for v in x] + [(None,)], "v double")
    got = sorted((r["point"], r["x"], r["density"]) for r in dist.kde_curve(df, ["v"]).collect())
    n, s = len(x), np.std(x, ddof=1)
    h = s * n ** (-0.2)
    grid = x.min() + np.arange(200) * (x.max() - x.min()) / 199
    want = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    assert len(got) == 200
    assert np.allclose([g[1] for g in got], grid, rtol=1e-12)
    assert np.allclose([g[2] for g in got], want, rtol=1e-9, atol=1e-300)


def test_kde_skips_degenerate_columns(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, None)], "c double, one double")
    assert dist.kde_curve(df, ["c", "one"]).count() == 0


def test_approx_summary_within_rank_error(spark):
    x = np.arange(1, 5001, dtype=float)
    df = spark.createDataFrame([(float(v),) for v in x], "v double")
    r = dist.approx_percentile_summary(df, ["v"]).first()
    assert r["min"] == 1.0 and r["max"] == 5000.0
    for name, p in zip(dist.SUMMARY_NAMES, dist.SUMMARY_LEVELS):
        assert abs(r[name] - p * 5000) <= 0.01 * 5000 + 1


@pytest.mark.parametrize("scale", [1e-300, 1.0, 1e300])
def test_percentiles_of_mostly_distinct_values(spark, scale):
    rng = np.random.default_rng(11)
    groups = {
        "spread": rng.normal(0, 1, 5000) * scale,
        "close": (1000 + rng.random(5000) / 1000) * scale,
        "ties": rng.integers(-3, 3, 5000) * scale,
        None: np.array([2.5, 0.1, 0.7]) * scale,
        "one": np.array([4.0]) * scale,
    }
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("ties", None), ("none", None), ("none", None)]
    levels = [0.0, 0.01, 0.25, 1 / 3, 0.5, 0.999, 1.0]
    found = {r["g"]: r for r in dist.exact_percentiles(spark.createDataFrame(rows, "g string, value double"), ["g"], levels).collect()}
    assert set(found) == {*groups, "none"}
    for g, values in groups.items():
        assert found[g]["n"] == len(values) and found[g]["rows"] == len(values) + (g == "ties")
        assert found[g]["q"] == pytest.approx(np.quantile(values, levels).tolist(), rel=1e-12, abs=0)
    assert (found["none"]["rows"], found["none"]["n"], found["none"]["q"]) == (2, 0, None)


def test_no_plan_gathers_the_distinct_values_of_a_group(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("g"), F.rand(1).alias("value"))
    plan = dist.exact_percentiles(df, ["g"], [0.5])._jdf.queryExecution().optimizedPlan().toString()
    assert "percentile(" not in plan and "collect_" not in plan
