"""Profiles checked against brute-force counts."""

import os

import pytest
from pyspark.sql import functions as F

from homeledger.operators import profiling
from homeledger.schema import FEEDS
from homeledger.sources.tables import read_extract


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_approx_distinct_within_five_percent(spark, data_root, folder):
    for feed in FEEDS:
        df = read_extract(spark, os.path.join(data_root, folder), feed)
        types = dict(df.dtypes)

        def by_value(c):
            col = F.col(f"`{c}`")
            return F.when(col == 0, F.lit(0.0)).otherwise(col) if types[c] == "double" else col

        exact = df.agg(*[F.count_distinct(by_value(c)).alias(c) for c in df.columns]).first().asDict()
        non_null = df.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in df.columns]).first().asDict()
        got = {r["column"]: r for r in profiling.approx_distinct_counts(df).collect()}
        assert list(got) == df.columns
        for c in df.columns:
            assert got[c]["non_null"] == non_null[c]
            assert got[c]["distinct_estimate"] == pytest.approx(exact[c], rel=0.05, abs=0.5), c


def test_negative_zero_counts_once(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (1.5,), (None,)], "x double")
    r = profiling.approx_distinct_counts(df).first()
    assert (r["non_null"], r["distinct_estimate"]) == (3, 2.0)


def test_file_column_presence_marks_absent_columns(spark):
    rows = [("f1", None, "a"), ("f1", None, "b"), ("f2", 7, None)]
    df = spark.createDataFrame(rows, "source_file string, added bigint, v string")
    got = {(r["source_file"], r["column"]): (r["rows"], r["non_null"], r["absent"]) for r in profiling.file_column_presence(df).collect()}
    assert got[("f1", "added")] == (2, 0, True) and got[("f2", "added")] == (1, 1, False) and got[("f2", "v")] == (1, 0, True)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_approx_county_median_within_rank_bound(spark, data_root, folder):
    from homeledger.operators.distributions import exact_percentiles
    from homeledger.operators.filters import residential
    from homeledger.plans import market

    base = os.path.join(data_root, folder)
    approx = {r["CountyOrParish"]: r for r in market.approx_county_median_close_price(spark, base).collect()}
    rows = residential(read_extract(spark, base, FEEDS[0])).filter(F.col("CountyOrParish").isNotNull())
    bounds = exact_percentiles(rows.select("CountyOrParish", F.col("ClosePrice").alias("value")), ["CountyOrParish"], [0.49, 0.51])
    exact = {r["CountyOrParish"]: r for r in bounds.collect()}
    assert set(approx) == set(exact)
    for county, r in approx.items():
        assert r["n"] == exact[county]["n"]
        if r["n"] == 0:
            assert r["median_price"] is None
        else:
            lo, hi = exact[county]["q"]
            assert lo <= r["median_price"] <= hi, county


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_approx_percentile_summary_within_rank_bound(spark, data_root, folder):
    from homeledger.operators import distributions as dist
    from homeledger.operators.filters import residential
    from homeledger.schema import KEY_NUMERIC_COLUMNS

    rows = residential(read_extract(spark, os.path.join(data_root, folder), FEEDS[0]))
    approx = {r["column"]: r for r in dist.approx_percentile_summary(rows, KEY_NUMERIC_COLUMNS).collect()}
    levels = [x for p in dist.SUMMARY_LEVELS for x in (max(p - 0.01, 0.0), min(p + 0.01, 1.0))]
    exact = {r["column"]: r for r in dist.column_percentiles(rows, KEY_NUMERIC_COLUMNS, [0.0, 1.0, *levels]).collect()}
    for c in KEY_NUMERIC_COLUMNS:
        q = exact[c]["q"]
        assert (approx[c]["min"], approx[c]["max"]) == (q[0], q[1])
        for i, name in enumerate(dist.SUMMARY_NAMES):
            assert q[2 + 2 * i] <= approx[c][name] <= q[3 + 2 * i], (c, name)
