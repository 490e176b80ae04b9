"""Small operators on hand-built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from homeledger.functions.flags import quality_flag_columns
from homeledger.operators import filters, profiling, quality, rates
from homeledger.plans.pipeline import profile_feed
from homeledger.schema import LISTING, SOLD
from homeledger.sources.tables import read_extract


def test_union_by_name_keeps_duplicates_and_fills_nulls(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "A int, B string")
    b = spark.createDataFrame([("y", 2, "c")], "B string, A int, C string")
    rows = sorted(tuple(r) for r in filters.union_by_name([a, b]).collect())
    assert rows == [(1, "x", None), (1, "x", None), (2, "y", "c")]


def test_previews(spark):
    df = spark.createDataFrame([(m,) for m in ["2024-03", None, "2024-01", "2024-02"]], "m string")
    assert [r[0] for r in filters.preview_head(df, ["m"], 2).collect()] == [None, "2024-01"]
    assert [r[0] for r in filters.preview_tail(df, ["m"], 2).collect()] == ["2024-02", "2024-03"]


def test_require_columns(spark):
    df = spark.createDataFrame([(1,)], "CloseDate int")
    assert filters.require_columns(df, ["CloseDate"]) is df
    with pytest.raises(KeyError):
        filters.require_columns(df, ["year_month"])


def test_comparison_filter(spark):
    df = spark.createDataFrame([(2.0, 1.0), (1.0, 1.0), (None, 1.0)], "ClosePrice double, ListPrice double")
    assert filters.filter_by_comparison(df, "ClosePrice", "=", "ListPrice").count() == 1
    with pytest.raises(ValueError):
        filters.filter_by_comparison(df, "ClosePrice", "~", "ListPrice")


def test_drop_operators(spark):
    rows = [(None, None, "a", "a", i) for i in range(9)] + [("v", None, "a", "a", 9)]
    df = spark.createDataFrame(rows, "nine string, allnull string, X string, X_1 string, k int")
    assert filters.select_existing(df, ["k", "missing", "X"]).columns == ["k", "X"]
    assert quality.drop_sparse_columns(df).columns == ["nine", "X", "X_1", "k"]
    assert quality.drop_sparse_noncore(df, ["allnull"]).columns == df.columns
    assert quality.drop_duplicate_columns(df, ["X"]).columns == ["nine", "allnull", "X", "k"]


def test_strict_geo_variant_matches_checks(spark, sf001):
    rows = filters.residential(read_extract(spark, sf001, SOLD))
    flags = quality_flag_columns(available=rows.columns, geo_variant="strict")
    got = rows.agg(*[F.count_if(flags[n]).alias(n) for n in ("out_of_state_flag", "implausible_coord_flag")]).first()
    checks = {r["check"]: r["rows_failing"] for r in quality.geo_check_counts(rows).collect()}
    assert got["out_of_state_flag"] == checks["tight_box"] and got["implausible_coord_flag"] == checks["off_earth"]
    assert checks["loose_box"] <= checks["tight_box"]


def test_profile_feed_reports_run(spark, sf0001):
    reports = profile_feed(read_extract(spark, sf0001, LISTING), LISTING)
    assert reports["shape"].first()["rows"] == reports["residential_share"].first()["residential_rows"]
    assert reports["top_counties"].count() <= 10
    assert "BuilderName" not in reports["without_sparse"].columns and "ListingKey" in reports["without_sparse"].columns
    assert sum(r["count"] for r in reports["property_types"].collect()) == read_extract(spark, sf0001, LISTING).count()


def test_projection_and_null_row_operators(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, "x", None)], "a int, `b.c` string, d string")
    assert filters.select_columns(df, ["b.c", "a"]).columns == ["b.c", "a"]
    assert filters.rename_by_position(df, ["x", "y", "z"]).columns == ["x", "y", "z"]
    assert [r[0] for r in filters.drop_null_rows(df, ["d"]).collect()] == [1]
    assert sorted(r[0] for r in profiling.distinct_values(df, "d").collect() if r[0] is not None) == ["a"]
    assert profiling.distinct_values(df, "d").count() == 2
    counts = profiling.value_counts(spark.createDataFrame([("a",), ("a",), (None,)], "v string"), "v").collect()
    assert [tuple(r) for r in counts] == [("a", 2), (None, 1)]


def test_load_rate_series_names_by_position_and_drops_bad_rows(spark):
    # made-up weekly rows: a bad date, a missing rate marker, and one good week
    raw = spark.createDataFrame([("bad", "4.52"), ("2020-03-05", "."), ("2024-01-04", "6.62")], "DATE string, MORTGAGE30US string")
    rows = [tuple(r) for r in rates.load_rate_series(raw).collect()]
    assert rows == [(dt.datetime(2024, 1, 4), 6.62)]
    assert rates.load_rate_series(raw).columns == ["date", "rate_30yr_fixed"]


def test_rows_are_numbered_without_gaps(spark, scratch):
    from homeledger.operators.filters import number_rows

    rows = [(i * 7919 % 1000 if i % 10 else None, "x" if i % 3 else None) for i in range(2000)]
    found = number_rows(spark.createDataFrame(rows, "a int, b string").repartition(7), ["a", "b"], f"{scratch}/numbered").orderBy("position").collect()
    assert [r["position"] for r in found] == list(range(1, 2001))
    assert [(r["a"], r["b"]) for r in found] == sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None))
    assert number_rows(spark.createDataFrame([], "a int"), ["a"], f"{scratch}/empty").count() == 0


def test_change_on_the_year_skips_missing_years(spark):
    from homeledger.operators.market import county_month_report

    # made-up sales of one county: 2024-01, 2025-01 and 2027-01
    prices = [("2024-01-02", 100.0), ("2024-01-03", 300.0), ("2025-01-02", 250.0), ("2027-01-02", 500.0), ("2025-01-09", -1.0)]
    columns = "CountyOrParish string, year_month string, ClosePrice double, LivingArea double, DaysOnMarket double, ListPrice double"
    sales = spark.createDataFrame([("A", d[:7], p, 10.0, None, 0.0) for d, p in prices], columns)
    monthly = spark.createDataFrame([("2025-01", 6.5)], "year_month string, rate_30yr_fixed double")
    found = {r["year_month"]: tuple(r)[2:] for r in county_month_report(sales, monthly).collect()}
    assert found == {
        "2024-01": (2, 200.0, 20.0, None, None, None, None),
        "2025-01": (1, 250.0, 25.0, None, None, 25.0, 6.5),
        "2027-01": (1, 500.0, 50.0, None, None, None, None),
    }
