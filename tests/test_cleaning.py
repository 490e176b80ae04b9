"""Sparse-column, duplicate-column and cleaning decisions on hand-built tables."""

import datetime as dt

from homeledger.functions.flags import FLAG_NAMES
from homeledger.operators import profiling, quality
from homeledger.schema import SOLD


def _table(spark, rows, cols):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))


def test_sparse_boundary_and_core(spark):
    # 10 rows: 'nine' is 90% null (kept), 'all' is 100% null (dropped unless core)
    rows = [("x", None if i < 9 else "v", None, None) for i in range(10)]
    df = _table(spark, rows, ["keep", "nine", "allnull", "MLSAreaMajor"])
    plan = quality.plan_cleaning(df, core=["MLSAreaMajor"])
    assert plan.sparse == ["allnull"]
    report = {r["column"]: r.asDict() for r in profiling.missing_report(df).collect()}
    assert report["nine"]["null_pct"] == 90.0 and not report["nine"]["gt_90pct_missing"]
    assert report["allnull"]["gt_90pct_missing"]
    dec = {r["column"]: r.asDict() for r in quality.sparse_decisions(df, ["MLSAreaMajor"]).collect()}
    assert dec["MLSAreaMajor"]["dropped_plain"] and not dec["MLSAreaMajor"]["dropped_sparing"]


def test_ten_of_eleven_null_is_dropped(spark):
    rows = [(None if i < 10 else "v",) for i in range(11)]
    df = _table(spark, rows, ["note"])
    assert quality.plan_cleaning(df, core=[]).sparse == ["note"]


def test_duplicate_pairs(spark):
    rows = [
        ("2024-01-05", "2024-01-05 00:00:00", "a", "a", None, "x"),
        ("2024-02-05", "2024-02-05", None, None, None, "y"),
    ]
    df = _table(spark, rows, ["CloseDate", "CloseDate_1", "ListAgentLastName", "ListAgentLastName_1", "PropertyType", "PropertyType_1"])
    originals = ["CloseDate", "ListAgentLastName", "PropertyType", "LivingArea"]
    raw = {r["original"]: r["differing_rows"] for r in quality.duplicate_column_report(df, originals).collect()}
    assert raw == {"CloseDate": 1, "ListAgentLastName": 0, "PropertyType": 2}
    plan = quality.plan_cleaning(df, core=["CloseDate", "PropertyType", "ListAgentLastName"], originals=originals)
    assert sorted(plan.duplicates) == ["CloseDate_1", "ListAgentLastName_1"]


def test_clean_types_dates_and_adds_flags(spark):
    # a made-up enriched row, padded with empty rows so the note column is 10 of 11 null
    rows = [("f", "k", "2024-01-05", "bad", "2024-01-01", None, "2024-01", 6.5, "", 34.0, -118.0, 1.0)]
    schema = (
        "source_file string, ListingKey string, CloseDate string, PurchaseContractDate string, ListingContractDate string, "
        "ContractStatusChangeDate string, year_month string, rate_30yr_fixed double, SparseNote string, Latitude double, "
        "Longitude double, ClosePrice double"
    )
    df = spark.createDataFrame(rows + [("f", "k", None, None, None, None, None, None, None, None, None, None)] * 10, schema)
    cleaned, plan = quality.clean(df, SOLD)
    assert "SparseNote" not in cleaned.columns
    types = dict(cleaned.dtypes)
    assert types["CloseDate"] == "timestamp_ntz" and types["PurchaseContractDate"] == "timestamp_ntz"
    assert cleaned.columns[-12:] == list(FLAG_NAMES)
    first = cleaned.first()
    assert first["CloseDate"] == dt.datetime(2024, 1, 5) and first["PurchaseContractDate"] is None
    assert plan.columns_after == len(cleaned.columns)
    audit = quality.cleaning_audit_rows("sold", plan)
    assert audit == [("sold", "SparseNote", "sparse", 11, 11, 12, 23)]


def test_repeated_rows_report(spark):
    rows = [("k1", "a", 1.0), ("k1", "a", 1.0), ("k1", "b", 1.0), ("k2", None, 0.0), ("k2", None, -0.0), ("k3", "c", None)]
    # rows that differ only in which column is null, and signed zeros that are equal by value
    rows += [("k4", "x", None), ("k4", None, None), ("k5", None, 2.0), ("k5", None, 2.0)]
    df = spark.createDataFrame(rows, "ListingKey string, v string, d double")
    r = profiling.repeated_rows(df).first().asDict()
    assert r == {"rows": 10, "distinct_rows": 7, "copies": 3, "distinct_keys": 5, "repeated_keys": 4}
