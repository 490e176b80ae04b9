"""Invariants between reports over the landed tables."""

import os

import pytest

from homeledger.plans import market, profile, rates


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_price_shares_sum_to_100(spark, base):
    for job in (market.close_vs_list_price, market.listing_close_vs_list_price):
        r = job(spark, base).first()
        assert r["above_count"] + r["below_count"] + r["at_count"] == r["complete_pairs"]
        assert r["above_pct"] + r["below_pct"] + r["at_pct"] == pytest.approx(100.0)


def test_audit_shapes_and_join_agree(spark, base):
    shapes = {(r["feed"], r["stage"]): r["rows"] for r in profile.table_shapes(spark, base).collect()}
    audit = {(r["feed"], r["source_file"]): r for r in profile.ingest_audit(spark, base).collect()}
    checks = {r["feed"]: r for r in rates.join_row_check(spark, base).collect()}
    coverage = {r["feed"]: r for r in rates.rate_join_coverage(spark, base).collect()}
    for feed in ("sold", "listing"):
        total = audit[(feed, None)]
        assert total["rows_read"] == shapes[(feed, "all")]
        assert total["residential_rows"] == shapes[(feed, "residential")] == checks[feed]["rows_after"]
        assert sum(r["rows_read"] for k, r in audit.items() if k[0] == feed and k[1] is not None) == total["rows_read"]
        assert checks[feed]["rows_equal"] and coverage[feed]["rows"] == checks[feed]["rows_before"]
        assert coverage[feed]["no_month"] <= coverage[feed]["no_rate"]


def test_unmatched_months_are_missing_from_the_series(spark, base):
    series = {r["year_month"] for r in rates.monthly_rates(spark, base).collect()}
    months = rates.unmatched_rate_months(spark, base).collect()
    assert months and all(r["year_month"] is None or r["year_month"] not in series for r in months)
    no_rate = {r["feed"]: r["no_rate"] for r in rates.rate_join_coverage(spark, base).collect()}
    for feed in ("sold", "listing"):
        assert sum(r["rows"] for r in months if r["feed"] == feed) == no_rate[feed]
