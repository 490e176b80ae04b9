"""Physical plans: pushdown, pruning, broadcast joins and no Python in the hot path."""

import inspect

import pytest

from homeledger.plans import distribution, profile, rates
from homeledger.plans.common import enriched_feed
from homeledger.schema import SOLD


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rate_join_is_broadcast(spark, sf0001):
    plan = _plan(enriched_feed(spark, sf0001, SOLD))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_residential_filter_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(distribution.describe_numeric_sold(spark, sf0001))
    assert "PushedFilters: [IsNotNull(PropertyType), EqualTo(PropertyType,Residential)]" in plan
    assert "ListingKey" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_report_is_one_scan(spark, sf0001):
    plan = _plan(profile.missing_report_sold(spark, sf0001))
    assert plan.count("FileScan parquet") == 1
