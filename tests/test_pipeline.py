"""The staged feed pipeline restarts from its last finished stage."""

import os

import pytest

from homeledger.operators import quality
from homeledger.operators.filters import residential
from homeledger.plans import distribution
from homeledger.plans.pipeline import FeedPipeline
from homeledger.schema import LISTING, SOLD
from homeledger.sources.sinks import stage_done
from homeledger.sources.tables import read_extract, read_rates_raw


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stop_between_a_stage_table_and_its_reports(spark, sf0001, scratch):
    from homeledger.operators.rates import enrich_with_rates, monthly_average

    extract, rates = read_extract(spark, sf0001, SOLD), read_rates_raw(spark, sf0001)
    pipeline = FeedPipeline(spark, SOLD, scratch)
    residential_rows = pipeline.ingest(extract)
    # the run stopped after writing the enriched table, before its join check
    pipeline._write(enrich_with_rates(residential_rows, monthly_average(rates), "CloseDate"), "enriched")
    assert not pipeline.done("enrich")
    FeedPipeline(spark, SOLD, scratch).run(extract, rates)
    assert pipeline.done("enrich") and pipeline.done("clean")
    assert pipeline.report("join_check").first()["rows_equal"]


def test_month_partitioned_tables_read_back_unchanged(spark, sf001, scratch):
    extract, rates = read_extract(spark, sf001, SOLD), read_rates_raw(spark, sf001)
    flat = FeedPipeline(spark, SOLD, os.path.join(scratch, "flat")).run(extract, rates)
    parted = FeedPipeline(spark, SOLD, os.path.join(scratch, "parted"), partition_by=("year_month",))
    result = parted.run(extract, rates)
    assert result.columns == flat.columns and result.dtypes == flat.dtypes
    assert _sorted(result) == _sorted(flat)
    folders = os.listdir(parted.path("cleaned"))
    assert any(f.startswith("year_month=2025-") for f in folders)
    assert result.filter("year_month IS NULL").count() == flat.filter("year_month IS NULL").count()
    plan = result.filter("year_month = '2025-03'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year_month" in plan
    # a restart reads the stored layout back
    again = FeedPipeline(spark, SOLD, os.path.join(scratch, "parted"), partition_by=("year_month",)).run(extract.limit(0), rates)
    assert again.columns == flat.columns and again.count() == flat.count()


def test_profile_stage_writes_every_report(spark, sf0001, scratch):
    pipeline = FeedPipeline(spark, SOLD, scratch)
    table = pipeline.profile(read_extract(spark, sf0001, SOLD))
    names = sorted(os.listdir(os.path.join(scratch, "sold", "profile")))
    assert "top_counties" in names and "histograms" in names and "without_sparse" in names
    assert all(stage_done(spark, pipeline.path(f"profile/{n}")) for n in names)
    assert pipeline.report("profile/top_counties").count() <= 10
    assert "BuilderName" not in table.columns


@pytest.mark.parametrize("feed", [SOLD, LISTING])
def test_profile_reports_equal_their_own_jobs(spark, sf001, scratch, feed):
    pipeline = FeedPipeline(spark, feed, scratch)
    extract = read_extract(spark, sf001, feed)
    table = pipeline.profile(extract)
    jobs = {
        "describe": distribution.describe_numeric_sold if feed is SOLD else distribution.describe_numeric_listing,
        "percentiles": distribution.percentile_summary_sold if feed is SOLD else distribution.percentile_summary_listing,
        "outlier_rates": distribution.iqr_outlier_rates_sold if feed is SOLD else distribution.iqr_outlier_rates_listing,
        "suspicious": distribution.suspicious_values_sold if feed is SOLD else distribution.suspicious_values_listing,
        "histograms": distribution.histogram_sold if feed is SOLD else distribution.histogram_listing,
    }
    for name, job in jobs.items():
        own, written = _sorted(job(spark, sf001)), _sorted(pipeline.report(f"profile/{name}"))
        assert len(own) == len(written)
        for a, b in zip(own, written, strict=True):
            assert [x if isinstance(x, str) else pytest.approx(x, nan_ok=True) if x is not None else None for x in a] == list(b), name
    expected = quality.drop_sparse_columns(residential(extract))
    assert table.columns == expected.columns and _sorted(table) == _sorted(expected)


def test_previews_of_every_stage(spark, sf0001, scratch):
    pipeline = FeedPipeline(spark, SOLD, scratch)
    pipeline.run(read_extract(spark, sf0001, SOLD), read_rates_raw(spark, sf0001))
    for name in ("combined", "residential", "enriched", "cleaned"):
        rows = pipeline.preview(name, 7).collect()
        assert len(rows) == 7 and rows == pipeline.preview(name, 9).collect()[:7]
