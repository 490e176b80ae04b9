"""The command line lists every job and runs one into a folder."""

import os

from homeledger.__main__ import main
from homeledger.plans.catalog import describe, jobs


def test_catalog_has_every_job_with_a_description():
    found = jobs()
    assert len(found) >= 74
    assert all(describe(fn) for fn in found.values())
    assert {"ingest_sold_extracts", "stream_listing_ingest", "top_counties_close_price", "kde_curve_listing"} <= set(found)


def test_run_writes_the_result(spark, sf0001, scratch, capsys):
    assert main(["list"]) == 0
    assert "monthly_rates" in capsys.readouterr().out
    out = os.path.join(scratch, "rates")
    assert main(["run", "monthly_rates", sf0001, out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).select("year_month").distinct().count() > 0
    assert main(["run", "no_such_job", sf0001, out]) == 2
