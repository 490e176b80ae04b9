"""Landing raw CSV files, resuming a named run, and the choice of work folder."""

import os

import pytest

from homeledger.__main__ import main
from homeledger.operators import quality, rates
from homeledger.plans import ingest, market
from homeledger.schema import SOLD
from homeledger.session import RUN_SETTING, resumable_dir, warehouse_root
from homeledger.sources.sinks import write_table
from homeledger.sources.tables import read_extract, read_rates_raw
from homeledger.streaming import jobs as streaming


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_landed_files_feed_a_job_and_malformed_rows_are_reported(spark, scratch, capsys):
    # made-up sales; the third row has a field too many, the fourth lacks one
    head = "ListingKey,PropertyType,CountyOrParish,ClosePrice\n"
    _write(scratch, "sold_2024_01.csv", head + "a,Residential,Yolo,100\nb,Residential,Yolo,300\nc,Residential,Napa,50,9\nd,Land,Napa\n")
    _write(scratch, "sold_2024_02.csv", "ClosePrice,ListingKey,PropertyType,CountyOrParish\n500.0,e,Residential,Yolo\n")
    _write(scratch, "listing_2024_01.csv", "ListingKey,PropertyType\na,Residential\n")
    _write(scratch, "weekly.csv", "week,percent\n2024-01-04,6.62\n2024-01-11,.\n")
    landed = os.path.join(scratch, "landed")
    assert main(["land", scratch, landed, "--rates", os.path.join(scratch, "weekly.csv"), "--single-line"]) == 0
    assert capsys.readouterr().out.splitlines()[-2:] == [
        "sold: 2 rows with too many or too few fields",
        "listing: 0 rows with too many or too few fields",
    ]
    bad = spark.read.parquet(f"{landed}/sold_extract_malformed.parquet").collect()
    assert sorted(tuple(r) for r in bad) == [("sold_2024_01.csv", "c,Residential,Napa,50,9"), ("sold_2024_01.csv", "d,Land,Napa")]
    assert read_extract(spark, landed, SOLD).count() == 5
    medians = {r["CountyOrParish"]: r["median_price"] for r in market.county_median_close_price(spark, landed).collect()}
    assert medians == {"Yolo": 300.0, "Napa": 50.0}
    assert sorted(tuple(r) for r in read_rates_raw(spark, landed).collect()) == [("2024-01-04", "6.62"), ("2024-01-11", ".")]


@pytest.fixture()
def named_run(spark, scratch):
    spark.conf.set(RUN_SETTING, os.path.basename(scratch))
    yield
    spark.conf.unset(RUN_SETTING)


def test_a_stopped_job_skips_its_finished_stages(spark, sf0001, named_run, monkeypatch):
    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(quality, "clean", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            ingest.sold_end_to_end(spark, sf0001)
    monkeypatch.setattr(rates, "enrich_with_rates", stop)  # the finished stage must not run again
    assert ingest.sold_end_to_end(spark, sf0001).count() == read_extract(spark, sf0001, SOLD).where("PropertyType = 'Residential'").count()


def test_changed_input_is_not_answered_with_old_tables(spark, sf0001, scratch, named_run):
    extract = read_extract(spark, sf0001, SOLD)
    write_table(extract.limit(40), f"{scratch}/sold_extract.parquet")
    before = ingest.ingest_sold_extracts(spark, scratch).count()
    write_table(extract, f"{scratch}/sold_extract.parquet")
    assert before < ingest.ingest_sold_extracts(spark, scratch).count() == extract.where("PropertyType = 'Residential'").count()


def test_a_stream_called_again_repeats_no_row(spark, sf0001, named_run):
    first = streaming.stream_listing_ingest(spark, sf0001).count()
    assert streaming.stream_listing_ingest(spark, sf0001).count() == first > 0


def test_runs_without_a_name_are_apart(spark):
    assert resumable_dir(spark, "job") != resumable_dir(spark, "job")


def test_a_local_warehouse_is_refused_on_a_cluster():
    assert warehouse_root("file:/tables", "local[4]") == "file:/tables/_homeledger_work"
    assert warehouse_root("hdfs://store/tables", "yarn") == "hdfs://store/tables/_homeledger_work"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        warehouse_root("file:/tables", "yarn")
