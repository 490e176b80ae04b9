"""Streams and incremental ingest: restarts and re-offered files neither lose nor repeat rows."""

import os

import pyarrow.parquet as pq


from homeledger.functions.flags import FLAG_NAMES
from homeledger.operators import quality
from homeledger.operators.filters import residential
from homeledger.streaming.incremental import done_files, ingest_new_files, read_ingested
from homeledger.streaming.stream import (
    extract_stream,
    flag_counts_long,
    start_flag_counts_stream,
    start_rate_enrichment_stream,
    start_residential_stream,
)

SCHEMA = (
    "source_file string, ListingKey string, PropertyType string, ClosePrice double, LivingArea double, "
    "CloseDate string, ListingContractDate string, Latitude double, Longitude double"
)


def _rows(file, n, offset=0):
    """Made-up listing rows for the tests, cycling through property types, prices, dates and coordinates."""
    out = []
    for i in range(n):
        kind = ["Residential", "Residential", "Residential ", "residential", None, "Land"][i % 6]
        out.append((file, f"k{offset + i}", kind, float(i * 1000 - 500), float(i % 3), f"2024-0{1 + i % 3}-1{i % 9}", "2024-01-05", 34.0 + i % 10, -118.0 if i % 4 else 0.0))
    return out


def _land(spark, folder, name, rows):
    """Land one file in the folder, as a monthly extract would arrive."""
    os.makedirs(folder, exist_ok=True)
    table = spark.createDataFrame(rows, SCHEMA).toArrow()
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_residential_stream_restarts_without_repeats(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    first = _rows("f1.csv", 12) + _rows("f1.csv", 2)  # repeated rows stay
    _land(spark, landing, "f1", first)
    schema = spark.createDataFrame([], SCHEMA).schema
    start_residential_stream(extract_stream(spark, landing, schema, pattern="*.parquet"), out, ckpt)
    _land(spark, landing, "f2", _rows("f2.csv", 9, 100))
    start_residential_stream(extract_stream(spark, landing, schema, pattern="*.parquet"), out, ckpt)
    start_residential_stream(extract_stream(spark, landing, schema, pattern="*.parquet"), out, ckpt)
    expected = residential(spark.createDataFrame(first + _rows("f2.csv", 9, 100), SCHEMA))
    assert _sorted(spark.read.parquet(out)) == _sorted(expected)


def test_flag_counts_stream_keeps_state_across_restarts(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    schema = spark.createDataFrame([], SCHEMA).schema
    _land(spark, landing, "a", _rows("a.csv", 20))
    start_flag_counts_stream(extract_stream(spark, landing, schema), out, ckpt)
    _land(spark, landing, "b", _rows("b.csv", 30, 50))
    start_flag_counts_stream(extract_stream(spark, landing, schema), out, ckpt)
    got = {r["flag"]: r["true_count"] for r in flag_counts_long(spark.read.parquet(out)).collect()}
    batch = quality.flag_summary(quality.add_quality_flags(residential(spark.createDataFrame(_rows("a.csv", 20) + _rows("b.csv", 30, 50), SCHEMA))))
    want = {r["flag"]: r["true_count"] for r in batch.collect()}
    assert got == want and set(got) == set(FLAG_NAMES)
    assert got["zero_coord_flag"] > 0 and got["invalid_closeprice_flag"] > 0


def test_rate_enrichment_stream(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    schema = spark.createDataFrame([], SCHEMA).schema
    _land(spark, landing, "a", _rows("a.csv", 12))
    # made-up monthly rates
    monthly = spark.createDataFrame([("2024-01", 4, 6.5), ("2023-12", 4, 6.25)], "year_month string, weeks bigint, rate_30yr_fixed double")
    start_rate_enrichment_stream(extract_stream(spark, landing, schema), monthly, "CloseDate", out, ckpt)
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 4
    by_month = {r["year_month"]: r["rate_30yr_fixed"] for r in rows}
    # February has no rate in the series and gets null, with no carry-forward
    assert by_month == {"2024-01": 6.5, "2024-02": None}


def test_incremental_ingest_takes_each_file_once(spark, scratch):
    table, manifest = os.path.join(scratch, "table"), os.path.join(scratch, "manifest")
    a, b, c = _rows("a.csv", 7), _rows("b.csv", 8, 20) + _rows("b.csv", 2, 20), _rows("c.csv", 6, 40)
    schema = spark.createDataFrame([], SCHEMA).schema
    # offered out of order, with b offered twice
    assert ingest_new_files(spark, spark.createDataFrame(b + a, SCHEMA), table, manifest, files_per_commit=1) == ["a.csv", "b.csv"]
    # a stop after c's rows were committed but before the manifest recorded it
    residential(spark.createDataFrame(c, SCHEMA)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(table)
    assert ingest_new_files(spark, spark.createDataFrame(c + b, SCHEMA), table, manifest) == ["c.csv"]
    assert ingest_new_files(spark, spark.createDataFrame(a + b + c, SCHEMA), table, manifest) == []
    got = read_ingested(spark, table, schema)
    assert got.columns == schema.fieldNames()
    assert _sorted(got) == _sorted(residential(spark.createDataFrame(a + b + c, SCHEMA)))
    assert sorted(r[0] for r in done_files(spark, manifest).collect()) == ["a.csv", "b.csv", "c.csv"]


def test_incremental_file_without_kept_rows_is_recorded(spark, scratch):
    table, manifest = os.path.join(scratch, "table"), os.path.join(scratch, "manifest")
    land = [("z.csv", "k1", "Land", None, None, None, None, None, None)]
    schema = spark.createDataFrame([], SCHEMA).schema
    assert ingest_new_files(spark, spark.createDataFrame(land, SCHEMA), table, manifest) == ["z.csv"]
    assert read_ingested(spark, table, schema).count() == 0
    assert ingest_new_files(spark, spark.createDataFrame(land, SCHEMA), table, manifest) == []


def test_csv_landing_is_ingested_file_by_file(spark, scratch):
    from homeledger.streaming.incremental import ingest_new_csv_files

    landing, table, manifest = (os.path.join(scratch, x) for x in ("landing", "table", "manifest"))
    os.makedirs(landing)
    layout = [("source_file", "string"), ("ListingKey", "string"), ("ListingKeyNumeric", "bigint"),
              ("PropertyType", "string"), ("ClosePrice", "double")]

    def land(name, text):
        with open(os.path.join(landing, name), "w", encoding="utf-8") as fh:
            fh.write(text)

    land("sold_2024_06.csv", "ListingKey,PropertyType,ClosePrice\nk1,Residential,100\nk1,Residential,100\nk2,Land,5\n")
    assert ingest_new_csv_files(spark, landing, layout, table, manifest) == ["sold_2024_06.csv"]
    # the next month's file adds a column and reorders the others
    land("sold_2024_07.csv", "ClosePrice,ListingKeyNumeric,ListingKey,PropertyType\n250.5,7,k3,Residential\n9,8,k4,Residential \n")
    assert ingest_new_csv_files(spark, landing, layout, table, manifest) == ["sold_2024_07.csv"]
    assert ingest_new_csv_files(spark, landing, layout, table, manifest) == []
    schema = spark.createDataFrame([], ", ".join(f"{n} {t}" for n, t in layout)).schema
    rows = sorted(tuple(r) for r in read_ingested(spark, table, schema).collect())
    assert rows == [
        ("sold_2024_06.csv", "k1", None, "Residential", 100.0),
        ("sold_2024_06.csv", "k1", None, "Residential", 100.0),
        ("sold_2024_07.csv", "k3", 7, "Residential", 250.5),
    ]


def test_stream_jobs_read_a_table_stored_as_a_folder(spark, sf0001, scratch):
    from homeledger.plans import ingest, rates
    from homeledger.streaming import jobs

    # the same landed tables, stored the way Spark writes them: folders of part files
    for name in ("sold_extract", "listing_extract", "rate_weekly_raw"):
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).repartition(3).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    assert _sorted(jobs.stream_listing_ingest(spark, scratch)) == _sorted(ingest.ingest_listing_extracts(spark, sf0001))
    enriched = jobs.stream_sold_rate_enrichment(spark, scratch)
    assert enriched.columns[-2:] == ["year_month", "rate_30yr_fixed"]
    assert _sorted(enriched) == _sorted(rates.enrich_sold_with_rates(spark, sf0001))
    counts = {r["flag"]: r["true_count"] for r in jobs.stream_listing_flag_counts(spark, scratch).collect()}
    assert counts == {r["flag"]: r["true_count"] for r in quality.flag_summary(quality.add_quality_flags(residential(spark.read.parquet(os.path.join(sf0001, "listing_extract.parquet"))))).collect()}
