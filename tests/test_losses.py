"""Nothing is lost in silence: columns of differing files, long numbers, and rows lost or doubled by a join."""

from pyspark.sql import functions as F

from homeledger.functions.dates import is_date
from homeledger.functions.numbers import is_plain_decimal, parse_number
from homeledger.operators import quality, rates
from homeledger.schema import SOLD
from homeledger.sources.tables import read_extract


def test_part_files_with_different_columns_keep_all_of_them(spark, scratch):
    folder = f"{scratch}/{SOLD.table}.parquet"
    spark.createDataFrame([("a",)], "ListingKey string").coalesce(1).write.parquet(folder)
    spark.createDataFrame([("b", 7)], "ListingKey string, ListingKeyNumeric bigint").coalesce(1).write.mode("append").parquet(folder)
    found = read_extract(spark, scratch, SOLD).select("ListingKey", "ListingKeyNumeric").collect()
    assert sorted(map(tuple, found)) == [("a", None), ("b", 7)]


def test_a_trailing_newline_is_no_date_and_no_number(spark):
    row = spark.createDataFrame([("2024-02-01\n", "6.5\n")], "d string, n string").select(is_date("d"), is_plain_decimal("n")).first()
    assert tuple(row) == (False, False)
    assert spark.range(1).select(parse_number(F.lit("6.5"))).first()[0] == 6.5


def test_monthly_mean_is_exact_for_long_numbers(spark):
    weeks = [("2024-01-04", r) for r in ("6.61", "6.62", "6.62", "6.64")]
    weeks += [("2024-02-01", "12345678901234567890"), ("2024-03-07", "6.1234999999"), ("2024-03-14", "6.1235000001")]
    means = {r["year_month"]: r["rate_30yr_fixed"] for r in rates.monthly_average(spark.createDataFrame(weeks, "observation_date string, rate string")).collect()}
    assert means == {"2024-01": 6.622, "2024-02": 12345678901234567890.0, "2024-03": 6.124}


def test_row_check_sees_a_join_that_doubles_rows(spark):
    sold = spark.createDataFrame([("2024-01-05",), ("2024-02-05",), (None,)], "CloseDate string")
    once = spark.createDataFrame([("2024-01", 6.6)], "year_month string, rate_30yr_fixed double")
    for monthly, rows, equal in ((once, 3, True), (once.union(once), 4, False)):
        joined = sold.withColumn("year_month", F.substring("CloseDate", 1, 7)).join(monthly, "year_month", "left")
        check = rates.join_row_check(sold, joined).first()
        assert (check["rows_before"], check["rows_after"], check["rows_equal"]) == (3, rows, equal)


def test_cleaning_types_text_numbers(spark):
    df = spark.createDataFrame([("2024-01-05", "100.5", "3"), (None, "n/a", None)], "CloseDate string, ClosePrice string, YearBuilt string")
    cleaned = quality.apply_cleaning(df, quality.plan_cleaning(df, df.columns)).select("ClosePrice", "YearBuilt").collect()
    assert [tuple(r) for r in cleaned] == [(100.5, 3.0), (None, None)]
