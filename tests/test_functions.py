"""Date, number, percentage and flag expressions on hand-built rows."""

import datetime as dt

from homeledger.functions import (
    coerce_numeric,
    is_plain_decimal,
    month_key,
    parse_date,
    parse_number,
    percent,
    quality_flag_columns,
    rounded_percent,
)
from homeledger.functions.flags import FLAG_NAMES


def test_date_rule(spark):
    texts = ["2024-02-30", "junk", "2025", "", None, "2024-01-22", "2024-01-22 13:05:09", "2024-1-2", "2024-01-22 25:00:00", "TBD"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(parse_date("d")).collect()]
    assert got[:5] == [None] * 5
    assert got[5] == dt.datetime(2024, 1, 22)
    assert got[6] == dt.datetime(2024, 1, 22, 13, 5, 9)
    assert got[7:] == [None, None, None]
    assert dict(df.select(parse_date("d").alias("t")).dtypes)["t"] == "timestamp_ntz"


def test_month_key(spark):
    df = spark.createDataFrame([("2026-03-31 23:59:59",), ("not-a-date",)], "d string")
    assert [r[0] for r in df.select(month_key(parse_date("d"))).collect()] == ["2026-03", None]


def test_number_rules(spark):
    texts = [".", "1,000", "NaN", "1d", "3.0", "-5", " 7 ", "1e3", "inf", None]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(parse_number("v")).collect()]
    assert got == [None, None, None, None, 3.0, -5.0, 7.0, 1000.0, None, None]
    plain = [r[0] for r in df.select(is_plain_decimal("v")).collect()]
    assert plain == [False, False, False, False, True, False, False, False, False, False]


def test_coerce_numeric_turns_nan_to_null_and_skips_absent(spark):
    df = spark.createDataFrame([(float("nan"), "2.5"), (1.0, "x")], "a double, b string")
    out = coerce_numeric(df, ["a", "b", "missing"])
    assert [tuple(r) for r in out.collect()] == [(None, 2.5), (1.0, None)]


def test_rounded_percent_is_exact_half_even(spark):
    # 1/8 = 12.5% exactly -> 12.5; 1/800 = 0.125% -> 0.12 (half-even); 3/800 = 0.375% -> 0.38
    df = spark.createDataFrame([(1, 8), (1, 800), (3, 800), (2, 3), (0, 0)], "p long, w long")
    got = [r[0] for r in df.select(rounded_percent("p", "w", 2)).collect()]
    assert got == [12.5, 0.12, 0.38, 66.67, None]
    plain = [r[0] for r in df.select(percent("p", "w")).collect()]
    assert plain[0] == 12.5 and plain[-1] is None


def test_flags_never_null_and_null_operands_are_false(spark):
    # made-up listing rows
    rows = [
        # lat null, lon -130: the longitude alone puts the point outside the box
        (None, -130.0, None, None, None, None, None, None, None, None),
        (None, None, 0.0, 0.0, -1.0, -1.0, -1.0, "2024-03-01", "2024-02-01", "2024-01-01"),
        (34.0, -118.0, 100.0, 1000.0, 0.0, 0.0, 3.0, "2024-01-01", "2024-02-01", "2024-01-15"),
    ]
    schema = (
        "Latitude double, Longitude double, ClosePrice double, LivingArea double, DaysOnMarket double, "
        "BedroomsTotal double, BathroomsTotalInteger double, ListingContractDate string, CloseDate string, PurchaseContractDate string"
    )
    df = spark.createDataFrame(rows, schema)
    flags = quality_flag_columns()
    out = df.select(*[flags[n].alias(n) for n in FLAG_NAMES]).collect()
    for r in out:
        assert all(v is not None for v in r)
    first, second, third = (r.asDict() for r in out)
    assert first["implausible_coord_flag"] and first["missing_coord_flag"]
    assert not first["zero_coord_flag"] and not first["listing_after_close_flag"]
    assert second["invalid_closeprice_flag"] and second["invalid_livingarea_flag"] and second["invalid_dom_flag"]
    assert second["invalid_bedrooms_flag"] and second["invalid_bathrooms_flag"]
    assert second["listing_after_close_flag"] and second["negative_timeline_flag"] and not second["purchase_after_close_flag"]
    assert not second["implausible_coord_flag"]
    assert not any(third.values())


def test_flags_count_zero_bedrooms_as_valid(spark):
    df = spark.createDataFrame([(0.0, 0.0)], "BedroomsTotal double, BathroomsTotalInteger double")
    flags = quality_flag_columns()
    r = df.select(flags["invalid_bedrooms_flag"], flags["invalid_bathrooms_flag"]).first()
    assert tuple(r) == (False, False)


def test_work_root_prefers_the_checkpoint_folder(spark):
    from homeledger.session import new_run_dir, work_root

    root = work_root(spark)
    assert root == (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()).rstrip("/")
    assert new_run_dir(spark, "x").startswith(root + "/homeledger/x/")


def test_small_helpers(spark):
    from homeledger.functions import is_missing, month_label, round_half_even
    from homeledger.operators.filters import sort_descending

    df = spark.createDataFrame([(6.6225, "2024-05-01"), (0.125, None), (None, "bad")], "x double, d string")
    got = df.select(round_half_even("x", 3), round_half_even("x", 2), is_missing("x"), month_label(parse_date("d"))).collect()
    assert [tuple(r) for r in got] == [(6.622, 6.62, False, "2024-05"), (0.125, 0.12, False, None), (None, None, True, None)]
    order = [r["x"] for r in sort_descending(df, "x", ["d"]).collect()]
    assert order == [6.6225, 0.125, None]


def test_whole_numbers_keep_every_digit(spark):
    from homeledger.functions import parse_whole

    texts = ["9007199254740993", " -9007199254740993.0 ", "3e2", "3.5", "9223372036854775808", "1,000", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    assert [r[0] for r in df.select(parse_whole("v")).collect()] == [9007199254740993, -9007199254740993, 300, None, None, None, None, None]


def test_one_damaged_rate_stops_nothing(spark):
    from homeledger.operators import rates

    # made-up weeks, some with a rate far too long
    weeks = [("2024-01-04", "6.61"), ("2024-01-11", "6.62"), ("2024-02-01", "1" * 24), ("2024-02-08", "3"), ("2024-03-07", "9" * 30), ("2024-03-14", ".")]
    raw = spark.createDataFrame(weeks, "observation_date string, rate string")
    found = {r["year_month"]: (r["weeks"], r["rate_30yr_fixed"]) for r in rates.monthly_average(raw).collect()}
    assert found["2024-01"] == (2, 6.615)
    assert found["2024-02"][0] == 2 and abs(found["2024-02"][1] / 5.5555555555555e22 - 1) < 1e-9
    assert found["2024-03"][0] == 1 and abs(found["2024-03"][1] / 1e30 - 1) < 1e-9
    assert [r["rate"] for r in rates.weekly_rate_rejects(raw).collect()] == ["."]
    assert rates.load_rate_series(raw).count() == 5
