"""The life of a listing across the monthly extracts, in which it appears again and again.

Every operator first reduces a listing to one row, or to one row per file, by an aggregate that combines on each task. A
key that fills a large part of the table thus costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homeledger.functions.dates import parse_date

LATEST = ("source_file", "status_date", "StandardStatus", "ListPrice", "CountyOrParish")


def _day(column: str) -> Column:
    return parse_date(column).cast("date")


def with_days(df: DataFrame) -> DataFrame:
    """Add ``status_date`` and ``list_day``, the days of the status change and of the listing contract."""
    return df.withColumn("status_date", _day("ContractStatusChangeDate")).withColumn("list_day", _day("ListingContractDate"))


def current_listings(rows: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per ``ListingKey``: its number of rows and its latest state, all from one row.

    The latest row has the greatest source file, then the greatest status date, status, price and county, then
    ``extra`` columns; null is lowest. A value that is null in it stays null.
    """
    state = [*LATEST, *extra]
    latest = with_days(rows).groupBy("ListingKey").agg(F.count(F.lit(1)).alias("appearances"), F.max(F.struct(*state)).alias("latest"))
    return latest.select("ListingKey", "appearances", *[F.col(f"latest.{c}") for c in state])


def listing_history(rows: DataFrame) -> DataFrame:
    """One row for each stretch of files in which a listing kept its status and price, with the change of price.

    A file's state is that of its latest row of the listing. Files without the listing don't end a stretch.
    """
    state = F.max(F.struct("status_date", "StandardStatus", "ListPrice")).alias("state")
    per_file = with_days(rows).groupBy("ListingKey", "source_file").agg(state)
    in_order = Window.partitionBy("ListingKey").orderBy("source_file")
    kept = F.struct("state.StandardStatus", "state.ListPrice")
    before = F.lag("kept").over(in_order)
    changed = F.when(before.isNull() | ~F.col("kept").eqNullSafe(before), 1).otherwise(0)
    numbered = per_file.withColumn("kept", kept).withColumn("changed", changed).withColumn("state_no", F.sum("changed").over(in_order).cast("int"))
    states = numbered.groupBy("ListingKey", "state_no").agg(
        F.min("source_file").alias("first_file"), F.max("source_file").alias("last_file"), F.first("kept").alias("kept")
    )
    by_state = Window.partitionBy("ListingKey").orderBy("state_no")
    return states.select(
        "ListingKey",
        "state_no",
        "first_file",
        "last_file",
        "kept.StandardStatus",
        "kept.ListPrice",
        (F.col("kept.ListPrice") - F.lag("kept.ListPrice").over(by_state)).alias("price_change"),
        F.lead("state_no").over(by_state).isNull().alias("is_current"),
    )


def reconcile_feeds(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per ``ListingKey`` of either feed with its rows in both, and whether a closed listing has its sale.

    Both feeds go into one count, so a key with many rows in each multiplies nothing.
    """
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    closed = F.when(F.col("StandardStatus") == "Closed", one).otherwise(zero)
    rows = listings.select("ListingKey", one.alias("listing"), closed.alias("closed"), zero.alias("sold")).unionByName(
        sales.select("ListingKey", zero.alias("listing"), zero.alias("closed"), one.alias("sold"))
    )
    counts = rows.groupBy("ListingKey").agg(F.sum("listing").alias("listing_rows"), F.sum("closed").alias("closed_rows"), F.sum("sold").alias("sold_rows"))
    is_closed, is_sold = F.col("closed_rows") > 0, F.col("sold_rows") > 0
    outcome = (
        F.when(F.col("listing_rows") == 0, "no_listing")
        .when(is_closed & is_sold, "matched")
        .when(is_closed, "closed_unsold")
        .when(is_sold, "sold_unclosed")
        .otherwise("open")
    )
    return counts.withColumn("outcome", outcome)


def _month(day: Column) -> Column:
    """Months since year 0, to count with."""
    return F.year(day) * 12 + F.month(day) - 1


def county_month_inventory(listings: DataFrame, sales: DataFrame, files: DataFrame) -> DataFrame:
    """New listings, homes for sale at month's end and months of supply, per county and month.

    The months are those named in the ``source_file`` column of ``files``.

    A listing adds one home in the month it was listed and takes it away in the month its status changed, unless it
    is still active. Adding up these changes gives each month's number without a row per listing and month.
    """
    named = F.regexp_extract("source_file", "([0-9]{4})_([0-9]{2})", 0)
    months = files.select(named.alias("named")).distinct().where("named <> ''")
    months = months.select((F.substring("named", 1, 4).cast("int") * 12 + F.substring("named", 6, 2).cast("int") - 1).alias("month"))
    current = current_listings(listings, ["list_day"]).where(F.col("CountyOrParish").isNotNull())

    listed, left = _month(F.col("list_day")), _month(F.col("status_date"))
    active = F.coalesce(F.col("StandardStatus") == "Active", F.lit(False))
    for_sale = listed.isNotNull() & (active | F.coalesce(left > listed, F.lit(False)))
    changes = F.array(
        F.struct(listed.alias("month"), F.lit(1).alias("new"), F.when(for_sale, 1).otherwise(0).alias("change")),
        F.struct(left.alias("month"), F.lit(0).alias("new"), F.when(for_sale & ~active, -1).otherwise(0).alias("change")),
    )
    moved = current.select("CountyOrParish", F.inline(changes)).where("month is not null")
    grid = current.select("CountyOrParish").distinct().crossJoin(F.broadcast(months))  # both count names, not rows
    per_month = moved.select("*", F.lit(0).alias("asked")).unionByName(grid.select("*", F.lit(0).alias("new"), F.lit(0).alias("change"), F.lit(1).alias("asked")))
    per_month = per_month.groupBy("CountyOrParish", "month").agg(F.sum("new").alias("new_listings"), F.sum("change").alias("change"), F.max("asked").alias("asked"))
    so_far = Window.partitionBy("CountyOrParish").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    supply = per_month.withColumn("active_listings", F.sum("change").over(so_far)).where("asked = 1")

    closed = sales.select("CountyOrParish", _month(_day("CloseDate")).alias("month"), "ListingKey").where("month is not null").distinct()
    closed = closed.groupBy("CountyOrParish", "month").agg(F.count(F.lit(1)).alias("closed_sales"))
    sold = F.coalesce("closed_sales", F.lit(0).cast("long"))
    return supply.join(closed, ["CountyOrParish", "month"], "left").select(
        "CountyOrParish",
        F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1).alias("year_month"),
        "new_listings",
        "active_listings",
        sold.alias("closed_sales"),
        F.try_divide("active_listings", sold).alias("months_of_supply"),
    )


def office_market_share(sales: DataFrame) -> DataFrame:
    """Each office's sides, sales volume, share and rank in a county and year; a sale counts for both of its sides."""
    sale = F.struct("source_file", "day", "ClosePrice", "CountyOrParish", "ListOfficeName", "BuyerOfficeName")
    usable = sales.withColumn("day", _day("CloseDate")).where("ClosePrice > 0 and CountyOrParish is not null and day is not null")
    latest = usable.groupBy("ListingKey").agg(F.max(sale).alias("sale")).select("sale.*")
    sides = F.array(
        F.struct(F.col("ListOfficeName").alias("office"), F.lit(1).alias("list"), F.lit(0).alias("buyer")),
        F.struct(F.col("BuyerOfficeName").alias("office"), F.lit(0).alias("list"), F.lit(1).alias("buyer")),
    )
    dealt = latest.select("CountyOrParish", F.year("day").alias("year"), "ClosePrice", F.inline(sides)).where("office is not null")
    offices = dealt.groupBy("CountyOrParish", "year", "office").agg(
        F.sum("list").alias("list_sides"), F.sum("buyer").alias("buyer_sides"), F.sum("ClosePrice").alias("volume")
    )
    market = Window.partitionBy("CountyOrParish", "year")
    return offices.withColumn("share_pct", 100 * F.col("volume") / F.sum("volume").over(market)).withColumn(
        "market_rank", F.rank().over(market.orderBy(F.desc("volume")))
    )
