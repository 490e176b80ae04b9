"""Data-quality flags.

Each flag is a predicate coalesced to false: a comparison with a missing
operand is false, so a flag is never null. Cleaning marks rows and removes
none of them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from homeledger.functions.dates import parse_date


def as_flag(predicate: Column) -> Column:
    return F.coalesce(predicate, F.lit(False))


# Loose box around California used by the regional coordinate flag.
LOOSE_BOX = {"lat_min": 30.0, "lat_max": 43.0, "lon_min": -125.0, "lon_max": -114.0}
# Tighter in-state box of the alternative geographic check.
TIGHT_BOX = {"lat_min": 30.0, "lat_max": 42.5, "lon_min": -124.5, "lon_max": -114.0}
# Valid coordinates on Earth.
EARTH_BOX = {"lat_min": -90.0, "lat_max": 90.0, "lon_min": -180.0, "lon_max": 180.0}

FLAG_GROUPS = (
    ("numeric", "invalid_closeprice_flag"),
    ("numeric", "invalid_livingarea_flag"),
    ("numeric", "invalid_dom_flag"),
    ("numeric", "invalid_bedrooms_flag"),
    ("numeric", "invalid_bathrooms_flag"),
    ("date", "listing_after_close_flag"),
    ("date", "purchase_after_close_flag"),
    ("date", "negative_timeline_flag"),
    ("geographic", "missing_coord_flag"),
    ("geographic", "zero_coord_flag"),
    ("geographic", "positive_longitude_flag"),
    ("geographic", "implausible_coord_flag"),
)

FLAG_NAMES = tuple(name for _, name in FLAG_GROUPS)


def outside_box(lat: Column, lon: Column, box: dict[str, float]) -> Column:
    """True when either coordinate lies outside the box; edges are inside."""
    return as_flag(
        (lat < box["lat_min"]) | (lat > box["lat_max"]) | (lon < box["lon_min"]) | (lon > box["lon_max"])
    )


def quality_flag_columns(
    dates_typed: bool = False, available: Iterable[str] | None = None, geo_variant: str = "regional"
) -> dict[str, Column]:
    """The twelve flags as named boolean columns.

    ``dates_typed`` says whether the date columns are already timestamps;
    otherwise they are parsed from text here. When ``available`` names the
    table's columns, an absent operand counts as null, so its flag is false.
    ``geo_variant="strict"`` replaces the loose regional box with two checks:
    ``out_of_state_flag`` (the tighter in-state box) and an
    ``implausible_coord_flag`` that marks points not on Earth.
    """
    if geo_variant not in ("regional", "strict"):
        raise ValueError(f"unknown geo_variant {geo_variant!r}")
    present = None if available is None else set(available)

    def num(name: str) -> Column:
        return F.col(name) if present is None or name in present else F.lit(None).cast("double")

    def date(name: str) -> Column:
        if present is not None and name not in present:
            return F.lit(None).cast("timestamp_ntz")
        return F.col(name) if dates_typed else parse_date(F.col(name))

    close = date("CloseDate")
    listed = date("ListingContractDate")
    purchase = date("PurchaseContractDate")
    lat = num("Latitude")
    lon = num("Longitude")
    return {
        "invalid_closeprice_flag": as_flag(num("ClosePrice") <= 0),
        "invalid_livingarea_flag": as_flag(num("LivingArea") <= 0),
        "invalid_dom_flag": as_flag(num("DaysOnMarket") < 0),
        "invalid_bedrooms_flag": as_flag(num("BedroomsTotal") < 0),
        "invalid_bathrooms_flag": as_flag(num("BathroomsTotalInteger") < 0),
        "listing_after_close_flag": as_flag(listed > close),
        "purchase_after_close_flag": as_flag(purchase > close),
        "negative_timeline_flag": as_flag(purchase < listed),
        "missing_coord_flag": as_flag(lat.isNull() | lon.isNull()),
        "zero_coord_flag": as_flag((lat == 0) | (lon == 0)),
        "positive_longitude_flag": as_flag(lon > 0),
        **(
            {"implausible_coord_flag": outside_box(lat, lon, LOOSE_BOX)}
            if geo_variant == "regional"
            else {"out_of_state_flag": outside_box(lat, lon, TIGHT_BOX), "implausible_coord_flag": outside_box(lat, lon, EARTH_BOX)}
        ),
    }


def geo_checks() -> dict[str, Column]:
    """Every coordinate check, including the tighter box and the on-Earth check."""
    lat = F.col("Latitude")
    lon = F.col("Longitude")
    return {
        "missing": as_flag(lat.isNull() | lon.isNull()),
        "zero": as_flag((lat == 0) | (lon == 0)),
        "positive_longitude": as_flag(lon > 0),
        "loose_box": outside_box(lat, lon, LOOSE_BOX),
        "tight_box": outside_box(lat, lon, TIGHT_BOX),
        "off_earth": outside_box(lat, lon, EARTH_BOX),
    }
