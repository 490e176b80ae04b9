"""Column roles and feed descriptions shared by every operator.

The two MLS feeds carry the same kind of data and run through one code path.
A ``Feed`` names what differs between them: the extract table, the date that
keys the month, the headline price, and the columns that cleaning must keep.
"""

from __future__ import annotations

from dataclasses import dataclass

# Property type kept by the residential filter; compared exactly.
RESIDENTIAL = "Residential"

# The nine key numeric fields profiled by every distribution report.
KEY_NUMERIC_COLUMNS = (
    "ClosePrice",
    "ListPrice",
    "OriginalListPrice",
    "LivingArea",
    "LotSizeAcres",
    "BedroomsTotal",
    "BathroomsTotalInteger",
    "DaysOnMarket",
    "YearBuilt",
)

# All numeric columns that cleaning types where they arrive as text.
NUMERIC_COLUMNS = (*KEY_NUMERIC_COLUMNS, "LotSizeSquareFeet", "Latitude", "Longitude")

# Transaction dates, stored as text in the extracts and typed by cleaning.
DATE_COLUMNS = (
    "CloseDate",
    "PurchaseContractDate",
    "ListingContractDate",
    "ContractStatusChangeDate",
)

# Numeric fields coerced from text when a source delivers them untyped.
NUMERIC_COLUMNS = (
    "ClosePrice",
    "ListPrice",
    "OriginalListPrice",
    "LivingArea",
    "LotSizeAcres",
    "LotSizeSquareFeet",
    "BedroomsTotal",
    "BathroomsTotalInteger",
    "DaysOnMarket",
    "YearBuilt",
    "Latitude",
    "Longitude",
    "FireplacesTotal",
)

# Core fields that the sparse-column drop never removes (listing feed).
CORE_COLUMNS_LISTING = (
    "ClosePrice",
    "ListPrice",
    "OriginalListPrice",
    "CloseDate",
    "ListingContractDate",
    "PurchaseContractDate",
    "ContractStatusChangeDate",
    "LivingArea",
    "LotSizeAcres",
    "LotSizeSquareFeet",
    "BedroomsTotal",
    "BathroomsTotalInteger",
    "DaysOnMarket",
    "YearBuilt",
    "CountyOrParish",
    "City",
    "PostalCode",
    "Latitude",
    "Longitude",
    "PropertyType",
    "PropertySubType",
    "MLSAreaMajor",
    "ListOfficeName",
    "year_month",
    "rate_30yr_fixed",
)

# The sold feed also keeps the buyer's office.
CORE_COLUMNS_SOLD = CORE_COLUMNS_LISTING + ("BuyerOfficeName",)

# Columns that the listing extract repeats under a second header.
REPEATED_HEADER_COLUMNS = (
    "PropertyType",
    "ListAgentFirstName",
    "DaysOnMarket",
    "LivingArea",
    "Longitude",
    "Latitude",
    "ListPrice",
    "ListAgentLastName",
    "CloseDate",
    "BuyerOfficeName",
    "UnparsedAddress",
)

# Suffix that marks the repeated copy of a column, as in ``ListPrice_1``.
COPY_SUFFIX = "_1"

# Share of nulls above which a column counts as sparse (strictly above).
SPARSE_THRESHOLD_PCT = 90.0

MONTH_KEY = "year_month"
RATE_COLUMN = "rate_30yr_fixed"


@dataclass(frozen=True)
class Feed:
    """What distinguishes one MLS feed from the other."""

    name: str
    table: str
    month_date_column: str
    price_column: str
    core_columns: tuple[str, ...]
    copy_pairs: tuple[str, ...]

    def copy_of(self, column: str) -> str:
        return column + COPY_SUFFIX


SOLD = Feed(
    name="sold",
    table="sold_extract",
    month_date_column="CloseDate",
    price_column="ClosePrice",
    core_columns=CORE_COLUMNS_SOLD,
    copy_pairs=(),
)

LISTING = Feed(
    name="listing",
    table="listing_extract",
    month_date_column="ListingContractDate",
    price_column="ListPrice",
    core_columns=CORE_COLUMNS_LISTING,
    copy_pairs=REPEATED_HEADER_COLUMNS,
)

FEEDS = (SOLD, LISTING)

RATES_TABLE = "rate_weekly_raw"

# Landed layout of the sold extract, in file order: (name, Spark type).
SOLD_LAYOUT = (
    ("source_file", "string"),
    ("ListingKey", "string"),
    ("ListingId", "string"),
    ("ListingKeyNumeric", "bigint"),
    ("PropertyType", "string"),
    ("PropertySubType", "string"),
    ("ClosePrice", "double"),
    ("ListPrice", "double"),
    ("OriginalListPrice", "double"),
    ("LivingArea", "double"),
    ("LotSizeAcres", "double"),
    ("LotSizeSquareFeet", "double"),
    ("BedroomsTotal", "double"),
    ("BathroomsTotalInteger", "double"),
    ("DaysOnMarket", "double"),
    ("YearBuilt", "double"),
    ("Latitude", "double"),
    ("Longitude", "double"),
    ("CloseDate", "string"),
    ("PurchaseContractDate", "string"),
    ("ListingContractDate", "string"),
    ("ContractStatusChangeDate", "string"),
    ("CountyOrParish", "string"),
    ("City", "string"),
    ("PostalCode", "string"),
    ("MLSAreaMajor", "string"),
    ("ListOfficeName", "string"),
    ("BuyerOfficeName", "string"),
    ("ListAgentFirstName", "string"),
    ("ListAgentLastName", "string"),
    ("UnparsedAddress", "string"),
    ("PublicRemarks", "string"),
    ("BuilderName", "string"),
    ("ElementarySchool", "string"),
    ("FireplacesTotal", "double"),
)

# Landed layout of the listing extract: the sold layout plus StandardStatus and the repeated-header copies.
LISTING_LAYOUT = (
    SOLD_LAYOUT[:31]
    + (("StandardStatus", "string"),)
    + SOLD_LAYOUT[31:]
    + (
        ("PropertyType_1", "string"),
        ("ListAgentFirstName_1", "string"),
        ("DaysOnMarket_1", "double"),
        ("LivingArea_1", "double"),
        ("Longitude_1", "double"),
        ("Latitude_1", "double"),
        ("ListPrice_1", "double"),
        ("ListAgentLastName_1", "string"),
        ("CloseDate_1", "string"),
        ("BuyerOfficeName_1", "string"),
        ("UnparsedAddress_1", "string"),
    )
)

LAYOUTS = {"sold": SOLD_LAYOUT, "listing": LISTING_LAYOUT}


def feed_by_name(name: str) -> Feed:
    for feed in FEEDS:
        if feed.name == name:
            return feed
    raise KeyError(name)
