"""Comparable sales: recent sales of similar homes near a listing, and the price that they suggest.

Listings stand in the map square that they lie in, and every sale is sent to the squares whose listings may be near it.
A square's listings are then halved again and again, by size and by place. Each half keeps only the sales that may be
among the nearest of one of its listings. So no listing is compared with all sales around it, and however dense the
homes are, no more than the nearest sales of each listing leave the search.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homeledger.functions.dates import parse_date
from homeledger.functions.flags import quality_flag_columns

EARTH_KM = 6371.0
#: Side of a map square in degrees.
SQUARE = 0.5
#: Listings are halved by size until their areas differ by this ratio at most, and by place until so few are left.
AREA_RATIO, FEW = 1.1, 16
#: Kilometres that rounding never reaches.
MARGIN = 1e-6


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """The great-circle distance between two points given in degrees."""
    half_lat, half_lon = F.radians(other_lat - lat) / 2, F.radians(other_lon - lon) / 2
    h = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _square(degrees: Column) -> Column:
    return F.floor(degrees / SQUARE)


def recent_sales(sold: DataFrame, files: DataFrame, months: int = 12) -> DataFrame:
    """One row per sold ``ListingKey``: its latest sale without any quality flag, in the last ``months`` months.

    The last month is the latest one named in the ``source_file`` column of ``files``; without one there are no sales.
    Of sales on the same day the greatest price counts, then the greatest area, latitude and longitude.
    """
    named = F.regexp_extract("source_file", "([0-9]{4})_([0-9]{2})", 0)
    last = files.agg(F.max(F.when(named != "", named))).first()[0]
    last_month = int(last[:4]) * 12 + int(last[5:]) if last else None
    flagged = F.lit(False)
    for flag in quality_flag_columns(available=sold.columns).values():
        flagged = flagged | flag
    age = F.lit(last_month) - (F.year("close_date") * 12 + F.month("close_date"))
    usable = sold.where(~flagged & F.col("ClosePrice").isNotNull() & F.col("LivingArea").isNotNull())
    usable = usable.withColumn("close_date", parse_date("CloseDate").cast("date")).where((age >= 0) & (age < months))
    sale = F.max(F.struct("close_date", "ClosePrice", "LivingArea", "Latitude", "Longitude")).alias("sale")
    return usable.groupBy("ListingKey").agg(sale).select("ListingKey", "sale.*")


def _points(homes: pd.DataFrame) -> np.ndarray:
    """Places as points in space, in kilometres from the centre of the Earth."""
    lat, lon = np.radians(homes["Latitude"].to_numpy()), np.radians(homes["Longitude"].to_numpy())
    return EARTH_KM * np.column_stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def nearest_sales(subjects: pd.DataFrame, sales: pd.DataFrame, km: float, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The row numbers of each subject and its ``n`` nearest comparable sales within ``km``, as pairs.

    ``sales`` are in order of their ``ListingKey``, which decides between sales at the same distance.
    """
    keys = pd.factorize(pd.concat([subjects["ListingKey"], sales["ListingKey"]]))[0]
    own, key = keys[: len(subjects)], keys[len(subjects) :]
    areas, area = subjects["LivingArea"].to_numpy(), sales["LivingArea"].to_numpy()
    places, place = _points(subjects), _points(sales)
    lats, lat = np.radians(subjects["Latitude"].to_numpy()), np.radians(sales["Latitude"].to_numpy())
    lons, lon = np.radians(subjects["Longitude"].to_numpy()), np.radians(sales["Longitude"].to_numpy())
    # a subject leaves out the sales of its own key, so this many equally good ones always hold its nearest
    enough = n + int(np.bincount(key).max(initial=0))
    alike = sales.groupby(["Latitude", "Longitude", "LivingArea"], sort=False).cumcount().to_numpy()
    found = []
    waiting = [(np.arange(len(subjects)), np.flatnonzero(alike < enough))]
    while waiting:
        some, near = waiting.pop()
        smallest, largest = areas[some].min(), areas[some].max()
        centre = places[some].mean(axis=0)
        radius = np.sqrt(((places[some] - centre) ** 2).sum(axis=1).max())
        near = near[(area[near] >= 0.799 * smallest) & (area[near] <= 1.201 * largest)]
        away = np.sqrt(((place[near] - centre) ** 2).sum(axis=1))
        reach = km + radius
        for_all = away[(area[near] >= 0.801 * largest) & (area[near] <= 1.199 * smallest)]
        if len(for_all) >= enough:
            reach = min(reach, np.partition(for_all, enough - 1)[enough - 1] + 2 * radius)
        near = near[away <= reach + MARGIN]
        if not len(near):
            continue
        if len(some) > FEW:
            by = areas[some] if largest > AREA_RATIO * smallest else places[some][:, np.ptp(places[some], axis=0).argmax()]
            order = some[np.argsort(by, kind="stable")]
            waiting += [(half, near) for half in np.array_split(order, 2)]
            continue
        h = np.sin((lat[near] - lats[some, None]) / 2) ** 2 + np.cos(lats[some, None]) * np.cos(lat[near]) * np.sin((lon[near] - lons[some, None]) / 2) ** 2
        distance = 2 * EARTH_KM * np.arcsin(np.sqrt(np.minimum(h, 1)))
        fits = (own[some, None] != key[near]) & (5 * np.abs(area[near] - areas[some, None]) <= areas[some, None]) & (distance <= km + MARGIN)
        first = np.argsort(np.where(fits, distance, np.inf), axis=1, kind="stable")[:, :n]
        row, column = np.nonzero(np.take_along_axis(fits, first, axis=1))
        found.append((some[row], near[first[row, column]]))
    return tuple(np.concatenate(side) for side in zip(*found, strict=True)) if found else (np.zeros(0, int), np.zeros(0, int))


def comparable_sales(subjects: DataFrame, sales: DataFrame, km: float = 10.0, n: int = 10) -> DataFrame:
    """The ``n`` nearest sales within ``km`` of each subject whose living area differs by a fifth of its own at most.

    Both tables have ``ListingKey``, ``LivingArea``, ``Latitude`` and ``Longitude``. ``estimated_price`` is the
    subject's area times the median price per area of its rows. A subject without an area above zero or without a
    place on the map has no rows, nor has one within ``km`` of a pole; the date line counts as a border.
    """
    lat, lon, area = F.col("Latitude"), F.col("Longitude"), F.col("LivingArea")
    home = ["ListingKey", "LivingArea", "Latitude", "Longitude"]
    reach = F.degrees(F.lit(km / EARTH_KM)) + 1e-6
    on_map = F.col("ListingKey").isNotNull() & (F.abs(lat) + reach < 90) & (F.abs(lon) <= 180) & (area > 0) & (area < float("inf"))
    asking = subjects.where(on_map).select(*[F.col(c).cast("double") if c != "ListingKey" else c for c in home], _square(lat).alias("row"), _square(lon).alias("column"))
    # the circles of subjects further from the equator than the sale are wider
    width = F.degrees(F.asin(F.least(F.sin(F.radians(reach)) / F.cos(F.radians(F.least(F.abs(lat) + reach, F.lit(90.0)))), F.lit(1.0))))
    sold = sales.where(on_map).select(*home, "close_date", "ClosePrice")
    sold = sold.withColumn("row", F.explode(F.sequence(_square(lat - reach), _square(lat + reach))))
    sold = sold.withColumn("column", F.explode(F.sequence(_square(lon - width), _square(lon + width))))

    def search(homes: pd.DataFrame, around: pd.DataFrame) -> pd.DataFrame:
        if homes.empty or around.empty:
            return pd.DataFrame()
        around = around.sort_values("ListingKey", ignore_index=True)
        subject, sale = nearest_sales(homes, around, km, n)
        asked = homes[home].iloc[subject].reset_index(drop=True).set_axis(["subject", "area", "lat", "lon"], axis=1)
        return pd.concat([asked, around[[*home, "close_date", "ClosePrice"]].iloc[sale].reset_index(drop=True)], axis=1)

    types = dict(sold.dtypes)
    schema = f"subject {dict(asking.dtypes)['ListingKey']}, area double, lat double, lon double, " + ", ".join(f"{c} {types[c]}" for c in [*home, "close_date", "ClosePrice"])
    near = asking.groupBy("row", "column").cogroup(sold.groupBy("row", "column")).applyInPandas(search, schema)
    near = near.withColumn("distance_km", distance_km(F.col("lat"), F.col("lon"), lat, lon)).where(F.col("distance_km") <= km)
    of_subject = Window.partitionBy("subject")
    nearest = near.withColumn("position", F.row_number().over(of_subject.orderBy("distance_km", "ListingKey"))).where(F.col("position") <= n)
    return nearest.select(
        F.col("subject").alias("ListingKey"),
        "position",
        F.col("ListingKey").alias("sale_key"),
        "distance_km",
        "close_date",
        F.col("ClosePrice").alias("close_price"),
        (F.col("area") * F.median(F.col("ClosePrice") / area).over(of_subject)).alias("estimated_price"),
    )
