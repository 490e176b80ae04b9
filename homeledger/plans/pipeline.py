"""The feed pipeline: ingest, rate enrichment and cleaning as restartable stages.

Each stage writes its table and reports under one work folder. A stage whose
outputs all carry the committer's ``_SUCCESS`` marker is finished and is read
back instead of recomputed, so a stopped run restarts from the last finished
stage, and a rerun over the same input gives the same rows. Reading each
stage back from its written table also cuts the lineage between stages.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homeledger.operators import distributions, market, profiling, quality, rates
from homeledger.operators.filters import preview_head, residential
from homeledger.plans.profile import audit_rows
from homeledger.schema import KEY_NUMERIC_COLUMNS, MONTH_KEY, Feed
from homeledger.sources.sinks import observed, stage_done, write_table

# What each stage writes; a stage is finished when every one of them is.
STAGE_OUTPUTS = {
    "ingest": ("combined", "ingest_audit", "residential"),
    "enrich": ("rejected_weeks", "monthly_rates", "enriched", "join_check", "unmatched_months"),
    "clean": ("cleaned", "cleaning_audit", "copy_pairs", "flag_summary"),
}


# Tables that ``partition_by`` applies to.
PARTITIONABLE = ("enriched", "cleaned")


@dataclass
class FeedPipeline:
    """The stages of one feed under ``work_dir``.

    ``partition_by`` (for example ``("year_month",)``) writes the enriched and
    cleaned tables partitioned on disk, so later reads filtered by month prune
    whole folders. Rows arrive mostly grouped by month (monthly files), so
    each task writes few partitions; the stored schema keeps the original
    column order and types when the tables are read back.
    """

    spark: SparkSession
    feed: Feed
    work_dir: str
    partition_by: tuple[str, ...] = ()

    def path(self, name: str) -> str:
        return f"{self.work_dir.rstrip('/')}/{self.feed.name}/{name}"

    def _partitioned(self, name: str) -> bool:
        return bool(self.partition_by) and name in PARTITIONABLE

    def _read(self, name: str) -> DataFrame:
        if not self._partitioned(name):
            return self.spark.read.parquet(self.path(name))
        stored = self.spark.read.parquet(self.path(f"{name}_schema")).first()["schema"]
        schema = T.StructType.fromJson(json.loads(stored))
        return self.spark.read.schema(schema).parquet(self.path(name)).select(*[f"`{c}`" for c in schema.fieldNames()])

    def _write(self, df: DataFrame, name: str) -> DataFrame:
        if self._partitioned(name):
            schema = self.spark.createDataFrame([(df.schema.json(),)], "schema string")
            write_table(schema.coalesce(1), self.path(f"{name}_schema"))
            write_table(df, self.path(name), partition_by=list(self.partition_by))
        else:
            write_table(df, self.path(name))
        return self._read(name)

    def done(self, stage: str) -> bool:
        return all(stage_done(self.spark, self.path(name)) for name in STAGE_OUTPUTS[stage])

    def ingest(self, extract: DataFrame) -> DataFrame:
        """Write the combined table of all property types, the residential table and the row audit."""
        if not self.done("ingest"):
            combined = self._write(extract, "combined")
            tagged = combined.select(F.lit(self.feed.name).alias("feed"), "source_file", "PropertyType")
            write_table(audit_rows(tagged), self.path("ingest_audit"))
            self._write(residential(combined), "residential")
        return self._read("residential")

    def enrich(self, residential_rows: DataFrame, rates_raw: DataFrame) -> DataFrame:
        """Write the monthly rates, the enriched table, the join check and the rows left without a rate."""
        if not self.done("enrich"):
            write_table(rates.weekly_rate_rejects(rates_raw), self.path("rejected_weeks"))
            monthly = self._write(rates.monthly_average(rates_raw), "monthly_rates")
            before, rows_before = observed(residential_rows)
            after, rows_after = observed(rates.enrich_with_rates(before, monthly, self.feed.month_date_column))
            enriched = self._write(after, "enriched")
            counts = (rows_before.get["rows"], rows_after.get["rows"], len(before.columns), len(enriched.columns))
            check = self.spark.createDataFrame([(*counts, counts[0] == counts[1])], rates.JOIN_CHECK_SCHEMA)
            write_table(check.coalesce(1), self.path("join_check"))
            write_table(rates.unmatched_months(enriched), self.path("unmatched_months"))
        return self._read("enriched")

    def clean(self, enriched: DataFrame) -> DataFrame:
        """Write the cleaned table, the cleaning audit, the copy-pair report and the flag summary."""
        if not self.done("clean"):
            cleaned, plan = quality.clean(enriched, self.feed)
            counted, seen = observed(cleaned)
            written = self._write(counted, "cleaned")
            audit = self.spark.createDataFrame(
                quality.cleaning_audit_rows(self.feed.name, plan, seen.get["rows"]), quality.CLEANING_AUDIT_SCHEMA
            )
            write_table(audit.coalesce(1), self.path("cleaning_audit"))
            pairs = self.spark.createDataFrame(quality.copy_pair_rows(plan), quality.COPY_PAIR_SCHEMA)
            write_table(pairs.coalesce(1), self.path("copy_pairs"))
            write_table(quality.flag_summary(written), self.path("flag_summary"))
        return self._read("cleaned")

    def profile(self, extract: DataFrame, top: int = 10) -> DataFrame:
        """Write every profiling report under ``profile/``, and the residential table without sparse columns.

        The value counts of the key fields are written first, and every distribution report is made from them instead
        of the extract. Reports already written are skipped, so a stopped profiling run resumes with the first missing
        report. Returns the written table.
        """
        counts = self._once("profile/value_counts", lambda: distributions.value_counts_by_column(residential(extract), KEY_NUMERIC_COLUMNS))
        for name, report in profile_feed(extract, self.feed, top, counts).items():
            self._once(f"profile/{name}", lambda report=report: report)
        sparse = [r["column"] for r in self._read("profile/missing").where("gt_90pct_missing").collect()]
        return self._once("profile/without_sparse", lambda: residential(extract).drop(*sparse))

    def _once(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        if not stage_done(self.spark, self.path(name)):
            write_table(make(), self.path(name))
        return self._read(name)

    def run(self, extract: DataFrame, rates_raw: DataFrame) -> DataFrame:
        """All three stages, each skipped when already finished."""
        return self.clean(self.enrich(self.ingest(extract), rates_raw))

    def preview(self, name: str = "enriched", n: int = 5) -> DataFrame:
        """The first ``n`` rows of a stage's table (combined, residential, enriched or cleaned), always the same ones."""
        table = self._read(name)
        order = (MONTH_KEY, self.feed.month_date_column, "ListingKey", "source_file", self.feed.price_column)
        return preview_head(table, [c for c in order if c in table.columns], n)

    def report(self, name: str) -> DataFrame:
        return self._read(name)


def profile_feed(extract: DataFrame, feed: Feed, top: int = 10, counts: DataFrame | None = None) -> dict[str, DataFrame]:
    """The profiling stage of a feed as reports, keyed by name, each of which runs when it is written or shown.

    ``extract`` holds every property type; residential reports filter it. With ``counts``, a table of value counts of
    the residential rows, the distribution reports read that instead. Without it, ``without_sparse`` is the residential
    table without columns strictly more than 90% null, which one job measures when this is called.
    """
    rows = residential(extract)
    values = rows if counts is None else counts
    medians = market.grouped_median(rows, "CountyOrParish", feed.price_column)
    reports = {
        "shape": profiling.table_shape(rows),
        "schema": profiling.schema_profile(rows),
        "property_types": profiling.value_counts(extract, "PropertyType"),
        "residential_share": profiling.category_share(extract),
        "missing": profiling.missing_report(rows),
        "describe": distributions.describe_numeric(values, KEY_NUMERIC_COLUMNS),
        "percentiles": distributions.percentile_summary(values, KEY_NUMERIC_COLUMNS),
        "outlier_rates": distributions.outlier_rates(values, KEY_NUMERIC_COLUMNS),
        "boxplots": distributions.boxplot_stats(values, KEY_NUMERIC_COLUMNS),
        "histograms": distributions.histogram(values, KEY_NUMERIC_COLUMNS),
        "densities": distributions.kde_curve(values, KEY_NUMERIC_COLUMNS),
        "suspicious": distributions.suspicious_values(values, KEY_NUMERIC_COLUMNS),
        "price_vs_list": market.price_comparison(rows),
        "date_consistency": market.date_consistency_counts(rows),
        "county_medians": medians,
        "top_counties": market.top_k(medians, "median_price", "CountyOrParish", top),
    }
    return reports if counts is not None else reports | {"without_sparse": quality.drop_sparse_columns(rows)}
