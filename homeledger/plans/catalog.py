"""Every job of the package by name, found by its ``(spark, base_dir)`` signature."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    from homeledger.plans import distribution, ingest, listings, market, profile, quality, rates
    from homeledger.streaming import jobs as streaming

    found: dict[str, Job] = {}
    for module in (ingest, profile, distribution, listings, market, rates, quality, streaming):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def describe(job: Job) -> str:
    return (inspect.getdoc(job) or "").splitlines()[0]
