"""Sessions and work folders.

Jobs that write tables or keep stream progress put them under the shared
folder the cluster names in ``spark.checkpoint.dir`` (or, when that is unset,
under the warehouse folder); never in a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Names a run. Jobs called again under the same name go on where they stopped.
RUN_SETTING = "spark.homeledger.run"


def work_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    Without one, jobs write under the session's warehouse folder, which a
    cluster keeps on shared storage like its tables. If that is a local path
    on a cluster, every executor would write to its own disk, so it is refused.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = warehouse_root(spark.conf.get("spark.sql.warehouse.dir"), spark.sparkContext.master)
    return root.rstrip("/")


def warehouse_root(warehouse: str, master: str) -> str:
    """The work folder inside the warehouse; an error if executors on other machines can't share it."""
    if warehouse.startswith("file:") and not master.startswith("local"):
        raise ValueError(f"the warehouse {warehouse} is a local path; set spark.checkpoint.dir to a folder that all executors share")
    return f"{warehouse.rstrip('/')}/_homeledger_work"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{work_root(spark)}/homeledger/{job}/{uuid.uuid4().hex}"


def resumable_dir(spark: SparkSession, job: str, *inputs: DataFrame) -> str:
    """The folder of ``job`` in the run that the session names, or a fresh one if it names none.

    With ``inputs``, tables read from files, the folder also depends on the names, sizes and times of those files, so
    a changed input is never answered with the tables made from the old one.
    """
    run = spark.conf.get(RUN_SETTING, None)
    if not run:
        return new_run_dir(spark, job)
    return "/".join([work_root(spark), "homeledger", job, run, *map(files_version, inputs)])


def files_version(df: DataFrame) -> str:
    """A hash of the files that ``df`` reads; no data column is scanned for it."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    found = df.select(file.alias("file")).distinct().agg(F.hex(F.coalesce(F.bit_xor("file"), F.lit(0))))
    return found.first()[0].lower()


def build_session(master: str = "local[*]", app: str = "homeledger", shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with adaptive execution, UTC time and the web UI off; Spark's own partition count unless one is given."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()
