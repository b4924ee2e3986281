"""Session settings and the shared work folder.

Jobs that write tables, checkpoints or models put them under one shared
folder.  On a cluster that folder is the one named by ``spark.checkpoint.dir``;
a job never invents a machine-local folder there.  Only when the session runs
in local mode and has no checkpoint folder does :func:`shared_work_dir` create
one, so that tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: ANSI arithmetic (a bad cast or an overflow
# fails instead of silently producing NULL), UTC wall clock, adaptive query
# execution with skew-join splitting and partition coalescing.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "tillbook") -> SparkSession:
    """A local session with the recommended settings (tests, benchmarks)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="tillbook-warehouse-"))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _checkpoint_dir(spark: SparkSession) -> str | None:
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder (created only in local mode when unset)."""
    base = _checkpoint_dir(spark)
    if base is None:
        shared_work_dir(spark)
        base = _checkpoint_dir(spark)
    return base


def shared_work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder.

    Each call returns a new, unique sub-folder ``<checkpoint>/tillbook/<parts>/<id>``
    so concurrent or repeated runs never collide.  In local mode without a
    checkpoint folder, one is created in the system temporary folder and set
    on the session.
    """
    base = _checkpoint_dir(spark)
    if base is None:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder on the cluster"
            )
        base = tempfile.mkdtemp(prefix="tillbook-checkpoint-")
        spark.sparkContext.setCheckpointDir(base)
        base = _checkpoint_dir(spark)
    return join_path(base, "tillbook", *parts, uuid.uuid4().hex[:12])


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once as Parquet under the shared folder and read back.

    For what several passes read, so that joins and aggregates before it run once.
    """
    path = shared_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_path(base: str, *parts: str) -> str:
    """Join path parts with '/', keeping URI schemes such as file: or s3a: intact."""
    out = base.rstrip("/")
    for part in parts:
        out = out + "/" + part.strip("/")
    return out


def local_path(path: str) -> str:
    """The file-system path of a ``file:`` URI (other paths are returned as given)."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
