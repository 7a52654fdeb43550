"""Session settings and small plan-shaping helpers."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count we broadcast without asking the planner; a side above it
# goes through a shuffle join (with AQE's skew handling).
BROADCAST_ROW_LIMIT = 2_000_000


def build_session(master: str = "local[*]", partitions: int = 8, app: str = "thinfile") -> SparkSession:
    """A session with the settings every job assumes: UTC event time, AQE
    with skew-join splitting, and no web UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.constraintPropagation.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the per-session SQL settings the jobs rely on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # Constraint inference over the long CASE chains of the scoring rules
    # can grow without bound at planning time; the jobs do not rely on it.
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job tables."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        spark.sparkContext.setCheckpointDir(d)
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir is not set for this session")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Use the session's checkpoint folder. Without one, a local session gets
    a fresh private folder; a cluster's executors would not see that, so
    there the missing setting is an error."""
    try:
        return checkpoint_dir(spark)
    except RuntimeError:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="thinfile-ckpt-"))
        return spark.sparkContext.getCheckpointDir()


def job_output_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Folder for the tables a job writes: ``out_dir`` when given, else a new
    folder per run under the checkpoint folder."""
    if out_dir:
        return out_dir.rstrip("/")
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/tables/{job}/{uuid.uuid4().hex}"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, name) if "://" not in folder else f"{folder.rstrip('/')}/{name}"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after counting it; larger inputs are left to a
    shuffle join. The count is cheap for the dimension-sized sides this is
    used on."""
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> str:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


_MATERIALISED: dict[tuple, tuple] = {}


def inputs_version(spark: SparkSession, folder: str | tuple[str, ...]) -> tuple:
    """Number of files below a data folder, or of the given files, and a digest
    of their paths, sizes and writing times. It changes when any is written anew."""
    from thinfile.sources.tables import data_paths

    paths = [p for f in ([folder] if isinstance(folder, str) else folder) for p in data_paths(f)]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return tuple(files.agg(F.count("path"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


def forget_results(folder: str) -> None:
    """Stop keeping results of a folder that will not be read again."""
    for key in [k for k in _MATERIALISED if folder in str(k[2])]:
        del _MATERIALISED[key]


def once_per_input(spark: SparkSession, key: tuple, build):
    """What ``build`` returns, kept for the session as long as the files of
    the data folder ``key[1]`` stay as they are."""
    k = (spark.sparkContext.applicationId, *key)
    version = inputs_version(spark, key[1])
    if k not in _MATERIALISED or _MATERIALISED[k][0] != version:
        _MATERIALISED[k] = (version, build())
    return _MATERIALISED[k][1]


def materialised(spark: SparkSession, key: tuple, build) -> DataFrame:
    """A DataFrame checkpointed once per key and state of its input files, so
    later jobs read the stored rows instead of recomputing the lineage."""
    ensure_checkpoint_dir(spark)
    return once_per_input(spark, key, lambda: build().checkpoint(eager=True))
