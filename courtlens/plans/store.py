"""Where stored tables and lineage cuts live.

Everything durable goes under the shared folder the cluster names in
``spark.checkpoint.dir``; executors on any host can read it back. A folder is
only made up locally when the session runs in local mode and names none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="courtlens-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def store_root(spark: SparkSession) -> str:
    """Default location of the stored tables: a folder inside the shared folder."""
    return shared_dir(spark).rstrip("/") + "/courtlens-store"


def new_version() -> str:
    """A fresh, unique folder name for one written version."""
    return uuid.uuid4().hex


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    One job computes and stores the rows; later plans start from the written
    files (reachable from every executor, so lost executors cost nothing) and
    read only the columns they use. Unlike an eager ``checkpoint()``, the
    input is not computed twice.
    """
    spark = df.sparkSession
    # Grouped by Spark application, so one application's intermediate tables
    # can be removed together once it has finished.
    app = spark.sparkContext.applicationId
    path = f"{shared_dir(spark).rstrip('/')}/courtlens-tables/{app}/{new_version()}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def table_path(root: str, version: str, name: str) -> str:
    """Folder of table ``name`` in version ``version`` of the store at ``root``."""
    return f"{root}/tables/{version}/{name}"


def write_version(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> dict[str, int]:
    """Write ``tables`` in order under a new version; return their row counts.

    Readers see a version only through its commit records, which are written
    together after the last table: a failed run leaves nothing visible.
    """
    version = new_version()
    counts: dict[str, int] = {}
    for name, df in tables.items():
        path = table_path(root, version, name)
        df.write.mode("errorifexists").parquet(path)
        counts[name] = spark.read.parquet(path).count()
    spark.createDataFrame(
        [(version, name, n) for name, n in counts.items()], "version string, table_name string, n_rows bigint"
    ).withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{root}/commits")
    return counts


def _versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """Committed versions that hold table ``name``, oldest first; one per load, so few."""
    try:
        commits = spark.read.parquet(f"{root}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    rows = commits.where(F.col("table_name") == name).orderBy("committed_at", "version").select("version").collect()
    return [row[0] for row in rows]


def is_published(spark: SparkSession, root: str, name: str) -> bool:
    """Whether the store at ``root`` holds a complete table ``name``."""
    return bool(_versions(spark, root, name))


def read_latest(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` as last written; each version replaces the one before."""
    versions = _versions(spark, root, name)
    if not versions:
        raise FileNotFoundError(f"no published table {name} under {root}")
    return spark.read.parquet(table_path(root, versions[-1], name))


def read_appended(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Table ``name`` as the rows of all its versions, each an addition; None before the first."""
    versions = _versions(spark, root, name)
    return spark.read.parquet(*(table_path(root, v, name) for v in versions)) if versions else None
