"""Where jobs write their tables, and how.

Jobs write under a shared root that every executor can reach: the folder the session
names in ``spark.checkpoint.dir``. Each run gets a fresh sub-folder, so a rerun after a
failure never reads half-written output of an earlier attempt. Only in local mode,
where nothing else is configured, does the library fall back to a scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _context(spark: SparkSession):
    """The SparkContext of a classic session, or None for a remote (Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output, set up if local and unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = _context(spark)
    if not root:
        current = sc.getCheckpointDir() if sc is not None else None
        if current:
            return current.rstrip("/")
        if sc is None or not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="textgraph-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty output folder for one run of ``job``."""
    return f"{shared_root(spark)}/textgraph/{job}/{uuid.uuid4().hex}"


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back from there.

    Reading the written table back cuts the lineage: later steps start from the files,
    not from a recomputation of everything before them.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def store(df: DataFrame, name: str) -> DataFrame:
    """Keep an intermediate table that several later steps read, as compressed Parquet."""
    return write_table(df, run_folder(df.sparkSession, name))


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder now and return the frozen copy.

    Used where one intermediate result feeds several branches of a plan, so that it
    is computed once, and where later steps need a fixed row layout.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-partition ``df`` on ``cols`` into the session's shuffle partition count.

    Used before CPU-heavy text analysis that follows a de-duplication: the explicit
    count keeps adaptive execution from merging a small but costly input into a few
    tasks, and the de-duplication then reuses this partitioning without a new shuffle.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *cols)
