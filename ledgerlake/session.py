"""Where jobs write, and small helpers about the active Spark session."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "ledgerlake.warehouse"
"""Session setting naming a fixed warehouse folder; jobs then read and update that warehouse in place."""


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session, never invented: on a cluster it names storage every executor can
    reach, so written tables and checkpoints survive the loss of any executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder (or set "
            f"{WAREHOUSE_CONF}) before running jobs that write tables"
        )
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Warehouse for a job run.

    With ``ledgerlake.warehouse`` set, every run shares that warehouse, so the ingestion ledger and the
    written layers persist between runs. Otherwise each run gets its own fresh folder under the shared
    checkpoint folder, which makes a run a pure function of its inputs.
    """
    fixed = spark.conf.get(WAREHOUSE_CONF, None)
    if fixed:
        return fixed.rstrip("/")
    return f"{shared_root(spark)}/ledgerlake/run-{uuid.uuid4().hex}"


def table_path(source_dir: str, table: str) -> str:
    """Location of a delivered table (one Parquet file or folder per table) under ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def stage(df, name: str = "table"):
    """Write ``df`` once as Parquet to a fresh folder under the shared checkpoint folder and read it back.

    Used where one expensive intermediate (such as a freshly typed silver table) is read by several later
    steps: it is computed once, later scans prune columns, and the lineage is cut, so a lost executor
    costs a re-read of the staged files rather than a recomputation from the raw text.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/ledgerlake/staging-{uuid.uuid4().hex}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_concurrently(tasks, max_workers: int = 4):
    """Run independent Spark jobs from driver threads so their tasks share the cluster; results in order.

    Each task is a zero-argument callable that launches its own Spark action(s). Small tables leave most
    executors idle when built one after another; submitted together, their stages interleave.
    """
    from concurrent.futures import ThreadPoolExecutor

    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def is_missing_path(error: Exception) -> bool:
    """True when a read failed only because nothing has been written at the path yet."""
    condition = ""
    for getter in ("getCondition", "getErrorClass"):
        fn = getattr(error, getter, None)
        if fn is not None:
            try:
                condition = fn() or ""
            except Exception:
                condition = ""
            if condition:
                break
    return condition == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(error)[:200]
