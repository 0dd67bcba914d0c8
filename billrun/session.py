"""Session-level settings the jobs rely on: output root and checkpoint folder.

Both are read from the Spark session so that a cluster deployment names a
shared location once; nothing here falls back to a machine-local folder.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.billrun.outputDir"
#: Codec of stored tables. Joins leave invoices in no order, and then this takes far less space than Spark's default.
COMPRESSION = "zstd"


def output_root(spark: SparkSession) -> str:
    """Root folder of the tables the monthly runs write.

    ``spark.billrun.outputDir`` when set, else ``billrun`` under the session's
    warehouse directory (``spark.sql.warehouse.dir``).
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/billrun"


def runs_root(spark: SparkSession, tables_dir: str) -> str:
    """Output root of the monthly runs over one input folder.

    Runs over different input folders (say, two companies' exports) keep
    their tables apart: each folder gets a sub-folder named by a digest of
    its path under :func:`output_root`.
    """
    digest = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/inputs-{digest}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session (``spark.checkpoint.dir``).

    Where the session names none, a folder beside the warehouse tables is set,
    which driver and executors share as well.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/_checkpoints")
    return sc.getCheckpointDir()


def posix_path(path: str) -> str:
    """Path for plain file access to a mounted folder that Spark may name as a ``file:`` URI."""
    return re.sub(r"^file:/+", "/", path)


RECOMMENDED_CONF = {
    # Runtime re-planning: coalesce small shuffle partitions, split skewed
    # join partitions (one site can hold a large share of all invoices) and
    # turn joins whose measured side is small into broadcast joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Replace only the as_of (and stage) partitions a run writes.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
}


def stash(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and return it read back.

    Used where one intermediate feeds several later steps: the plan above it
    runs once, the copy is columnar (later reads prune columns and push
    filters down), and its lineage is cut, so a lost executor re-reads the
    files instead of recomputing them. Each call writes a new folder.
    """
    folder = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/billrun-{name}-{uuid.uuid4().hex}"
    df.write.parquet(folder, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
