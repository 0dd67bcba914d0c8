"""Tables the monthly runs write, stored by run date.

Every output table lives at ``<root>/<name>`` as Parquet partitioned by
``as_of`` (and ``stage`` for the exceptions report). A run replaces the folder
of its own month, or stage of it, and no other, also when its result is empty. Spark's
file commit protocol publishes a partition only when its job succeeds, so a
failed write leaves the earlier output in place. Jobs that replace tables under
one root take turns (:func:`sole_writer`), so none reads what another is replacing.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import fcntl
import os
import re
import threading
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from billrun.session import COMPRESSION, posix_path

_held = threading.local()

_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextlib.contextmanager
def sole_writer(root: str) -> Iterator[None]:
    """Hold the tables under ``root``; other threads and processes that want them wait until the block ends.

    A block may hold a root that it already holds. The claim ends with the process, so a
    job that was killed blocks nobody. It needs file locks: a root that is not a
    mounted folder is not guarded, and must be written by one job at a time.
    """
    folder = posix_path(root).rstrip("/")
    roots = _held.__dict__.setdefault("roots", set())
    if folder in roots or re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", folder):
        yield
        return
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/.lock", "a") as lock:
        fcntl.flock(lock, fcntl.LOCK_EX)
        roots.add(folder)
        try:
            yield
        finally:
            roots.discard(folder)


def table_dir(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _month_dir(root: str, name: str, as_of: dt.date) -> str:
    return f"{table_dir(root, name)}/as_of={as_of.isoformat()}"


def write_month(df: DataFrame, root: str, name: str, as_of: dt.date | None = None,
                stage: str | None = None, months: Sequence[dt.date] = ()) -> None:
    """Write ``df`` as table ``name``, replacing what the month held even when ``df`` is empty.

    With ``as_of`` that month's folder is replaced, or with ``stage`` as well
    only that stage of it. Otherwise ``df`` carries ``as_of`` for the run dates
    ``months`` (a backfill writing several months in one job).
    """
    with sole_writer(root):
        _write_month(df, root, name, as_of, stage, months)


def _write_month(df: DataFrame, root: str, name: str, as_of: dt.date | None, stage: str | None,
                 months: Sequence[dt.date]) -> None:
    if as_of is not None:
        folder = _month_dir(root, name, as_of) + (f"/stage={stage}" if stage else "")
        df.drop("as_of", *(["stage"] if stage else [])).write.mode("overwrite").option(
            "partitionOverwriteMode", "static").parquet(folder, compression=COMPRESSION)
        return
    seen = Observation()
    counts = [F.count_if(F.col("as_of") == F.lit(month)).alias(month.isoformat()) for month in months]
    # With a file open for each month a task need not sort its rows by month in memory first.
    conf, before = df.sparkSession.conf, df.sparkSession.conf.get(_OPEN_FILES)
    conf.set(_OPEN_FILES, len(months) + 1)
    try:
        (df.observe(seen, *counts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("as_of").parquet(table_dir(root, name), compression=COMPRESSION))
    finally:
        conf.set(_OPEN_FILES, before)
    for month in months:
        if not seen.get[month.isoformat()]:  # no row of a month leaves its old folder in place
            write_month(df.sparkSession.createDataFrame([], df.schema), root, name, month)


def stored_schema(schema: StructType, extra_partitions: Sequence[str] = ()) -> StructType:
    """Schema of a stored table: the data columns, then ``as_of`` and other partition keys."""
    fields = [f for f in schema.fields if f.name not in ("as_of", *extra_partitions)]
    keys = [StructField("as_of", DateType(), True)]
    keys += [schema[k] for k in extra_partitions]
    return StructType(fields + keys)


def read_months(spark: SparkSession, root: str, name: str, like: StructType,
                months: Sequence[dt.date]) -> DataFrame:
    """Rows of table ``name`` for the given run dates, ``as_of`` first.

    ``like`` is the schema the table was written with; reading with it, not
    by inference, keeps the types and works when a month wrote no rows. The
    filter on the partition column prunes the scan to those months' folders.
    """
    df = spark.read.schema(stored_schema(like)).parquet(table_dir(root, name))
    cols = ["as_of"] + [c for c in df.columns if c != "as_of"]
    return df.where(F.col("as_of").isin(*[F.lit(m) for m in months])).select(*cols)


def read_month(spark: SparkSession, root: str, name: str, as_of: dt.date) -> DataFrame:
    """Rows of table ``name`` for one run date, without the ``as_of`` column.

    Every written month has a file, so its columns and types come from there.
    """
    return spark.read.parquet(_month_dir(root, name, as_of))


def write_and_read(df: DataFrame, root: str, name: str, as_of: dt.date | None = None,
                   months: Sequence[dt.date] | None = None) -> DataFrame:
    """Write ``df`` as table ``name`` and return what was stored for those months.

    Later steps then read the stored rows instead of recomputing ``df``.
    """
    write_month(df, root, name, as_of, months=months or ())
    if as_of is not None:
        return read_month(df.sparkSession, root, name, as_of)
    return read_months(df.sparkSession, root, name, df.schema, months or [])


def write_text_month(df: DataFrame, root: str, name: str, as_of: dt.date) -> None:
    """Write a one-column text table (such as a verdict) for one run date."""
    with sole_writer(root):
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").text(_month_dir(root, name, as_of))
