"""The current row of every invoice, kept as a table while exports arrive.

Each micro-batch adds its latest row per invoice to the table's updates, in a
folder named by the batch, so a batch that is done again writes the same
folder. Which row is the latest does not depend on the order of arrival, so the
table may be folded at any time: the previous fold and all later updates become
one row per invoice. Batches thus cost what arrives, not what the table holds.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billrun.plans.eligibility import latest_invoices, typed_export
from billrun.sources.tables import INVOICE_EXPORT


def _stored(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return spark.read.parquet(folder)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per invoice from everything that has arrived: the latest fold with the updates after it."""
    updates = spark.read.parquet(f"{table_dir}/updates")
    mark = _stored(spark, f"{table_dir}/latest_fold")
    row = mark.first() if mark else None
    if row is None:  # no fold yet, or its mark was lost: all updates are still there
        return latest_invoices(updates.drop("batch"))
    folded = spark.read.parquet(f"{table_dir}/folds/upto={row['upto']}")
    if updates.where(F.col("batch") > row["upto"]).isEmpty():
        return folded
    return latest_invoices(folded.unionByName(updates.where(F.col("batch") > row["upto"]).drop("batch")))


def fold(spark: SparkSession, table_dir: str) -> None:
    """Store the current rows as one table, which later reads start from."""
    upto = spark.read.parquet(f"{table_dir}/updates").agg(F.max("batch").alias("upto"))
    last = upto.first()["upto"]
    mark = _stored(spark, f"{table_dir}/latest_fold")
    row = mark.first() if mark else None
    if last is None or (row is not None and row["upto"] == last):
        return
    read_current(spark, table_dir).write.mode("overwrite").parquet(f"{table_dir}/folds/upto={last}")
    spark.range(1).select(F.lit(last).alias("upto")).write.mode("overwrite").parquet(f"{table_dir}/latest_fold")


def keep_current(spark: SparkSession, source: str, table_dir: str, max_files_per_trigger: int | None = None,
                 fold_every: int = 50, available_now: bool = True):
    """Start keeping the table in ``table_dir`` from Parquet export files arriving in ``source``.

    Returns the streaming query. Its progress is kept in the table's folder, so
    the two stay together: started again after any stop, it goes on where it was.
    With ``available_now`` it takes all files present and stops. The table is
    folded every ``fold_every`` batches; call :func:`fold` after a run that ends.
    Money or date text that does not parse fails the batch, which is not committed.
    """
    reader = spark.readStream.schema(INVOICE_EXPORT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def add(batch: DataFrame, number: int) -> None:
        latest_invoices(batch).write.mode("overwrite").parquet(f"{table_dir}/updates/batch={number}")
        if number % fold_every == fold_every - 1:
            fold(batch.sparkSession, table_dir)

    writer = (typed_export(reader.parquet(source)).writeStream.foreachBatch(add)
              .option("checkpointLocation", f"{table_dir}/_progress"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
