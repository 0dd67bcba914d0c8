"""Eligibility as a Structured Streaming job over arriving export files.

The ERP drops export files into a folder during the month. Each new file is
typed, filtered to the billed month and parents and joined to the site list
and co-location table (static lookups read once per micro-batch), and the
eligible rows are appended to a Parquet table. The file sink and the
checkpoint together make the job exactly-once: progress and the files
committed per batch are logged, so a job stopped at any point and started
again with the same checkpoint neither loses nor repeats rows. No row is
de-duplicated, so repeated export rows stay repeated, as in the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from billrun.config import DEFAULT_CONFIG, BillingConfig
from billrun.plans import eligibility
from billrun.sources.tables import INVOICE_EXPORT


def eligible_stream(spark: SparkSession, source_dir: str, site_master: DataFrame,
                    colocation: DataFrame, cfg: BillingConfig = DEFAULT_CONFIG,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of eligible rows from Parquet export files in ``source_dir``.

    Money and dates of every arriving row are parsed, also of rows outside the
    billed month, so bad text fails the job wherever it stands.
    """
    reader = spark.readStream.schema(INVOICE_EXPORT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    typed = eligibility.typed_export(reader.parquet(source_dir))
    # Filters are not moved below an observed metric, which reads the parsed values of all rows.
    parsed = typed.observe("parsed_rows", F.count(F.struct(*eligibility.MONEY_COLUMNS, *eligibility.DATE_COLUMNS)))
    return eligibility.attach_sites(eligibility.scoped_invoices(parsed, cfg), site_master, colocation)


def start_eligible_stream(spark: SparkSession, source_dir: str, site_master: DataFrame,
                          colocation: DataFrame, sink_dir: str, checkpoint_dir: str,
                          cfg: BillingConfig = DEFAULT_CONFIG,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Start appending eligible rows to the Parquet table ``sink_dir``.

    ``checkpoint_dir`` must be on shared storage and kept between restarts.
    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps polling the folder. Text that does not parse fails
    the query, and the failed batch is not committed.
    """
    writer = (eligible_stream(spark, source_dir, site_master, colocation, cfg,
                              max_files_per_trigger)
              .writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start(sink_dir)
