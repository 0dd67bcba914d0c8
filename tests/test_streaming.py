"""Streaming eligibility equals the batch result, across a stop and restart."""

import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from billrun.plans.chain import BillingChain
from billrun.sources import Tables
from billrun.streaming import start_eligible_stream
from helpers import rows_of


def test_stream_resumes_without_loss_or_repeats(spark, data_dir, scratch):
    tables = f"{data_dir}/odd"
    t = Tables(spark, tables)
    work = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    export = t.invoice_export
    cut = export.agg(F.percentile_approx("exported_at", 0.5)).first()[0]
    export.where(F.col("exported_at") <= cut).repartition(3).write.parquet(f"{work}/in/a")
    later = export.where(F.col("exported_at") > cut)

    def run():
        q = start_eligible_stream(spark, f"{work}/in/*", t.site_master, t.colocation,
                                  sink_dir=f"{work}/sink", checkpoint_dir=f"{work}/ckpt",
                                  max_files_per_trigger=1)
        q.awaitTermination()

    run()
    first = spark.read.parquet(f"{work}/sink").count()
    later.repartition(3).write.parquet(f"{work}/in/b")
    run()
    run()
    result = spark.read.parquet(f"{work}/sink")
    assert first > 0
    assert rows_of(result) == rows_of(BillingChain(spark, tables).eligible)


@pytest.mark.parametrize("column", ["location_number", "top_level_parent"])
def test_bad_text_outside_the_month_fails_the_stream(spark, data_dir, scratch, column):
    t = Tables(spark, f"{data_dir}/odd")
    work = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    # Made up for the test: an old invoice, without a site or parent, whose total is no amount.
    bad = (t.invoice_export.limit(1).withColumn("invoice_date", F.lit("1/1/2020"))
           .withColumn(column, F.lit(None).cast("string")).withColumn("total", F.lit("twelve dollars")))
    bad.write.parquet(f"{work}/in")
    query = start_eligible_stream(spark, f"{work}/in", t.site_master, t.colocation,
                                  sink_dir=f"{work}/sink", checkpoint_dir=f"{work}/ckpt")
    with pytest.raises(StreamingQueryException):
        query.awaitTermination()
