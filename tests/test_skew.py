"""Plans hold up when one site has most of the invoices."""

from pyspark.sql import functions as F

from billrun.plans import eligibility
from billrun.sources import Tables


def test_a_hot_site_is_split_in_the_site_join(spark, data_dir):
    t = Tables(spark, f"{data_dir}/odd")
    site = t.site_master.first()["site_code"]
    typed = eligibility.typed_export(t.invoice_export)
    hot = typed.crossJoin(spark.range(60)).withColumn(
        "location_number", F.when(F.col("id") > 5, site).otherwise(F.col("location_number"))).drop("id")
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB"}
    before = {key: spark.conf.get(key, None) for key in small}
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        joined = eligibility.attach_sites(hot.repartition(8), t.site_master, t.colocation).agg(
            *(F.max(c) for c in ("description", "memo", "partner_site")))
        joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert "skew=true" in plan
