"""Group merge, gap-free numbering and set comparison against brute-force versions."""

import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from billrun.operators import dense_sequence, merge_groups


def test_merge_groups_column_rules(spark):
    rows = [
        ("g1", "INV2", Decimal("10.00")), ("g1", "INV1", Decimal("10.00")),
        ("g2", "INV3", Decimal("10.00")), ("g2", "INV4", Decimal("5.50")),
        ("g3", "INV5", Decimal("1.00")), ("g3", None, None),
        ("g4", None, None), ("g4", None, None),
        ("g5", "b", Decimal("2.00")), ("g5", "b", Decimal("2.00")),
    ]
    df = spark.createDataFrame(rows, "k string, doc string, amount decimal(18,2)")
    compat = {r["k"]: (r["doc"], r["amount"])
              for r in merge_groups(df, ["k"], ["doc"], ["amount"]).collect()}
    assert compat == {"g1": ("INV1 + INV2", Decimal("10.00")),
                      "g2": ("INV3 + INV4", Decimal("15.50")),
                      "g3": ("INV5", None), "g4": (None, None), "g5": ("b", Decimal("2.00"))}
    summed = {r["k"]: r["amount"] for r in
              merge_groups(df, ["k"], ["doc"], ["amount"], sum_amounts=True).collect()}
    assert summed == {"g1": Decimal("20.00"), "g2": Decimal("15.50"), "g3": Decimal("1.00"),
                      "g4": None, "g5": Decimal("4.00")}


def test_dense_sequence_equals_dense_rank(spark):
    rnd = random.Random(7)
    keys = [rnd.choice(["INV%03d" % rnd.randrange(300), None, "CINV-1", "inv 1 ", "Ä"])
            for _ in range(2000)]
    df = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id long, k string")
    for parts in (1, 3, 16):
        got = dense_sequence(df, "k", "seq", partitions=parts)
        ranked = df.where(F.col("k").isNotNull()).withColumn(
            "seq", F.dense_rank().over(Window.orderBy("k")))
        brute = ranked.unionByName(df.where(F.col("k").isNull()).withColumn(
            "seq", F.lit(None).cast("int")))
        assert sorted(got.collect()) == sorted(brute.select("id", "k", "seq").collect())
