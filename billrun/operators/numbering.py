"""Gap-free numbering over a global order without a single-task window.

``dense_rank().over(Window.orderBy(k))`` moves every row into one task. Here
the rows are written once to the checkpoint folder (so the plan above them
runs once, and a lost executor re-reads them instead of recomputing it),
their distinct keys
are range-partitioned and checkpointed so that partition boundaries cannot
change if a task is recomputed, numbered inside their partition, and
shifted by the sizes of the partitions before them (a table of one row per
partition, which is small by construction).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billrun.session import checkpoint_dir, stash

_ID_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def _offsets(ids: DataFrame) -> DataFrame:
    """``_part, _offset``: how many rows the partitions before each one hold; one row per partition."""
    sizes = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    return sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    )


def row_index(df: DataFrame, order_by: Sequence[str], name: str = "row_index") -> DataFrame:
    """Put ``name`` in front: each row's place, from 0 without gaps, in ascending order of ``order_by``.

    Rows that are equal in these columns stand in any order, each with a place of its
    own. Range partitions are numbered in parallel and shifted by the sizes of those before them.
    """
    keys = [F.asc_nulls_last(c) for c in order_by]
    rows = stash(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                 .withColumn("_id", F.monotonically_increasing_id()), "indexed")
    placed = rows.withColumns({"_part": F.shiftright("_id", _ID_BITS),
                               "_pos": F.col("_id").bitwiseAND((1 << _ID_BITS) - 1)})
    return placed.join(F.broadcast(_offsets(placed)), "_part").select(
        (F.col("_pos") + F.coalesce("_offset", F.lit(0))).alias(name), *df.columns)


def dense_sequence(df: DataFrame, key: str, name: str = "sequence_number",
                   partitions: int | None = None) -> DataFrame:
    """Add ``name``: the dense rank (from 1) of ``key`` ascending; null keys get null.

    Returns ``df`` with the new column. Work is spread over ``partitions``
    range partitions (default: the session's shuffle partitions).
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    df = stash(df, "numbered")
    keys = (
        df.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        .repartitionByRange(n, "_k").sortWithinPartitions("_k")
        .checkpoint(eager=True)
    )
    ids = keys.withColumn("_id", F.monotonically_increasing_id()).select(
        "_k",
        F.shiftright("_id", _ID_BITS).alias("_part"),
        (F.col("_id").bitwiseAND((1 << _ID_BITS) - 1) + 1).alias("_pos"),
    )
    ranks = ids.join(F.broadcast(_offsets(ids)), "_part").select(
        F.col("_k"), (F.col("_pos") + F.coalesce(F.col("_offset"), F.lit(0))).alias(name)
    )
    return df.join(ranks, df[key] == ranks["_k"], "left").drop("_k")
