"""The outgoing files hold exactly the rows of their queries, and deliveries replace each other whole."""

import pytest
from pyspark.sql import functions as F

from billrun import queries as q
from billrun.config import DEFAULT_CONFIG
from billrun.operators import row_index
from billrun.plans import outgoing
from billrun.plans.chain import BillingChain
from billrun.session import runs_root



def same(a, b):
    return sorted(map(str, a)) == sorted(map(str, b))


def test_files_hold_the_rows_of_their_queries(spark, data_dir):
    tables = f"{data_dir}/odd"
    described = q.outgoing_files(spark, tables).collect()
    root = runs_root(spark, tables)
    folder = outgoing.current_delivery(spark, root, DEFAULT_CONFIG.as_of)
    chain = BillingChain(spark, tables)
    expected = {"po_worklist": chain.eligible_worklist, "site_balances": chain.site_balances,
                "consolidation_totals": chain.consolidation_totals, "submission": chain.submission, "tracking": chain.tracking}
    for name, df in expected.items():
        found = outgoing.read_deliverable(spark, folder, name).collect()
        if name == "site_balances":
            assert sorted(int(r[0]) for r in found) == list(range(len(found)))
            found = [r[1:] for r in found]
        rows = [tuple(r) for r in df.select(*(F.col(c).cast("string") for c in df.columns)).collect()]
        assert rows and same([tuple(r) for r in found], rows), name
        listed = [r for r in described if r.deliverable == name]
        assert [r.header for r in sorted(listed, key=lambda r: r.position)] == list(outgoing.OUTGOING_HEADERS[name])
        assert {r.rows for r in listed} == {len(rows)}
        filled = [r.filled for r in sorted(listed, key=lambda r: r.position)][-len(df.columns):]
        assert filled == [sum(row[i] not in (None, "") for row in rows) for i in range(len(df.columns))]

    # A delivery that fails leaves the current one as it was.
    broken = BillingChain(spark, tables)
    broken.tracking = chain.tracking.withColumn("sent_via", F.raise_error(F.lit("made to fail")).cast("string"))
    with pytest.raises(Exception, match="made to fail"):
        outgoing.deliver_month(spark, root, broken)
    assert outgoing.current_delivery(spark, root, DEFAULT_CONFIG.as_of) == folder


def test_row_index_has_no_gaps_and_keeps_the_order(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("k"), F.col("id").alias("v")).repartition(6)
    found = sorted(row_index(df, ["k"]).collect(), key=lambda r: r.row_index)
    assert [r.row_index for r in found] == list(range(1000))
    assert [r.k for r in found] == sorted(r.k for r in found) and {r.v for r in found} == set(range(1000))
    assert row_index(df.limit(0), ["k"]).isEmpty()


def test_an_empty_deliverable_still_has_its_headers(spark, scratch):
    for name in ("consolidation_totals", "tracking"):
        none = spark.createDataFrame([], ", ".join(f"c{i} string" for i in range(len(outgoing.OUTGOING_HEADERS[name]))))
        outgoing.write_deliverable(none, f"{scratch}/empty-delivery", name, ["c1"])
        assert outgoing.read_deliverable(spark, f"{scratch}/empty-delivery", name).count() == 0
