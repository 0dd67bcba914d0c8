"""The monthly runs: written tables equal the queries, reruns and other months are safe."""

import dataclasses
import datetime as dt
import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from billrun import queries as q
from billrun.config import DEFAULT_CONFIG
from billrun.plans import run_log, runs, strict_runs
from billrun.plans.chain import BillingChain
from billrun.plans.submission import exceptions_report
from billrun.session import runs_root
from billrun.sources.outputs import read_month, read_months, table_dir, write_month
from helpers import INPUT_TABLES, rows_of

AS_OF = DEFAULT_CONFIG.as_of


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def root(spark, tables, scratch):
    out = tempfile.mkdtemp(prefix="runs-", dir=scratch)
    runs.monthly_billing_run(spark, tables, out)
    return out


def stored(spark, root, name):
    return read_month(spark, root, name, AS_OF)


def test_written_tables_equal_queries(spark, tables, root):
    chain = BillingChain(spark, tables)
    expected = {
        "eligible": chain.eligible, "site_totals": chain.site_totals,
        "po_worklist": chain.eligible_worklist, "po_lines": chain.po_lines,
        "site_balances": chain.site_balances, "budget_gate": chain.gate,
        "approved": chain.approved, "exceptions": chain.budget_exceptions,
        "consolidation_members": chain.members,
        "consolidation_totals": chain.consolidation_totals, "merged": chain.merged,
        "tracking": chain.tracking,
        "row_audit": q.row_audit(spark, tables),
    }
    for name, df in expected.items():
        assert rows_of(stored(spark, root, name)) == rows_of(df), name
    assert rows_of(stored(spark, root, "submission")) == rows_of(chain.submission)
    report = spark.read.parquet(table_dir(root, "exceptions_report")).where(
        F.col("as_of") == F.lit(AS_OF))
    want = exceptions_report(chain.budget_exceptions, chain.review)
    assert rows_of(report.select(*want.columns)) == rows_of(want)


def test_verdict_text(spark, tables, root):
    text = spark.read.text(table_dir(root, "verdict")).where(F.col("as_of") == F.lit(AS_OF))
    verdict = q.reconcile_verdict(spark, tables).first()["invoices_match"]
    assert [r["value"] for r in text.collect()] == [str(verdict)]


def test_rerun_replaces_only_its_stage(spark, tables, root):
    report_dir = table_dir(root, "exceptions_report")
    before = rows_of(spark.read.parquet(report_dir))
    runs.monthly_submit(spark, tables, root)
    runs.monthly_validate(spark, tables, root)
    runs.monthly_submit(spark, tables, root)
    assert rows_of(spark.read.parquet(report_dir)) == before


def test_resume_skips_completed_runs(spark, tables, root):
    runs.monthly_submit(spark, tables, root)  # what was reconciled before is out of date
    assert runs.completed_runs(spark, tables, root, DEFAULT_CONFIG) == set(runs.RUNS) - {"reconcile"}
    sub = runs.monthly_billing_run(spark, tables, root, resume=True)
    assert runs.completed_runs(spark, tables, root, DEFAULT_CONFIG) == set(runs.RUNS)
    assert rows_of(sub) == rows_of(stored(spark, root, "submission"))


def test_other_month_left_untouched(spark, tables, root):
    eligible_dir = table_dir(root, "eligible")
    august = rows_of(spark.read.parquet(eligible_dir).where(F.col("as_of") == F.lit(AS_OF)))
    july = DEFAULT_CONFIG.with_as_of(dt.date(2026, 7, 10))
    runs.monthly_prepare(spark, tables, root, july)
    assert rows_of(spark.read.parquet(eligible_dir).where(F.col("as_of") == F.lit(AS_OF))) == august


def test_bad_text_fails_prepare_and_writes_nothing(spark, tables, scratch):
    src = tempfile.mkdtemp(prefix="bad-input-", dir=scratch)
    for name in INPUT_TABLES:
        df = spark.read.parquet(f"{tables}/{name}.parquet")
        if name == "invoice_export":
            # Made up for the test: one exported row whose total is not an amount.
            bad = df.limit(1).withColumn("total", F.lit("twelve dollars"))
            df = df.unionByName(bad)
        df.write.parquet(f"{src}/{name}.parquet")
    out = tempfile.mkdtemp(prefix="runs-bad-", dir=scratch)
    with pytest.raises(PySparkException):
        runs.monthly_prepare(spark, src, out)
    written = [d for d in os.listdir(out) if not d.startswith(".")]
    for name in written:
        assert not any(p.startswith("as_of=") for p in os.listdir(f"{out}/{name}")), name


def test_an_empty_result_replaces_the_month_and_no_other(spark, scratch):
    out = tempfile.mkdtemp(prefix="months-", dir=scratch)
    other = dt.date(2026, 7, 10)
    rows = spark.createDataFrame([(1, "a")], "id int, name string")
    for month in (AS_OF, other):
        write_month(rows, out, "kept", month)
    write_month(rows.limit(0), out, "kept", AS_OF)
    assert read_month(spark, out, "kept", AS_OF).count() == 0
    assert read_month(spark, out, "kept", other).count() == 1
    both = rows.withColumn("as_of", F.lit(AS_OF))
    write_month(both, out, "kept", months=[AS_OF, other])
    assert read_month(spark, out, "kept", AS_OF).count() == 1
    assert read_month(spark, out, "kept", other).count() == 0


def test_marks_hold_for_their_parameters_only(spark, tables, scratch):
    out = tempfile.mkdtemp(prefix="marks-", dir=scratch)
    for run in runs.RUNS:
        inputs = run_log.input_fingerprint(spark, tables, run_log.INPUTS[run])
        run_log.mark_complete(spark, out, run, DEFAULT_CONFIG, inputs)
    assert runs.completed_runs(spark, tables, out, DEFAULT_CONFIG) == set(runs.RUNS)
    assert runs.completed_runs(spark, tables, out, dataclasses.replace(DEFAULT_CONFIG, parents=("P1",))) == set()
    runs.take_back(spark, out, "submit", DEFAULT_CONFIG)
    assert runs.completed_runs(spark, tables, out, DEFAULT_CONFIG) == {"prepare", "validate"}


def test_a_backfill_makes_the_months_runs_due_again(spark, tables, scratch):
    out = tempfile.mkdtemp(prefix="backfill-", dir=scratch)
    first = rows_of(runs.run_through(spark, tables, out, "submit"))
    one_parent = dataclasses.replace(DEFAULT_CONFIG, parents=DEFAULT_CONFIG.parents[:1])
    runs.monthly_backfill(spark, tables, out, [AS_OF], one_parent)
    assert runs.completed_runs(spark, tables, out, DEFAULT_CONFIG) == set()
    assert rows_of(runs.run_through(spark, tables, out, "submit")) == first


def copy_inputs(spark, tables, folder):
    for name in INPUT_TABLES:
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")


def test_a_changed_export_redoes_all_later_runs(spark, tables, scratch):
    src, out = (tempfile.mkdtemp(prefix="changed-", dir=scratch) for _ in range(2))
    copy_inputs(spark, tables, src)
    assert runs.run_through(spark, src, out, "submit").count()
    assert not strict_runs.monthly_billing_run(spark, src, out).isEmpty()
    spark.read.parquet(f"{tables}/invoice_export.parquet").limit(0).write.mode("overwrite").parquet(
        f"{src}/invoice_export.parquet")
    assert runs.run_through(spark, src, out, "submit").isEmpty()
    assert strict_runs.monthly_billing_run(spark, src, out).isEmpty()


def test_strict_runs_write_the_strict_queries_and_nothing_else(spark, tables, root):
    ordinary = rows_of(stored(spark, root, "submission"))
    strict_runs.monthly_billing_run(spark, tables, root)
    gate = q.budget_gate_strict(spark, tables)
    approved = gate.where("within_budget")
    expected = {
        "eligible_strict": q.eligible_invoices_strict(spark, tables), "eligible_rejections": q.eligible_rejections(spark, tables),
        "site_totals_strict": q.site_totals_strict(spark, tables), "po_lines_strict": q.po_lines(spark, tables),
        "site_balances_strict": q.site_balances_strict(spark, tables), "budget_gate_strict": gate,
        "approved_strict": approved, "consolidation_members_strict": q.consolidation_members_strict(spark, tables),
        "merged_strict": q.merged_invoices_strict(spark, tables),
        "review_exceptions_strict": q.review_exceptions_strict(spark, tables),
        "submission_strict": q.submission_strict(spark, tables),
    }
    for name, df in expected.items():
        assert rows_of(stored(spark, root, name)) == rows_of(df), name
    exceptions = stored(spark, root, "exceptions_strict")
    assert exceptions.count() + approved.count() == gate.count()
    assert exceptions.where("(reason = 'no_balance') != (available IS NULL OR pooled_total IS NULL)").isEmpty()
    verdict = spark.read.text(f"{table_dir(root, 'verdict_strict')}/as_of={AS_OF.isoformat()}").collect()
    assert [r["value"] for r in verdict] in (["True"], ["False"])
    assert not stored(spark, root, "tracking_strict").isEmpty()
    assert rows_of(stored(spark, root, "submission")) == ordinary

    # Stopped after validate and started again, it ends with the same upload table.
    before = rows_of(stored(spark, root, "submission_strict"))
    strict_runs.validate(spark, tables, root)
    assert runs.completed_runs(spark, tables, root, DEFAULT_CONFIG, run_log.STRICT) == {"prepare", "validate"}
    assert rows_of(strict_runs.monthly_billing_run(spark, tables, root)) == before


WRITTEN_BY_QUERIES = {
    "row_audit": q.row_audit, "approved": q.approved_invoices, "exceptions": q.budget_exceptions,
    "consolidation_members": q.consolidation_members, "consolidation_totals": q.consolidation_totals,
    "merged": q.merged_invoices, "submission": q.submission, "tracking": q.tracking,
}


def test_queries_write_their_tables(spark, tables):
    out = runs_root(spark, tables)
    for name, query in WRITTEN_BY_QUERIES.items():
        rows = query(spark, tables)
        kept = rows_of(rows)
        assert kept and rows_of(stored(spark, out, name)) == kept, name
    report = q.exceptions_report(spark, tables)
    written = spark.read.parquet(table_dir(out, "exceptions_report")).where(F.col("as_of") == F.lit(AS_OF))
    assert rows_of(written.select(*report.columns)) == rows_of(report)
    verdict = q.reconcile_verdict(spark, tables).first()["invoices_match"]
    text = spark.read.text(f"{table_dir(out, 'verdict')}/as_of={AS_OF.isoformat()}")
    assert [r["value"] for r in text.collect()] == [str(verdict)]


def test_rows_of_a_query_outlive_a_new_write_and_undo_completion(spark, tables):
    out = runs_root(spark, tables)
    first = q.approved_invoices(spark, tables)
    runs.monthly_prepare(spark, tables, out)
    runs.monthly_validate(spark, tables, out)
    assert runs.completed_runs(spark, tables, out, DEFAULT_CONFIG) == {"prepare", "validate"}
    again = q.approved_invoices(spark, tables)
    assert rows_of(first) == rows_of(again)
    assert runs.completed_runs(spark, tables, out, DEFAULT_CONFIG) == {"prepare"}


@pytest.mark.parametrize("steps, log", [(runs.STEPS, run_log.ORDINARY), (strict_runs.STEPS, run_log.STRICT)])
def test_validate_runs_at_the_same_time_keep_their_results(spark, tables, scratch, steps, log):
    out = tempfile.mkdtemp(prefix="runs-together-", dir=scratch)
    with ThreadPoolExecutor(3) as pool:
        started = [pool.submit(runs.run_through, spark, tables, out, "validate", DEFAULT_CONFIG, steps, log) for _ in range(3)]
        gates = [run.result() for run in started]
    stored_gate = stored(spark, out, "budget_gate" if log == run_log.ORDINARY else "budget_gate_strict")
    assert all(rows_of(gate) == rows_of(stored_gate) for gate in gates)


def test_months_are_written_without_sorting_rows_by_month(spark, scratch, monkeypatch):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    months = [dt.date(2026, m, 10) for m in (6, 7, 8)]
    rows = spark.createDataFrame([(i, months[i % 2]) for i in range(100)], "id int, as_of date")
    before, open_files, write = spark.conf.get(setting), [], DataFrameWriter.parquet

    def parquet(writer, *args, **kwargs):
        open_files.append(int(spark.conf.get(setting)))
        return write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    root = tempfile.mkdtemp(prefix="months-", dir=scratch)
    write_month(rows, root, "t", months=months)
    assert open_files[0] > len(months) and spark.conf.get(setting) == before
    stored = read_months(spark, root, "t", rows.schema, months).groupBy("as_of").count().collect()
    assert {tuple(r) for r in stored} == {(months[0], 50), (months[1], 50)}
