"""Which monthly runs are complete, and for which parameters and inputs.

A completed run leaves a row with its parameters and a fingerprint of its input
files. It counts as complete only while both are unchanged and every run before
it counts as complete too, so a new export makes all later runs due again.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from billrun.config import DEFAULT_CONFIG, BillingConfig
from billrun.sources.outputs import read_month, sole_writer, write_month
from billrun.sources.tables import table_path

RUNS = ("prepare", "validate", "submit", "reconcile")
#: Input tables that each run reads itself; all else comes from the runs before it.
INPUTS = {
    "prepare": ("invoice_export", "site_master", "colocation"),
    "validate": ("po_workbook_rows",),
    "submit": ("consolidated_numbers",),
    "reconcile": ("consolidated_numbers", "portal_invoices"),
}
#: Logs of the ordinary and of the strict rules, whose tables stand side by side.
ORDINARY, STRICT = "run_log", "run_log_strict"

Run = Callable[..., DataFrame]


def input_fingerprint(spark: SparkSession, tables_dir: str, names: Sequence[str]) -> str:
    """A short text that changes with the number, paths, sizes or modification times of the tables' files.

    The files are listed, not read.
    """
    files = (spark.read.format("binaryFile").load([table_path(tables_dir, name) for name in names])
             .select(F.xxhash64("path", "length", "modificationTime").alias("file")))
    found = files.agg(F.count("*").alias("n"), F.bit_xor("file").alias("mix")).first()
    return f"{found['n']}-{(found['mix'] or 0) & (1 << 64) - 1:016x}"


def _rows(spark: SparkSession, root: str, cfg: BillingConfig, log: str) -> list[Row]:
    """At most one row per run."""
    try:
        return read_month(spark, root, log, cfg.as_of).collect()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _write(spark: SparkSession, root: str, cfg: BillingConfig, log: str, rows: list) -> None:
    write_month(spark.createDataFrame(rows, "run string, parameters string, inputs string"), root, log, cfg.as_of)


def take_back(spark: SparkSession, root: str, run: str, cfg: BillingConfig, log: str = ORDINARY) -> None:
    """``run`` and the runs that build on it no longer count as complete."""
    with sole_writer(root):
        rows = _rows(spark, root, cfg, log)
        kept = [row for row in rows if RUNS.index(row["run"]) < RUNS.index(run)]
        if len(kept) < len(rows):
            _write(spark, root, cfg, log, kept)


def mark_complete(spark: SparkSession, root: str, run: str, cfg: BillingConfig, inputs: str,
                  log: str = ORDINARY) -> None:
    """Record that ``run`` was completed with these parameters and inputs."""
    rows = [tuple(row) for row in _rows(spark, root, cfg, log) if row["run"] != run]
    _write(spark, root, cfg, log, [*rows, (run, repr(cfg), inputs)])


def completed_runs(spark: SparkSession, tables_dir: str, root: str, cfg: BillingConfig,
                   log: str = ORDINARY) -> set[str]:
    """The runs that need not be redone for ``cfg`` and the present inputs."""
    marks = {row["run"]: row for row in _rows(spark, root, cfg, log)}
    done: set[str] = set()
    for run in RUNS:
        mark = marks.get(run)
        if not mark or mark["parameters"] != repr(cfg) or mark["inputs"] != input_fingerprint(
                spark, tables_dir, INPUTS[run]):
            break
        done.add(run)
    return done


def monthly_run(run: str, log: str = ORDINARY) -> Callable[[Run], Run]:
    """Make ``work(spark, tables_dir, root, cfg)`` a run that is logged.

    It counts as complete only after it has written everything, with the inputs
    as they were when it began.
    """
    def logged(work: Run) -> Run:
        @functools.wraps(work)
        def start(spark: SparkSession, tables_dir: str, root: str, cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
            with sole_writer(root):
                take_back(spark, root, run, cfg, log)
                inputs = input_fingerprint(spark, tables_dir, INPUTS[run])
                result = work(spark, tables_dir, root, cfg)
                mark_complete(spark, root, run, cfg, inputs, log)
                return result
        return start
    return logged
