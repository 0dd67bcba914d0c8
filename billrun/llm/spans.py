"""Positions of regular-expression matches in whole texts, with built-in expressions only.

Spark's functions return matches without their places. Here each match is
wrapped in two control characters; cutting the text there gives gaps and
matches in turn, whose running length is the place. Only texts with a match
leave the scan, and of their gaps only the length and the nearest words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_OPEN, _CLOSE, _OTHER = "\x01", "\x02", "\x03"


def marked(text: Column, pattern: str | Column) -> Column:
    """The text with every match between two control characters; its own ones are replaced first."""
    return F.regexp_replace(F.translate(text, _OPEN + _CLOSE, _OTHER * 2), pattern, f"{_OPEN}$0{_CLOSE}")


def find_spans(texts: DataFrame, key: str, patterns: dict[str, str | Column], context: int = 0) -> DataFrame:
    """All leftmost non-overlapping matches of each pattern.

    Returns ``key, kind, start, end, found`` (code points, end exclusive), one
    row per match. With ``context``, ``before`` and ``after`` hold up to so many
    characters around it, as far as the neighbouring matches of its kind. A row given several times has the
    matches of one; rows with one key and different texts are not supported.
    """
    tried = F.array(*(F.struct(F.lit(kind).alias("kind"), marked(F.col("text"), pattern).alias("marked"))
                      for kind, pattern in patterns.items()))
    parts = F.split("marked", f"[{_OPEN}{_CLOSE}]", -1)

    def part(x: Column, i: Column) -> Column:
        gap = i % 2 == 0
        extra = [F.when(gap, F.substring(x, -context, context)).alias("tail"),
                 F.when(gap, F.substring(x, 1, context)).alias("head")] if context else []
        return F.struct(F.length(x).alias("size"), F.when(~gap, x).alias("found"), *extra)

    hits = (texts.select(key, F.explode(tried).alias("try")).select(key, "try.*")
            .where(F.instr("marked", _OPEN) > 0)
            .select(key, "kind", F.posexplode(F.transform(parts, part)).alias("at", "part"))
            .select(key, "kind", "at", "part.*").dropDuplicates([key, "kind", "at"]))
    order = Window.partitionBy(key, "kind").orderBy("at")
    start = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    around = [F.lag("tail").over(order).alias("before"), F.lead("head").over(order).alias("after")] if context else []
    return (hits.select(key, "kind", start.alias("start"), "size", "found", *around).where("found is not null")
            .select(key, "kind", "start", (F.col("start") + F.col("size")).alias("end"), "found",
                    *(["before", "after"] if context else [])))


def span_list(kinds: list[str], condition: Column | None = None) -> Column:
    """Aggregate: ``kind:start:end`` of a group's spans by start, then kind as listed, joined by commas."""
    rank = F.array_position(F.array(*map(F.lit, kinds)), F.col("kind"))
    row = F.struct("start", rank.alias("rank"), "end", "kind")
    rows = F.array_sort(F.collect_list(row if condition is None else F.when(condition, row)))
    return F.array_join(F.transform(rows, lambda r: F.concat_ws(":", r["kind"], r["start"], r["end"])), ",")
