"""Personal data: direct identifiers, and terms that give them away.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
A word can reveal as much: if most documents with a rare word also mention one
and the same person's address, the word identifies that person, wherever it stands.
Co-occurrence over the whole corpus measures this. A term that raises the
probability of an entity beyond the thresholds below is removed wherever it
stands. Everything runs in built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billrun.llm.spans import find_spans, span_list
from billrun.session import stash

KINDS = ["email", "ip", "card", "phone"]
TERM = "term"
#: A term discloses an entity when it stands near it in so many different passages or shares so many different
#: documents with it, when this share of the term's documents mention the entity, and when it tells at least so many bits about it.
MIN_PASSAGES = 3
MIN_SHARE = 0.5
MIN_BITS = 4.0
#: Characters on either side of a mention whose words count as near it.
CONTEXT = 80

# Each match begins where a run of its characters begins or where the last match ended, so that long
# runs are read once; quantifiers don't give back, as the next character is never one of theirs.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
_WORD = r"[^\p{L}]+"


def _genuine() -> Column:
    digits = F.regexp_replace("found", "[^0-9]", "")
    n = F.length(digits)
    # Luhn: every second digit from the right counts twice, and the digits of all are added.
    twice = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    luhn = F.aggregate(twice, F.lit(0), lambda total, d: total + F.floor(d / 10).cast("int") + d % 10)
    return (F.when(F.col("kind") == "ip", F.col("found").rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
            .when(F.col("kind") == "card", F.when(n.between(12, 19), luhn % 10 == 0).otherwise(False))
            .when(F.col("kind") == "phone", n.between(9, 15))
            .otherwise(True))


def find_identifiers(documents: DataFrame) -> DataFrame:
    """Direct identifiers of every text: ``doc_id, kind, start, end, found, before, after``."""
    texts = documents.select("doc_id", "text").where("text is not null")
    return find_spans(texts, "doc_id", _PATTERNS, context=CONTEXT).where(_genuine())


def _words(text: Column) -> Column:
    return F.filter(F.array_distinct(F.split(F.lower(text), _WORD)), lambda w: F.length(w) > 1)


def _shared_documents(documents: DataFrame, near: DataFrame, known: DataFrame, spread: DataFrame) -> DataFrame:
    """Terms and entities that stand anywhere in the same documents: ``entity, term, passages, both``.

    Documents differ by the lowest or the highest hash of their words, which copies with few changes mostly share:
    else a document and its near copies would make all their rare words disclosing. Pairs that can't reach the thresholds are left out: a term's documents are at most the entity's
    mentions by ``MIN_SHARE``.
    """
    possible = known.where((F.col("mentions") >= MIN_PASSAGES) & (F.col("mentions") * 2 ** MIN_BITS <= F.col("total")))
    mentioned = (near.join(possible, "entity").groupBy("doc_id", "entity")
                 .agg(F.max("mentions").alias("mentions")))
    most = mentioned.groupBy("doc_id").agg(F.max("mentions").alias("most"))
    # An address is no context of its own.
    words = _words(F.regexp_replace("text", _PATTERNS["email"], " "))
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    terms = (documents.select("doc_id", "text").join(most, "doc_id").select("doc_id", "most", words.alias("words"))
             .select("doc_id", "most", F.array_min(hashes).alias("lowest"), F.array_max(hashes).alias("highest"),
                     F.explode("words").alias("term"))
             .join(spread.where(F.col("documents") >= MIN_PASSAGES), "term")
             .where(F.col("documents") * MIN_SHARE <= F.col("most")))
    return (terms.join(mentioned, "doc_id").where(F.col("documents") * MIN_SHARE <= F.col("mentions"))
            .groupBy("entity", "term")
            .agg(F.greatest(F.countDistinct("lowest"), F.countDistinct("highest")).alias("passages"),
                 F.countDistinct("doc_id").alias("both")))


def disclosing_terms(documents: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Terms that reveal an entity: ``term, entity, passages, share, bits``.

    Copies of a passage count once, so that a document and its copies alone
    never make their words disclosing. All documents are counted.
    """
    # A word cut off by the window's edge is no word.
    before = F.regexp_replace("before", r"^\p{L}+", "")
    after = F.regexp_replace("after", r"\p{L}+$", "")
    near = identifiers.select("doc_id", F.lower("found").alias("entity"),
                              _words(F.concat_ws(" ", before, after)).alias("terms"))
    near = near.withColumn("passage", F.xxhash64("terms"))
    total = documents.agg(F.count("*").alias("total"))
    known = stash(near.groupBy("entity").agg(F.countDistinct("doc_id").alias("mentions")).join(F.broadcast(total)),
                  "entities")
    spread = stash(documents.select(F.explode(_words(F.col("text"))).alias("term")).groupBy("term")
                   .agg(F.count("*").alias("documents")), "term-documents")
    pairs = (near.select("doc_id", "entity", "passage", F.explode("terms").alias("term"))
             .groupBy("entity", "term").agg(F.countDistinct("passage").alias("passages"),
                                            F.countDistinct("doc_id").alias("both"))
             .unionByName(_shared_documents(documents, near, known, spread))
             .groupBy("entity", "term").agg(F.max("passages").alias("passages"), F.max("both").alias("both"))
             .where(F.col("passages") >= MIN_PASSAGES))
    share = F.col("both") / F.col("documents")
    return (pairs.join(spread, "term").join(known, "entity")
            .select("term", "entity", "passages", share.alias("share"),
                    F.log2(share / (F.col("mentions") / F.col("total"))).alias("bits"))
            .where((F.col("share") >= MIN_SHARE) & (F.col("bits") >= MIN_BITS)))


def find_private_spans(documents: DataFrame) -> DataFrame:
    """Identifiers and disclosing terms of every text: ``doc_id, kind, start, end``.

    Null and empty texts have none. A repeated row has the spans of one.
    """
    identifiers = stash(find_identifiers(documents), "identifiers")
    terms = stash(disclosing_terms(documents, identifiers).select("term").distinct(), "disclosing-terms")
    spans = identifiers.select("doc_id", "kind", "start", "end")
    if terms.isEmpty():
        return spans
    texts = documents.select("doc_id", "text")
    present = (texts.select("doc_id", F.explode(_words(F.col("text"))).alias("term")).join(terms, "term")
               .groupBy("doc_id").agg(F.array_join(F.array_sort(F.collect_set("term")), "|").alias("terms")))
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.col("terms"), F.lit(r")(?!\p{L})"))
    return spans.union(find_spans(texts.join(stash(present, "terms-present"), "doc_id"), "doc_id", {TERM: pattern})
                       .select("doc_id", "kind", "start", "end"))


def private_spans_by_document(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the number of identifiers of each kind, ``base_sha256`` and ``spans``.

    ``base_sha256`` is the digest of the identifiers' list, ``spans`` lists disclosing terms as well.
    """
    count = [F.count(F.when(F.col("kind") == kind, True)).alias(f"n_{kind}") for kind in KINDS]
    listed = find_private_spans(documents).groupBy("doc_id").agg(
        *count, span_list(KINDS, F.col("kind") != TERM).alias("base"), span_list([*KINDS, TERM]).alias("spans"))
    return (documents.select("doc_id").join(listed, "doc_id", "left")
            .select("doc_id", *(F.coalesce(f"n_{kind}", F.lit(0).cast("long")).alias(f"n_{kind}") for kind in KINDS),
                    F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
                    F.coalesce("spans", F.lit("")).alias("spans")))


def sanitise(documents: DataFrame) -> DataFrame:
    """Documents with identifiers generalised to their kind, such as ``<email>``, and disclosing terms removed.

    Where spans overlap, each further one replaces only what is left of it. Other
    columns stay, whatever their names. Null texts stay null; a repeated row is masked like a single one.
    """
    edits_of = max(documents.columns, key=len) + "_edits"  # a name that no column has
    order = Window.partitionBy("doc_id").orderBy("start", F.desc("end"), "kind")
    covered = F.coalesce(F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    mask = F.when(F.col("kind") == TERM, "").otherwise(F.concat(F.lit("<"), "kind", F.lit(">")))
    edits = (find_private_spans(documents).withColumn("covered", covered).where("end > covered")
             .select("doc_id", F.struct("covered", F.greatest("start", "covered").alias("start"), "end",
                                        mask.alias("mask")).alias("edit"))
             .groupBy("doc_id").agg(F.array_sort(F.collect_list("edit")).alias(edits_of)))
    parts = F.transform(edits_of, lambda e: F.concat(
        F.substring(F.col("text"), e["covered"].cast("int") + 1, (e["start"] - e["covered"]).cast("int")), e["mask"]))
    rest = F.substring(F.col("text"), F.element_at(edits_of, -1)["end"].cast("int") + 1, F.length("text"))
    text = F.when(F.col(edits_of).isNull(), F.col("text")).otherwise(F.concat(F.array_join(parts, ""), rest))
    return (documents.join(stash(edits, "edits"), "doc_id", "left").withColumn("text", text)
            .select(*documents.columns))
