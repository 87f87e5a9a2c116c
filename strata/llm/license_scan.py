"""Find the licences that texts name, quote or are under.

The signatures of :mod:`strata.llm.license_rules` are ordered from whole
sentences of a licence down to mere hints.  A text is brought into plain form
once, and only the rules whose keyword it has are tried on it.  Of overlapping
matches, one that lies inside a match of the same or a higher priority is
dropped; rules marked ``always`` are kept in any case.

All of it is native column work.  A text with many matches is not compared
match by match: sorted by their start, each one needs only the farthest end
among those before it, for every priority.

NULL and empty texts have no words and no matches.  Repeated rows are scanned
one by one and stay apart; an empty table gives an empty one; columns other
than id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.license_rules import RULES, Rule
from strata.sources.tables import read_table

# Stands before each match; plain text has no control characters.
_MARK = "\x01"


def plain_form(text: Column) -> Column:
    """Lower-case words, with one space before each and one at the end; everything else in ASCII separates words.

    Only A-Z and a few other letters change to ASCII when lower-cased, so the words are the same for any case.
    """
    return F.regexp_replace(F.concat(F.lit(" "), F.lower(F.coalesce(text, F.lit(""))), F.lit(" ")),
                            r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")


def _count_spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _rule_table(rules: Sequence[Rule]) -> Column:
    return F.array(*[F.struct(
        F.lit(i).alias("place"), F.lit(r.label).alias("label"), F.lit(r.keyword).alias("keyword"),
        F.lit(f"(?<= )(?:{r.pattern})(?= )").alias("pattern"), F.lit(r.priority).alias("priority"),
        F.lit(r.weight).alias("weight"), F.lit(r.always).alias("always")) for i, r in enumerate(rules)])


def _places(plain: Column, pattern: Column) -> Column:
    """(``start``, ``end``) of the matches of a pattern, in words from 0, end exclusive."""
    marked = F.split(F.regexp_replace(plain, pattern, F.concat(F.lit(_MARK), F.lit("$0"))), " ")
    starts = F.filter(F.transform(marked, lambda w, i: F.when(w.startswith(_MARK), i - 1)), F.isnotnull)
    sizes = F.transform(F.regexp_extract_all(plain, pattern, F.lit(0)), lambda m: _count_spaces(m) + 1)
    return F.when(F.regexp_like(plain, pattern), F.zip_with(
        starts, sizes, lambda start, size: F.struct(start.alias("start"), (start + size).alias("end"))))


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """One row per document: ``n_words`` and its ``matches``, by start.

    A match has ``start`` and ``end`` in words, ``label``, ``weight`` and ``always``.
    """
    keywords = F.array(*[F.lit(k) for k in sorted({r.keyword for r in rules})])
    docs = (docs.select(F.col(doc_id).alias("doc_id"), plain_form(F.col(text)).alias("plain"))
            .withColumn("row", F.monotonically_increasing_id())
            .withColumn("held", F.array_intersect(F.split("plain", " "), keywords)))
    tried = docs.select(
        "row", "doc_id", "plain", (_count_spaces(F.col("plain")) - 1).cast("long").alias("n_words"),
        F.explode_outer(F.when(F.size("held") > 0, F.filter(
            _rule_table(rules), lambda r: F.array_contains("held", r["keyword"])))).alias("rule"))
    found = tried.select("row", "doc_id", "n_words", "rule",
                         F.explode_outer(_places(F.col("plain"), F.col("rule.pattern"))).alias("place"))
    found = found.select("row", "doc_id", "n_words", "place.start", "place.end", "rule.label", "rule.weight",
                         "rule.always", "rule.priority", F.col("rule.place").alias("order"))

    before = (Window.partitionBy("row").orderBy("start", F.desc("end"), F.desc("priority"), "order")
              .rowsBetween(Window.unboundedPreceding, -1))
    inside = F.lit(False)
    for level in sorted({r.priority for r in rules}):
        reached = F.max(F.when(F.col("priority") >= level, F.col("end"))).over(before)
        inside = F.when(F.col("priority") == level, F.coalesce(reached >= F.col("end"), F.lit(False))).otherwise(inside)
    match = F.when(F.col("start").isNotNull() & (F.col("always") | ~F.col("inside")),
                   F.struct("start", "end", "label", "weight", "always"))
    return (found.withColumn("inside", inside).groupBy("row")
            .agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
                 F.array_sort(F.collect_list(match)).alias("matches")).drop("row"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document, and where it has one of the phrases that are always reported.

    ``score`` is the weight of the strongest match, 0 without any.
    """
    found = scan_licenses(read_table(spark, folder, "documents"))
    phrases = F.filter("matches", lambda m: m["always"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    starts = F.transform("phrases", lambda m: m["start"].cast("long"))
    return found.withColumn("phrases", phrases).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(F.col("phrases")).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["weight"])), F.lit(0.0)).alias("score"))
