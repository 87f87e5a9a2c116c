"""Find and remove personal data, and the words that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern.  Words can reveal them, too: one that stands in several texts with the
same address, and hardly anywhere else, identifies its owner.  How much of
an entity e a term t reveals is measured on the whole corpus as

    PMI(e; t) / IC(e) = log(n_et N / (n_e n_t)) / log(N / n_e)

with n the numbers of distinct texts: 1 if t only occurs with e, about 0 for
common words.  Terms above ``remove_at`` are removed everywhere, those above
``generalise_at`` are replaced by a general mark.  Copies of a text count once,
and ``support`` texts must show the pair, so words of a single text are left
alone.

All of it is native column work.  Texts stay where they are: only places, terms
that stand with a shared address, and their counts move.  The patterns are linear
in the length of a text, and its matches are numbered block by block, so a text
may hold very many.  NULL counts as empty.  Repeated rows get equal results; an empty table
gives an empty one.  Columns other than id and text are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir, work_path
from strata.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
TERM, GENERALISED = "term", "general"
SPANS = "array<struct<start: int, kind_order: int, end: int, kind: string>>"
MATCHES = "array<struct<start: int, kind_order: int, end: int, kind: string, value: string>>"
BLOCK = 256

# A match begins where a run of its characters does, or where the last match ended.
_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits, every second one from the right doubled, add up to a multiple of ten."""
    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, -at, F.lit(1)).cast("int")
        double = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(at % 2 == 0, double).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


_VALID = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: m.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
    "card": lambda m: F.when(F.length(_digits(m)).between(12, 19), _luhn(_digits(m))).otherwise(False),
    "phone": lambda m: F.length(_digits(m)).between(9, 15),
}


def _fold_blocks(items: Column, first: Column, fold) -> Column:
    """The states after each block of an array, from ``fold(state before, block)``.

    Adding to an array copies it.  With blocks, a long one is copied once for each of these only.
    """
    cut = lambda all_items: F.transform(F.sequence(F.lit(1), F.greatest(F.size(all_items), F.lit(1)), F.lit(BLOCK)),
                                        lambda at: F.slice(all_items, at, BLOCK))
    blocks = F.element_at(F.transform(F.array(items), cut), 1)
    return F.aggregate(blocks, F.array(first), lambda done, block: F.concat(
        done, F.array(fold(F.element_at(done, -1), block))))


def find_spans(text: Column, pattern: Column, kind: str, order: int, valid=lambda m: F.lit(True)) -> Column:
    """The matches of a pattern with their places in code points: each begins after the text split off before it."""
    parts = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.split(text, pattern, -1).alias("gap"))
    none = F.array().cast(MATCHES)
    state = lambda at, spans: F.struct(at.alias("at"), spans.alias("spans"))

    def add(before: Column, part: Column) -> Column:
        begin = before["at"] + F.length(part["gap"])
        end = begin + F.length(part["match"])
        span = F.struct(begin.alias("start"), F.lit(order).alias("kind_order"), end.alias("end"),
                        F.lit(kind).alias("kind"), part["match"].alias("value"))
        # The text after the last match has none.
        keep = part["match"].isNotNull() & valid(part["match"])
        spans = F.when(keep, F.concat(before["spans"], F.array(span))).otherwise(before["spans"])
        return state(F.coalesce(end, begin), spans)

    found = _fold_blocks(parts, state(F.lit(0), none),
                         lambda before, block: F.aggregate(block, state(before["at"], none), add))
    return F.when(F.regexp_like(text, pattern), F.flatten(F.transform(found, lambda s: s["spans"]))).otherwise(none)


def _places(matches: Column) -> Column:
    return F.transform(matches, lambda s: s.dropFields("value"))


def pattern_spans(text: Column) -> Column:
    """Valid matches of all four kinds, by start and then in the order of ``KINDS``."""
    return F.array_sort(F.concat(*[find_spans(text, F.lit(_PATTERNS[kind]), kind, i, _VALID[kind])
                                   for i, kind in enumerate(KINDS)]))


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{3,}+"), F.lit(0)))


def _stored(table: DataFrame, name: str) -> DataFrame:
    """The table, written and read again, so that Spark knows its size when it chooses how to join it."""
    path = work_path(table.sparkSession, f"personal_data_{name}")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def revealing_terms(found: DataFrame, texts: DataFrame, support: int, generalise_at: float) -> DataFrame:
    """(``term``, ``disclosure``): terms that reveal some entity to more than ``generalise_at``.

    ``found`` has ``text_id`` and ``entities``, those of a text; ``texts`` has
    ``text_id`` and ``text``.
    """
    copies = _stored(found.groupBy("text_id").agg(F.count("*").alias("copies")).filter("copies > 1"), "copies")
    total = found.select(F.count_distinct("text_id").alias("n"))
    held = found.select("text_id", F.explode("entities").alias("entity")).distinct()
    entities = held.groupBy("entity").agg(F.count("*").alias("n_e")).filter(F.col("n_e") >= support)
    entities = entities.crossJoin(F.broadcast(total)).filter("n > n_e")
    held = _stored(held.join(entities, "entity"), "entities")

    inside = (texts.join(held.select("text_id").distinct(), "text_id", "left_semi")
              .select("text_id", F.explode(_terms(F.col("text"))).alias("term")).distinct())
    pairs = _stored(held.join(inside, "text_id").groupBy("entity", "n_e", "n", "term").agg(F.count("*").alias("n_et"))
                    .filter(F.col("n_et") >= support), "pairs")
    # Each of several copies counts as its part of one text.
    counts = (texts.join(copies, "text_id", "left")
              .select((1 / F.coalesce("copies", F.lit(1))).alias("share"), F.explode(_terms(F.col("text"))).alias("term"))
              .join(_stored(pairs.select("term").distinct(), "candidates"), "term", "left_semi")
              .groupBy("term").agg(F.round(F.sum("share")).cast("long").alias("n_t")))
    share = F.log(F.col("n_et") * F.col("n") / (F.col("n_e") * F.col("n_t"))) / F.log(F.col("n") / F.col("n_e"))
    return (pairs.join(counts, "term").groupBy("term").agg(F.max(share).alias("disclosure"))
            .filter(F.col("disclosure") >= generalise_at))


def find_personal_data(docs: DataFrame, support: int = 3, generalise_at: float = 0.9,
                       remove_at: float = 0.95) -> DataFrame:
    """(``doc_id``, ``text_id``, ``base``, ``spans``) of each document.

    ``base`` are the spans found by pattern, ``spans`` those and the revealing
    terms outside them; ``text_id`` is a hash of the text.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_id", F.xxhash64("text"))
    text = F.col("text")
    found = (docs.withColumn("matches", pattern_spans(text))
             .select("doc_id", "text_id", _places("matches").alias("base"),
                     F.array_distinct(F.transform("matches", lambda s: F.lower(s["value"]))).alias("entities"))
             .checkpoint())

    terms = _stored(revealing_terms(found, docs, support, generalise_at), "terms")
    level = F.when(F.col("disclosure") >= remove_at, TERM).otherwise(GENERALISED)
    of_text = _stored(docs.select("text_id", F.explode(_terms(text)).alias("term")).join(terms, "term")
                      .groupBy("text_id", level.alias("level"))
                      .agg(F.concat_ws("|", F.collect_set("term")).alias("words"))
                      .groupBy("text_id").agg(F.max(F.when(F.col("level") == TERM, F.col("words"))).alias(TERM),
                                              F.max(F.when(F.col("level") != TERM, F.col("words"))).alias(GENERALISED)),
                      "terms_of_texts")
    whole = lambda words: F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), words, F.lit(r")(?!\p{L})"))
    added = F.concat(*[F.when(F.col(kind).isNotNull(), _places(find_spans(text, whole(F.col(kind)), kind, len(KINDS) + i)))
                       .otherwise(F.array().cast(SPANS)) for i, kind in enumerate((TERM, GENERALISED))])
    added = docs.join(of_text, "text_id").select("text_id", added.alias("added")).dropDuplicates(["text_id"])
    apart = F.filter(F.coalesce("added", F.array().cast(SPANS)), lambda t: ~F.exists(
        "base", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    return (found.select("doc_id", "text_id", "base").join(added, "text_id", "left")
            .select("doc_id", "text_id", "base", F.array_sort(F.concat("base", apart)).alias("spans")))


def _replaced(text: Column, spans: Column) -> Column:
    """The text with marks in place of its spans, and nothing in place of revealing terms."""
    state = lambda at, out: F.struct(at.alias("at"), out.alias("out"))

    def fold(before: Column, block: Column) -> Column:
        begin = before["at"]
        end = F.coalesce(F.array_max(F.transform(block, lambda s: s["end"])), begin)

        def replace(part: Column) -> Column:
            def add(done: Column, span: Column) -> Column:
                mark = F.when(span["kind"] == TERM, "").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
                piece = F.substring(part, done["at"] - begin + 1, span["start"] - done["at"])
                return state(F.greatest(done["at"], span["end"]), F.when(
                    span["start"] >= done["at"], F.concat(done["out"], piece, mark)).otherwise(done["out"]))

            return F.aggregate(block, state(begin, F.lit("")), add)

        # Only the part of the text that a block covers is searched for the places of its spans.
        return F.element_at(F.transform(F.array(F.substring(text, begin + 1, end - begin)), replace), 1)

    done = _fold_blocks(spans, state(F.lit(0), F.lit("")), fold)
    whole = lambda d: F.concat(F.array_join(F.transform(d, lambda s: s["out"]), ""),
                               F.substring(text, F.element_at(d, -1)["at"] + 1, F.length(text)))
    return F.element_at(F.transform(F.array(done), whole), 1)


def sanitise(docs: DataFrame, **options) -> DataFrame:
    """Add ``sanitised``, the text with marks for personal data and general terms, and without revealing terms."""
    found = find_personal_data(docs, **options).dropDuplicates(["text_id"]).drop("doc_id")
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.drop("sanitised", "spans", "base", "text_id").withColumn("text_id", F.xxhash64(text))
    return keyed.join(found, "text_id").withColumn("sanitised", _replaced(text, F.col("spans"))).select(
        *[f"`{c}`" for c in docs.columns if c in keyed.columns], "sanitised")


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, kind)) for kind in KINDS]
    counts = [(F.size("base") - rest).cast("long").alias(f"n_{kind}") for kind, rest in zip(KINDS, counts)]
    return found.select("doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"),
                        _listed("spans").alias("spans"))
