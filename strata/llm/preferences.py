"""Format pairs of a preferred and a rejected conversation for preference training.

Both conversations of a pair usually begin with the same turns.  The longest
run of turns that are equal in role and text is rendered once, as the prompt;
what follows it becomes one completion for each side.  Masks name the parts of
a completion that a model is trained on: the text and end mark of the
assistant's turns, as (start, end) in characters.

A pair with equal conversations has two empty completions.  A NULL or empty
conversation has no turns; a turn without role or text is rendered with an
empty one, and NULL equals NULL.  Repeated pairs and other columns stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role: string, text: string>>"
END = "<|end|>\n"


def render_turn(turn: Column) -> Column:
    return F.concat(_header(turn), F.coalesce(turn["text"], F.lit("")), F.lit(END))


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, render_turn), "")


def _mask(turns: Column, role: str) -> Column:
    """Where the turns of ``role`` stand in the rendered text, without their headers."""
    none = F.array().cast("array<struct<start: int, end: int>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        end = (state["at"] + F.length(render_turn(turn))).cast("int")
        span = F.struct((state["at"] + F.length(_header(turn))).cast("int").alias("start"), end.alias("end"))
        spans = F.when(turn["role"] == role, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, add, lambda state: state["spans"])


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected",
                       trained_role: str = "assistant") -> DataFrame:
    """Replace the two columns of turns by ``prompt``, ``n_shared_turns``, and text and mask of each completion.

    ``chosen`` and ``rejected`` are arrays of turns with ``role`` and ``text``.
    Columns of the input that are named like a result are replaced by it.
    """
    a, b = (F.coalesce(F.col(c), F.array().cast(TURNS)) for c in (chosen, rejected))
    # Beyond the shorter conversation a turn meets NULL, which no turn equals.
    equal = F.zip_with(a, b, lambda x, y: x.isNotNull() & y.isNotNull() & x["role"].eqNullSafe(y["role"])
                       & x["text"].eqNullSafe(y["text"]))
    first = F.array_position(equal, False)
    shared = F.when(first > 0, first - 1).otherwise(F.size(equal)).cast("int")
    results = ("prompt", "n_shared_turns", "chosen_text", "chosen_mask", "rejected_text", "rejected_mask")
    others = [f"`{c}`" for c in pairs.columns if c not in (chosen, rejected, *results)]
    split = (pairs.select(*others, a.alias("_a"), b.alias("_b"), shared.alias("n_shared_turns"))
             .withColumn("_rest_a", F.slice("_a", F.col("n_shared_turns") + 1, F.size("_a")))
             .withColumn("_rest_b", F.slice("_b", F.col("n_shared_turns") + 1, F.size("_b"))))
    return split.select(*others, _render(F.slice("_a", 1, F.col("n_shared_turns"))).alias("prompt"), "n_shared_turns",
                        _render(F.col("_rest_a")).alias("chosen_text"),
                        _mask(F.col("_rest_a"), trained_role).alias("chosen_mask"),
                        _render(F.col("_rest_b")).alias("rejected_text"),
                        _mask(F.col("_rest_b"), trained_role).alias("rejected_mask"))
