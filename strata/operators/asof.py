"""As-of joins: what was known about a key at the time of a row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.scan import scan


def as_of(rows: DataFrame, key: str, at: str, events: DataFrame, event_key: str, event_at: str, newest_by: str,
          columns: Sequence[str]) -> DataFrame:
    """``rows`` with two structs of event ``columns``, ``then`` and ``now``.

    ``then`` is the event of the same key with the greatest ``newest_by`` among
    those whose time is not later than the row's; ``now`` is the greatest of
    all.  Either is NULL when there is no such event.

    Rows and events of a key are put in order of time together, and the greatest
    event so far is carried forward.  So nothing is joined on the key, and
    a key with very many rows or events is spread over tasks.
    """
    packed = F.struct(newest_by, *columns)
    latest = events.groupBy(event_key).agg(F.max(packed).alias("event"))
    none = F.lit(None).cast(events.select(packed.alias("e")).schema["e"].dataType)

    def line(kind: int, own_key: str, time, row, event, newest):
        return [F.col(own_key).alias("key"), time.alias("time"), F.lit(kind).alias("kind"), row.alias("row"),
                event.alias("then"), newest.alias("now")]

    row = F.struct(*rows.columns)
    no_row = F.lit(None).cast(rows.select(row.alias("r")).schema["r"].dataType)
    time = F.lit(None).cast(events.schema[event_at].dataType)
    # The greatest event of all comes first, and events before rows of the same time.
    lines = (latest.select(*line(0, event_key, time, no_row, none, F.col("event")))
             .union(events.filter(F.col(event_at).isNotNull())
                    .select(*line(1, event_key, F.col(event_at), no_row, packed, none)))
             .union(rows.select(*line(2, key, F.col(at), row, none, none))))
    carried = scan(lines, ["key"], ["time", "kind"], running_max=["then", "now"])
    return carried.filter("kind = 2").select(
        "row.*", *[F.when(F.col(f"max_before_{which}").isNotNull(), F.struct(
            *[F.col(f"max_before_{which}.{c}").alias(c) for c in columns])).alias(which) for which in ("then", "now")])
