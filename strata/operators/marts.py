"""Mart building blocks: RFM scores and time-grain metrics with trailing windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.numeric import EXACT, exact_sum
from strata.operators.relational import join_null_safe, with_scalar


def rfm(df: DataFrame, customer: Sequence[str], ts: str, amount: str, anchor: str = "last") -> DataFrame:
    """Recency, frequency and monetary value per customer.

    recency_days counts whole days from the customer's last payment (or first,
    with ``anchor="first"``) to the latest payment overall; frequency is the
    number of rows; monetary the exact sum of ``amount``.  One aggregation plus
    a one-row scalar.
    """
    customer = list(customer)
    pick = F.max if anchor == "last" else F.min
    latest = df.agg(F.to_date(F.max(ts)).alias("_latest"))
    per = df.groupBy(*customer).agg(F.to_date(pick(ts)).alias("_ref"), F.count("*").alias("frequency"),
                                    exact_sum(amount).alias("monetary"))
    return with_scalar(per, latest).select(
        *customer, F.datediff("_latest", "_ref").cast("int").alias("recency_days"), "frequency", "monetary")


GRAINS = {"day": "day", "week": "week", "month": "month", "quarter": "quarter", "year": "year"}


def metrics_by_grain(df: DataFrame, ts: str, measures: dict[str, tuple[str, str]], dims: Sequence[str] = (),
                     grains: Sequence[str] = tuple(GRAINS), where: str = "true") -> DataFrame:
    """Several measures for several lengths of period at once, from one scan: grain, period_start, ``dims``, measures.

    A measure is a name with (method, expression), the method being count, sum
    or average; ``where`` selects the rows that count.  Days are added up first, and longer
    periods from these.  Rows without a time belong to no period.
    """
    dims, day = list(dims), F.to_date(ts)
    parts = {name: (F.expr(value), F.col(f"_n_{name}"), F.col(f"_s_{name}")) for name, (_, value) in measures.items()}
    sums = {name for name, (method, _) in measures.items() if method != "count"}
    daily = df.filter(where).filter(F.col(ts).isNotNull()).groupBy(day.alias("_day"), *dims).agg(
        *[F.count(value).alias(f"_n_{name}") for name, (value, _, _) in parts.items()],
        *[F.sum(parts[name][0].cast(EXACT)).alias(f"_s_{name}") for name in measures if name in sums])
    periods = F.array(*[F.struct(F.lit(grain).alias("grain"), F.date_trunc(GRAINS[grain], "_day").cast("date")
                                 .alias("period_start")) for grain in grains])
    result = {"count": lambda n, s: F.sum(n), "sum": lambda n, s: F.sum(s).cast("double"),
              "average": lambda n, s: F.try_divide(F.sum(s).cast("double"), F.sum(n))}
    return (daily.select("*", F.inline(periods)).groupBy("grain", "period_start", *dims)
            .agg(*[result[method](*parts[name][1:]).alias(name) for name, (method, _) in measures.items()]))


def metric(df: DataFrame, ts: str, grain: str, value: str | None = None, method: str = "sum",
           dims: Sequence[str] = (), window: int | None = None, name: str = "value", where: str = "true") -> DataFrame:
    """A metric by time grain: count, sum, average or distinct count of ``value``, a column or SQL expression.

    Only rows for which the SQL condition ``where`` holds count.
    Every period from each dimension group's first period to the last period
    in the data appears (0 when empty).  With ``window`` a trailing total over
    that many periods is added as ``trailing``; the window runs over one row
    per (group, period), never over raw rows.
    """
    dims, df = list(dims), df.filter(where)
    if value is not None:
        df, value = df.withColumn("_measured", F.expr(value)), "_measured"
    period = F.date_trunc(GRAINS[grain], F.col(ts)).cast("date").alias("period")
    if method == "count":
        agg = F.count("*")
    elif method == "sum":
        agg = exact_sum(value)
    elif method == "average":
        agg = F.avg(value)
    elif method == "count_distinct":
        agg = F.countDistinct(value)
    else:
        raise ValueError(f"unknown method {method!r}")
    per = df.groupBy(*dims, period).agg(agg.alias(name))
    last = per.agg(F.max("period").alias("_last"))
    first = per.groupBy(*dims).agg(F.min("period").alias("_first"))
    step = F.expr("INTERVAL 7 DAYS") if grain == "week" else F.expr(
        {"day": "INTERVAL 1 DAY", "month": "INTERVAL 1 MONTH", "quarter": "INTERVAL 3 MONTHS",
         "year": "INTERVAL 1 YEAR"}[grain])
    spine = with_scalar(first, last).select(*dims, F.explode(F.sequence("_first", "_last", step)).alias("period"))
    filled = join_null_safe(spine, per, [*dims, "period"], "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)))
    if window:
        w = Window.partitionBy(*dims).orderBy("period").rowsBetween(-(window - 1), 0)
        filled = filled.withColumn("trailing", F.sum(name).over(w))
    return filled
