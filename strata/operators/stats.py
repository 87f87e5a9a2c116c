"""Profiling and statistics as distributed aggregates.

Everything here is one or two passes of Spark aggregation; only bounded
summaries (a k x k Gram matrix, one row per group or grid point) reach the
driver.  Quantiles are exact (see :mod:`strata.operators.ranking`).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.ranking import exact_quantiles
from strata.operators.relational import join_null_safe, with_scalar


def unpivot_numeric(df: DataFrame, cols: Sequence[str], by: str | None = None) -> DataFrame:
    """Long form (group_value, column_name, value) of numeric columns."""
    group = F.col(by).cast("string") if by else F.lit(None).cast("string")
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols
    ]))
    return df.select(group.alias("group_value"), stacked.alias("_kv")).select(
        "group_value", "_kv.column_name", "_kv.value")


def describe(df: DataFrame, cols: Sequence[str], by: str | None = None) -> DataFrame:
    """count, mean, sample sd, min, quartiles and max per (group, column)."""
    long = unpivot_numeric(df, cols, by)
    keys = ["group_value", "column_name"]
    moments = long.groupBy(*keys).agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quart = exact_quantiles(long, keys, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}).drop("n")
    out = join_null_safe(moments, quart, keys, "left").select(
        *keys, "count", "mean",
        F.when(F.col("count") > 1, F.col("sd")).alias("sd"),
        "min", "q1", "median", "q3", "max")
    return out


def iqr_fences(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """q1, q3, iqr and the 1.5 IQR fences per group."""
    q = exact_quantiles(df, by, value, {"q1": 0.25, "q3": 0.75})
    return (q.withColumn("iqr", F.col("q3") - F.col("q1"))
            .withColumn("lower_fence", F.col("q1") - 1.5 * F.col("iqr"))
            .withColumn("upper_fence", F.col("q3") + 1.5 * F.col("iqr")))


def _counted(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """(``by``, ``_v``, ``_c``): how often each value occurs in its group, NULL included."""
    return df.groupBy(*by, F.col(value).alias("_v")).agg(F.count("*").alias("_c"))


def _rows_where(condition) -> Column:
    """Number of rows behind counted values for which ``condition`` holds."""
    return F.coalesce(F.sum(F.when(condition, F.col("_c"))), F.lit(0))


def iqr_outliers(df: DataFrame, by: Sequence[str], value: str,
                 count_name: str = "n_rows") -> DataFrame:
    """Fences per group plus the count and share of values strictly outside.

    A group without values has no fences and no outliers.
    """
    by = list(by)
    fences = iqr_fences(df, by, value)
    placed = join_null_safe(_counted(df, by, value), fences.select(*by, "lower_fence", "upper_fence"), by, "left")
    counts = placed.groupBy(*by).agg(
        F.sum("_c").alias(count_name),
        _rows_where((F.col("_v") < F.col("lower_fence")) | (F.col("_v") > F.col("upper_fence"))).alias("n_outliers"))
    out = join_null_safe(counts, fences, by, "left").select(
        *by, "q1", "q3", "iqr", "lower_fence", "upper_fence", "n_outliers", count_name)
    return out.withColumn("outlier_pct", 100.0 * F.col("n_outliers") / F.col(count_name))


def zscore_outliers(df: DataFrame, by: Sequence[str], value: str, z: float = 3.0) -> DataFrame:
    """Mean, sample sd and the number of rows with |value - mean| / sd > z."""
    by = list(by)
    moments = df.groupBy(*by).agg(F.count("*").alias("n_txns"), F.avg(value).alias("mean_amount"),
                                  F.stddev_samp(value).alias("sd_amount"))
    moments = moments.withColumn("sd_amount", F.when(F.col("n_txns") > 1, F.col("sd_amount")))
    dev = F.try_divide(F.abs(F.col("_v") - F.col("mean_amount")), F.col("sd_amount"))
    counts = join_null_safe(_counted(df, by, value), moments, by).groupBy(*by).agg(
        _rows_where(dev > z).alias("n_outliers"))
    return join_null_safe(moments, counts, by, "left").select(
        *by, "n_txns", "mean_amount", "sd_amount",
        F.coalesce(F.col("n_outliers"), F.lit(0)).cast("long").alias("n_outliers"))


def histogram(df: DataFrame, value: str, bins: int = 20) -> DataFrame:
    """Equal-width bins from min to max; [lo, hi), the last bin closed; empty bins kept."""
    spark = df.sparkSession
    vals = df.select(F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    bounds = vals.agg(F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    width = (F.col("_max") - F.col("_min")) / F.lit(float(bins))
    idx = F.least(F.coalesce(F.floor(F.try_divide(F.col("_v") - F.col("_min"), width)), F.lit(0)),
                  F.lit(bins - 1))
    counted = vals.crossJoin(F.broadcast(bounds)).groupBy(idx.cast("int").alias("bin")).agg(
        F.count("*").alias("n"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(bounds))
    grid = grid.select("bin", (F.col("_min") + F.col("bin") * width).alias("lo"),
                       (F.col("_min") + (F.col("bin") + 1) * width).alias("hi"))
    return grid.join(counted, "bin", "left").select(
        "bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def box_stats(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Quartiles, fences and whisker ends (extreme values inside the fences)."""
    by = list(by)
    fences = iqr_fences(df, by, value)
    joined = join_null_safe(_counted(df, by, value), fences.select(*by, "lower_fence", "upper_fence"), by)
    inside = (F.col("_v") >= F.col("lower_fence")) & (F.col("_v") <= F.col("upper_fence"))
    whiskers = joined.groupBy(*by).agg(
        F.min(F.when(inside, F.col("_v"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("_v"))).alias("whisker_high"))
    return join_null_safe(fences, whiskers, by, "left")


def kde(df: DataFrame, value: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max, Scott bandwidth.

    Values are first reduced to (value, count) pairs, so repeated values
    (ratings, rounded amounts) are expanded over the grid once each; the
    densities are then weighted sums per grid point, with partial aggregation.
    """
    vals = df.select(F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    summary = vals.agg(F.count("*").alias("_n"), F.stddev_samp("_v").alias("_sd"),
                       F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    step = F.coalesce(F.try_divide(F.col("_max") - F.col("_min"), F.lit(float(max(points - 1, 1)))),
                      F.lit(0.0))
    h = F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    scalars = summary.select("_n", F.col("_min"), step.alias("_step"), h.alias("_h"))
    weighted = vals.groupBy("_v").agg(F.count("*").alias("_w"))
    grid = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("_i")
    pairs = with_scalar(weighted, scalars).select("_v", "_w", "_n", "_min", "_step", "_h", grid)
    x = F.col("_min") + F.col("_i") * F.col("_step")
    u = (x - F.col("_v")) / F.col("_h")
    dens = F.col("_w") * F.exp(-0.5 * u * u) / (F.col("_h") * F.lit(math.sqrt(2 * math.pi)))
    return pairs.groupBy("_i").agg(F.first(x).alias("x"), (F.sum(dens) / F.first("_n")).alias("density")).select(
        "x", "density")


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair, in one aggregation; NULL for a constant column."""
    cols = list(cols)
    clean = df.select(*cols).dropna()
    aggs = []
    for i, a in enumerate(cols):
        aggs.append(F.stddev_samp(a).alias(f"_sd_{i}"))
        for j in range(i + 1, len(cols)):
            aggs.append(F.covar_samp(a, cols[j]).alias(f"_cv_{i}_{j}"))
    row = clean.agg(*aggs).collect()[0]
    out = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            sd_a, sd_b = row[f"_sd_{i}"], row[f"_sd_{j}"]
            usable = sd_a is not None and sd_b is not None and sd_a > 0 and sd_b > 0
            if not usable:
                r = None
            elif i == j:
                r = 1.0
            else:
                lo, hi = min(i, j), max(i, j)
                cov = row[f"_cv_{lo}_{hi}"]
                r = None if cov is None else max(-1.0, min(1.0, cov / (sd_a * sd_b)))
            out.append((a, b, r))
    return df.sparkSession.createDataFrame(out, "col_a string, col_b string, r double")


def correlated_columns(df: DataFrame, cols: Sequence[str], threshold: float = 0.7) -> DataFrame:
    """Flag a column when any earlier column has |r| above ``threshold``."""
    cols = list(cols)
    pairs = {(a, b): r for a, b, r in correlation_matrix(df, cols).collect()}
    out = []
    for i, c in enumerate(cols):
        earlier = [abs(pairs[(p, c)]) for p in cols[:i] if pairs[(p, c)] is not None]
        best = max(earlier) if earlier else None
        out.append((c, i + 1, best, bool(best is not None and best > threshold)))
    return df.sparkSession.createDataFrame(
        out, "column_name string, position int, max_abs_r_earlier double, flagged boolean")


def gram_matrix(df: DataFrame, cols: Sequence[str]) -> np.ndarray:
    """X'X of the listed columns in one aggregation pass (k x k on the driver)."""
    cols = list(cols)
    aggs = [F.sum(F.col(a).cast("double") * F.col(b).cast("double")).alias(f"_g_{i}_{j}")
            for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    row = df.agg(*aggs).collect()[0]
    k = len(cols)
    g = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            g[i, j] = g[j, i] = row[f"_g_{i}_{j}"] or 0.0
    return g


def uncentred_vif(gram: np.ndarray) -> np.ndarray:
    """VIF_i = 1 / (1 - R2_i) with R2 from a no-intercept fit; infinite for a combination of other columns.

    Columns are scaled to length one first, so that what a fit leaves over can
    be told from rounding whatever their units.  An all-zero column has 1.
    """
    length = np.sqrt(np.diag(gram))
    scaled = gram / np.outer(length, length).clip(np.finfo(float).tiny)
    out = np.ones(len(gram))
    for i in np.flatnonzero(length):
        others = np.delete(np.arange(len(gram)), i)
        fit = np.linalg.lstsq(scaled[np.ix_(others, others)], scaled[others, i], rcond=1e-12)[0]
        left = 1 - scaled[others, i] @ fit
        out[i] = 1 / left if left > 1e-10 else np.inf
    return out


def prune_by_vif(df: DataFrame, cols: Sequence[str], limit: float = 10.0) -> DataFrame:
    """Drop the column with the largest VIF while it exceeds ``limit``."""
    cols = list(cols)
    clean = df.select(*cols).dropna()
    g = gram_matrix(clean, cols)
    remaining = list(range(len(cols)))
    dropped_round: dict[int, int] = {}
    final_vif: dict[int, float] = {}
    rnd = 0
    while remaining:
        rnd += 1
        sub = g[np.ix_(remaining, remaining)]
        vifs = uncentred_vif(sub) if len(remaining) > 1 else np.array([1.0])
        for idx, v in zip(remaining, vifs):
            final_vif[idx] = float(v)
        worst = int(np.argmax(vifs))
        if vifs[worst] > limit:
            dropped_round[remaining[worst]] = rnd
            remaining.pop(worst)
        else:
            break
    rows = [(c, dropped_round.get(i), final_vif.get(i)) for i, c in enumerate(cols)]
    return df.sparkSession.createDataFrame(rows, "column_name string, dropped_round int, final_vif double")


def linear_regression(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Ordinary least squares with an intercept, plus in-sample MAE and MSE.

    The normal equations come from one pass (the Gram matrix of [1, x..., y]);
    the errors from a second pass over the same rows.
    """
    features = list(features)
    clean = df.select(*features, label).dropna().withColumn("_one", F.lit(1.0))
    design = ["_one"] + features
    g = gram_matrix(clean, design + [label])
    k = len(design)
    beta = np.linalg.solve(g[:k, :k], g[:k, k])
    pred = F.lit(float(beta[0]))
    for coef, c in zip(beta[1:], features):
        pred = pred + F.lit(float(coef)) * F.col(c)
    err = clean.select((F.col(label) - pred).alias("_e")).agg(
        F.avg(F.abs("_e")).alias("mae"), F.avg(F.col("_e") * F.col("_e")).alias("mse")).collect()[0]
    rows = [(t, float(b), err["mae"], err["mse"]) for t, b in zip(["intercept"] + features, beta)]
    return df.sparkSession.createDataFrame(rows, "term string, coefficient double, mae double, mse double")


def hash_split(df: DataFrame, key_cols: Sequence[str], train_fraction: float = 0.75):
    """A repeatable train/test split on a hash of key columns (no driver-side sampling)."""
    bucket = F.pmod(F.xxhash64(*key_cols), F.lit(10000)) < int(train_fraction * 10000)
    return df.filter(bucket), df.filter(~bucket)


def profile(df: DataFrame, sample_size: int = 5) -> DataFrame:
    """Per column: distinct non-NULL, NULLs and %, rows with a repeated value, type, samples.

    Values are unpivoted to (column, value-as-text) once; the value counts are
    one grouped aggregation over that long table, so the table is scanned once
    rather than once per column.
    """
    spark = df.sparkSession
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    cols = df.columns
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v"),
                 F.col(c).isNull().alias("isnull")) for c in cols])).alias("kv")).select("kv.*")
    counts = long.groupBy("c", "v", "isnull").agg(F.count("*").alias("k"))
    per_col = counts.groupBy("c").agg(
        F.sum("k").alias("rows"),
        F.count_if(~F.col("isnull")).alias("n_distinct"),
        F.sum(F.when(F.col("isnull"), F.col("k")).otherwise(0)).alias("n_null"),
        F.sum(F.when(F.col("k") > 1, F.col("k")).otherwise(0)).alias("n_repeated"))
    first = Window.partitionBy("c").orderBy("v")
    samples = (counts.filter(~F.col("isnull"))
               .withColumn("_rn", F.row_number().over(first))
               .filter(F.col("_rn") <= sample_size)
               .groupBy("c").agg(F.sort_array(F.collect_list("v")).alias("sample_values")))
    type_rows = spark.createDataFrame([(c, types[c]) for c in cols], "c string, data_type string")
    out = type_rows.join(per_col, "c", "left").join(samples, "c", "left").select(
        F.col("c").alias("column_name"),
        F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
        F.coalesce("n_null", F.lit(0)).cast("long").alias("n_null"),
        F.round(F.try_divide(100.0 * F.col("n_null"), F.col("rows")), 2).alias("null_pct"),
        F.coalesce("n_repeated", F.lit(0)).cast("long").alias("n_repeated"),
        "data_type", "sample_values")
    return out


def assemble(df: DataFrame, cols: Sequence[str], output: str = "features") -> DataFrame:
    """A feature vector column from numeric columns (rows with NULLs skipped)."""
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=list(cols), outputCol=output, handleInvalid="skip").transform(df)


def flag_rate(df: DataFrame, by: Sequence[str] | str, flag: str, amount: str | None = None) -> DataFrame:
    """Flagged rows per group: count, share of rows x100 and, with ``amount``, share of money x100.

    Groups without a flagged row give 0, not NULL.
    """
    from strata.functions.numeric import exact_sum

    by = [by] if isinstance(by, str) else list(by)
    flagged = F.col(flag) == 1
    aggs = [F.count("*").alias("n_rows"), F.count_if(flagged).alias("n_flagged")]
    if amount:
        aggs += [exact_sum(F.when(flagged, F.col(amount))).alias("_fa"), exact_sum(amount).alias("_a")]
    out = df.groupBy(*by).agg(*aggs).withColumn(
        "flag_rate_pct", F.coalesce(F.try_divide(100.0 * F.col("n_flagged"), F.col("n_rows")), F.lit(0.0)))
    if amount:
        out = out.withColumn("flagged_amount_pct", F.coalesce(
            F.try_divide(100.0 * F.coalesce("_fa", F.lit(0.0)), F.col("_a")), F.lit(0.0))).drop("_fa", "_a")
    return out
