"""Exponential smoothing with fixed parameters, as Spark folds over each node's series.

Each node's series is gathered into one array ordered by day (its length is bounded by
the calendar, not by the feed) and folded with Spark's ``aggregate`` higher-order
function, so the recursion runs in the JVM with no Python worker. The state after the
last day is the model; ``forecast`` turns it into point forecasts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The model table shared by every fit: parameters that a form does not use are null.
MODEL_SCHEMA = T.StructType([
    T.StructField("unique_id", T.StringType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("model", T.StringType()),
    T.StructField("alpha", T.DoubleType()),
    T.StructField("beta", T.DoubleType()),
    T.StructField("gamma", T.DoubleType()),
    T.StructField("phi", T.DoubleType()),
    T.StructField("last_level", T.DoubleType()),
    T.StructField("last_slope", T.DoubleType()),
    T.StructField("season", T.ArrayType(T.DoubleType())),
    T.StructField("aicc", T.DoubleType()),
    T.StructField("n_obs", T.IntegerType()),
    T.StructField("last_ds", T.DateType()),
    T.StructField("series_digest", T.StringType()),
    T.StructField("backtest_mae", T.DoubleType()),
])
MODEL_COLUMNS = [f.name for f in MODEL_SCHEMA.fields]


def ordered_values(series: DataFrame, carry: tuple[str, ...] = ("depth",)) -> DataFrame:
    """One row per node: ``ys``, its values in day order, with n_obs, first_ds and last_ds.

    ``series_digest`` tells whether a node's days or values have changed since a model was
    fitted. Rows that already have ``ys`` are returned as they are.
    """
    if "ys" in series.columns:
        return series
    carried = [F.first(c).alias(c) for c in carry if c in series.columns]
    grouped = series.groupBy("unique_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("ds"), F.col("y").cast("double").alias("y")))).alias("_pts"),
        *carried)
    return grouped.select(
        "unique_id", *[c for c in carry if c in series.columns],
        F.transform("_pts", lambda p: p["y"]).alias("ys"),
        F.size("_pts").cast("int").alias("n_obs"),
        F.col("_pts")[0]["ds"].alias("first_ds"),
        F.element_at("_pts", -1)["ds"].alias("last_ds"),
        F.concat(F.hex(F.xxhash64("_pts")), F.hex(F.xxhash64(F.lit(1), "_pts"))).alias("series_digest"))


def by_depth(values: Mapping[int, float] | float, depth: Column | None = None) -> Column:
    """A parameter column: one value for all nodes, or a value per depth."""
    if not isinstance(values, Mapping):
        return F.lit(float(values))
    depth = F.col("depth") if depth is None else depth
    expr = None
    for d, v in sorted(values.items()):
        expr = (F.when(depth == F.lit(d), F.lit(float(v))) if expr is None
                else expr.when(depth == F.lit(d), F.lit(float(v))))
    return expr.otherwise(F.raise_error(F.lit("no smoothing weight for this depth")))


def _model_frame(df: DataFrame, model: str, **cols: Column) -> DataFrame:
    out = []
    for f in MODEL_SCHEMA.fields:
        if f.name in cols:
            out.append(cols[f.name].cast(f.dataType).alias(f.name))
        elif f.name == "model":
            out.append(F.lit(model).alias("model"))
        elif f.name in df.columns:
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*out)


def fit_level(series: DataFrame, alpha: Mapping[int, float] | float) -> DataFrame:
    """Level-only model 'A,N,N' with fixed weight(s): the level starts at the first day's
    value and each day becomes ``level + alpha * (y - level)``."""
    arr = ordered_values(series).withColumn("alpha", by_depth(alpha))
    level = F.aggregate("ys", F.col("ys")[0], lambda acc, y: acc + F.col("alpha") * (y - acc))
    return _model_frame(arr, "A,N,N", last_level=level)


def fit_damped(series: DataFrame, alpha: float, beta: float, phi: float) -> DataFrame:
    """Damped additive trend 'A,Ad,N' with fixed parameters; level starts at the first
    value, slope at 0; each day ``q = level + phi*slope``, ``e = y - q``, level
    ``q + alpha*e``, slope ``phi*slope + beta*e``."""
    a, b, p = F.lit(float(alpha)), F.lit(float(beta)), F.lit(float(phi))
    arr = ordered_values(series)
    start = F.struct(F.col("ys")[0].alias("l"), F.lit(0.0).alias("b"))

    def step(s, y):
        q = s["l"] + p * s["b"]
        return F.struct((q + a * (y - q)).alias("l"), (p * s["b"] + b * (y - q)).alias("b"))

    state = F.aggregate("ys", start, step)
    return _model_frame(arr, "A,Ad,N", alpha=a, beta=b, phi=p,
                        last_level=state["l"], last_slope=state["b"])


def fit_seasonal(series: DataFrame, alpha: Mapping[int, float] | float, gamma: float, m: int = 30) -> DataFrame:
    """Additive season 'A,N,A' with fixed parameters and season length ``m``.

    The level starts at the mean of the first m values and day j's seasonal state at
    ``y_j - mean``. Each day t: ``e = y - (level + s_t)``, level ``+ alpha*e``, and day
    t + m gets ``s_t + gamma*e``. The states are kept as a ring whose head belongs to the
    next day, so the final ring is the season of the m days after the last one.
    """
    a, g = F.col("alpha"), F.lit(float(gamma))
    arr = ordered_values(series).withColumn("alpha", by_depth(alpha))
    head = F.slice("ys", 1, m)
    mean = F.aggregate(head, F.lit(0.0), lambda acc, y: acc + y) / F.size(head)
    start = F.struct(mean.alias("l"), F.transform(head, lambda y: y - mean).alias("s"))

    def step(st, y):
        s0 = st["s"][0]
        e = y - (st["l"] + s0)
        return F.struct((st["l"] + a * e).alias("l"),
                        F.concat(F.slice(st["s"], 2, m - 1), F.array(s0 + g * e)).alias("s"))

    state = F.aggregate("ys", start, step)
    return _model_frame(arr, "A,N,A", alpha=a, gamma=g, last_level=state["l"], season=state["s"])


def forecast(models: DataFrame, h: int = 30, grain: str = "day") -> DataFrame:
    """Point forecasts for days last_ds + 1 ... last_ds + h of every model: unique_id, ds, y_hat.

    With the ``grain`` 'month' a step is a month instead of a day.

    ``q = last_level + (phi + ... + phi^k) * last_slope`` (slope 0 and phi 1 when absent);
    the season element ``(k - 1) mod m`` is added, or multiplied in for a multiplicative
    season. A narrow projection: no shuffle.
    """
    if h < 1:
        raise ValueError(f"horizon must be at least 1, got {h}")
    cols = set(models.columns)
    slope = F.coalesce(F.col("last_slope"), F.lit(0.0)) if "last_slope" in cols else F.lit(0.0)
    phi = F.coalesce(F.col("phi"), F.lit(1.0)) if "phi" in cols else F.lit(1.0)
    season = F.col("season") if "season" in cols else F.lit(None).cast("array<double>")
    model = F.col("model") if "model" in cols else F.lit("A,N,N")
    k = F.col("_k")
    damp_sum = F.when(phi == F.lit(1.0), k.cast("double")).otherwise(
        phi * (F.lit(1.0) - F.pow(phi, k)) / (F.lit(1.0) - phi))
    q = F.col("last_level") + damp_sum * slope
    m = F.size(season)
    s = F.when(season.isNull() | (m <= 0), F.lit(None).cast("double")).otherwise(
        F.element_at(season, F.pmod(k - 1, m) + 1))
    multiplicative = F.substring_index(model, ",", -1) == F.lit("M")
    y_hat = (F.when(s.isNull(), q).when(multiplicative, q * s).otherwise(q + s))
    steps = models.select("*", F.explode(F.sequence(F.lit(1), F.lit(h))).alias("_k"))
    later = {"day": F.date_add, "month": F.add_months}[grain]
    return steps.select("unique_id", later("last_ds", k).alias("ds"), y_hat.alias("y_hat"))


def naive_forecast(series: DataFrame, h: int = 30) -> DataFrame:
    """Repeat each node's value on its last day for the next h days."""
    last = (series.groupBy("unique_id")
            .agg(F.max_by("y", "ds").alias("last_level"), F.max("ds").alias("last_ds")))
    return forecast(last.select("unique_id", "last_level", "last_ds"), h)
