"""Completing immature loss curves from the development of older vintages.

Input is a loss-curve table: one row per segment, vintage and month on book
(``mob``) with the cumulative loss rate and the originated volume.  Every
operator here works per segment and vintage, so work spreads across however
many segments the book has; windows are keyed by (segment, vintage) and hold
at most one row per month on book.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

CURVE = ["segment", "vintage"]


def clean_curves(curves: DataFrame) -> DataFrame:
    """Exact repeats once, null losses dropped, repeated points averaged."""
    pts = curves.filter(F.col("cum_loss").isNotNull()).distinct()
    return pts.groupBy(*CURVE, "mob").agg(
        F.avg("cum_loss").alias("cum_loss"), F.avg("loan_volume").alias("loan_volume"))


def latest_points(curves: DataFrame) -> DataFrame:
    """Per curve: the largest month on book and the loss there."""
    return curves.groupBy(*CURVE).agg(
        F.max("mob").alias("observed_mob"), F.max_by("cum_loss", "mob").alias("observed_cum_loss"))


def development_pattern(curves: DataFrame, max_month: int = 60) -> DataFrame:
    """Typical cumulative curve per segment over vintages observed through ``max_month``.

    ``increment`` is the step from the previous month (0 if that month has no
    value); ``share`` is the typical value over its value at ``max_month``.
    """
    mature = curves.filter(F.col("mob") == max_month).select(*CURVE)
    pts = curves.filter(F.col("mob") <= max_month).join(mature, CURVE, "left_semi")
    typical = pts.groupBy("segment", "mob").agg(
        F.count(F.lit(1)).alias("vintage_count"), F.avg("cum_loss").alias("typical_cum_loss"))
    w = Window.partitionBy("segment").orderBy("mob")
    prev = F.lag("typical_cum_loss").over(w)
    prev_mob = F.lag("mob").over(w)
    out = typical.withColumn(
        "increment", F.col("typical_cum_loss") - F.when(prev_mob == F.col("mob") - 1, prev).otherwise(F.lit(0.0)))
    at_end = F.max(F.when(F.col("mob") == max_month, F.col("typical_cum_loss"))).over(Window.partitionBy("segment"))
    return out.withColumn("share", F.when(at_end > 0, F.col("typical_cum_loss") / at_end)).select(
        "segment", "mob", "vintage_count", "typical_cum_loss", "increment", "share")


def scaling_estimate(curves: DataFrame, pattern: DataFrame, max_month: int = 60) -> DataFrame:
    """Ultimate loss = latest loss / typical share reached at that age."""
    obs = latest_points(curves)
    shares = pattern.select("segment", F.col("mob").alias("observed_mob"), F.col("share").alias("_share"))
    j = obs.join(shares, ["segment", "observed_mob"], "left")
    share = F.when(F.col("observed_mob") >= max_month, F.lit(1.0)).otherwise(F.col("_share"))
    return j.select(*CURVE, "observed_mob", "observed_cum_loss", share.alias("share")).withColumn(
        "ultimate", F.when(F.col("share") != 0, F.col("observed_cum_loss") / F.col("share")))


def additive_estimate(curves: DataFrame, pattern: DataFrame, max_month: int = 60) -> DataFrame:
    """Ultimate loss = latest loss + typical increments still to come up to ``max_month``.

    A range join on segment: each curve meets at most ``max_month`` pattern rows.
    """
    obs = latest_points(curves)
    inc = pattern.select(F.col("segment").alias("_seg"), F.col("mob").alias("_mob"), "increment")
    cond = ((obs.segment == inc._seg) & (inc._mob > obs.observed_mob) & (inc._mob <= max_month))
    j = obs.join(inc, cond, "left").groupBy(*CURVE, "observed_mob", "observed_cum_loss").agg(
        F.coalesce(F.sum("increment"), F.lit(0.0)).alias("_rest"))
    return j.select(*CURVE, "observed_mob", "observed_cum_loss",
                    (F.col("observed_cum_loss") + F.col("_rest")).alias("ultimate"))


def compare_estimates(scaling: DataFrame, additive: DataFrame) -> DataFrame:
    """Scaling and additive ultimates side by side."""
    a = additive.select(*CURVE, F.col("ultimate").alias("additive_ultimate"))
    j = scaling.select(*CURVE, "observed_mob", "observed_cum_loss", F.col("ultimate").alias("scaling_ultimate")).join(
        a, CURVE)
    return j.withColumn("difference", F.col("scaling_ultimate") - F.col("additive_ultimate"))


def curve_maturity(curves: DataFrame, threshold: float = 0.005, window: int = 3) -> DataFrame:
    """Mature when each of the last ``window`` relative month-to-month changes is below ``threshold``."""
    order = Window.partitionBy(*CURVE).orderBy("mob")
    back = Window.partitionBy(*CURVE).orderBy(F.col("mob").desc())
    y = F.col("cum_loss")
    df = curves.select(*CURVE, "mob", "cum_loss",
                       F.abs((y - F.lag(y).over(order)) / (y + F.lit(1e-8))).alias("_change"),
                       F.row_number().over(back).alias("_back"))
    out = df.groupBy(*CURVE).agg(
        F.count(F.lit(1)).cast("int").alias("n_points"),
        F.max(F.when(F.col("_back") <= window, F.col("_change"))).alias("_worst"))
    mature = (F.col("n_points") - 1 >= window) & F.coalesce(F.col("_worst") < threshold, F.lit(False))
    return out.select(*CURVE, "n_points", mature.alias("mature"))


def training_vintages(curves: DataFrame, maturity: DataFrame, min_obs: int = 6) -> DataFrame:
    """Curves a model learns from: mature ones, or those with at least ``min_obs`` points."""
    vol = curves.groupBy(*CURVE).agg(F.min_by("loan_volume", "mob").alias("first_volume"))
    out = maturity.join(vol, CURVE, "left").withColumn("enough_data", F.col("n_points") >= min_obs)
    return out.select(*CURVE, "n_points", "mature", "enough_data", "first_volume",
                      (F.col("mature") | F.col("enough_data")).alias("selected"))


def decompose_curves(curves: DataFrame, min_points: int = 12) -> DataFrame:
    """Terminal loss and shape relative to it, by position, for curves with enough points."""
    w = Window.partitionBy(*CURVE)
    order = Window.partitionBy(*CURVE).orderBy("mob")
    df = curves.select(*CURVE, "mob", "cum_loss",
                       F.count(F.lit(1)).over(w).alias("_n"),
                       F.max_by("cum_loss", "mob").over(w).alias("terminal"),
                       F.row_number().over(order).cast("int").alias("position"))
    df = df.filter(F.col("_n") >= min_points)
    return df.select(*CURVE, "position", "mob", "terminal",
                     F.when(F.col("terminal") > 0, F.col("cum_loss") / F.col("terminal"))
                     .otherwise(F.lit(0.0)).alias("shape"))


def vintage_features(curves: DataFrame, profiles: DataFrame, early_mob: int = 3) -> DataFrame:
    """Early-life features per curve: loss by ``early_mob``, first volume, mean score and debt-to-income."""
    feats = curves.groupBy(*CURVE).agg(
        F.max(F.when(F.col("mob") <= early_mob, F.col("cum_loss"))).alias("mob_3_loss"),
        F.min("mob").alias("_first_mob"),
        F.min_by("loan_volume", "mob").alias("first_volume")).filter(F.col("_first_mob") <= early_mob)
    prof = profiles.select(*CURVE, "fico_avg", "dti_avg").distinct()
    return feats.join(prof, CURVE, "left").select(*CURVE, "mob_3_loss", "first_volume", "fico_avg", "dti_avg")


# --- ARIMA(1,1,0) by exact likelihood ----------------------------------------

def ar1_objective(phi: np.ndarray, a, b, c, m) -> np.ndarray:
    """m ln(A - 2 phi B + phi^2 C) - ln(1 - phi^2), the negative log-likelihood up to constants."""
    q = a - 2.0 * phi * b + phi * phi * c
    with np.errstate(divide="ignore", invalid="ignore"):
        return m * np.log(q) - np.log(1.0 - phi * phi)


def solve_ar1(a: np.ndarray, b: np.ndarray, c: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Minimiser of ``ar1_objective`` over (-1, 1) for each row; 0 where A = 0.

    A coarse grid brackets the minimum, then golden-section search narrows the
    bracket to machine precision.  Rows are independent, so this vectorises
    over a whole Arrow batch.
    """
    a, b, c, m = (np.asarray(v, dtype=float)[:, None] for v in (a, b, c, m))
    grid = np.linspace(-0.999999, 0.999999, 401)[None, :]
    vals = ar1_objective(grid, a, b, c, m)
    vals = np.where(np.isfinite(vals), vals, np.inf)
    i = np.argmin(vals, axis=1)
    step = grid[0, 1] - grid[0, 0]
    lo = np.clip(grid[0, i] - step, -0.9999999, 0.9999999)
    hi = np.clip(grid[0, i] + step, -0.9999999, 0.9999999)
    a, b, c, m = (v[:, 0] for v in (a, b, c, m))
    g = (np.sqrt(5.0) - 1.0) / 2.0
    for _ in range(80):
        x1 = hi - g * (hi - lo)
        x2 = lo + g * (hi - lo)
        f1 = ar1_objective(x1, a, b, c, m)
        f2 = ar1_objective(x2, a, b, c, m)
        left = f1 <= f2
        hi = np.where(left, x2, hi)
        lo = np.where(left, lo, x1)
    phi = (lo + hi) / 2.0
    return np.where(a > 0, phi, 0.0)


@pandas_udf(DoubleType())
def _ar1_phi(a: pd.Series, b: pd.Series, c: pd.Series, m: pd.Series) -> pd.Series:
    return pd.Series(solve_ar1(a.to_numpy(), b.to_numpy(), c.to_numpy(), m.to_numpy()))


def forecast_arima(curves: DataFrame, horizon: int = 60, min_obs: int = 6) -> DataFrame:
    """Extend each curve to ``horizon`` points with a zero-mean AR(1) on its first differences.

    The sufficient statistics A, B, C are window aggregates in Spark; only the
    one-dimensional likelihood minimisation runs in a vectorised pandas UDF,
    one value per curve.
    """
    order = Window.partitionBy(*CURVE).orderBy("mob")
    y = F.col("cum_loss")
    pts = curves.select(*CURVE, "mob", "cum_loss", F.row_number().over(order).alias("position"))
    pts = pts.withColumn("_d", y - F.lag(y).over(order))
    pts = pts.withColumn("_dprev", F.lag("_d").over(order))
    stats = pts.groupBy(*CURVE).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("_d") * F.col("_d")).alias("_A"),
        F.sum(F.col("_d") * F.col("_dprev")).alias("_B"),
        F.max_by("_d", "position").alias("_dn"),
        F.max(F.when(F.col("position") == 2, F.col("_d"))).alias("_d2"),
        F.max_by("cum_loss", "position").alias("_yn"),
    ).filter(F.col("_n") >= min_obs)
    stats = stats.withColumn("_C", F.col("_A") - F.col("_d2") * F.col("_d2") - F.col("_dn") * F.col("_dn"))
    stats = stats.withColumn("phi", _ar1_phi(F.col("_A"), F.col("_B"), F.col("_C"), (F.col("_n") - 1).cast("double")))
    observed = pts.join(stats.select(*CURVE, "phi"), CURVE).select(
        *CURVE, F.col("position").cast("int").alias("position"), F.col("cum_loss").alias("value"),
        F.lit(False).alias("is_forecast"), "phi")
    future = stats.filter(F.col("_n") < horizon).withColumn(
        "position", F.explode(F.sequence(F.col("_n") + 1, F.lit(horizon))))
    h = (F.col("position") - F.col("_n")).cast("double")
    phi = F.col("phi")
    growth = F.when(phi == 1.0, h).otherwise(phi * (F.lit(1.0) - F.pow(phi, h)) / (F.lit(1.0) - phi))
    future = future.select(*CURVE, F.col("position").cast("int").alias("position"),
                           (F.col("_yn") + F.col("_dn") * growth).alias("value"),
                           F.lit(True).alias("is_forecast"), "phi")
    return observed.unionByName(future)


def actual_plus_forecast(curves: DataFrame, extended: DataFrame) -> DataFrame:
    """Actual losses up to each curve's last observed month, then its forecast, labelled by ``kind``."""
    last = curves.groupBy(*CURVE).agg(F.max("mob").alias("_last"))
    actual = curves.select(*CURVE, "mob", F.col("cum_loss").alias("value"), F.lit("actual").alias("kind"))
    fc = extended.join(last, CURVE).filter(F.col("mob") > F.col("_last")).select(
        *CURVE, "mob", F.col("forecast").alias("value"), F.lit("forecast").alias("kind"))
    return actual.unionByName(fc)
