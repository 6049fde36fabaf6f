"""Operators over a table of fitted curves (a curve library).

A curve library has one row per segment, model and target with parameters
``alpha, beta, gamma``, fit statistics and a status.  It is small (segments x
families), so these operators join it to larger tables by key and let Spark
broadcast it when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortloss.functions.bands import BANDS
from cohortloss.functions.curves import curve_value, weibull_cdf
from cohortloss.functions.dates import month_range

# Preference among equally good monthly-rate families.
TIE_ORDER = ["weibull", "lognormal", "gompertz"]


def approved(library: DataFrame) -> DataFrame:
    """Curves with status 'ok'."""
    return library.filter(F.col("status") == "ok")


def model_comparison(library: DataFrame) -> DataFrame:
    """Approved curves side by side with explainability and dense rank of R² within segment and target."""
    w = Window.partitionBy("segment", "target").orderBy(F.col("r_squared").desc_nulls_last())
    return approved(library).select(
        "segment", "model", "target", "rmse", "r_squared", "alpha", "beta", "gamma",
        F.when(F.col("model") == "ensemble", F.lit("Medium")).otherwise(F.lit("High")).alias("explainability"),
        F.dense_rank().over(w).cast("int").alias("r2_rank"))


def _tie_rank():
    expr = F.lit(len(TIE_ORDER))
    for i, name in reversed(list(enumerate(TIE_ORDER))):
        expr = F.when(F.col("model") == name, F.lit(i)).otherwise(expr)
    return expr


def best_per_segment(library: DataFrame) -> DataFrame:
    """Each segment's best monthly-rate curve: highest R² above -1, ties by family order."""
    cands = approved(library).filter(
        (F.col("target") == "monthly_rate") & F.col("r_squared").isNotNull()
        & (F.col("r_squared") > -1) & F.col("model").isin(TIE_ORDER))
    w = Window.partitionBy("segment").orderBy(F.col("r_squared").desc(), _tie_rank())
    return (cands.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .select("segment", "model", "alpha", "beta", "gamma", "r_squared"))


def band_dimension(spark: SparkSession, fallback: str = "aggregate") -> DataFrame:
    """The six score bands, each with the segment to fall back on."""
    return spark.createDataFrame([(b, fallback) for b in BANDS], "fico_band string, fallback string")


def best_curve(library: DataFrame, bands: DataFrame) -> DataFrame:
    """Each band's monthly-rate curve, falling back to its ``fallback`` segment."""
    best = best_per_segment(library)
    own = best.select(F.col("segment").alias("fico_band"),
                      *[F.col(c).alias(f"own_{c}") for c in ["model", "alpha", "beta", "gamma", "r_squared"]])
    fb = best.select(F.col("segment").alias("fallback"),
                     *[F.col(c).alias(f"fb_{c}") for c in ["model", "alpha", "beta", "gamma", "r_squared"]])
    j = bands.join(own, "fico_band", "left").join(fb, "fallback", "left")
    has_own = F.col("own_model").isNotNull()
    pick = {c: F.when(has_own, F.col(f"own_{c}")).otherwise(F.col(f"fb_{c}"))
            for c in ["model", "alpha", "beta", "gamma", "r_squared"]}
    out = j.select("fico_band",
                   F.when(has_own, F.col("fico_band")).when(F.col("fb_model").isNotNull(), F.col("fallback"))
                   .alias("source_segment"),
                   *[v.alias(k) for k, v in pick.items()])
    return out.filter(F.col("source_segment").isNotNull())


def evaluate_curves(library: DataFrame, first: int = 1, last: int = 60) -> DataFrame:
    """Every approved curve evaluated on months first..last."""
    rows = approved(library).withColumn("month", F.explode(month_range(F.lit(first), F.lit(last))))
    return rows.select("segment", "model", "target", F.col("month").cast("int").alias("month"),
                       curve_value(F.col("model"), F.col("month"), F.col("alpha"), F.col("beta"), F.col("gamma"))
                       .alias("value"))


def weibull_life_table(library: DataFrame, last: int = 120) -> DataFrame:
    """Density, CDF, survival and hazard of each approved Weibull curve's timing, months 0..last."""
    k, s = F.col("gamma"), F.col("beta")
    rows = approved(library).filter(F.col("model") == "weibull").withColumn(
        "month", F.explode(month_range(F.lit(0), F.lit(last))))
    t = F.col("month").cast("double")
    cdf = weibull_cdf(t, s, k)
    tail = F.exp(-F.pow(t / s, k))
    density = (F.when(t > 0, (k / s) * F.pow(t / s, k - 1) * tail)
               .when(k > 1, F.lit(0.0)).when(k == 1, F.lit(1.0) / s))
    out = rows.select("segment", "target", F.col("month").cast("int").alias("month"),
                      density.alias("density"), cdf.alias("cdf"), (F.lit(1.0) - cdf).alias("survival"))
    return out.withColumn("hazard", F.when(F.col("survival") == 0, F.lit(0.0))
                          .otherwise(F.col("density") / F.col("survival")))


def model_disagreement(library: DataFrame, threshold: float = 0.0005) -> DataFrame:
    """Spread and R²-weighted mean of approved monthly-rate curves per segment and month."""
    vals = evaluate_curves(library.filter(F.col("target") == "monthly_rate")).join(
        approved(library).select("segment", "model", "target", "r_squared"), ["segment", "model", "target"])
    w = F.greatest(F.col("r_squared"), F.lit(0.0))
    out = vals.groupBy("segment", "month").agg(
        F.count(F.lit(1)).alias("n_models"),
        (F.max("value") - F.min("value")).alias("spread"),
        F.sum(w * F.col("value")).alias("_wv"), F.sum(w).alias("_w"), F.avg("value").alias("_mean"))
    return out.select(
        "segment", "month", "n_models", "spread",
        F.when(F.col("_w") > 0, F.col("_wv") / F.col("_w")).otherwise(F.col("_mean")).alias("weighted_value"),
        (F.col("spread") > threshold).alias("disagree"))


def cumulative_weibull(library: DataFrame) -> DataFrame:
    """Approved cumulative Weibull curves per band."""
    return approved(library).filter((F.col("model") == "weibull") & (F.col("target") == "cumulative")).select(
        F.col("segment").alias("fico_band"), "alpha", "beta", "gamma")


def _value_at(month: int):
    return F.col("alpha") * weibull_cdf(F.lit(float(month)), F.col("beta"), F.col("gamma"))


def mix_cgco_at_horizon(mixes: DataFrame, library: DataFrame, month: int = 60) -> DataFrame:
    """Weighted month-``month`` CGCO of each band mix from the cumulative Weibull curves."""
    curves = cumulative_weibull(library).select("fico_band", _value_at(month).alias("_v"))
    j = mixes.join(curves, "fico_band", "left")
    has = F.col("_v").isNotNull()
    return j.groupBy("scenario").agg(
        F.coalesce(F.sum(F.when(has, F.col("weight"))), F.lit(0.0)).alias("covered_weight"),
        F.coalesce(F.sum(F.col("weight") * F.col("_v")), F.lit(0.0)).alias("cgco_60"))


def focus_vintage_forecast(focus: DataFrame, library: DataFrame, month: int = 60) -> DataFrame:
    """Month-``month`` CGCO per focus quarter and band from the band's cumulative Weibull curve.

    Both sides are small by nature: calendar quarters and score bands.
    """
    curves = cumulative_weibull(library).select("fico_band", _value_at(month).alias("cgco_60"))
    return focus.select("vintage_quarter").distinct().crossJoin(curves).select("vintage_quarter", "fico_band", "cgco_60")


def single_point_projection(latest: DataFrame, library: DataFrame) -> DataFrame:
    """Lifetime CGCO of each cohort from its latest observation and the band's Weibull timing."""
    obs = latest.filter(F.col("cgco").isNotNull()).select(
        "vintage_date", "fico_band", F.col("last_month").alias("t"), F.col("cgco").alias("observed"))
    j = obs.join(cumulative_weibull(library), "fico_band")
    cdf = weibull_cdf(F.col("t").cast("double"), F.col("beta"), F.col("gamma"))
    return j.select("vintage_date", "fico_band", F.col("t").cast("int").alias("t"), "observed",
                    cdf.alias("cdf_t")).withColumn(
        "ultimate", F.when(F.col("cdf_t") == 0, F.lit(0.0)).otherwise(F.col("observed") / F.col("cdf_t")))


def cgco_grid_forecast(matrix: DataFrame, latest: DataFrame, library: DataFrame, interval: int = 6, max_month: int = 96) -> DataFrame:
    """The vintage by month grid of CGCO, completed with forecasts behind each vintage's last month.

    ``matrix`` holds the observed cells and ``latest`` each cohort's last month and CGCO.  Every band goes on from its own last point along
    its cumulative Weibull curve; the grid shows the plain mean of the bands that have both.
    """
    def at(month):
        return F.col("alpha") * weibull_cdf(month.cast("double"), F.col("beta"), F.col("gamma"))

    bands = latest.withColumn("_seen", F.max("last_month").over(Window.partitionBy("vintage_date")))
    bands = bands.where("cgco is not null").join(cumulative_weibull(library), "fico_band")
    months = F.filter(F.sequence(F.lit(interval), F.lit(max_month), F.lit(interval)), lambda m: m > F.col("_seen"))
    ahead = bands.withColumn("seasoning_month", F.explode(months))
    value = F.col("cgco") + at(F.col("seasoning_month")) - at(F.col("last_month"))
    forecast = ahead.groupBy("vintage_date", "seasoning_month").agg(F.count(F.lit(1)).alias("band_count"), F.round(F.avg(value), 10).alias("mean_cgco"))
    columns = ["vintage_date", "seasoning_month", "is_forecast", "band_count", "mean_cgco"]
    return matrix.withColumn("is_forecast", F.lit(False)).select(columns).union(forecast.withColumn("is_forecast", F.lit(True)).select(columns))
