"""Terminal-loss models: boosted trees on early-life features, and shape forecasts.

A curve is split into its terminal loss and its shape relative to that
terminal (``develop.decompose_curves``).  A gradient-boosted tree model learns
the terminal from early-life features; a new curve's forecast is its
predicted terminal times the segment's mean shape at each position.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["mob_3_loss", "first_volume", "fico_avg", "dti_avg"]
CURVE = ["segment", "vintage"]


def training_table(features: DataFrame, decomposed: DataFrame) -> DataFrame:
    """Features joined to each long curve's terminal loss, with a stable 80/20 split flag."""
    terminal = decomposed.select(*CURVE, "terminal").distinct()
    j = features.join(terminal, CURVE)
    # A hash of the curve key, not rand(): the split is the same on every run and cluster.
    bucket = F.pmod(F.xxhash64(*CURVE, F.lit(42)), F.lit(10))
    return j.withColumn("is_holdout", bucket >= 8)


def terminal_model_pipeline(trees: int = 100, depth: int = 4, rate: float = 0.1, seed: int = 42) -> Pipeline:
    """Median imputation of missing features, assembly, then boosted trees."""
    filled = [f"{c}_f" for c in FEATURES]
    return Pipeline(stages=[
        Imputer(inputCols=FEATURES, outputCols=filled, strategy="median"),
        VectorAssembler(inputCols=filled, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="terminal", maxIter=trees, maxDepth=depth,
                     stepSize=rate, seed=seed),
    ])


def train_terminal_model(table: DataFrame, trees: int = 100, depth: int = 4, rate: float = 0.1):
    """Fit on the training split; return (model, per-split error table).

    The error table has, per split, the row count, the model's RMSE and the
    RMSE of predicting the training mean, the yardstick the model must beat.
    """
    train = table.filter(~F.col("is_holdout"))
    model = terminal_model_pipeline(trees, depth, rate).fit(train)
    mean = train.agg(F.avg("terminal").alias("_mean"))
    scored = model.transform(table).crossJoin(F.broadcast(mean))
    err = scored.groupBy(F.when(F.col("is_holdout"), F.lit("holdout")).otherwise(F.lit("train")).alias("split")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg((F.col("prediction") - F.col("terminal")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.col("_mean") - F.col("terminal")) ** 2)).alias("mean_baseline_rmse"))
    return model, err


def mean_shape(decomposed: DataFrame) -> DataFrame:
    """Mean shape per segment and position."""
    return decomposed.groupBy("segment", "position").agg(F.avg("shape").alias("mean_shape"))


def forecast_from_shape(terminals: DataFrame, shapes: DataFrame) -> DataFrame:
    """Each curve's terminal (column ``predicted_terminal``) times its segment's mean shape per position.

    Positions without a mean shape are skipped.  Any table of terminals works,
    whether predicted by a model or supplied.
    """
    j = terminals.select(*CURVE, "predicted_terminal").join(shapes, "segment")
    return j.select(*CURVE, F.col("position").cast("int").alias("position"), "predicted_terminal", "mean_shape",
                    (F.col("predicted_terminal") * F.col("mean_shape")).alias("forecast"))
