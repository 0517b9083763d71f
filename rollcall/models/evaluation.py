"""Holdout splits and evaluation metrics."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.skew import with_running_total


class Evaluation(NamedTuple):
    """A model's predictions and a single row of metrics computed on the holdout set."""

    predictions: DataFrame
    metrics: DataFrame


def is_held_out(n_folds: int, *key: str) -> Column:
    """Flag a deterministic holdout set: rows whose ``key`` columns sum to a multiple of ``n_folds``."""
    return sum(F.pmod(name, F.lit(n_folds)) for name in key) % n_folds == 0


def accuracy(
    predictions: DataFrame, label_col: str, prediction_col: str, baseline: Column
) -> DataFrame:
    """Compute model and ``baseline`` accuracy over the rows where ``label_col`` is not null."""
    return predictions.filter(F.isnotnull(label_col)).agg(
        F.count("*").alias("n_held_out"),
        F.avg((F.col(prediction_col) == F.col(label_col)).cast("int")).alias(
            "accuracy"
        ),
        F.avg((baseline == F.col(label_col)).cast("int")).alias("baseline_accuracy"),
    )


def area_under_roc(predictions: DataFrame, label_col: str) -> DataFrame:
    """Compute the exact ROC AUC from the ``probability`` column. The AUC is null unless both classes are present."""
    class_counts = predictions.groupBy("probability").agg(
        F.count_if(label_col).cast("double").alias("positives"),
        F.count_if(~F.col(label_col)).alias("negatives"),
    )
    negatives_below = F.col("running_total") - F.col("negatives") / 2
    concordant_pairs = F.sum(F.col("positives") * negatives_below)
    total_pairs = F.sum("positives") * F.sum("negatives")
    return with_running_total(class_counts, [], ["probability"], "negatives").agg(
        F.zeroifnull(F.sum("positives") + F.sum("negatives"))
        .cast("bigint")
        .alias("n_held_out"),
        F.try_divide(concordant_pairs, total_pairs).alias("area_under_roc"),
    )
