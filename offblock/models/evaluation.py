"""Model evaluation metrics. All metrics take scored examples and weight them by ``copies``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from offblock.functions.scores import log_loss
from offblock.models.features import TEST, TRAIN
from offblock.workspace import checkpoint

# Confusion matrix cells as (label, prediction); delayed is the positive class.
OUTCOMES = {"tp": (1, 1), "tn": (0, 0), "fp": (0, 1), "fn": (1, 0)}

_PROBABILITY_BANDS = 1024


def _has_outcome(name: str) -> Column:
    label, prediction = OUTCOMES[name]
    return (col("label") == label) & (col("prediction") == prediction)


def tag_outcome(scored: DataFrame) -> DataFrame:
    """Add an ``outcome`` column: 'TP', 'TN', 'FP' or 'FN', or null if there is no prediction."""
    tags = [when(_has_outcome(name), name.upper()) for name in OUTCOMES]
    return scored.withColumn("outcome", coalesce(*tags))


def count_flights(condition: Column | bool = True) -> Column:
    """Return an aggregate that counts the flights matching ``condition``."""
    return zeroifnull(F.sum(when(lit(condition), col("copies"))))


def mean_over_flights(value: Column, condition: Column | bool = True) -> Column:
    """Return an aggregate that averages non-null ``value`` over flights matching ``condition``."""
    weighted_sum = F.sum(when(lit(condition), value * col("copies")))
    return try_divide(weighted_sum, count_flights(value.isNotNull() & condition))


def mean_log_loss(condition: Column | bool = True) -> Column:
    """Return an aggregate for the mean log loss (natural log) of flights matching ``condition``."""
    return mean_over_flights(log_loss(col("margin"), col("label")), condition)


def confusion_counts(condition: Column | bool = True) -> list[Column]:
    """Return the ``tp``, ``tn``, ``fp`` and ``fn`` aggregates; missing outcomes count as 0."""
    return [
        count_flights(_has_outcome(name) & condition).alias(name) for name in OUTCOMES
    ]


def with_accuracy(counts: DataFrame) -> DataFrame:
    """Insert ``accuracy`` right after the confusion counts, using 0 if there are no predictions."""
    correct = col("tp") + col("tn")
    accuracy = zeroifnull(try_divide(correct, correct + col("fp") + col("fn")))
    end = counts.columns.index("fn") + 1
    return counts.select(
        *counts.columns[:end], accuracy.alias("accuracy"), *counts.columns[end:]
    )


def accuracy_by(scored: DataFrame, group_col: str) -> DataFrame:
    """Compute confusion counts and accuracy per group, plus a grand total row with a null group."""
    per_group = scored.groupBy(group_col).agg(*confusion_counts())
    overall = per_group.agg(*(zeroifnull(F.sum(name)).alias(name) for name in OUTCOMES))
    return with_accuracy(per_group.unionByName(overall, allowMissingColumns=True))


def holdout_report(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report train and test split sizes, training log loss and test accuracy."""
    is_train = col("split_name") == TRAIN
    is_test = col("split_name") == TEST
    counts = scored.groupBy(*by).agg(
        count_flights().alias("num_flights"),
        count_flights(col("label") == 1).alias("num_delayed"),
        count_flights(is_train).alias("train_rows"),
        count_flights(is_test).alias("test_rows"),
        *confusion_counts(is_test),
        mean_log_loss(is_train).alias("train_log_loss"),
    )
    return with_accuracy(counts)


def calibration(scored: DataFrame, bins: int) -> DataFrame:
    """Compute the mean predicted probability and observed delay rate per equal-width bin."""
    probability = col("probability")
    lower_edge = least(floor(probability * bins), lit(bins - 1)) / bins
    return scored.groupBy(lower_edge.alias("min_probability")).agg(
        count_flights().alias("num_flights"),
        mean_over_flights(probability).alias("avg_probability"),
        mean_over_flights(col("label")).alias("delayed_share"),
    )


def _cumulative_counts_by_score(
    scored: DataFrame, score_col: str, by: Sequence[str]
) -> DataFrame:
    """Count delayed and on-time flights at each distinct score, at or above it, and in total.

    The cumulative sums are exact but avoid moving all rows to a single partition: they are computed
    within probability bands, then offset by the totals of the higher bands.
    """
    delayed = col("label") == 1
    score_counts = checkpoint(
        scored.withColumn("band", floor(col("probability") * _PROBABILITY_BANDS))
        .groupBy(*by, "band", score_col)
        .agg(
            count_flights(delayed).alias("delayed"),
            count_flights(~delayed).alias("punctual"),
        )
    )
    aliases = {"delayed": "tp", "punctual": "fp"}
    all_bands = Window.partitionBy(*by)
    bands_desc = all_bands.orderBy(desc("band"))
    band_offsets = (
        score_counts.groupBy(*by, "band")
        .agg(*(F.sum(name).alias(name) for name in aliases))
        .select(
            *by,
            "band",
            *(F.sum(name).over(all_bands).alias(f"all_{name}") for name in aliases),
            *(
                (F.sum(name).over(bands_desc) - col(name)).alias(aliases[name])
                for name in aliases
            ),
        )
    )
    within_band = Window.partitionBy(*by, "band").orderBy(desc(score_col))
    return score_counts.join(band_offsets, [*by, "band"]).withColumns(
        {
            alias: col(alias) + F.sum(name).over(within_band)
            for name, alias in aliases.items()
        }
    )


def _auc() -> Column:
    """Return the fraction of (delayed, on-time) pairs ranked correctly, counting ties as half."""
    concordant_pairs = F.sum(col("punctual") * (col("tp") - col("delayed") / 2))
    total_pairs = F.max(col("all_delayed").cast("double") * col("all_punctual"))
    return try_divide(concordant_pairs, total_pairs).alias("auc")


def area_under_roc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The exact ``auc`` of the probabilities, ties counting half; null with only one label."""
    return (
        _cumulative_counts_by_score(scored, "probability", by).groupBy(*by).agg(_auc())
    )


def threshold_curve(scored: DataFrame) -> DataFrame:
    """Compute precision, recall and false positive rate at each distinct margin, plus ROC AUC."""
    cumulative_counts = _cumulative_counts_by_score(scored, "margin", by=())
    return cumulative_counts.select(
        col("margin").alias("min_margin"),
        "tp",
        "fp",
        (col("tp") / (col("tp") + col("fp"))).alias("precision_rate"),
        try_divide("tp", "all_delayed").alias("recall_rate"),
        try_divide("fp", "all_punctual").alias("false_alarm_rate"),
        cumulative_counts.agg(_auc()).scalar().alias("auc"),
    )
