"""Predict the probability that a user exceeds two hours in a day, based on prior activity."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    exp,
    explode,
    greatest,
    lead,
    least,
    lit,
    log,
    log1p,
    sequence,
    unix_date,
    when,
)

from staywatch.operators.reports import daily_totals
from staywatch.rules import HEAVY_MINUTES, SEGMENT
from staywatch.sources.storage import materialize
from staywatch.sources.tables import read_table

_TARGET_DAYS = 7
TRAINING_DAYS = 56
_FEATURES = [
    "heavy_days",
    "heavy_rate",
    "active_rate",
    "usual_load",
    "heavy_last_week",
    "load_last_week",
]


def _fill_missing_days(
    user_days: DataFrame, first_day: int, last_day: int
) -> DataFrame:
    """Add a row with a null total for each missing day in the range after a user's first active day."""
    user_window = Window.partitionBy("name").orderBy("day_no")
    day = col("day_no")
    gap_start = greatest(day + 1, lit(first_day))
    gap_end = col("next_day") - 1
    filled_days = when(
        gap_start <= gap_end, array_prepend(sequence(gap_start, gap_end), day)
    ).otherwise(array(day))
    return (
        user_days.withColumn(
            "next_day", lead("day_no", default=last_day + 1).over(user_window)
        )
        .withColumn("filled_day", explode(filled_days))
        .select(
            "name",
            col("filled_day").alias("day_no"),
            when(col("filled_day") == day, col("total_stay_time")).alias(
                "total_stay_time"
            ),
        )
    )


def _build_labelled_examples(
    user_days: DataFrame, first_day: int, last_day: int, threshold: int
) -> DataFrame:
    """Build one labelled example per user and day in the range. Features use only prior days to avoid leakage."""
    total = col("total_stay_time")
    is_heavy = coalesce(total > threshold, lit(False))
    # Scale time online by the threshold and clip it so that a single outlier cannot dominate.
    scaled_time = least(greatest(total, lit(0)), lit(2 * threshold)) / threshold
    user_window = Window.partitionBy("name").orderBy("day_no")
    history_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_week_window = user_window.rangeBetween(-7, -1)
    tenure_days = col("day_no") - F.min("day_no").over(history_window)
    heavy_days = count_if(is_heavy).over(history_window)
    examples = _fill_missing_days(user_days, first_day, last_day).select(
        "name",
        "day_no",
        is_heavy.alias("was_heavy"),
        log1p(heavy_days).alias("heavy_days"),
        ((heavy_days + 0.5) / (tenure_days + 3)).alias("heavy_rate"),
        (count(total).over(history_window) / (tenure_days + 3)).alias("active_rate"),
        log(0.05 + F.sum(scaled_time).over(history_window) / (tenure_days + 3)).alias(
            "usual_load"
        ),
        (count_if(is_heavy).over(prior_week_window) / 7).alias("heavy_last_week"),
        (coalesce(F.sum(scaled_time).over(prior_week_window), lit(0)) / 7).alias(
            "load_last_week"
        ),
    )
    return examples.filter((col("day_no") >= first_day) & col("heavy_rate").isNotNull())


def _fit_score_column(training_df: DataFrame) -> Column:
    """Fit a logistic regression and return its score expression, or ``heavy_rate`` if either class is missing."""
    positive_count, negative_count = training_df.agg(
        count_if("was_heavy"), count_if(~col("was_heavy"))
    ).first()
    if not (positive_count and negative_count):
        return col("heavy_rate")
    labelled_df = training_df.select(
        col("was_heavy").cast("double").alias("label"),
        array_to_vector(array(*_FEATURES)).alias("features"),
    )
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(labelled_df)
    log_odds = model.intercept + sum(
        col(feature) * float(weight)
        for feature, weight in zip(_FEATURES, model.coefficients)
    )
    return 1 / (1 + exp(-log_odds))


def predict_heavy_days(
    totals: DataFrame,
    threshold: int = HEAVY_MINUTES,
    training_days: int = TRAINING_DAYS,
) -> DataFrame:
    """Score every previously seen user on each of the last seven days, alongside the actual outcome.

    The model is trained on labels from the ``training_days`` days before that week, so the scores are
    held-out predictions. Features always use a user's full prior history, regardless of ``training_days``.
    """
    user_days = materialize(
        totals.select(
            "name", unix_date("report_day").alias("day_no"), "total_stay_time"
        ),
        "days",
    )
    (last_day,) = user_days.agg(coalesce(F.max("day_no"), lit(0))).first()
    holdout_start = last_day - _TARGET_DAYS + 1
    examples = materialize(
        _build_labelled_examples(
            user_days, holdout_start - training_days, last_day, threshold
        ),
        "examples",
    )
    score = _fit_score_column(examples.filter(col("day_no") < holdout_start))
    return examples.filter(col("day_no") >= holdout_start).select(
        date_from_unix_date("day_no").alias("target_day"),
        "name",
        "was_heavy",
        score.alias("score"),
    )


def heavy_day_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each female user's probability of exceeding two hours on each of the last seven days."""
    return predict_heavy_days(
        daily_totals(read_table(spark, data_dir, "activity_reports"), SEGMENT)
    )
