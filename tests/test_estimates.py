"""Validate approximate aggregations against exact results, and models against held-out days."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from staywatch.plans.delivery.receipts import approx_ack_latency
from staywatch.plans.topics.load import approx_frequent_names, find_frequent_names
from staywatch.plans.usage.estimates import (
    ActiveUserSketches,
    approx_active_users,
    approx_total_quantiles,
)
from staywatch.plans.usage.prediction import heavy_day_prediction, predict_heavy_days
from staywatch.plans.usage.profiles import (
    cluster_profiles,
    usage_profile_clusters,
    usage_profiles,
)
from tests.comparing import select
from tests.tables import START_EPOCH, nth_day, make_df, collect_sorted_rows


def is_percentile(estimate, percentile, values):
    pct_below = 100 * sum(value < estimate for value in values) / len(values)
    pct_at_or_below = 100 * sum(value <= estimate for value in values) / len(values)
    return (
        estimate in values
        and pct_below <= percentile + 0.5
        and pct_at_or_below >= percentile - 0.5
    )


def is_close_count(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_active_users_are_within_five_percent(spark, data_dir):
    exact = select(
        data_dir,
        """WITH seen AS (
               SELECT DISTINCT report_day, gender, name FROM reports WHERE (report_day || gender || name) IS NOT NULL
           )
           SELECT days.report_day, days.gender,
                  count(name) FILTER (seen.report_day = days.report_day), count(DISTINCT name)
           FROM (SELECT DISTINCT report_day, gender FROM seen) AS days
           JOIN seen ON seen.gender = days.gender AND seen.report_day BETWEEN days.report_day - 6 AND days.report_day
           GROUP BY ALL""",
    )
    for approx_row, exact_row in zip(
        collect_sorted_rows(approx_active_users(spark, data_dir)),
        sorted(exact),
        strict=True,
    ):
        assert approx_row[:2] == exact_row[:2] and all(
            map(is_close_count, approx_row[2:], exact_row[2:])
        )


def test_saved_sketches_support_arbitrary_date_ranges(spark, folder):
    sketches = ActiveUserSketches(spark, folder)
    for day_index in range(3):
        reports_df = spark.range(
            day_index * 50_000, day_index * 50_000 + 100_000
        ).select(
            col("id").cast("string").alias("name"),
            lit("female").alias("gender"),
            timestamp_seconds(lit(START_EPOCH + day_index * 86400)).alias(
                "reported_at"
            ),
        )
        sketches.summarize(reports_df)
    assert is_close_count(
        sketches.users_between(nth_day(0), nth_day(2)).first().users, 200_000
    )
    assert is_close_count(
        sketches.users_between(nth_day(1), nth_day(2)).first().users, 150_000
    )


def test_total_quantiles_are_within_rank_tolerance(spark, data_dir):
    totals = dict(
        select(
            data_dir,
            "SELECT gender, list(total_stay_time) FROM daily_totals GROUP BY gender",
        )
    )
    rows = collect_sorted_rows(approx_total_quantiles(spark, data_dir))
    expected = [
        (gender, p, len(totals[gender]))
        for gender in sorted(totals)
        for p in (10, 25, 50, 75, 90, 95, 99)
    ]
    assert [row[:3] for row in rows] == expected
    assert all(
        is_percentile(estimate, percentile, totals[gender])
        for gender, percentile, _, estimate in rows
    )


def test_ack_latency_percentiles_are_within_rank_tolerance(spark, data_dir):
    exact = select(
        data_dir,
        f"""SELECT topic, epoch(date_trunc('hour', sent_at)) - {START_EPOCH}, list(elapsed_ms) FROM receipts
            WHERE msg_offset IS NOT NULL AND completed_at IS NOT NULL GROUP BY ALL""",
    )
    for row, (topic, hour, latencies) in zip(
        collect_sorted_rows(approx_ack_latency(spark, data_dir)),
        sorted(exact),
        strict=True,
    ):
        assert (*row[:3], row[6]) == (topic, hour, len(latencies), max(latencies))
        assert all(
            is_percentile(estimate, percentile, latencies)
            for estimate, percentile in zip(row[3:6], (50, 95, 99))
        )


def assert_frequent_names(rows, exact_counts, total):
    assert {name for name, count in exact_counts.items() if count > 0.01 * total} <= {
        row.name for row in rows
    }
    for name, estimate, reported_total in rows:
        assert reported_total == total and exact_counts[name] >= 0.005 * total
        assert abs(estimate - exact_counts[name]) <= 0.0025 * total


def test_finds_frequent_names(spark, data_dir):
    exact_counts = dict(
        select(data_dir, "SELECT name, count(*) FROM topic_stays GROUP BY name")
    )
    assert_frequent_names(
        approx_frequent_names(spark, data_dir).collect(),
        exact_counts,
        sum(exact_counts.values()),
    )


def test_finds_frequent_names_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = col("id")
    name_col = (
        when(id_col < 100_000, "")
        .when(id_col < 103_001, "just")
        .when(id_col < 104_400, "rare")
    )
    messages_df = spark.range(300_000).select(
        name_col.otherwise(id_col.cast("string")).alias("name")
    )
    rows = find_frequent_names(messages_df).collect()
    assert_frequent_names(rows, {"": 100_000, "just": 3001, "rare": 1399}, 300_000)


def assert_clusters_converged(rows, minutes_by_user):
    assert {row.name: row.total_stay_time for row in rows} == {
        name: sum(minutes) for name, minutes in minutes_by_user.items()
    }
    profiles = np.array([minutes_by_user[row.name] for row in rows], dtype=float)
    profiles /= profiles.sum(axis=1, keepdims=True)
    labels = np.array([row.cluster_no for row in rows])
    distinct_profiles = {tuple(profile) for profile in profiles}
    assert sorted(set(labels)) == list(range(min(4, len(distinct_profiles))))
    assert len(
        {(tuple(profile), label) for profile, label in zip(profiles, labels)}
    ) == len(distinct_profiles)
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in sorted(set(labels))]
    )
    squared_distances = ((profiles[:, None, :] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(rows)), labels]
        <= squared_distances.min(axis=1) + 0.01
    ).all()


def test_every_user_is_assigned_to_nearest_centroid(spark, data_dir):
    minutes_by_user = defaultdict(lambda: [0] * 6)
    stays_sql = "SELECT name, hour(reported_at) // 4, stay_time FROM complete_reports WHERE stay_time BETWEEN 1 AND 1440"
    for name, bucket, stay_time in select(data_dir, stays_sql):
        minutes_by_user[name][bucket] += stay_time
    assert_clusters_converged(
        usage_profile_clusters(spark, data_dir).collect(), minutes_by_user
    )


@pytest.mark.parametrize("kinds", [1, 3, 4])
def test_rare_profiles_get_their_own_cluster(spark, kinds):
    buckets = [0] * 300 + list(range(kinds))
    reports = [
        (i, f"u{i}", None, 1 + i, bucket * 14400, 0) for i, bucket in enumerate(buckets)
    ]
    minutes_by_user = {
        f"u{i}": [(1 + i) * (b == bucket) for b in range(6)]
        for i, bucket in enumerate(buckets)
    }
    profiles_df = usage_profiles(make_df(spark, "activity_reports", reports))
    assert_clusters_converged(cluster_profiles(profiles_df).collect(), minutes_by_user)


def area_under_curve(scores, labels):
    scores = np.array(scores, dtype=float)
    labels = np.array(labels)
    pairwise_diffs = scores[labels][:, None] - scores[~labels]
    return (pairwise_diffs > 0).mean() + (pairwise_diffs == 0).mean() / 2


def test_holdout_auc_is_comparable_to_heavy_day_count_baseline(spark, sample_dir):
    ground_truth = select(
        sample_dir,
        """WITH days AS (SELECT * FROM daily_totals WHERE gender = 'female')
           SELECT target_day, name, bool_or(report_day = target_day AND total_stay_time > 120),
                  count(*) FILTER (report_day < target_day AND total_stay_time > 120)
           FROM days, (SELECT max(report_day) - unnest(range(7))::INTEGER AS target_day FROM days)
           GROUP BY ALL HAVING min(report_day) < target_day ORDER BY ALL""",
    )
    rows = collect_sorted_rows(heavy_day_prediction(spark, sample_dir))
    assert [row[:3] for row in rows] == [row[:3] for row in ground_truth]
    labels = [row[2] for row in rows]
    scores = [row[3] for row in rows]
    assert (
        all(0 <= score <= 1 for score in scores)
        and abs(np.mean(scores) - np.mean(labels)) < 0.05
    )
    assert (
        area_under_curve(scores, labels)
        >= area_under_curve([row[3] for row in ground_truth], labels) - 0.05
    )


def test_scores_have_no_data_leakage_from_target_day_or_later(spark):
    rng = random.Random(3)
    history = [
        (nth_day(d), f"u{u}", rng.randrange(40 + 8 * u))
        for d in range(20)
        for u in range(30)
        if rng.random() < 0.7
    ]
    history += [(nth_day(-9000), "ancient", 500), (nth_day(19), "new", 500)]

    def predict_scores(rows):
        totals_df = spark.createDataFrame(
            rows, "report_day date, name string, total_stay_time bigint"
        )
        return {
            (row.target_day, row.name): row.score
            for row in predict_heavy_days(totals_df).collect()
        }

    baseline = predict_scores(history)
    perturbed = predict_scores(
        [
            (date, name, 2**40 if date >= nth_day(16) else total)
            for date, name, total in history
        ]
    )
    assert (
        baseline.keys() == perturbed.keys()
        and (nth_day(13), "ancient") in baseline
        and (nth_day(19), "new") not in baseline
    )
    assert perturbed[nth_day(17), "u0"] > baseline[nth_day(17), "u0"]
    assert all(
        math.isclose(score, perturbed[key])
        for key, score in baseline.items()
        if key[0] <= nth_day(16)
    )
