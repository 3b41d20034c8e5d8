"""Find users whose time is split across spelling variants of a name, which the batch jobs aggregate separately."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collate, count, struct, trim

from staywatch.operators.activity import segment_totals
from staywatch.rules import HEAVY_MINUTES
from staywatch.sources.tables import read_table

# This collation ignores case and Unicode normalization form, but is accent-sensitive.
_NAME_COLLATION = "UNICODE_CI"


def find_name_variants(totals: DataFrame, threshold: int = HEAVY_MINUTES) -> DataFrame:
    """Return each name that has spelling variants, with the variant that has the most time and their combined total.

    Variants differ by case, Unicode normalization form, or leading and trailing spaces. ``missed`` flags
    users whose combined total exceeds ``threshold`` although no single variant does.
    """
    total = col("total_stay_time")
    normalized = totals.withColumn("user", collate(trim("name"), _NAME_COLLATION))
    users = normalized.groupBy("user").agg(
        count("*").alias("spellings"),
        F.min(struct((-total).alias("rarity"), col("name").alias("main_name"))).alias(
            "main"
        ),
        F.sum(total).alias("merged_stay_time"),
        ((F.sum(total) > threshold) & (F.max(total) <= threshold)).alias("missed"),
    )
    return normalized.join(users.filter(col("spellings") > 1), "user").select(
        "name", total, "main.main_name", "spellings", "merged_stay_time", "missed"
    )


def split_name_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report female users with multiple name variants, and whether the main job misses them as a result."""
    return find_name_variants(
        segment_totals(read_table(spark, data_dir, "activity_lines"), skip_invalid=True)
    )
