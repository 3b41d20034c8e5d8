"""Every query with a SQL definition returns exactly the same rows as that definition."""

from __future__ import annotations

import pytest

from staywatch.catalog import QUERIES
from staywatch.definitions import sql_definitions
from tests.comparing import assert_matches_sql

DEFINITIONS = sql_definitions()
PROPERTY_TESTED_QUERIES = {
    "approx_ack_latency",
    "approx_active_users",
    "approx_frequent_names",
    "approx_total_quantiles",
    "heavy_day_prediction",
    "publish_activity",
    "split_name_totals",
    "stream_rekey_by_user",
    "topic_round_trip",
    "usage_profile_clusters",
}


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_its_definition(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, DEFINITIONS[name])


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    if name == "publish_activity":
        with pytest.raises(ValueError, match="no partitions"):
            QUERIES[name](spark, empty_dir)
    elif name in DEFINITIONS:
        assert_matches_sql(
            QUERIES[name](spark, empty_dir), empty_dir, DEFINITIONS[name]
        )
    else:
        assert QUERIES[name](spark, empty_dir).collect() == []
