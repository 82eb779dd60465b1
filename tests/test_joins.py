from collections import Counter

import pytest
from pyspark.sql.functions import desc

from tests.support import assert_same_rows, column_values, get_physical_plan
from watchpost.operators.joins import attach, prefilter_by_keys, sort_events


def create_skewed_df(spark):
    """Create a DataFrame where a third of the rows are duplicates with key 0 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(6000, numPartitions=12).selectExpr(key_expr)


def create_details_df(spark):
    return spark.range(3000).selectExpr("id AS key", "-id AS detail")


def test_small_lookup_table_is_broadcast(spark):
    plan = get_physical_plan(
        attach(create_skewed_df(spark), create_details_df(spark), "key", "left")
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(no_broadcast, how):
    skewed_df = create_skewed_df(no_broadcast)
    lookup_df = create_details_df(no_broadcast)
    joined_df = attach(skewed_df, lookup_df, "key", how)
    assert "_salt" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))


@pytest.fixture
def wide(spark):
    """Return a session with many shuffle partitions and AQE off, so none are coalesced or split."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "60")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def max_partition_size(df):
    return max(
        Counter(
            column_values(df.selectExpr("spark_partition_id() AS task"), "task")
        ).values()
    )


def test_join_spreads_hot_key_across_partitions(wide):
    assert (
        max_partition_size(
            attach(create_skewed_df(wide), create_details_df(wide), "key", "left")
        )
        < 600
    )


def test_join_spreads_hot_key_from_single_input_partition(wide):
    skewed_df = wide.range(6000, numPartitions=1).selectExpr(
        "id", "if(id < 2000, 0, id) AS key"
    )
    assert (
        max_partition_size(attach(skewed_df, create_details_df(wide), "key", "left"))
        < 300
    )


def test_sort_spreads_duplicate_events_across_partitions(wide):
    events = create_skewed_df(wide).selectExpr("key AS log_id", "key AS size")
    assert max_partition_size(sort_events(events, desc("size"))) < 600


def test_prefilter_is_skipped_when_it_would_shuffle(spark, no_broadcast):
    assert (
        prefilter_by_keys(
            create_skewed_df(spark), create_details_df(spark), "key"
        ).count()
        == 3000
    )
    assert (
        prefilter_by_keys(
            create_skewed_df(no_broadcast), create_details_df(no_broadcast), "key"
        ).count()
        == 6000
    )


def test_uniform_keys_are_not_salted(no_broadcast):
    lookup_df = create_details_df(no_broadcast)
    assert "_salt" not in get_physical_plan(
        attach(lookup_df.select("key"), lookup_df, "key")
    )
