"""Test joins, group aggregates and windows on skewed data where one key holds a third of the rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lag,
    lead,
    spark_partition_id,
    struct,
    zeroifnull,
)

from gridmatch.operators.lookup import (
    BROADCAST_LIMIT_CONFIG_KEY,
    LookupTable,
    with_group_aggregates,
)
from gridmatch.operators.ordered import OrderedGroups
from gridmatch.operators.skew import HotKeys, repartition_with_salting
from tests.support.results import assert_same_rows

ROWS, TASKS = 30_000, 24


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with many small partitions and a broadcast limit low enough to force shuffles."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", TASKS)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set(BROADCAST_LIMIT_CONFIG_KEY, 10_000)
    return session


def _make_skewed_df(session, hot_key="0"):
    key_expr = f"IF(id % 3 = 0, {hot_key}, id % 1000) AS key"
    return session.range(ROWS, numPartitions=4).selectExpr("id", key_expr)


def _max_partition_size(df) -> int:
    sizes = df.select(spark_partition_id().alias("task")).groupBy("task").count()
    return sizes.agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(session, how):
    facts = _make_skewed_df(session)
    lookup_df = session.range(800).selectExpr("id % 700 AS key", "id AS value")
    expected = facts.join(lookup_df, "key", how).selectExpr("id", "* EXCEPT (id)")
    assert_same_rows(
        LookupTable.measured(lookup_df).join(facts, ["key"], how).toArrow(),
        expected.toArrow(),
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salting_splits_hot_key_across_partitions(session, hot_key):
    facts = _make_skewed_df(session, hot_key)
    lookup_table = LookupTable.measured(session.range(1000).toDF("key"))
    assert not lookup_table.is_small
    assert _max_partition_size(lookup_table.join(facts, ["key"], "left")) < ROWS / 7
    assert _max_partition_size(repartition_with_salting(facts, ["key"])) < ROWS / 7


def test_uniform_keys_are_not_salted(session):
    assert HotKeys.sampled(session.range(ROWS), ["id"]) is None


def test_lookup_table_size_accounts_for_nested_values(session):
    def is_small(value_expr):
        return LookupTable.measured(
            session.range(1).selectExpr("id", f"{value_expr} AS value")
        ).is_small

    assert is_small("array(struct('short'))")
    assert not is_small("array(struct(repeat('long', 3000)))")
    assert not is_small("sequence(1, 3000)")


def test_group_aggregates_match_window_without_partition_skew(session):
    df = _make_skewed_df(session)
    actual = with_group_aggregates(df, ["key"], total=F.sum("id"))
    expected = df.withColumn("total", F.sum("id").over(Window.partitionBy("key")))
    assert_same_rows(actual.toArrow(), expected.toArrow())
    assert _max_partition_size(actual) < ROWS / 7


@pytest.mark.parametrize("hot_key", ["0", "NULL", "id % 1000"])
def test_ordered_groups_match_window_functions(session, hot_key):
    df = _make_skewed_df(session, hot_key).withColumn(
        "time", expr("nullif(id * 7919 % 5000, 0)")
    )
    time_filter = expr("time IS NULL OR time NOT BETWEEN 1000 AND 3000")
    ordered = (
        OrderedGroups.of(df, ["key"], ["time", "id"])
        .with_previous("id")
        .where(time_filter)
        .with_next("id")
        .with_running_sum("total", col("previous.id"))
    )
    window = Window.partitionBy("key").orderBy("time", "id")
    expected = (
        df.withColumn("previous", lag(struct("id")).over(window))
        .where(time_filter)
        .withColumn("next", lead(struct("id")).over(window))
        .withColumn("total", zeroifnull(F.sum("previous.id").over(window)))
    )
    assert sorted(ordered.rows.collect()) == sorted(expected.collect())


def test_ordered_groups_split_hot_key_across_partitions(session):
    ordered = OrderedGroups.of(_make_skewed_df(session), ["key"], ["id"]).with_previous(
        "id"
    )
    assert _max_partition_size(ordered.rows.where("previous IS NOT NULL")) < ROWS / 5
