from random import Random

import pytest
from pyspark.sql import functions as F

from spendloom.operators.components import connected_components
from spendloom.operators.joins import lookup_join, null_safe_join
from spendloom.operators.ranking import get_latest_records, top_k, top_k_per_group
from spendloom.operators.running import with_running_sums, with_previous_value
from spendloom.schemas import LONG, STRING, schema_of
from spendloom.session import session_settings
from tests.comparison import assert_same_rows
from tests.rows import create_df, collect_tuples

EVENT_SCHEMA = schema_of(key=STRING, step=LONG, value=LONG)

# Without this, AQE would coalesce the small test data into a single partition.
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def events():
    """Return rows ordered by step, skewed toward one hot key and with long runs of null values."""
    rng = Random(1)
    keys = rng.choices(["hot", "a", "z", None], weights=[20, 1, 1, 3], k=300)
    values = [
        None if 60 < step < 200 else rng.choice([None, -4, 1, 9]) for step in range(300)
    ]
    return list(zip(keys, range(300), values, strict=True))


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_sums_carry_across_partition_boundaries(spark, events, keys):
    sums, expected = {}, []
    for key, step, value in events:
        group = key if keys else "all"
        sums[group] = sums.get(group, 0) + (value or 0)
        expected.append((key, step, value, sums[group]))
    with session_settings(spark, NO_COALESCE_SETTINGS):
        df = create_df(spark, EVENT_SCHEMA, events).repartition(3)
        assert_same_rows(
            with_running_sums(df, keys, ["step"], {"sum": F.col("value")}), expected
        )


def test_previous_value_carries_across_all_null_partitions(spark, events):
    last_non_null, expected = {}, []
    for key, step, value in reversed(events):
        expected.append((key, step, value, last_non_null.get(key)))
        last_non_null[key] = last_non_null.get(key) if value is None else value
    with session_settings(spark, NO_COALESCE_SETTINGS):
        df = create_df(spark, EVENT_SCHEMA, events).repartition(3)
        result_df = with_previous_value(
            df, ["key"], [F.desc("step")], F.col("value"), "previous"
        )
        assert_same_rows(result_df, expected)


def test_connected_components_match_min_label_propagation(spark):
    rng = Random(2)
    chain = rng.sample(range(100), 40)
    star_edges = [(250, leaf) for leaf in range(200, 300)]
    sparse_edges = [
        (rng.randrange(400, 460), rng.randrange(400, 460)) for _ in range(40)
    ]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *star_edges,
        *sparse_edges,
        *sparse_edges,
        (999, 999),
    ]

    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])

    components_df = connected_components(
        create_df(spark, schema_of(a=LONG, b=LONG), edges), "a", "b"
    )
    assert_same_rows(
        components_df,
        [(node, label) for node, label in labels.items() if node != label],
    )


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_df(
        spark, schema_of(key=STRING, a=LONG), [(None, 1), ("x", 2), ("", 3)]
    )
    right_df = create_df(spark, schema_of(key=STRING, b=LONG), [(None, 10), ("x", 20)])
    joined_df = null_safe_join(left_df, right_df, ["key"], "left")
    assert_same_rows(joined_df, [(None, 1, 10), ("x", 2, 20), ("", 3, None)])
    assert_same_rows(null_safe_join(left_df, right_df, ["key"], "anti"), [("", 3)])


def test_lookup_join_uses_skew_join_when_too_large_to_broadcast(spark, capsys):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500).alias("key")
    skewed_df = spark.range(0, 30_000, numPartitions=8).select(
        key, F.xxhash64("id").alias("noise")
    )
    skew_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, skew_settings):
        joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        aggregated_df = joined_df.groupBy("key", "count").agg(
            F.count("*"), F.max("noise")
        )
        assert all(
            input_count == joined_count
            for _, input_count, joined_count, _ in aggregated_df.collect()
        )
        aggregated_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_ranking_operators(spark):
    df = create_df(
        spark,
        EVENT_SCHEMA,
        [("a", 1, 5), ("a", 2, 7), ("a", 2, 6), (None, 3, 1), (None, 3, 1)],
    )
    order_by = [F.desc("value")]
    assert collect_tuples(top_k(df, order_by, 2), "position", "value") == [
        (1, 7),
        (2, 6),
    ]
    assert_same_rows(
        top_k_per_group(df, ["key"], order_by, 1), [(1, "a", 2, 7), (1, None, 3, 1)]
    )
    assert_same_rows(
        get_latest_records(df, ["key"], ["step", "value"]), [("a", 2, 7), (None, 3, 1)]
    )
