"""Test query plans for large and skewed inputs, triggered on small data by lowering thresholds."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from daybook.operators import dedup, joins, links, ranking
from daybook.plans import ledger
from daybook.queries.catalog import all_queries
from tests.builders import order_id, make_raw_df, sale
from tests.compare import assert_results_equal, rows, run_reference_sql


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "MIN_SHARD_ROWS", 20)
    monkeypatch.setattr(ledger, "SHORT_HISTORY", -1)
    monkeypatch.setattr(ranking, "ONE_TASK_BYTES", -1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.mark.parametrize(
    "name",
    [
        "category_mix",
        "duplicate_content_files",
        "excluded_rows",
        "ignored_corrections",
        "incremental_ingest",
        "price_as_of_join",
        "product_ranking",
        "row_reconciliation",
        "stream_dq_panel",
        "top_order_lines",
        "withdraw_deliveries",
    ],
)
def test_large_input_plans_match_reference_sql(
    spark, nothing_is_small, awkward_export, name
):
    query = all_queries()[name]
    assert_results_equal(
        query(spark, awkward_export), run_reference_sql(query, awkward_export)
    )


@pytest.mark.parametrize("hot_key", ["0L", "bigint(NULL)"])
def test_lookup_join_distributes_hot_key_across_all_partitions(
    spark, nothing_is_small, hot_key
):
    skewed_df = spark.range(9_000).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    lookup_df = skewed_df.groupBy("key").agg(count("*").alias("copies"))
    joined_df = joins.lookup_join(skewed_df, lookup_df, ["key"], "id")
    stats_df = joined_df.groupBy(spark_partition_id()).agg(count("*"), F.max("copies"))
    partition_stats = [
        (size, max_key_count) for _, size, max_key_count in rows(stats_df)
    ]
    assert sum(size for size, _ in partition_stats) == 9_000
    assert all(
        size < 2_000 and max_key_count == 3_000
        for size, max_key_count in partition_stats
    )


def test_duplicate_orders_are_dropped_before_shuffle(spark):
    raw_df = make_raw_df(spark, [sale(0 if n % 3 else n) for n in range(900)])
    deduped_df = dedup.dedup_across_files(raw_df)
    assert len(deduped_df.collect()) == 300
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    pre_shuffle_plan = plan[plan.index("Exchange") :]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_connected_components_match_reference_for_long_chain_and_hub(
    spark, nothing_is_small
):
    rng = random.Random(1)
    file_names = [f"file-{n}" for n in rng.sample(range(1000), 150)]
    chain_edges = [
        (order, file_names[order + offset]) for order in range(60) for offset in (0, 1)
    ]
    hub_edges = [(500, name) for name in file_names[70:110]]
    random_edges = [
        (600 + rng.randrange(25), rng.choice(file_names[110:])) for _ in range(45)
    ]
    edges = chain_edges + hub_edges + random_edges
    sales = [sale(order, _source_file=name) for order, name in edges]
    sales += [sale(0, order_id=None, _source_file=name) for name in file_names]

    components = {name: {name} for name in file_names}
    for order in {order for order, _ in edges}:
        merged = set().union(
            *[components[name] for edge_order, name in edges if edge_order == order]
        )
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (name, min(nodes), len(nodes))
        for name, nodes in components.items()
        if len(nodes) > 1
    ]

    result = links.linked_files(make_raw_df(spark, sales))
    assert rows(result, "source_file", "group_file", "group_size") == sorted(expected)


def test_dedup_with_filter_never_retains_later_duplicate(spark):
    sales = [sale(1, region="North"), sale(1, region="South"), sale(2, region="South")]
    south_df = dedup.dedup_across_files(
        make_raw_df(spark, sales), col("region") == "South"
    )
    assert rows(south_df, "order_id") == [(order_id(2),)]
