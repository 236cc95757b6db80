"""Check physical plan properties that matter at scale but do not affect results on small datasets."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from tests.support import (
    make_event,
    make_events_df,
    explain_plan,
    sample_data_dir,
    shuffle_row_counts,
)
from vitrine.operators.running import before, with_running_aggregates
from vitrine.plans import (
    audience,
    cart_alerts,
    deliveries,
    journeys,
    marts,
    quality,
    revenue,
    surges,
    trending,
)
from vitrine.schema import PURCHASE
from vitrine.session import session_settings
from vitrine.sinks.seen_ids import SeenIds
from vitrine.sources.dataset import (
    list_arrival_days,
    read_daily_events,
    read_history,
    read_table,
)

ANALYSES = [
    audience.retention_cohorts,
    audience.rolling_active_users,
    cart_alerts.alert_episodes,
    deliveries.open_order_backlog,
    journeys.purchase_last_view,
    journeys.session_summary,
    quality.hot_cold_reconciliation,
    revenue.combined_revenue_view,
    revenue.product_revenue_classes,
    surges.viral_products,
    trending.trending_history,
]


@pytest.fixture
def data_dir():
    return sample_data_dir("sf0.001")


def find_plan_operators(df, *names):
    """Return the physical plan operators matching the given names, in execution order."""
    return re.findall(rf"- ({'|'.join(names)})\b", explain_plan(df))[::-1]


@pytest.mark.parametrize("read", [read_history, read_daily_events])
def test_duplicates_are_dropped_before_single_shuffle(spark, data_dir, read):
    events = read(spark, data_dir, [PURCHASE])
    assert find_plan_operators(events, "WindowGroupLimit", "Exchange") == [
        "WindowGroupLimit",
        "Exchange",
        "WindowGroupLimit",
    ]


def test_deduplication_allows_column_pruning(spark, data_dir):
    plan = explain_plan(
        read_history(spark, data_dir, [PURCHASE]).select("price"), "formatted"
    )
    assert (
        "ReadSchema: struct<event_id:string,event_type:string,price:double,event_time:bigint,dt:string>"
        in plan
    )


def test_mart_pushes_down_event_type_filter(spark, data_dir):
    plan = explain_plan(
        marts.revenue_by_category(read_daily_events(spark, data_dir, [PURCHASE])),
        "formatted",
    )
    assert "EqualTo(event_type,purchase)" in plan


def test_sliding_windows_explode_after_last_shuffle(spark, data_dir):
    assert (
        find_plan_operators(
            cart_alerts.cart_alerts_history(spark, data_dir), "Exchange", "Generate"
        )[-1]
        == "Generate"
    )


def test_rollup_expands_once_after_preaggregation(spark, data_dir):
    operators = find_plan_operators(
        revenue.revenue_rollup(spark, data_dir), "HashAggregate", "Expand"
    )
    assert operators.count("Expand") == 1 and operators.index("Expand") == 2


def test_seen_ids_are_not_shuffled_before_join(spark, data_dir, tmp_path):
    events = read_table(spark, data_dir, "shop_events")
    seen_ids = SeenIds(spark, str(tmp_path))
    *earlier_days, latest_day = list_arrival_days(events)
    seen_ids.note(events, earlier_days)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = explain_plan(
            seen_ids.copies(events, [latest_day], among=col("dt") < latest_day)
        )
    plan_above_scan = plan[: plan.index("seen_ids_")]
    assert "Join" in plan_above_scan and "Exchange" not in plan_above_scan


def test_running_sum_balances_skewed_key_across_partitions(spark):
    row_id = col("id")
    skewed_df = spark.range(240_000).withColumn(
        "key", when(row_id % 3 == 0, -1).otherwise(row_id % 5000)
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        totals_df = with_running_aggregates(
            skewed_df, ["key"], ["id"], total=before(F.sum, row_id)
        )
        partitions = (
            totals_df.groupBy(spark_partition_id())
            .agg(count("total").alias("rows"))
            .collect()
        )
    assert max(partition.rows for partition in partitions) < 1.5 * 240_000 / len(
        partitions
    )


def test_session_summary_shuffles_events_once_then_one_row_per_session(spark):
    events = [
        make_event("view", i, session_id=f"S{i % 50}", product_id=f"P{i}")
        for i in range(900)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sessions = journeys.summarise_sessions(
            make_events_df(spark, events).repartition(8, "event_id")
        )
        _, *counts_after_repartition = shuffle_row_counts(sessions)
    assert counts_after_repartition == [900, 50]


def test_skewed_session_is_split_across_tasks_despite_equal_timestamps(spark):
    events = [
        make_event("view", session_id="busy", product_id=f"P{i % 7}")
        for i in range(5000)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"}
    ):
        sessions = journeys.summarise_sessions(
            make_events_df(spark, events).repartition(8, "event_id")
        )
        [session] = sessions.collect()
    assert (session.views, session.distinct_products, session.entry_product_id) == (
        5000,
        7,
        "P0",
    )
    assert re.search("AQEShuffleRead .*skewed", explain_plan(sessions))


@pytest.mark.parametrize("analysis", ANALYSES, ids=lambda analysis: analysis.__name__)
def test_analysis_requires_no_python_udfs_cross_joins_or_broadcasts(
    spark, data_dir, analysis
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = explain_plan(analysis(spark, data_dir))
    assert not re.findall("Python|Pandas|Arrow|Cartesian|NestedLoop|Broadcast", plan)
