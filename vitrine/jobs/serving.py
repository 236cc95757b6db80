"""Dashboard and operational queries against the keyed tables and the warehouse."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, desc, lit, row_number

from vitrine.jobs import rebuild
from vitrine.jobs.daily import load_tables
from vitrine.operators.running import with_row_number
from vitrine.sinks.keyed_table import KeyedTable
from vitrine.sinks.warehouse import Warehouse
from vitrine.sources.dataset import list_history_days, read_table
from vitrine.storage import create_work_dir
from vitrine.streaming.live_marts import (
    CART_ALERTS,
    KEY_SEPARATOR,
    TRENDING,
    LiveMart,
    read_flattened_mart,
)

ALERT_COLUMNS = ("user_id", "valor_carrinho")


def get_latest_trends(trends: KeyedTable, limit: int = 5) -> DataFrame:
    """Return the rows with the highest keys, which belong to the latest window, numbered in ``position``."""
    position = row_number().over(Window.orderBy(desc("rowkey")))
    return trends.first_rows(limit, descending=True).select(
        position.alias("position"), "rowkey", "info.*"
    )


def first_alerts(alerts: KeyedTable, limit: int = 3) -> DataFrame:
    """Return the alerts with the lowest keys, each with the table's row count in ``total_alerts``."""
    alerts = alerts.as_of_now()
    row_count = alerts.read().agg(count("*")).scalar()
    return alerts.first_rows(limit).select(
        "rowkey", "info.*", row_count.alias("total_alerts")
    )


def user_alerts(alerts: KeyedTable, user_id: str) -> DataFrame:
    """Return all alerts for a user. The key prefix filter is pushed down to the scan of the key-sorted files."""
    return read_flattened_mart(alerts).filter(
        col("rowkey").startswith(user_id + KEY_SEPARATOR)
    )


def most_alerted_user(alerts: KeyedTable) -> str:
    """Return the user with the most alerts, breaking ties by lowest ID, or an empty string if there are no alerts."""
    top_user = (
        read_flattened_mart(alerts)
        .groupBy("user_id")
        .count()
        .orderBy(desc("count"), "user_id")
        .first()
    )
    return top_user.user_id if top_user else ""


def dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest trends, first alerts and most alerted user's alerts, each with its table's row count.

    The queries read snapshots of the tables, so the streams can keep writing concurrently.
    """
    trends = TRENDING.table(spark, tables_dir).as_of_now()
    alerts = CART_ALERTS.table(spark, tables_dir).as_of_now()

    def format_result(
        lookup: str,
        df: DataFrame,
        table: KeyedTable,
        subject_col: str,
        measure_col: str,
    ) -> DataFrame:
        return df.select(
            lit(lookup),
            "rowkey",
            subject_col,
            measure_col,
            table.read().agg(count("*")).scalar(),
        )

    return (
        format_result(
            "latest_trends", get_latest_trends(trends), trends, "product_id", "views"
        )
        .union(
            format_result("first_alerts", first_alerts(alerts), alerts, *ALERT_COLUMNS)
        )
        .union(
            format_result(
                "user_alerts",
                user_alerts(alerts, most_alerted_user(alerts)),
                alerts,
                *ALERT_COLUMNS
            )
        )
        .toDF("lookup", "rowkey", "subject", "measure", "table_rows")
    )


def revenue_ranking(warehouse: Warehouse) -> DataFrame:
    """Return revenue and orders for every stored day and category, ranked by descending revenue."""
    revenue = warehouse.read("faturamento_categoria").select(
        "dt", "categoria", "faturamento", "pedidos"
    )
    ranked = with_row_number(
        revenue, "position", [], [-col("faturamento"), "dt", "categoria"]
    )
    return ranked.select("position", *revenue.columns)


def abandonment_overview(warehouse: Warehouse) -> DataFrame:
    """Return cart abandonment metrics for every stored day and city."""
    return warehouse.read("abandono_cidade").select(
        "dt", "cidade", "usuarios_com_carrinho", "usuarios_abandonaram", "taxa_abandono"
    )


def partition_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return the ``row_count`` per table and day. A day missing from some tables suggests an interrupted load."""
    empty_df = warehouse.spark.range(0).select(
        lit("").alias("table_name"), lit("").alias("dt")
    )
    tables = (
        warehouse.read(name).select(lit(name), "dt") for name in warehouse.table_names()
    )
    return (
        reduce(DataFrame.union, tables, empty_df)
        .groupBy("table_name", "dt")
        .agg(count("*").alias("row_count"))
    )


def _backfill_mart(spark: SparkSession, data_dir: str, mart: LiveMart) -> KeyedTable:
    table = mart.table(spark, create_work_dir(spark))
    mart.backfill(read_table(spark, data_dir, "topic_messages"), table)
    return table


def latest_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a trend table from the dataset's topic and return the latest ranking."""
    return get_latest_trends(_backfill_mart(spark, data_dir, TRENDING))


def alert_count_and_first_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an alert table from the dataset's topic and return its first rows and total row count."""
    return first_alerts(_backfill_mart(spark, data_dir, CART_ALERTS))


def alerts_of_user(
    spark: SparkSession, data_dir: str, user_id: str | None = None
) -> DataFrame:
    """Return the stored alerts for ``user_id``, defaulting to the user with the most alerts."""
    alerts = _backfill_mart(spark, data_dir, CART_ALERTS)
    return user_alerts(
        alerts, most_alerted_user(alerts) if user_id is None else user_id
    )


def revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a scratch warehouse from the dataset's history and return the revenue ranking."""
    warehouse = Warehouse.scratch(spark)
    rebuild.faturamento_categoria(spark, data_dir, warehouse)
    return revenue_ranking(warehouse)


def abandonment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a scratch warehouse from the dataset's history and return cart abandonment for all days."""
    warehouse = Warehouse.scratch(spark)
    rebuild.abandono_cidade(spark, data_dir, warehouse)
    return abandonment_overview(warehouse)


def warehouse_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all five tables from the dataset's history and return the row count of each partition."""
    warehouse = Warehouse.scratch(spark)
    load_tables(
        read_table(spark, data_dir, "shop_events"),
        warehouse,
        list_history_days(spark, data_dir),
    )
    return partition_row_counts(warehouse)
