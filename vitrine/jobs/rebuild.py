"""Rebuild warehouse tables from the full ``shop_events`` history, for example after their logic changes.

Each function loads into ``warehouse`` (a scratch warehouse by default) and returns the stored table.
Partitions for days missing from the history are left unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vitrine.jobs.daily import CLEAN_EVENTS, MARTS
from vitrine.schema import ADD_TO_CART, ORDER_TYPES, PURCHASE
from vitrine.sinks.warehouse import Warehouse
from vitrine.sources.dataset import list_history_days, read_daily_events


def _rebuild_table(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    name: str,
    event_types: Sequence[str] = (),
) -> DataFrame:
    warehouse = warehouse or Warehouse.scratch(spark)
    events = read_daily_events(spark, data_dir, event_types)
    warehouse.replace_days(
        name,
        events if name == CLEAN_EVENTS else MARTS[name](events),
        list_history_days(spark, data_dir),
    )
    return warehouse.read(name)


def eventos_limpos(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild valid events, deduplicated per arrival day, with normalized city and category and the event hour."""
    return _rebuild_table(spark, data_dir, warehouse, CLEAN_EVENTS)


def faturamento_categoria(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild revenue, items sold, order counts and average item price by day and category."""
    return _rebuild_table(
        spark, data_dir, warehouse, "faturamento_categoria", [PURCHASE]
    )


def funil_conversao(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the conversion funnel (view, add to cart, purchase) by day and category."""
    return _rebuild_table(spark, data_dir, warehouse, "funil_conversao")


def abandono_cidade(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild cart abandonment (users who added to a cart but did not purchase) by day and city."""
    return _rebuild_table(
        spark, data_dir, warehouse, "abandono_cidade", [ADD_TO_CART, PURCHASE]
    )


def status_entregas(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild order counts, values and delays by day, city and latest delivery status."""
    return _rebuild_table(spark, data_dir, warehouse, "status_entregas", ORDER_TYPES)
