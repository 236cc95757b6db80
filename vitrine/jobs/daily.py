"""Daily batch job that loads a day's raw files into the warehouse's clean events table and four marts."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit

from vitrine.functions.money import to_amount, sum_or_zero
from vitrine.functions.text import is_blank
from vitrine.operators.cleaning import clean_events
from vitrine.plans import marts
from vitrine.session import run_concurrently
from vitrine.sinks.keyed_table import KeyedTable
from vitrine.sinks.warehouse import Warehouse
from vitrine.sources.dataset import list_arrival_days
from vitrine.sources.raw_files import RawFiles, parse_raw_events
from vitrine.storage import materialize

CLEAN_EVENTS = "eventos_limpos"

MARTS = {
    "faturamento_categoria": marts.revenue_by_category,
    "funil_conversao": marts.conversion_funnel,
    "abandono_cidade": marts.abandonment_by_city,
    "status_entregas": marts.deliveries_by_status,
}


def yesterday() -> str:
    """Return the last complete UTC day."""
    return (datetime.now(UTC).date() - timedelta(days=1)).isoformat()


def run_daily(
    raw: RawFiles, warehouse: Warehouse, days: Sequence[str] | None = None
) -> DataFrame:
    """Load ``days`` (default: yesterday) and return their raw, clean and discarded counts.

    Each table's day partitions are fully overwritten, so a run is idempotent and can be retried after any failure.
    Multiple days are loaded in one pass.
    """
    days = [yesterday()] if days is None else days
    lines = _load_raw_days(raw, warehouse, days)
    return materialize(reconcile_row_counts(lines, warehouse.read(CLEAN_EVENTS, days)))


def load_tables(events: DataFrame, warehouse: Warehouse, days: Sequence[str]) -> None:
    """Overwrite ``days`` in all five tables. Raw ``events`` are read once: the marts use the stored clean events."""

    def load_mart(name: str) -> None:
        warehouse.replace_days(
            name, MARTS[name](warehouse.read(CLEAN_EVENTS, days)), days
        )

    warehouse.replace_days(CLEAN_EVENTS, clean_events(events), days)
    run_concurrently(warehouse.spark, [partial(load_mart, name) for name in MARTS])


def load_changed_days(raw: RawFiles, warehouse: Warehouse) -> list[str]:
    """Load and return the days that are new or have had a file finalized since their last load."""
    file_stats = _daily_file_stats(raw, raw.days())
    changed_days = list_arrival_days(
        file_stats.join(
            _load_log_table(warehouse).read(), file_stats.columns, "left_anti"
        )
    )
    if changed_days:
        _load_raw_days(raw, warehouse, changed_days)
    return changed_days


def _load_raw_days(
    raw: RawFiles, warehouse: Warehouse, days: Sequence[str]
) -> DataFrame:
    """Load ``days``, record their source file stats in the load log, and return the lines that were read."""
    # Collect stats before the load and record them after, so a file finalized in between marks its day as changed.
    file_stats = _daily_file_stats(raw, days)
    lines = raw.lines_in_bulk(days)
    load_tables(parse_raw_events(lines), warehouse, days)
    _load_log_table(warehouse).upsert(file_stats)
    return lines


def _daily_file_stats(raw: RawFiles, days: Sequence[str]) -> DataFrame:
    return (
        raw.files(days)
        .groupBy("dt")
        .agg(count("*").alias("files"), F.sum("bytes").alias("bytes"))
    )


def _load_log_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(
        warehouse.spark,
        f"{warehouse.location}/loads",
        "dt string, files bigint, bytes bigint",
        ["dt"],
    )


def reconcile_row_counts(lines: DataFrame, events: DataFrame) -> DataFrame:
    """Count the lines read (``brutos``), events stored (``limpos``) and lines discarded (``descartados``) per day.

    The lines are rescanned without parsing, because a counter in the load itself would double-count retried tasks.
    """
    raw_rows = lines.filter(~is_blank("line")).select("dt", lit(True).alias("raw"))
    raw_count = count_if("raw")
    clean_count = count_if(~col("raw"))
    return (
        raw_rows.union(events.select("dt", lit(False)))
        .groupBy("dt")
        .agg(
            raw_count.alias("brutos"),
            clean_count.alias("limpos"),
            (raw_count - clean_count).alias("descartados"),
        )
    )


def control_totals(counts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Join a run's ``counts`` with daily control totals read back from the four marts."""
    mart_metrics = [
        warehouse.read("faturamento_categoria").select("dt", "faturamento"),
        warehouse.read("funil_conversao").select("dt", "visualizacoes"),
        warehouse.read("abandono_cidade").select("dt", "usuarios_abandonaram"),
        warehouse.read("status_entregas").select("dt", "pedidos", "pedidos_com_atraso"),
    ]
    all_metrics = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), mart_metrics
    )
    totals = all_metrics.groupBy("dt").agg(
        sum_or_zero(to_amount("faturamento")).alias("faturamento"),
        *(F.sum(name).alias(name) for name in all_metrics.columns[2:]),
    )
    return counts.join(totals, "dt", "left").fillna(0)


def show_marts(
    warehouse: Warehouse, days: Sequence[str] | None = None, max_rows: int = 50
) -> None:
    """Print the first rows of each mart and the names of the warehouse's tables."""
    sort_keys_by_mart = {
        "faturamento_categoria": [desc("faturamento")],
        "funil_conversao": ["categoria"],
        "abandono_cidade": [desc("taxa_abandono")],
        "status_entregas": ["cidade", "status_atual"],
    }
    for name, sort_keys in sort_keys_by_mart.items():
        print(name)
        warehouse.read(name, days).orderBy("dt", *sort_keys).show(max_rows, truncate=40)
    print("tables:", ", ".join(warehouse.table_names()))
