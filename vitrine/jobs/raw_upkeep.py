"""Raw layer maintenance: quarantine, reloads of days with unfinished files, compaction and export."""

from collections.abc import Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    lit,
    pmod,
    when,
    xxhash64,
)

from vitrine.functions.clock import utc_iso
from vitrine.functions.events import first_missing_field, is_valid
from vitrine.functions.literals import map_lookup
from vitrine.functions.text import is_blank, is_finished_file, is_unfinished_file
from vitrine.jobs.daily import CLEAN_EVENTS
from vitrine.operators.cleaning import clean_events, deduplicate_events
from vitrine.operators.json_lines import event_to_json, parse_events
from vitrine.operators.ranking import first_per_group
from vitrine.plans.ingest_health import count_raw_files
from vitrine.schema import REQUIRED_FIELDS
from vitrine.sinks.files import (
    prepare_text_output,
    partition_for_daily_write,
    overwrite_day_partitions,
)
from vitrine.sinks.warehouse import Warehouse
from vitrine.sources.dataset import list_arrival_days, list_history_days, read_table
from vitrine.sources.raw_files import RawFiles, parse_raw_events
from vitrine.storage import materialize, create_work_dir

TARGET_FILE_BYTES = 128 * 2**20
QUARANTINE_TABLE = "rejected_lines"


def discarded_lines(lines: DataFrame) -> DataFrame:
    """Return the numbered raw lines that the daily job rejects, each with its ``reason``.

    Accepted lines are identified first and removed with an anti join on their file position. That
    join key is unique, so an event with millions of duplicates does not cause skew.
    """
    line_key = ["line_no", "file_name", "dt"]
    lines = lines.filter(is_finished_file() & ~is_blank("line"))
    valid_events = parse_events(lines, "line", REQUIRED_FIELDS).filter(is_valid())
    accepted_keys = first_per_group(
        valid_events, ["event_id", "dt"], ["file_name", "line_no"]
    ).select(*line_key)
    rejected = lines.join(accepted_keys, line_key, "left_anti").withColumn(
        "json", col("line")
    )
    reason = coalesce(
        when(~col("readable"), "unreadable"),
        concat(lit("no_"), first_missing_field()),
        lit("repeat"),
    )
    return parse_events(rejected, "json", REQUIRED_FIELDS).select(
        *line_key, reason.alias("reason"), "line"
    )


def quarantine_days(
    lines: DataFrame, warehouse: Warehouse, days: Sequence[str]
) -> None:
    """Overwrite the quarantine partitions for ``days`` with the rejected rows of their numbered ``lines``."""
    warehouse.replace_days(
        QUARANTINE_TABLE, discarded_lines(lines).hint("rebalance", "dt"), days
    )


def reload_days(
    lines: DataFrame, warehouse: Warehouse, days: Sequence[str]
) -> DataFrame:
    """Overwrite the clean events for ``days`` from ``lines`` and return the row ``count`` of every stored day."""
    warehouse.replace_days(
        CLEAN_EVENTS,
        clean_events(parse_raw_events(lines.filter(col("dt").isin(list(days))))),
        days,
    )
    return materialize(warehouse.read(CLEAN_EVENTS).groupBy("dt").count())


def compact_lines(
    lines: DataFrame, target: RawFiles, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact each day's finished files into ``target`` files of about ``file_bytes`` and return daily statistics.

    The source is not modified and each target partition is fully overwritten, so an interrupted run
    is safe to retry.
    """
    lines = lines.filter(is_finished_file())
    stats_before = materialize(count_raw_files(lines))
    file_counts = {
        day.dt: ceil(day.byte_count / file_bytes) for day in stats_before.collect()
    }
    if file_counts:
        day_offsets = dict(
            zip(file_counts, accumulate(file_counts.values(), initial=0))
        )
        partition_id = map_lookup("dt", day_offsets) + pmod(
            xxhash64(*lines.columns), map_lookup("dt", file_counts)
        )
        overwrite_day_partitions(
            lines.repartitionById(sum(file_counts.values()), partition_id.cast("int")),
            target.path,
        )
    stats_after = count_raw_files(target.lines(list(file_counts)))
    return stats_before.select("dt", col("files").alias("files_before")).join(
        stats_after.select(
            "dt", "line_count", "byte_count", col("files").alias("files_after")
        ),
        "dt",
    )


def export_events(history: DataFrame, target: RawFiles, days: Sequence[str]) -> None:
    """Export the events that first arrived on ``days`` as JSON lines, partitioned by day for re-ingestion.

    ``target`` must not exist yet, so an export can never overwrite landed files.
    """
    events = deduplicate_events(history).filter(col("dt").isin(list(days)))
    lines = events.withColumn("event_time_iso", utc_iso("event_time")).select(
        event_to_json().alias("line"), "dt"
    )
    prepare_text_output(
        partition_for_daily_write(lines, "dt", len(days)), "dt"
    ).write.partitionBy("dt").text(target.path)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the quarantine table for all days in ``raw_lines``."""
    lines = read_table(spark, data_dir, "raw_lines")
    warehouse = Warehouse.scratch(spark)
    quarantine_days(lines, warehouse, list_arrival_days(lines))
    return warehouse.read(QUARANTINE_TABLE).select(
        "dt", "file_name", "line_no", "reason", "line"
    )


def day_rerun_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all days from finished files, then reload the days that have unfinished files with those included."""
    lines = read_table(spark, data_dir, "raw_lines")
    warehouse = Warehouse.scratch(spark)
    days = materialize(
        lines.groupBy("dt").agg(bool_or(is_unfinished_file()).alias("reloaded"))
    )
    counts_before = reload_days(
        lines.filter(is_finished_file()), warehouse, list_arrival_days(days)
    )
    counts_after = reload_days(
        lines.filter(is_finished_file() | is_unfinished_file()),
        warehouse,
        list_arrival_days(days.filter("reloaded")),
    )
    return (
        days.join(counts_before.withColumnRenamed("count", "rows_before"), "dt", "left")
        .join(counts_after.withColumnRenamed("count", "rows_after"), "dt", "left")
        .fillna(0)
    )


def raw_file_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the one-minute files of ``raw_lines`` and report file counts before and after."""
    return compact_lines(
        read_table(spark, data_dir, "raw_lines"),
        RawFiles(spark, create_work_dir(spark)),
    )


def events_to_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the deduplicated event history and return the lines read back from the exported files."""
    target = RawFiles(spark, f"{create_work_dir(spark)}/export")
    export_events(
        read_table(spark, data_dir, "shop_events"),
        target,
        list_history_days(spark, data_dir),
    )
    lines = target.lines(target.days()).select("dt", "line", col("line").alias("json"))
    exported = parse_events(lines, "json", ["event_id", "event_time_iso"])
    return exported.select("event_id", "dt", "event_time_iso", "line")
