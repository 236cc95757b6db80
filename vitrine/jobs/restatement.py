"""An event table partitioned by event day rather than arrival day."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from vitrine import storage
from vitrine.functions.clock import utc_date
from vitrine.functions.events import when_event_type
from vitrine.functions.money import line_value, sum_or_zero
from vitrine.operators.cleaning import deduplicate_events
from vitrine.schema import EVENT_FIELDS, PURCHASE, event_schema
from vitrine.sinks.files import partition_for_daily_write
from vitrine.sinks.seen_ids import SeenIds
from vitrine.sources.dataset import list_arrival_days, read_table


@dataclass(frozen=True)
class EventDayTable:
    """Events deduplicated to their first arrival and stored in ``event_day=yyyy-MM-dd`` partitions."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read the stored events, including their arrival day ``dt`` and ``event_day``."""
        storage.make_dirs(self.spark, self.path)
        return self.spark.read.schema(
            f"{event_schema()}, dt string, event_day date"
        ).parquet(self.path)

    def load(self, events: DataFrame, days: Sequence[str]) -> None:
        """Insert the events that arrived on ``days`` and are not stored yet. Days must be loaded in order.

        Writes are append-only, so late events are added to old partitions without rewriting them, and
        retrying an interrupted load inserts only the missing rows. IDs from completed loads are indexed next
        to the table, so the only stored events shuffled are those from ``days`` or from an interrupted load.
        """
        seen_ids = SeenIds(self.spark, f"{self.path.rstrip('/')}_ids")
        in_batch = col("dt").isin(list(days))
        ids_to_recheck = (
            self.read()
            .filter(in_batch | ~col("dt").isin(seen_ids.days()))
            .select("event_id")
        )
        existing_ids = (
            seen_ids.copies(events, days, among=~in_batch)
            .select("event_id")
            .union(ids_to_recheck)
        )
        incoming_events = deduplicate_events(events.filter(in_batch)).select(
            *EVENT_FIELDS, "dt"
        )
        new_events = incoming_events.join(existing_ids, "event_id", "left_anti")
        output = partition_for_daily_write(
            new_events.withColumn("event_day", utc_date("event_time")),
            "event_day",
            len(days),
        )
        output.write.mode("append").partitionBy("event_day").parquet(self.path)
        seen_ids.note(events, days)


def plan_backfill_runs(days: Sequence[str]) -> list[Sequence[str]]:
    """Split ``days`` into backfill runs for a new table: one for all earlier days, then one for the latest day."""
    return [run for run in (days[:-1], days[-1:]) if run]


def event_day_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the history by event day and aggregate event counts and revenue by event day and arrival day."""
    events = read_table(spark, data_dir, "shop_events")
    table = EventDayTable(spark, f"{storage.create_work_dir(spark)}/events")
    for days in plan_backfill_runs(list_arrival_days(events)):
        table.load(events, days)
    return (
        table.read()
        .groupBy("event_day", "dt")
        .agg(
            count("*").alias("events"),
            sum_or_zero(when_event_type(PURCHASE, line_value())).alias("revenue"),
        )
    )
