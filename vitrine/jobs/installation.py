"""Run the full pipeline end to end under one root directory and inspect every layer."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, lit

from vitrine import storage
from vitrine.jobs import serving
from vitrine.jobs.daily import CLEAN_EVENTS, MARTS, load_changed_days
from vitrine.jobs.order_state import merge_days, order_table
from vitrine.jobs.restatement import EventDayTable
from vitrine.plans.sketches import write_visitor_sketches
from vitrine.sinks.keyed_table import KeyedTable
from vitrine.sinks.warehouse import Warehouse
from vitrine.sources.dataset import open_dataset_logs
from vitrine.sources.logs import LogSource
from vitrine.sources.raw_files import RawFiles
from vitrine.sources.topic import Topic, open_topic
from vitrine.streaming.landing import ingest_backlog
from vitrine.streaming.live_marts import CART_ALERTS, LIVE_MARTS, TRENDING
from vitrine.streaming.realtime import start_realtime
from vitrine.streaming.runner import await_queries


@dataclass(frozen=True)
class Installation:
    """Storage locations for each layer of one shop's data."""

    topic: Topic
    raw: RawFiles
    warehouse: Warehouse
    tables: str
    checkpoints: str

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        root: str,
        topic_uri: str | None = None,
        raw_path: str | None = None,
        warehouse_path: str | None = None,
        database: str = Warehouse.database,
        topic_options: Mapping[str, str] | None = None,
    ) -> "Installation":
        """Build an installation with the default layout under ``root``, applying any location overrides."""
        return cls(
            topic=open_topic(spark, topic_uri or f"{root}/topic", topic_options),
            raw=RawFiles(spark, raw_path or f"{root}/raw", f"{root}/compacted"),
            warehouse=Warehouse(spark, warehouse_path or f"{root}/warehouse", database),
            tables=f"{root}/tables",
            checkpoints=f"{root}/checkpoints",
        )

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read and write all layers."""
        return self.raw.spark

    @property
    def history(self) -> EventDayTable:
        """The table of unique clean events. Analyses can read it directly, without deduplicating first."""
        return EventDayTable(self.spark, f"{self.tables}/events_by_day")

    @property
    def orders(self) -> KeyedTable:
        """The current state of every order."""
        return order_table(self.spark, f"{self.tables}/orders")

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return f"{self.checkpoints}/{job_name}"

    def set_up(self) -> None:
        """Create the directories, topic and tables if they do not exist."""
        self.topic.create()
        storage.make_dirs(self.spark, self.raw.path)
        for mart in LIVE_MARTS:
            mart.table(self.spark, self.tables).create()
        for name in (CLEAN_EVENTS, *MARTS):
            self.warehouse.create(name)

    def catch_up(self, logs: LogSource) -> None:
        """Ingest new log lines, then update the hot (streaming) and cold (batch) paths concurrently."""
        self.set_up()
        ingest_backlog(logs, self.topic, self.raw, self.checkpoint("landing"))
        streaming_queries = start_realtime(
            self.topic, self.tables, self.checkpoint("realtime"), interval=None
        )
        try:
            load_changed_days(self.raw, self.warehouse)
        finally:
            await_queries(*streaming_queries)

    def follow_up(self, days: Sequence[str]) -> None:
        """Propagate days already loaded into the warehouse to the orders, event history and visitor sketches."""
        events = self.warehouse.read(CLEAN_EVENTS)
        merge_days(events, days, self.orders)
        self.history.load(events, days)
        write_visitor_sketches(events, self.warehouse, days)

    def layer_counts(self, logs: LogSource) -> DataFrame:
        """Count the rows in each layer. The log, topic and raw line counts differ only if ingestion is lagging."""
        layers = {
            "log": logs.read(),
            "topic": self.topic.read(),
            "raw": self.raw.lines(self.raw.days()),
            **{
                mart.name: mart.table(self.spark, self.tables).read()
                for mart in LIVE_MARTS
            },
            **{name: self.warehouse.read(name) for name in (CLEAN_EVENTS, *MARTS)},
        }
        counts = (df.agg(lit(name), count("*")) for name, df in layers.items())
        return reduce(DataFrame.union, counts).toDF("layer", "row_count")

    def show(self, max_rows: int = 50) -> None:
        """Print the first rows of every stored layer."""
        print("warehouse tables:", ", ".join(self.warehouse.table_names()))
        samples = {
            "topic messages": self.topic.read().limit(2),
            "raw files": self.raw.inventory(self.raw.days()).orderBy(
                desc("dt"), "state"
            ),
            "latest trends": serving.get_latest_trends(
                TRENDING.table(self.spark, self.tables)
            ),
            "first alerts": serving.first_alerts(
                CART_ALERTS.table(self.spark, self.tables)
            ),
            "revenue": serving.revenue_ranking(self.warehouse).orderBy("position"),
            "cart abandonment": serving.abandonment_overview(self.warehouse),
        }
        for title, df in samples.items():
            print(title)
            df.show(max_rows, truncate=60)


def end_to_end_layer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dataset's ``log_lines`` through a new installation and return the row count of every layer."""
    logs = open_dataset_logs(spark, data_dir)
    installation = replace(
        Installation.under(spark, storage.create_work_dir(spark)),
        warehouse=Warehouse.scratch(spark),
    )
    installation.catch_up(logs)
    installation.show()
    return installation.layer_counts(logs)
