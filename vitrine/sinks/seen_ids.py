"""An index of event IDs by arrival day, used to find duplicates in new data without shuffling stored IDs."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from vitrine import storage
from vitrine.functions.events import is_valid
from vitrine.session import is_local, get_shuffle_partitions
from vitrine.sinks.warehouse import to_sql_literal


class SeenIds:
    """A table of ``event_id`` and ``dt`` at ``path``, bucketed by ID.

    Each day's IDs are shuffled once, on write. A lookup shuffles only the incoming IDs, to match the bucketing.
    The bucket count is fixed on first use: the number of shuffle partitions, or of cores in local mode.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = f"{storage.qualify_path(spark, path)}/ids"
        self._table = f"`default`.`seen_ids_{hashlib.sha256(self._folder.encode()).hexdigest()[:24]}`"
        bucket_count_path = f"{path}/buckets"
        if not storage.exists(spark, bucket_count_path):
            bucket_count = (
                spark.sparkContext.defaultParallelism
                if is_local(spark)
                else get_shuffle_partitions(spark)
            )
            storage.write_text(spark, bucket_count_path, str(bucket_count))
        self._buckets = int(storage.read_text(spark, bucket_count_path))
        if not spark.catalog.tableExists(self._table):
            spark.sql(
                f"CREATE TABLE {self._table} (event_id string, dt string) USING parquet PARTITIONED BY (dt) "
                f"CLUSTERED BY (event_id) INTO {self._buckets} BUCKETS LOCATION {to_sql_literal(self._folder)}"
            )
            if storage.list_matches(spark, self._folder, "dt=*"):
                spark.catalog.recoverPartitions(self._table)

    def days(self) -> list[str]:
        """List the days that have stored IDs."""
        partitions = self._spark.sql(f"SHOW PARTITIONS {self._table}").collect()
        return [row.partition.removeprefix("dt=") for row in partitions]

    def note(self, events: DataFrame, days: Sequence[str]) -> None:
        """Store the IDs of valid events that arrived on ``days``, overwriting the matching partitions."""
        insert_sql = f"INSERT OVERWRITE {self._table} WITH (partitionOverwriteMode = 'dynamic') SELECT * FROM {{ids}}"
        self._spark.sql(insert_sql, ids=self._ids_of(events, days))

    def copies(
        self, events: DataFrame, days: Sequence[str], among: Column
    ) -> DataFrame:
        """Find IDs from ``days`` stored in partitions matching ``among``, with their earliest ``dt`` as ``seen``."""
        stored_ids = self._spark.table(self._table).filter(among)
        incoming_ids = self._ids_of(events, days).drop("dt").hint("shuffle_hash")
        return (
            stored_ids.join(incoming_ids, "event_id")
            .groupBy("event_id")
            .agg(F.min("dt").alias("seen"))
        )

    def _ids_of(self, events: DataFrame, days: Sequence[str]) -> DataFrame:
        ids = events.filter(is_valid() & col("dt").isin(list(days))).select(
            "event_id", "dt"
        )
        return ids.distinct().repartition(self._buckets, "event_id")
