"""The warehouse: a catalog database of Parquet tables partitioned by arrival day ``dt``."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vitrine import storage
from vitrine.schema import event_schema
from vitrine.sinks.files import partition_for_daily_write

# DDL schema of each warehouse table, excluding the trailing dt partition column.
TABLE_COLUMNS = {
    "eventos_limpos": f"{event_schema()}, hora int",
    "faturamento_categoria": (
        "categoria string, faturamento double, itens_vendidos bigint, pedidos bigint, ticket_medio_item double"
    ),
    "funil_conversao": (
        "categoria string, visualizacoes bigint, adicoes_carrinho bigint, itens_comprados bigint, "
        "taxa_view_carrinho double, taxa_carrinho_compra double"
    ),
    "abandono_cidade": "cidade string, usuarios_com_carrinho bigint, usuarios_abandonaram bigint, taxa_abandono double",
    "status_entregas": (
        "cidade string, status_atual string, pedidos bigint, valor_total double, pedidos_com_atraso bigint"
    ),
    "rejected_lines": "file_name string, line_no bigint, reason string, line string",
    "visitor_sketches": "category string, views bigint, sketch binary",
}

# Sort order within each file, so that filters on event type can skip Parquet pages.
TABLE_SORT_COLUMNS = {"eventos_limpos": ("event_type",)}


def to_sql_literal(text: str) -> str:
    """Quote and escape ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Warehouse:
    """The tables in ``database``. Tables missing from the catalog are created under ``location`` on first use."""

    spark: SparkSession
    location: str
    database: str = "ecommerce"

    def __post_init__(self) -> None:
        if not self.database.isidentifier():
            raise ValueError(f"not a database name: {self.database!r}")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in a work directory, with a unique database name."""
        return cls(
            spark, storage.create_work_dir(spark), f"ecommerce_{uuid.uuid4().hex}"
        )

    def create(self, table_name: str) -> str:
        """Create the database and table if missing, recovering existing partitions. Return the qualified name."""
        table = f"`{self.database}`.`{table_name}`"
        if self.spark.catalog.tableExists(table):
            return table
        # Qualify the path, as the catalog would resolve a relative location against its own directory.
        location = storage.qualify_path(self.spark, self.location)
        table_path = f"{location}/{table_name}"
        storage.make_dirs(self.spark, table_path)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {to_sql_literal(location)}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({TABLE_COLUMNS[table_name]}, dt string) USING parquet "
            f"PARTITIONED BY (dt) LOCATION {to_sql_literal(table_path)}"
        )
        if storage.list_matches(self.spark, table_path, "dt=*"):
            self.spark.catalog.recoverPartitions(table)
        return table

    def table_names(self) -> list[str]:
        """List the tables in the database, excluding temporary views."""
        if not self.spark.catalog.databaseExists(self.database):
            return []
        tables = self.spark.sql(f"SHOW TABLES IN `{self.database}`").collect()
        return sorted(table.tableName for table in tables if not table.isTemporary)

    def read(self, table_name: str, days: Sequence[str] | None = None) -> DataFrame:
        """Read a table, optionally pruned to the partitions for ``days``."""
        df = self.spark.table(self.create(table_name))
        return df if days is None else df.filter(col("dt").isin(list(days)))

    def replace_days(self, table_name: str, df: DataFrame, days: Sequence[str]) -> None:
        """Overwrite only the partitions for ``days`` with ``df``, truncating those it has no rows for.

        Dynamic overwrite replaces files only after the whole write succeeds, but skips partitions with
        no input rows. These are detected by their unchanged file listing.
        """
        table = self.create(table_name)
        stored_days = {
            row.partition.removeprefix("dt=")
            for row in self.spark.sql(f"SHOW PARTITIONS {table}").collect()
        }
        previous_files = {
            day: self._files(table_name, day) for day in stored_days.intersection(days)
        }
        df = df.filter(col("dt").isin(list(days))).select(
            *self.spark.table(table).columns
        )
        sorted_df = partition_for_daily_write(df, "dt", len(days)).sortWithinPartitions(
            "dt", *TABLE_SORT_COLUMNS.get(table_name, ())
        )
        # Set dynamic mode in the statement: relying on table or session config could delete all other partitions.
        insert_sql = f"INSERT OVERWRITE {table} WITH (partitionOverwriteMode = 'dynamic') SELECT * FROM {{rows}}"
        self.spark.sql(insert_sql, rows=sorted_df)
        for day, files in previous_files.items():
            if files and files == self._files(table_name, day):
                self._empty_day(table, date.fromisoformat(day))

    def _files(self, table_name: str, day: str) -> set[str]:
        """List the files in a day's partition. Every write generates new file names."""
        return set(self.read(table_name, [day]).inputFiles())

    def _empty_day(self, table: str, day: date) -> None:
        nulls = ", ".join(
            "NULL" for name in self.spark.table(table).columns if name != "dt"
        )
        self.spark.sql(
            f"INSERT OVERWRITE {table} PARTITION (dt = '{day}') SELECT {nulls} WHERE false"
        )
