"""The two keyed tables of the hot path: trending products and cart alerts.

Rows use a wide-column layout: a ``rowkey`` and a single ``info`` column family of strings. Trend keys are
prefixed with the window end, so the latest ranking sorts last. Alert keys are prefixed with the user ID,
so each user's alerts are contiguous.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, explode, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions.clock import utc_digits, utc_text
from vitrine.functions.money import format_amount
from vitrine.operators.sliding import (
    ALLOWED_LATENESS,
    Measures,
    SlidingWindows,
    aggregate_stream_windows,
    aggregate_windows,
)
from vitrine.plans.cart_alerts import (
    CART_FIELDS,
    CART_WINDOWS,
    filter_abandoned_carts,
    cart_measures,
)
from vitrine.plans.trending import (
    TREND_KEYS,
    TREND_WINDOWS,
    rank_products,
    trend_measures,
)
from vitrine.sinks.files import MicroBatch
from vitrine.sinks.keyed_table import KeyedTable
from vitrine.sources.topic import decode_timestamped_events
from vitrine.streaming.event_time import decode_with_watermark
from vitrine.streaming.runner import STRICT_LATENESS_SETTINGS, StreamRun

KEY_SEPARATOR = "#"


@dataclass(frozen=True)
class LiveMart:
    """A keyed table of results per sliding window. Use ``dataclasses.replace`` to override ``windows``.

    The event ``fields`` are aggregated into ``measures``, grouped by window and ``keys``. ``pick`` selects the
    output rows from the aggregates of closed windows and adds a ``rowkey``.
    """

    name: str
    windows: SlidingWindows
    fields: Sequence[str]
    keys: Sequence[str]
    measures: Callable[[], Measures]
    pick: Callable[[DataFrame], DataFrame]
    info: Sequence[str]

    def table(self, spark: SparkSession, base_dir: str) -> KeyedTable:
        """Return this mart's keyed table under ``base_dir``."""
        info_schema = ", ".join(f"{name} string" for name in self.info)
        return KeyedTable(
            spark,
            f"{base_dir}/{self.name}",
            f"rowkey string, info struct<{info_schema}>",
            ["rowkey"],
        )

    def start(
        self,
        messages: DataFrame,
        table: KeyedTable,
        run: StreamRun,
        lateness: int = ALLOWED_LATENESS,
    ) -> StreamingQuery:
        """Start a query for this mart only; see :func:`start_marts`."""
        return start_marts(messages, {self: table}, run, lateness)

    def backfill(
        self, messages: DataFrame, table: KeyedTable, lateness: int = ALLOWED_LATENESS
    ) -> None:
        """Upsert the rows that the stream would produce for a message backlog, in one stateless batch job."""
        events = decode_timestamped_events(messages, *self.fields)
        table.upsert(
            self._rows(
                aggregate_windows(
                    events, self.windows, self.keys, self.measures(), lateness
                )
            )
        )

    def marked(self, column: str) -> str:
        """Prefix a key or measure column with the mart name to avoid collisions with other marts."""
        return f"{self.name}_{column}"

    def rows_among(self, closed_windows: DataFrame, _: MicroBatch) -> DataFrame:
        """Build this mart's output rows from the closed-window aggregates of a shared query."""
        mart_columns = (
            col(self.marked(name)).alias(name)
            for name in (*self.keys, *self.measures())
        )
        window_start = (col("window_end") - self.windows.length).alias("window_start")
        return self._rows(
            closed_windows.filter(col("mart") == self.name).select(
                window_start, "window_end", *mart_columns
            )
        )

    def _rows(self, aggregates: DataFrame) -> DataFrame:
        rows = self.pick(aggregates).withColumns(
            {bound: utc_text(bound) for bound in ("window_start", "window_end")}
        )
        info = struct(*(col(name).cast("string").alias(name) for name in self.info))
        return rows.select("rowkey", info.alias("info"))


def start_marts(
    messages: DataFrame,
    tables: Mapping[LiveMart, KeyedTable],
    run: StreamRun,
    lateness: int = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Start a query that writes each window of the given marts once, when the latest event is ``lateness`` past its end.

    The marts' window ends must be aligned. They share one query, so each message is read and parsed once.
    All aggregates of a window are emitted in the same micro-batch, so they can be ranked within that batch.
    Deferring filters to that stage lets events without a product or user advance the watermark.
    """
    if len({mart.windows.ends for mart in tables}) != 1:
        raise ValueError("only marts whose windows end together can share a query")
    fields = dict.fromkeys(name for mart in tables for name in mart.fields)
    mart_names = lit([mart.name for mart in tables])
    events = decode_with_watermark(messages, lateness, *fields).withColumn(
        "mart", explode(mart_names)
    )
    keys, measures, window_lengths = {}, {}, []
    for mart in tables:
        is_mart_row = col("mart") == mart.name
        keys |= {mart.marked(name): when(is_mart_row, col(name)) for name in mart.keys}
        measures |= {
            mart.marked(name): (agg_func, when(is_mart_row, value))
            for name, (agg_func, value) in mart.measures().items()
        }
        window_lengths.append(when(is_mart_row, mart.windows.length))
    longest_windows = max(
        (mart.windows for mart in tables), key=lambda windows: windows.length
    )
    aggregates = aggregate_stream_windows(
        events.withColumns(keys),
        longest_windows,
        ["mart", *keys],
        measures,
        coalesce(*window_lengths),
    )
    return run.upsert_all(
        aggregates,
        [(table, mart.rows_among) for mart, table in tables.items()],
        STRICT_LATENESS_SETTINGS,
    )


def _build_trend_rows(aggregates: DataFrame) -> DataFrame:
    return rank_products(aggregates).withColumn(
        "rowkey", concat_ws(KEY_SEPARATOR, utc_digits("window_end"), "ranking")
    )


def _build_alert_rows(aggregates: DataFrame) -> DataFrame:
    rowkey = concat_ws(KEY_SEPARATOR, "user_id", utc_digits("window_end"))
    return filter_abandoned_carts(aggregates).withColumns(
        {"rowkey": rowkey, "valor_carrinho": format_amount("valor_carrinho")}
    )


TRENDING = LiveMart(
    name="trending_produtos",
    windows=TREND_WINDOWS,
    fields=TREND_KEYS,
    keys=TREND_KEYS,
    measures=trend_measures,
    pick=_build_trend_rows,
    info=(
        "window_start",
        "window_end",
        "ranking",
        "product_id",
        "category",
        "views",
        "add_carrinho",
    ),
)

CART_ALERTS = LiveMart(
    name="alertas_carrinho",
    windows=CART_WINDOWS,
    fields=CART_FIELDS,
    keys=("user_id",),
    measures=cart_measures,
    pick=_build_alert_rows,
    info=(
        "user_id",
        "cidade",
        "window_start",
        "window_end",
        "itens_adicionados",
        "valor_carrinho",
    ),
)

LIVE_MARTS = (TRENDING, CART_ALERTS)


def read_flattened_mart(table: KeyedTable) -> DataFrame:
    """Read a live mart, flattening the ``info`` struct into top-level columns."""
    return table.read().select("rowkey", "info.*")
