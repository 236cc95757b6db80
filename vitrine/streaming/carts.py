"""Streaming cart jobs: per-session abandoned cart alerts, conversions and enriched cart additions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    session_window,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions.clock import HOUR, MINUTE, SECOND, format_duration, bucket_index
from vitrine.functions.events import all_not_null, is_type
from vitrine.functions.money import as_double
from vitrine.operators.lookup import Dimension
from vitrine.operators.sliding import ALLOWED_LATENESS, build_aggregate_columns
from vitrine.plans.cart_alerts import CART_FIELDS, filter_abandoned_carts, cart_measures
from vitrine.schema import ADD_TO_CART, MESSAGE_POSITION_COLUMNS, PURCHASE
from vitrine.sinks.files import MicroBatch, append_once
from vitrine.sinks.keyed_table import KeyedTable
from vitrine.sources.dataset import open_dataset_topic, read_table
from vitrine.sources.topic import decode_timestamped_events
from vitrine.storage import create_work_dir
from vitrine.streaming.event_time import (
    after_watermark,
    decode_with_watermark,
    with_shifted_watermark,
    deduplicate_stream,
)
from vitrine.streaming.runner import StreamRun, await_queries, start_queries

SESSION_GAP = 3 * MINUTE
CONVERSION_JOIN_KEYS = ("user_id", "product_id")

SESSION_ALERT_SCHEMA = (
    "user_id string, session_start timestamp, session_end timestamp, cidade string, "
    "itens_adicionados bigint, valor_carrinho double"
)
CONVERSION_SCHEMA = "add_event_id string, purchase_event_id string, user_id string, product_id string, wait_ms bigint"
ENRICHED_SCHEMA = (
    "partition_no bigint, offset_no bigint, user_id string, product_id string, catalog_category string, "
    "list_price double, home_city string, cart_value double, discount double"
)


def session_alert_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the alert table at ``path``, keyed by user and session start."""
    return KeyedTable(spark, path, SESSION_ALERT_SCHEMA, ["user_id", "session_start"])


def start_session_alerts(
    messages: DataFrame,
    table: KeyedTable,
    run: StreamRun,
    gap: int = SESSION_GAP,
    lateness: int = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Start a query that emits one alert per session with an abandoned cart.

    A session ends when its user is inactive for longer than ``gap``. Each task pre-aggregates its events into
    sessions before the shuffle, so a hot key shuffles few rows.
    """
    events = decode_with_watermark(messages, lateness, *CART_FIELDS).filter(
        after_watermark(all_not_null("user_id"))
    )
    sessions = events.groupBy(
        "user_id", session_window("ts", format_duration(gap))
    ).agg(*build_aggregate_columns(cart_measures()))
    return run.upsert(
        sessions,
        table,
        lambda closed_sessions, _: _build_session_alerts(closed_sessions),
    )


def _build_session_alerts(sessions: DataFrame) -> DataFrame:
    return filter_abandoned_carts(sessions).select(
        "user_id",
        col("session_window.start").alias("session_start"),
        col("session_window.end").alias("session_end"),
        "cidade",
        "itens_adicionados",
        as_double("valor_carrinho").alias("valor_carrinho"),
    )


def start_conversions(
    messages: DataFrame,
    path: str,
    run: StreamRun,
    conversion_window: int = HOUR,
    lateness: int = ALLOWED_LATENESS,
    num_salts: int = 8,
) -> list[StreamingQuery]:
    """Start appending cart additions joined to purchases of the same user and product up to ``conversion_window`` later.

    One query deduplicates events into a staging directory under the checkpoint, and a second joins them.
    In a single query, each side of the join could keep a different row when duplicates are not identical.
    """
    events = _deduplicate_cart_events(messages, lateness)
    staging_dir = f"{run.checkpoint}/unique_events"

    def start_deduplication_query() -> StreamingQuery:
        query = run.step("choose").append(events, staging_dir)
        if run.interval is None:
            await_queries(query)
        return query

    def start_join_query() -> StreamingQuery:
        deduplicated_events = messages.sparkSession.readStream.schema(
            events.schema
        ).parquet(staging_dir)
        return run.step("pair").append(
            _join_adds_to_purchases(
                deduplicated_events, conversion_window, lateness, num_salts
            ),
            path,
        )

    return start_queries([start_deduplication_query, start_join_query])


def _deduplicate_cart_events(messages: DataFrame, lateness: int) -> DataFrame:
    """Deduplicate additions and purchases. Reduce other events to one blank row per second to advance the watermark."""
    fields = ("event_id", *CONVERSION_JOIN_KEYS)
    is_joinable = is_type(ADD_TO_CART, PURCHASE) & all_not_null(*fields)
    # Use empty strings: the join would filter out null keys before they could advance its watermark.
    masked_columns = {
        name: when(is_joinable, col(name)).otherwise("")
        for name in ("event_type", *fields)
    }
    events = with_shifted_watermark(
        decode_timestamped_events(messages, *fields).withColumns(masked_columns),
        lateness,
    )
    second_bucket = when(is_type(""), bucket_index("event_time", SECOND))
    return deduplicate_stream(
        events.withColumn("second", second_bucket), ["event_id", "second"]
    ).drop("second", "ts")


def _join_adds_to_purchases(
    events: DataFrame, conversion_window: int, lateness: int, num_salts: int
) -> DataFrame:
    """Join additions to purchases, with a time bound that lets Spark evict state that can no longer match.

    To reduce skew on hot (user, product) keys, additions are distributed by time bucket and salt. Each purchase is
    replicated to every salt of the two buckets that can contain its additions.
    """

    def build_join_side(event_type: str, prefix: str) -> DataFrame:
        filtered_events = with_shifted_watermark(events, lateness).filter(
            after_watermark(is_type(event_type))
        )
        return filtered_events.withColumnsRenamed(
            {"event_id": f"{prefix}_event_id", "ts": f"{prefix}_ts"}
        )

    time_bucket = bucket_index("event_time", conversion_window)
    addition_salt = pmod(F.hash("add_event_id"), lit(num_salts))
    all_salts = explode(lit(list(range(num_salts))))
    additions = build_join_side(ADD_TO_CART, "add").withColumns(
        {"period": time_bucket, "salt": addition_salt}
    )
    purchases = build_join_side(PURCHASE, "purchase").withColumn(
        "period", explode(array(time_bucket - 1, time_bucket))
    )
    key_conditions = [
        col(f"add.{name}") == col(f"purchase.{name}")
        for name in (*CONVERSION_JOIN_KEYS, "period", "salt")
    ]
    time_condition = col("purchase_ts").between(
        col("add_ts"),
        col("add_ts") + expr(f"INTERVAL {conversion_window} MILLISECONDS"),
    )
    conversions = additions.alias("add").join(
        purchases.withColumn("salt", all_salts).alias("purchase"),
        [*key_conditions, time_condition],
    )
    wait_ms = col("purchase.event_time") - col("add.event_time")
    return conversions.select(
        "add_event_id",
        "purchase_event_id",
        "add.user_id",
        "add.product_id",
        wait_ms.alias("wait_ms"),
    )


def start_enrichment(
    messages: DataFrame,
    products: DataFrame,
    shoppers: DataFrame,
    path: str,
    run: StreamRun,
) -> StreamingQuery:
    """Start appending cart additions, enriched with product and shopper data, to the Parquet table at ``path``."""
    product_dim = Dimension(
        products.select(
            "product_id",
            col("category").alias("catalog_category"),
            col("price").alias("list_price"),
        ),
        ["product_id"],
    )
    shopper_dim = Dimension(
        shoppers.select("user_id", col("city").alias("home_city")), ["user_id"]
    )

    def write_enriched_batch(additions: DataFrame, batch: MicroBatch) -> None:
        with_products = product_dim.attach_to(
            additions, spread_by=MESSAGE_POSITION_COLUMNS
        )
        enriched = shopper_dim.attach_to(
            with_products, spread_by=MESSAGE_POSITION_COLUMNS
        ).select(
            *MESSAGE_POSITION_COLUMNS,
            "user_id",
            "product_id",
            "catalog_category",
            "list_price",
            "home_city",
            (col("quantity") * coalesce("price", "list_price")).alias("cart_value"),
            (col("list_price") - col("price")).alias("discount"),
        )
        append_once(enriched, path, batch, "parquet")

    events = decode_timestamped_events(
        messages,
        *MESSAGE_POSITION_COLUMNS,
        "user_id",
        "product_id",
        "price",
        "quantity",
    )
    return run.for_each(events.filter(is_type(ADD_TO_CART)), write_enriched_batch)


def cart_alerts_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the dataset's topic into a table of per-session abandoned cart alerts and return its contents."""
    table = session_alert_table(spark, create_work_dir(spark))
    await_queries(
        start_session_alerts(
            open_dataset_topic(spark, data_dir).stream(), table, StreamRun.once(spark)
        )
    )
    return table.read()


def stream_cart_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the dataset's topic into a table of additions that converted within an hour and return its contents."""
    path = create_work_dir(spark)
    await_queries(
        *start_conversions(
            open_dataset_topic(spark, data_dir).stream(), path, StreamRun.once(spark)
        )
    )
    return spark.read.schema(CONVERSION_SCHEMA).parquet(path)


def stream_enriched_cart_adds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the dataset's topic into a table of enriched cart additions and return its contents."""
    products = read_table(spark, data_dir, "products")
    shoppers = read_table(spark, data_dir, "shoppers")
    path = create_work_dir(spark)
    run = StreamRun.once(spark)
    await_queries(
        start_enrichment(
            open_dataset_topic(spark, data_dir).stream(), products, shoppers, path, run
        )
    )
    return spark.read.schema(ENRICHED_SCHEMA).parquet(path)
