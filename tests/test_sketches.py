"""Check that sketch estimates match the exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right

from pyspark.sql.functions import col, lit, when

from tests.support import collect_rows, run_sql
from vitrine.definitions import load_sql_definition
from vitrine.plans import sketches
from vitrine.sinks.warehouse import Warehouse

VIEWS = (
    f"(SELECT * FROM ({load_sql_definition('daily_events')}) WHERE event_type = 'view')"
)


def test_unique_visitor_estimates_are_within_tolerance_for_all_grouping_sets(
    spark, data_dir
):
    _, exact = run_sql(
        data_dir,
        f"""
        SELECT dt, category, count(*), count(DISTINCT user_id) FROM {VIEWS}
        WHERE user_id IS NOT NULL AND category IS NOT NULL GROUP BY CUBE (dt, category) HAVING count(*) > 0
        """,
    )
    estimates = {
        tuple(key): visitors
        for *key, visitors in collect_rows(
            sketches.approx_unique_visitors(spark, data_dir)
        )
    }
    assert len(estimates) == len(exact)
    for *key, visitors in exact:
        assert abs(estimates[tuple(key)] - visitors) <= max(2, 0.05 * visitors)


def test_quantiles_are_observed_order_values_within_rank_error(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        f"""
        SELECT city, list(total ORDER BY total) FROM (
            SELECT min(city) AS city, max(order_total) AS total FROM ({load_sql_definition("history")})
            WHERE event_type = 'purchase' AND order_id IS NOT NULL GROUP BY order_id
        ) WHERE total IS NOT NULL GROUP BY city
        """,
    )
    result = collect_rows(sketches.approx_order_value_quantiles(spark, data_dir))
    assert {city: orders for city, orders, *_ in result} == {
        city: len(values) for city, values in exact
    }
    for city, orders, *estimates in result:
        values = dict(exact)[city]
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in values
            below = bisect_left(values, estimate)
            at_or_below = bisect_right(values, estimate)
            assert below / orders - 0.005 <= q <= at_or_below / orders + 0.005


def assert_heavy_products(reported, exact):
    estimates = {
        (dt, product): (views, total) for dt, product, views, total in reported
    }
    for dt, product, views, total in exact:
        if (dt, product) in estimates:
            estimate, day_views = estimates.pop((dt, product))
            assert (
                day_views == total
                and views >= 0.005 * total
                and abs(estimate - views) <= 0.005 * total
            )
        else:
            assert views < 0.01 * total
    assert not estimates


def test_reports_heavy_hitters_and_excludes_infrequent_products(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        f"""
        SELECT dt, product_id, count(*), sum(count(*)) OVER (PARTITION BY dt) FROM {VIEWS}
        WHERE product_id IS NOT NULL GROUP BY dt, product_id
        """,
    )
    assert_heavy_products(
        collect_rows(sketches.approx_heavy_products(spark, data_dir)), exact
    )


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    row_id = col("id")
    views = spark.range(400_000, numPartitions=6).select(
        lit("view").alias("event_type"),
        when(row_id < 200_000, "2025-05-05").otherwise("2025-05-06").alias("dt"),
        lit("moda").alias("category"),
        (row_id % 250_000).cast("string").alias("user_id"),
        when(row_id % 100 < 30, -(row_id % 100))
        .otherwise(row_id)
        .cast("string")
        .alias("product_id"),
    )
    exact = collect_rows(
        views.groupBy("dt", "product_id")
        .count()
        .filter("count > 1")
        .withColumn("total", lit(200_000))
    )
    assert_heavy_products(collect_rows(sketches.estimate_heavy_hitters(views)), exact)

    warehouse = Warehouse.scratch(spark)
    for day in ("2025-05-05", "2025-05-06"):
        sketches.write_visitor_sketches(views, warehouse, [day])
    for days, visitors in [(["2025-05-06"], 200_000), (None, 250_000)]:
        total = (
            sketches.estimate_visitors(warehouse, days)
            .filter("dt IS NULL AND category IS NULL")
            .first()
        )
        assert abs(total.visitors - visitors) <= 0.02 * visitors
