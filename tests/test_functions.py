"""Tests for the time, money and text column expressions."""

from datetime import timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.support import EPOCH, collect_rows
from vitrine.functions import clock, money, text


def test_time_functions_use_utc_from_before_epoch_to_year_9999(spark):
    session_tz_dst_gap_ms = 1741487400007
    timestamps = [-1, 0, 86_399_999, session_tz_dst_gap_ms, 253_402_300_799_999]
    df = spark.createDataFrame([(ts,) for ts in timestamps], "time bigint")
    converters = [
        clock.utc_date,
        clock.utc_hour,
        clock.utc_iso,
        clock.utc_text,
        clock.utc_digits,
    ]
    instants = [EPOCH + timedelta(milliseconds=ts) for ts in timestamps]
    assert collect_rows(df.select(*(convert("time") for convert in converters))) == [
        (
            instant.date(),
            instant.hour,
            instant.isoformat(timespec="milliseconds"),
            instant.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3],
            instant.strftime("%Y%m%d%H%M%S"),
        )
        for instant in instants
    ]


def test_amount_totals_avoid_floating_point_error(spark):
    line_items_df = spark.range(2000, numPartitions=1).select(
        lit(0.1).alias("price"), lit(1).alias("quantity")
    )
    meets_threshold = money.is_at_least(money.total(money.line_value()), 200)
    assert collect_rows(line_items_df.agg(meets_threshold, F.sum("price") >= 200)) == [
        (True, False)
    ]


def test_amount_totals_handle_extreme_values(spark):
    line_items = [
        ("cancel", 1e300, 1),
        ("cancel", 0.1, 3),
        ("cancel", -1e300, 1),
        ("none", None, 1),
        ("zero", 1e20, 0),
    ]
    df = spark.createDataFrame(
        line_items + [("many", 2.0**50, 2**30)] * 2**14,
        "name string, price double, quantity int",
    )
    totals_df = df.groupBy("name").agg(money.as_double(money.total(money.line_value())))
    assert collect_rows(totals_df) == [
        ("cancel", 0.3),
        ("many", 2.0**94),
        ("none", None),
        ("zero", 0.0),
    ]


def test_ratios_round_half_up_and_are_null_for_zero_divisor(spark):
    df = spark.createDataFrame(
        [(100.01, 2), (-100.01, 2), (5.35, 2), (1.0, 0)], "total double, items bigint"
    )
    ratio = money.average_per_item(money.to_amount("total"), col("items"))
    assert collect_rows(df.select(ratio)) == [(None,), (-50.01,), (2.68,), (50.01,)]


def test_format_amount_omits_exponent_and_extra_trailing_zeros(spark):
    df = spark.createDataFrame(
        [(250.0,), (312.45,), (312.4,), (12345678.905,), (1e300,)], "value double"
    )
    formatted = collect_rows(df.select(money.format_amount(money.to_amount("value"))))
    assert formatted == [
        (f"{10**300}.0",),
        ("12345678.91",),
        ("250.0",),
        ("312.4",),
        ("312.45",),
    ]


def test_only_ascii_spaces_are_trimmed_and_delimit_words(spark):
    cases = {
        "  sÃO paulo ": ("São Paulo", "são paulo"),
        "águas D'OESTE-mirim": ("Águas D'oeste-mirim", "águas d'oeste-mirim"),
        "\tRio  NEGRO": ("\trio  Negro", "\trio  negro"),
        "vila NOVA": ("Vila nova", "vila nova"),
        "": ("", ""),
    }
    df = spark.createDataFrame([(name,) for name in cases], "name string")
    rows = collect_rows(
        df.select("name", text.capitalised("name"), text.folded("name"))
    )
    assert {name: tuple(normalized) for name, *normalized in rows} == cases
