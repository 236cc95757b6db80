"""Check that helpers sharing the caller's SparkSession clean up after a failure."""

from types import SimpleNamespace

import pytest

from vitrine.session import run_concurrently, session_settings
from vitrine.streaming.runner import start_queries


def test_session_settings_are_restored_after_error(spark):
    conf_keys = ["spark.sql.shuffle.partitions", "spark.sql.files.maxRecordsPerFile"]
    original_values = [spark.conf.get(key, None) for key in conf_keys]
    with pytest.raises(ZeroDivisionError), session_settings(
        spark, dict.fromkeys(conf_keys, "3")
    ):
        assert spark.conf.get(conf_keys[0]) == "3"
        raise ZeroDivisionError
    assert [spark.conf.get(key, None) for key in conf_keys] == original_values


def test_run_concurrently_preserves_result_order_and_finishes_all_steps_before_raising(
    spark,
):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: finished.append(spark.range(5).count())]
        )
    assert finished == [5]


def test_start_queries_stops_running_queries_on_startup_failure():
    stopped = []
    with pytest.raises(ZeroDivisionError):
        start_queries(
            [
                lambda: SimpleNamespace(stop=lambda: stopped.append("first")),
                lambda: 1 / 0,
            ]
        )
    assert stopped == ["first"]
