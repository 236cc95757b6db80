"""Tests for the daily job and raw file maintenance on one day of hand-written data. Malformed lines are synthetic."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.support import assert_same_rows, make_event, line, collect_rows
from vitrine.jobs import daily, raw_upkeep
from vitrine.session import session_settings
from vitrine.sinks.warehouse import Warehouse
from vitrine.sources.raw_files import RawFiles

DAY, NEXT_DAY = "2025-05-05", "2025-05-06"
COLUMNS = (
    "user_id",
    "city",
    "category",
    "price",
    "quantity",
    "order_id",
    "order_total",
    "delivery_status",
)
EVENTS = [
    make_event(event_type, seconds, **dict(zip(COLUMNS, values)))
    for event_type, seconds, *values in [
        ("view", 0, "U1", " fortaleza ", " Moda", 50.0),
        ("add_to_cart", 10, "U1", "fortaleza", "moda", 50.0, 2),
        ("purchase", 20, "U1", "fortaleza", "moda", 50.0, 2, "O1", 130.01),
        ("purchase", 20, "U1", "fortaleza", "casa", 30.01, 1, "O1", 130.01),
        ("add_to_cart", 30, "U2", "RECIFE", "CASA", 30.01, 3),
        ("remove_from_cart", 40, "U2", "recife", "casa", 30.01, 3),
        ("add_to_cart", 50, "U3", "recife", "livros", 20.0, 1),
        ("purchase", 60, "U3", "recife", "livros", 20.0, None, "O2", 20.0),
        ("add_to_cart", 70, None, "recife", "moda", 50.0, 1),
        ("purchase", 80, "U4", None, None, 10.0, 1, "O3", 10.0),
        ("add_to_cart", 75, "U4", None, "moda", 50.0, 1),
        (
            "delivery_update",
            100,
            "U1",
            "fortaleza",
            None,
            None,
            None,
            "O1",
            None,
            "enviado",
        ),
        (
            "delivery_update",
            90,
            "U1",
            "fortaleza",
            None,
            None,
            None,
            "O1",
            None,
            "atrasado",
        ),
        ("delivery_update", 110, "U4", None, None, None, None, "O3"),
        (
            "delivery_update",
            120,
            "U7",
            "manaus",
            None,
            None,
            None,
            "O99",
            None,
            "entregue",
        ),
        ("remove_from_cart", 130, "U5", "manaus", "beleza", 15.0, 1),
        ("view", 140, "U5", "manaus", "esportes", "abc"),
        ("purchase", 150, "U6", "manaus", "casa", 30.01, 1, None, 30.01),
    ]
]
DISCARDED_LINES = {
    "repeat": line(EVENTS[0]),
    "no_event_id": line(make_event("view", event_id=None)),
    "no_event_type": line(make_event(None)),
    "no_event_time": line(make_event("view", event_time=None)),
    "unreadable": "not json",
}
EXPECTED_MARTS = {
    "faturamento_categoria": [
        ("moda", 100.0, 2, 1, 50.0),
        ("casa", 60.02, 2, 1, 30.01),
        (None, 10.0, 1, None, 10.0),
    ],
    "funil_conversao": [
        ("beleza", 0, 0, 0, None, None),
        ("casa", 0, 1, 2, None, 2.0),
        ("esportes", 1, 0, 0, 0.0, None),
        ("livros", 0, 1, 1, None, 1.0),
        ("moda", 1, 3, 1, 3.0, 0.3333),
    ],
    "abandono_cidade": [
        ("Recife", 3, 3, 1.0),
        (None, 1, 0, 0.0),
        ("Fortaleza", 1, 0, 0.0),
    ],
    "status_entregas": [
        (None, "sem_atualizacao", 1, 10.0, 0),
        ("Fortaleza", "enviado", 1, 130.01, 1),
        ("Manaus", "sem_atualizacao", 1, 30.01, 0),
    ],
}


def write_file(raw, day, name, lines):
    file = Path(raw.path, f"dt={day}", name)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text("".join(f"{text}\n" for text in lines), encoding="utf-8")


@pytest.fixture
def raw(spark, tmp_path):
    raw = RawFiles(spark, str(tmp_path / "raw"))
    write_file(raw, DAY, "a.json", map(line, EVENTS))
    write_file(raw, DAY, "b.json", ["", *DISCARDED_LINES.values(), " \t"])
    for hidden_file in ("_open.json.tmp", "_host=3.tmp", ".swap"):
        write_file(
            raw, DAY, hidden_file, [line(make_event("purchase", price=1.0, quantity=1))]
        )
    write_file(raw, NEXT_DAY, "a.json", [line(EVENTS[2])])
    return raw


def assert_daily_marts(warehouse):
    for name, expected in EXPECTED_MARTS.items():
        assert_same_rows(collect_rows(warehouse.read(name, [DAY]).drop("dt")), expected)


def test_daily_job_loads_five_tables(spark, raw, capsys):
    warehouse = Warehouse.scratch(spark)
    counts_df = daily.run_daily(raw, warehouse, [DAY])
    assert collect_rows(daily.control_totals(counts_df, warehouse)) == [
        (DAY, 23, 18, 5, 170.02, 2, 3, 3, 1)
    ]
    assert collect_rows(
        warehouse.read(daily.CLEAN_EVENTS).select("hora", "dt").distinct()
    ) == [(10, DAY)]
    assert_daily_marts(warehouse)
    daily.show_marts(warehouse)
    assert (
        ", ".join(sorted([daily.CLEAN_EVENTS, *EXPECTED_MARTS]))
        in capsys.readouterr().out
    )


def test_rerun_recovers_from_failure_between_table_writes(spark, raw, monkeypatch):
    warehouse = Warehouse.scratch(spark)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setitem(daily.MARTS, "abandono_cidade", lambda events_df: 1 / 0)
        daily.run_daily(raw, warehouse, [DAY])
    assert collect_rows(daily.run_daily(raw, warehouse, [DAY])) == [(DAY, 23, 18, 5)]
    assert_daily_marts(warehouse)


def test_reloading_day_without_valid_events_clears_only_its_partitions(spark, raw):
    warehouse = Warehouse.scratch(spark)
    daily.run_daily(raw, warehouse, [DAY, NEXT_DAY])
    write_file(raw, NEXT_DAY, "a.json", ["not json"])
    counts_df = daily.run_daily(raw, warehouse, [NEXT_DAY])
    assert collect_rows(daily.control_totals(counts_df, warehouse)) == [
        (NEXT_DAY, 1, 0, 1, 0.0, 0, 0, 0, 0)
    ]
    assert all(
        warehouse.read(name, [NEXT_DAY]).isEmpty() for name in warehouse.table_names()
    )
    assert_daily_marts(warehouse)


def test_incremental_load_processes_only_new_or_changed_days(spark, raw):
    warehouse = Warehouse.scratch(spark)
    daily.run_daily(raw, warehouse, [DAY])
    assert daily.load_changed_days(raw, warehouse) == [NEXT_DAY]
    assert daily.load_changed_days(raw, warehouse) == []
    in_progress_file = Path(raw.path, f"dt={DAY}", "_open.json.tmp")
    in_progress_file.rename(in_progress_file.with_name("open.json"))
    assert daily.load_changed_days(raw, warehouse) == [DAY]
    assert collect_rows(warehouse.read(daily.CLEAN_EVENTS).groupBy("dt").count()) == [
        (DAY, 19),
        (NEXT_DAY, 1),
    ]


def test_defaults_to_yesterday_and_fails_if_partition_is_missing(spark, raw):
    with pytest.raises(AnalysisException, match=daily.yesterday()):
        daily.run_daily(raw, Warehouse.scratch(spark))


def test_reading_one_day_skips_other_partitions(raw):
    assert raw.days() == [DAY, NEXT_DAY]
    assert collect_rows(raw.files([DAY]), "dt", "file_name") == [
        (DAY, "a.json"),
        (DAY, "b.json"),
    ]
    assert [Path(file).parent.name for file in raw.events([NEXT_DAY]).inputFiles()] == [
        f"dt={NEXT_DAY}"
    ]


def test_quarantine_records_file_and_line_number_across_input_splits(spark, raw):
    warehouse = Warehouse.scratch(spark)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        raw_upkeep.quarantine_days(
            raw.numbered_lines([DAY, NEXT_DAY]), warehouse, [DAY, NEXT_DAY]
        )
    expected = [
        ("b.json", line_number, reason, text, DAY)
        for line_number, (reason, text) in enumerate(DISCARDED_LINES.items(), 2)
    ]
    assert collect_rows(warehouse.read(raw_upkeep.QUARANTINE_TABLE)) == expected


def test_repeated_compaction_preserves_all_lines(spark, raw, tmp_path):
    target = RawFiles(spark, str(tmp_path / "compacted"))

    def read_line_counts(raw_files):
        committed_files = Path(raw_files.path, f"dt={DAY}").glob("[!_.]*")
        return Counter(
            text
            for file in committed_files
            for text in file.read_bytes().splitlines(keepends=True)
        )

    total_bytes = sum(map(len, read_line_counts(raw).elements()))
    for file_bytes, expected_file_count in [
        (total_bytes // 3 + 1, 3),
        (total_bytes, 1),
    ]:
        report_df = raw_upkeep.compact_lines(raw.lines([DAY]), target, file_bytes)
        assert collect_rows(report_df) == [
            (DAY, 2, 25, total_bytes, expected_file_count)
        ]
        assert read_line_counts(target) == read_line_counts(raw)
