"""End-to-end CLI tests on a shared installation, from text log ingestion to every report."""

import json
import re
from pathlib import Path

import pytest

from tests.support import make_event, line, collect_rows, sample_data_dir
from vitrine import cli
from vitrine.jobs.installation import Installation
from vitrine.jobs.order_state import current_orders
from vitrine.plans.deliveries import compute_lead_times_by_city
from vitrine.sources.logs import TextLogSource
from vitrine.sources.raw_files import RawFiles

pytestmark = pytest.mark.usefixtures("few_partitions")

ITEM = {
    "product_id": "P0000",
    "category": "moda",
    "price": 250.0,
    "quantity": 1,
    "city": "recife",
}
EVENTS = [
    make_event("view", 0, user_id="U1", **ITEM),
    make_event("add_to_cart", 1, user_id="U1", **ITEM),
    make_event("add_to_cart", 2, user_id="U2", **ITEM),
    make_event("purchase", 3, user_id="U2", order_id="O1", order_total=250.0, **ITEM),
    make_event("delivery_update", 200_000, order_id="O1", delivery_status="enviado"),
]
EXPECTED_LAYER_COUNTS = {
    "log": 6,
    "topic": 6,
    "raw": 6,
    "trending_produtos": 4,
    "alertas_carrinho": 6,
    "eventos_limpos": 5,
    "faturamento_categoria": 1,
    "funil_conversao": 1,
    "abandono_cidade": 1,
    "status_entregas": 1,
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    root_dir = tmp_path_factory.mktemp("shop")
    (root_dir / "logs").mkdir()
    # The last line is synthetic: it simulates a log writer message mixed in with the events.
    (root_dir / "logs" / "shop.log").write_text(
        "".join(f"{text}\n" for text in [*map(line, EVENTS), "log reopened"])
    )
    cli.main(
        [
            "catch-up",
            "--root",
            str(root_dir),
            "--database",
            "cli_shop",
            "--logs",
            str(root_dir / "logs"),
        ],
        spark,
    )
    return root_dir


@pytest.fixture
def shop(spark, root):
    return Installation.under(spark, str(root), database="cli_shop")


@pytest.fixture
def run(spark, root, capsys):
    def run_command(*args):
        cli.main([*args, "--root", str(root), "--database", "cli_shop"], spark)
        return capsys.readouterr().out

    return run_command


def test_rerunning_all_jobs_leaves_layer_counts_unchanged(spark, root, shop, run):
    logs = TextLogSource(spark, str(root / "logs"))
    assert dict(collect_rows(shop.layer_counts(logs))) == EXPECTED_LAYER_COUNTS
    run("land", "--logs", logs.folder, "--once")
    run("realtime", "--once", "--lateness", "10")
    assert "descartados" in run("daily", "--day", *shop.raw.days())
    assert run("reload") == "loaded: nothing\n"
    run("backfill")
    run("replay", "--start", '{"0": 0}')
    assert "alertas_carrinho" in run("compact-tables")
    assert dict(collect_rows(shop.layer_counts(logs))) == EXPECTED_LAYER_COUNTS
    assert "U1#20250505100030" in run("check", "--logs", logs.folder)


def test_alerts_are_looked_up_by_user(run):
    assert [
        json.loads(text)["valor_carrinho"] for text in run("alerts", "U1").splitlines()
    ] == ["250.0"] * 6
    assert run("alerts", "U2") == ""


def test_maintenance_commands(shop, run):
    day_args = ["--day", *shop.raw.days()]
    assert "unreadable" in run("quarantine", *day_args)
    assert "files_after" in run("compact-raw", *day_args)
    run("follow-up", *day_args)
    assert collect_rows(current_orders(shop.orders), "order_id", "status") == [
        ("O1", "enviado")
    ]
    assert collect_rows(
        compute_lead_times_by_city(shop.history.read()), "city", "orders", "delivered"
    ) == [("Recife", 1, 0)]
    assert "|moda|1|1|" in run("visitors", *day_args).replace(" ", "")


@pytest.mark.parametrize(
    "name", [*cli.APPEND_STREAMS, cli.CONVERSIONS_STREAM, *cli.KEYED_STREAMS]
)
def test_each_stream_populates_its_table(spark, shop, run, name):
    run("stream", name, "--once")
    path = f"{shop.tables}/{name}"
    df = (
        cli.KEYED_STREAMS[name][0](spark, path).read()
        if name in cli.KEYED_STREAMS
        else spark.read.parquet(path)
    )
    assert df.count() == (len(EVENTS) if name == "typed_events" else 1)


def test_dataset_commands(spark, shop, run, tmp_path):
    data_args = ["--data", sample_data_dir("sf0.001")]
    run("enrich", "--once", *data_args)
    assert (
        spark.read.parquet(f"{shop.tables}/enriched_additions")
        .filter("list_price > 0")
        .count()
        == 2
    )
    cli.main(
        [
            "query",
            "plans.quality.qualidade_etl",
            *data_args,
            "--output",
            str(tmp_path / "result"),
        ],
        spark,
    )
    quality_df = spark.read.parquet(str(tmp_path / "result"))
    assert "brutos" in quality_df.columns
    cli.main(["export", str(tmp_path / "raw"), *data_args], spark)
    assert RawFiles(spark, str(tmp_path / "raw")).days() == [
        day for (day,) in collect_rows(quality_df, "dt")
    ]


def test_model_report_is_written_to_model_dir(spark, tmp_path, capsys):
    options = ["--data", sample_data_dir("sf0.001"), "--model-dir", str(tmp_path)]
    cli.main(["query", "models.demand.category_demand_forecast", *options], spark)
    assert "forecast_units" in capsys.readouterr().out
    assert "baseline_rmse" in json.loads((tmp_path / "quality.json").read_text())


def test_every_documented_query_resolves_by_name():
    markdown = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    names = re.findall(r"^\| `(.+)`", markdown, re.MULTILINE)
    assert names and all(cli.query(name).__doc__ for name in names)


@pytest.mark.parametrize(
    "arguments",
    [
        ["daily", "--day", "05/05/2025", "--root", "anywhere"],
        ["realtime", "--trend-windows", "30/60", "--root", "anywhere"],
        ["query", "plans.journeys.no_such_query", "--data", "anywhere"],
    ],
)
def test_parser_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(arguments)
