"""Test the pipeline end to end with known bad documents, and each stage with edge-case rows."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col

from corpus_pipeline import STAGES, main, run
from tests.llm.support import (
    assert_preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support import collect_rows
from vitrine.llm.corpus import read_corpus_table
from vitrine.llm.progress import StageCheckpoints
from vitrine.llm.stages import run_stages
from vitrine.llm.workspace import store


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    passage = " ".join(generate_text(400, 5).split()[100:160])
    leaked_text = generate_text(30, 500)
    texts = {seed: generate_text(400, seed) for seed in range(40)}
    clean_texts = dict(texts)
    texts[50], texts[51] = "too short", generate_text(400, 51).replace(" ", "### ")
    texts[60], texts[61] = texts[3], texts[4].replace(" ", "  ")
    texts[70], texts[71] = f"{generate_text(200, 70)} {passage} end", passage
    texts[80] = f"{generate_text(200, 80)} {leaked_text}"
    rows = [(doc_id, text, "xx", "web", len(text)) for doc_id, text in texts.items()]
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, leaked_text)])

    docs, remaining_ids = read_corpus_table(spark, data_dir, "documents"), set(texts)
    for (_, stage), dropped_ids in zip(STAGES, [{50, 51}, {60, 61}, {71}, {80}]):
        docs, remaining_ids = (
            store(stage(spark, docs, data_dir)),
            remaining_ids - dropped_ids,
        )
        assert collect_rows(docs, "doc_id") == [
            (doc_id,) for doc_id in sorted(remaining_ids)
        ]
    expected = clean_texts | {70: f"{generate_text(200, 70)}  end"}
    assert collect_rows(docs) == [
        (doc_id, text, "xx", "web", len(text)) for doc_id, text in expected.items()
    ]
    assert collect_rows(run(spark, data_dir), "doc_id", "piece") == [
        (doc_id, 0) for doc_id in expected
    ]


@pytest.mark.parametrize("name, stage", STAGES)
def test_stage_handles_edge_case_rows_and_clashing_columns(spark, corpora, name, stage):
    docs = read_corpus_table(spark, corpora["odd"], "documents")
    docs = with_clashing_columns(
        docs, "kept", "kept_text", "fingerprint", "contaminated", "length", "n_words"
    )
    result = store(stage(spark, docs, corpora["odd"]))
    if name == STAGES[-1][0]:
        assert result.filter("piece = 0").count() == docs.count()
    else:
        assert result.dtypes == docs.dtypes
        assert_preserves_clashing_columns(result)


def test_empty_corpus_produces_no_pieces(spark, corpora):
    assert run(spark, corpora["empty"]).count() == 0


def test_failed_run_resumes_from_last_checkpoint(spark, tmp_path, corpora):
    data_dir = write_corpus(
        tmp_path, documents=[(doc_id, "text") for doc_id in range(10)]
    )
    checkpoints = StageCheckpoints(spark, str(tmp_path / "progress [1]"))
    started_stages = []

    def make_filter_stage(name, condition):
        def stage(spark, docs, data_dir):
            started_stages.append(name)
            return docs.filter(condition)

        return name, stage

    even_stage = make_filter_stage("even", "doc_id % 2 = 0")
    small_stage = make_filter_stage("small", "doc_id < 5")
    with pytest.raises(SparkRuntimeException):
        run_stages(
            spark,
            data_dir,
            [
                even_stage,
                make_filter_stage("small", assert_true(col("doc_id") < 5).isNull()),
            ],
            checkpoints,
        )
    assert collect_rows(
        run_stages(spark, data_dir, [even_stage, small_stage], checkpoints), "doc_id"
    ) == [(0,), (2,), (4,)]
    assert started_stages == ["even", "small", "small"]
    assert collect_rows(checkpoints.summary(), "step", "stage", "rows") == [
        (1, "even", 5),
        (2, "small", 3),
    ]
    for mismatched_args in [
        (corpora["empty"], [even_stage, small_stage]),
        (data_dir, [small_stage, even_stage]),
    ]:
        with pytest.raises(ValueError, match="another run"):
            run_stages(spark, *mismatched_args, checkpoints)


def test_cli_writes_sequences_and_reports_progress(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr("corpus_pipeline.build_session", lambda name: spark)
    monkeypatch.setattr("corpus_pipeline.STAGES", STAGES[-1:])
    data_dir = write_corpus(tmp_path, documents=[(1, "one"), (2, "two")])
    output_dir = str(tmp_path / "sequences")
    main([data_dir, output_dir, "--progress", str(tmp_path / "progress")])
    assert [
        sorted(row.doc_ids) for row in spark.read.parquet(output_dir).collect()
    ] == [[1, 2]]
    assert "|best_fit_packing|2 " in capsys.readouterr().out
