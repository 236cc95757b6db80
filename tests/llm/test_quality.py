"""Check text statistics against a Python reference, the robust fit against NumPy, and verdicts against labels."""

import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    assert_preserves_clashing_columns,
    generate_text,
    read_stored_rows,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, explain_plan, collect_rows, sample_data_dir
from vitrine.llm.quality import drop_low_quality, evaluate_quality, with_text_statistics
from vitrine.llm.queries import quality_verdicts
from vitrine.llm.robust_fit import RobustFit, chi_square_quantile, invert
from vitrine.llm.workspace import store


def expected_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(5)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_words,
        failed,
    )


def test_base_statistics_match_reference(spark, corpus):
    rows = collect_rows(quality_verdicts(spark, corpus))
    expected = [
        (doc_id, *expected_statistics(text))
        for doc_id, text in read_stored_rows(corpus, "documents", "doc_id", "text")
    ]
    assert_same_rows([row[:7] for row in rows], expected)
    assert {row[6:8] for row in rows} <= {(True, False), (False, False), (False, True)}


def test_verdicts_agree_with_held_out_labels(spark):
    data_dir = sample_data_dir("sf0.01")
    is_kept = dict(collect_rows(quality_verdicts(spark, data_dir), "doc_id", "kept"))
    passing_ids = {
        doc_id
        for doc_id, text in read_stored_rows(data_dir, "documents", "doc_id", "text")
        if not expected_statistics(text)[-1]
    }
    labels = [
        label
        for label in read_stored_rows(data_dir, "labels", "doc_id", "quality")
        if label[0] in passing_ids
    ]
    assert np.mean([is_kept[doc_id] for doc_id, is_good in labels if is_good]) > 0.99
    assert (
        np.mean([is_kept[doc_id] for doc_id, is_good in labels if not is_good]) < 0.05
    )


def test_fits_per_source_with_language_fallback_for_small_sources(spark):
    def generate_uppercase_text(seed):
        return generate_text(150, seed).upper()

    rows = [(seed, generate_text(150, seed), "xx", "calm") for seed in range(70)] + [
        (0, generate_text(150, 0), "xx", "calm")
    ] * 200
    rows += [
        (seed, generate_uppercase_text(seed), "xx", None) for seed in range(100, 130)
    ]
    rows += [
        (200, generate_uppercase_text(200), "xx", "calm"),
        (201, generate_text(150, 201), "xx", None),
        (202, generate_uppercase_text(202), "xx", "rare"),
    ]
    rows += [
        (203, generate_text(150, 203), "xx", "rare"),
        (204, generate_uppercase_text(204), None, "rare"),
    ]
    stats_df = with_text_statistics(table(spark, "documents", rows))
    verdicts_df = evaluate_quality(stats_df)
    assert collect_rows(verdicts_df.where("not kept"), "doc_id") == [
        (200,),
        (201,),
        (202,),
    ]
    assert collect_rows(verdicts_df.where("distance is null"), "doc_id") == [(204,)]
    assert not re.search(
        "Python|Pandas|Arrow", explain_plan(stats_df) + explain_plan(verdicts_df)
    )


def test_robust_fit_tolerates_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4.0, 1.8], [1.8, 1.0]])
    inliers = rng.multivariate_normal([1, -2], covariance, 4000)
    points = pd.DataFrame(
        np.vstack([inliers, rng.normal([-9, 9], 0.5, (2000, 2)), 3 * inliers]),
        columns=["x", "y"],
    )
    points["group"] = [0] * 6000 + [1] * 4000
    models = (
        RobustFit({"x": 0.01, "y": 0.01})
        .fit(store(spark.createDataFrame(points)), store)
        .sort("group")
        .collect()
    )
    for model, scale in zip(models, (1, 3), strict=True):
        assert np.allclose(np.array(model.center) / scale, [1, -2], atol=0.1)
        assert np.allclose(
            np.linalg.inv(np.reshape(model.precision, (2, 2))) / scale**2,
            covariance,
            rtol=0.15,
        )


def test_matrix_inverse_and_chi_square_quantile_match_reference(spark):
    matrix = np.cov(np.random.default_rng(1).normal(size=(4, 9)))
    inverse, log_determinant = (
        spark.range(1).select(invert(lit(matrix.ravel().tolist()), 4)).first()[0]
    )
    assert np.allclose(np.reshape(inverse, (4, 4)), np.linalg.inv(matrix))
    assert log_determinant == pytest.approx(np.linalg.slogdet(matrix)[1])
    assert chi_square_quantile(0.975, 5) == pytest.approx(12.8325, abs=1e-4)


def test_drop_low_quality_leaves_retained_rows_unchanged(spark):
    documents_df = with_clashing_columns(
        table(spark, "documents", [(1, generate_text(40, 1)), (2, "short")]),
        "kept",
        "n_words",
    )
    filtered_df = drop_low_quality(documents_df)
    assert collect_rows(filtered_df) == collect_rows(documents_df.where("doc_id = 1"))
    assert_preserves_clashing_columns(filtered_df)
