"""Test benchmark decontamination against a brute-force search of all n-grams and position pairs."""

import random
import re
from collections import defaultdict

import pytest

from tests.llm.support import (
    assert_preserves_clashing_columns,
    generate_text,
    sha256,
    read_stored_rows,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, explain_plan, collect_rows
from vitrine.llm.corpus import read_corpus_table
from vitrine.llm.decontamination import drop_contaminated, find_benchmark_matches
from vitrine.llm.queries import benchmark_contamination


def tokenize_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_report(documents, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[words[start : start + 10]].add(item_id)
    for doc_id, text in documents:
        words = tokenize_words(text)
        matched_positions = set()
        item_ids = set()
        for start in range(len(words)):
            for end in range(start + 1, min(start + 10, len(words)) + 1):
                if words[start:end] in ngram_index:
                    matched_positions.update(range(start, end))
                    item_ids |= ngram_index[words[start:end]] - {None}
        yield doc_id, len(words), len(matched_positions), len(item_ids), sha256(
            ",".join(sorted(map(str, item_ids)))
        ), bool(matched_positions)


def maximal_matches(words, items, min_words):
    for item_id, item in enumerate(items):
        for start in range(len(words)):
            for item_start in range(len(item)):
                pairs = list(zip(words[start:], item[item_start:]))
                length = next(
                    (
                        index
                        for index, (left, right) in enumerate(pairs)
                        if left != right
                    ),
                    len(pairs),
                )
                extends_left = (
                    start and item_start and words[start - 1] == item[item_start - 1]
                )
                if length >= min(min_words, len(item)) and not extends_left:
                    yield start, length, item_id, item_start


def test_report_matches_brute_force(spark, corpus):
    report = benchmark_contamination(spark, corpus)
    tables = read_stored_rows(corpus, "documents", "doc_id", "text"), read_stored_rows(
        corpus, "benchmark", "item_id", "text"
    )
    assert_same_rows(
        collect_rows(report, *report.columns[:6]), list(brute_force_report(*tables))
    )


@pytest.mark.parametrize("limits", [{}, {"shard_bytes": 100, "block_bytes": 150}])
def test_finds_all_maximal_matches_regardless_of_shard_and_block_size(spark, limits):
    rng = random.Random(0)
    texts = [rng.choices("ab", k=count) for count in range(40)] + [["a"] * 30]
    items = [rng.choices("ab", k=count) for count in (3, 6, 7, 25, 40)] + [
        ["a"] * 9,
        list("abxbaabab"),
    ]
    documents = table(spark, "documents", enumerate(map(" ".join, texts)))
    benchmark = table(spark, "benchmark", enumerate(map(" ".join, items)))
    actual = (
        find_benchmark_matches(documents, benchmark, min_words=6, **limits)
        .sort("doc_id")
        .collect()
    )
    expected = [sorted(maximal_matches(words, items, 6)) for words in texts]
    assert [[tuple(match) for match in row.matches] for row in actual] == expected
    assert [row.longest_match for row in actual] == [
        max((match[1] for match in row), default=0) for row in expected
    ]


def test_multi_pass_matches_single_pass_without_materializing_documents(spark, corpora):
    documents, benchmark = (
        read_corpus_table(spark, corpora["odd"], name)
        for name in ("documents", "benchmark")
    )
    documents = with_clashing_columns(documents, "digest", "further")
    multi_pass = find_benchmark_matches(documents, benchmark, block_bytes=1000)
    assert set(documents.inputFiles()) < set(multi_pass.inputFiles())
    single_pass = find_benchmark_matches(documents, benchmark)
    assert sorted(map(repr, multi_pass.collect())) == sorted(
        map(repr, single_pass.collect())
    )


def test_drop_contaminated_runs_udf_once_without_shuffle_and_preserves_clean_rows(
    spark,
):
    leaked_text = generate_text(3000, 1)
    clean_text = generate_text(50, 2)
    documents = table(
        spark,
        "documents",
        [
            (1, f"before {leaked_text} after"),
            (2, clean_text),
            (2, clean_text),
            (3, None),
        ],
    )
    input_df = with_clashing_columns(documents, "contaminated", "matches")
    clean_df = drop_contaminated(
        input_df, table(spark, "benchmark", [(1, leaked_text)])
    )
    assert explain_plan(clean_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in explain_plan(clean_df)
    assert collect_rows(clean_df) == collect_rows(input_df.filter("doc_id > 1"))
    assert_preserves_clashing_columns(
        find_benchmark_matches(input_df, table(spark, "benchmark", []))
    )
