"""Test passage deduplication against its SQL definition and a brute-force index of every sliding window."""

import random

import pytest
from pyspark.sql.functions import col, concat_ws, lit, when

from tests.llm.support import (
    assert_preserves_clashing_columns,
    assert_matches_sql,
    table,
    with_clashing_columns,
)
from tests.support import collect_rows
from vitrine.llm.passage_dedup import partition_by_prefix, remove_repeated_passages
from vitrine.llm.queries import repeated_passages
from vitrine.llm.segments import Windows
from vitrine.llm.workspace import distribute_task_code, store


def brute_force_dedup(texts, length):
    first_seen = {}
    for doc_id, words in enumerate(map(str.split, texts)):
        windows = [
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]
        duplicate_starts = [
            start
            for start, window in enumerate(windows)
            if first_seen.setdefault(window, doc_id) < doc_id
        ]
        yield [
            word
            for index, word in enumerate(words)
            if not any(0 <= index - start < length for start in duplicate_starts)
        ]


def test_report_matches_sql_definition(spark, corpus):
    assert_matches_sql(repeated_passages(spark, corpus), "repeated_passages", corpus)


@pytest.mark.parametrize("length", [1, 11])
def test_deduplicates_when_window_frequency_exceeds_group_size(spark, length):
    rng = random.Random(0)
    shared_passages = ["cdefghijkl", "cdefghijklm"] * 45
    texts = [
        " ".join([*rng.choices("ab", k=15), *passage, *rng.choices("ab", k=9)])
        for passage in shared_passages
    ]
    deduplicated = remove_repeated_passages(
        table(spark, "documents", enumerate(texts)), length, group_size=30
    )
    actual = [row.kept_text.split() for row in deduplicated.sort("doc_id").collect()]
    assert actual == list(brute_force_dedup(texts, length))


def test_group_sizes_stay_bounded_with_skewed_suffixes(spark):
    row_id = col("id")
    content = concat_ws(
        " ", row_id % 3, lit("of"), when(row_id % 3 > 0, row_id).otherwise(0)
    ).cast("binary")
    columns = dict.fromkeys(["segment", "first_id", "last_id"], row_id) | {
        "content": content
    }
    distribute_task_code(spark)
    suffixes = partition_by_prefix(
        spark.range(9000).withColumns(columns), Windows(3, 1, True), 300, store
    )
    group_sizes = [size for _, size in suffixes.groupBy("group").count().collect()]
    assert sum(group_sizes) == 9000 and max(group_sizes) < 450


def test_preserves_whitespace_and_other_columns(spark):
    documents = table(
        spark,
        "documents",
        [(2, "Title\n\none  two\tthree\nend "), (1, "one two three"), (3, None)],
    )
    deduplicated = remove_repeated_passages(
        with_clashing_columns(documents, "removed_spans", "first_id"), min_words=3
    )
    assert collect_rows(deduplicated, "doc_id", "kept_text") == [
        (1, "one two three"),
        (2, "Title\n\n\nend "),
        (3, None),
    ]
    assert [
        tuple(span) for span in deduplicated.filter("doc_id = 2").first().removed_spans
    ] == [(7, 21)]
    assert_preserves_clashing_columns(deduplicated)
