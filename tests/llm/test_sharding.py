"""Check shard assignments against the optimum computed by dynamic programming."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    assert_preserves_clashing_columns,
    sha256,
    read_stored_rows,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows
from vitrine.llm import sharding
from vitrine.llm.queries import balanced_shards
from vitrine.session import session_settings


def smallest_capacity(sizes, num_shards):
    prefix_sums = np.array([0, *accumulate(sizes)])
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = np.array(
            [
                np.maximum(best[: i + 1], total - prefix_sums[: i + 1]).min()
                for i, total in enumerate(prefix_sums)
            ]
        )
    return best[-1]


def get_shard_sizes(rows):
    """Return the total size of each shard, asserting that its slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_sizes


def test_balanced_shards_is_optimal_and_colocates_duplicate_texts(spark, corpus):
    documents = [
        (doc_id, (text or "").encode())
        for doc_id, text in read_stored_rows(corpus, "documents", "doc_id", "text")
    ]
    report_df = balanced_shards(spark, corpus)
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes", None)
        for doc_id, data in documents
    ]
    assert_same_rows(
        collect_rows(report_df, "doc_id", "size", "text_crc32", "law", "grown_shard"),
        expected,
    )
    rows, group_sizes = report_df.collect(), Counter()
    for _, data in documents:
        group_sizes[sha256(data)] += len(data) + 1
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(group_sizes)
    assert set(get_shard_sizes(rows)) <= set(range(8))
    assert max(get_shard_sizes(rows).values(), default=0) == smallest_capacity(
        [group_sizes[key] for key in sorted(group_sizes)], 8
    )


@pytest.mark.parametrize(
    "shards, giant", [(1, 0), (7, 0), (7, 9000), (60, 300), (500, 0)]
)
def test_shard_boundaries_are_optimal_when_few_pages_are_read(
    spark, monkeypatch, shards, giant
):
    monkeypatch.setattr(sharding, "GROUPS_PER_PAGE", 3)
    rng = random.Random(shards)
    sizes = [rng.randint(1, 90) + giant * (i == 150) for i in range(400)]
    df = spark.createDataFrame(list(enumerate(sizes)), "doc_id long, size long")
    assignments = (
        sharding.assign_shards(df, shards, col("size"), col("doc_id"))
        .sort("doc_id")
        .collect()
    )
    shard_sizes = get_shard_sizes(assignments)
    assert (
        max(shard_sizes.values()) == smallest_capacity(sizes, shards)
        and max(shard_sizes) < shards
    )
    assert [(row.shard, row.slot) for row in assignments] == sorted(
        (row.shard, row.slot) for row in assignments
    )
    assert max(shard_sizes.values()) - min(
        shard_sizes[shard] for shard in range(shards)
    ) <= max(sizes)
    assert len(shard_sizes) == shards or shards > len(sizes)


def test_shards_are_written_in_slot_order_with_all_columns(spark, tmp_path):
    documents_df = with_clashing_columns(
        table(spark, "documents", [(n, f"text {n % 15}") for n in range(30)]), "slot"
    )
    sharded_df = sharding.assign_shards(documents_df, 3)
    assert_preserves_clashing_columns(sharded_df)
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    slots = [
        pq.read_table(file)["slot"].to_pylist()
        for file in (tmp_path / "shards").glob("shard=*/*.parquet")
    ]
    assert slots == [list(range(10))] * 3


def test_single_shard_is_written_by_multiple_tasks(spark, tmp_path):
    sharded_df = spark.range(4000).select(
        lit(0).alias("shard"), (col("id") * 7 % 4000).alias("slot")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    slots = [
        pq.read_table(file)["slot"].to_pylist()
        for file in sorted(tmp_path.glob("shards/shard=0/*.parquet"))
    ]
    assert sum(slots, []) == list(range(4000)) and max(map(len, slots)) < 1000
