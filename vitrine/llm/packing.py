"""Pack document chunks into as few training sequences as possible, without splitting them further.

Only the length histogram is collected to the driver. The packing plan built from it assigns a position to the n-th
chunk of each length, so placing the chunks only requires ranking them within each length.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    floor,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from vitrine.llm.corpus import pack_original_columns, unpack_with_results
from vitrine.llm.packing_plan import Layout, plan_sequences
from vitrine.llm.tokens import TokenizerConfig, tokenize_and_chunk
from vitrine.llm.workspace import store
from vitrine.operators.lookup import Dimension

# Chunks of equal length are ranked in parallel across this many hash buckets. Changing it changes the packing.
NUM_BUCKETS = 4096
BUCKETS_PER_GROUP = 64
PLACEMENT_FIELDS = (
    "length",
    "first_rank",
    "last_rank",
    "first_sequence",
    "first_offset",
    "per_sequence",
)


def pack_documents(
    documents: DataFrame, tokenizer_config: TokenizerConfig, capacity: int = 4096
) -> DataFrame:
    """Chunk documents with :func:`~vitrine.llm.tokens.tokenize_and_chunk` and pack them with :func:`pack_pieces`."""
    return pack_pieces(
        tokenize_and_chunk(documents, tokenizer_config, capacity), capacity
    )


def pack_pieces(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add a 0-based ``sequence_id`` and a contiguous ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Lengths must be between 1 and ``capacity``. The packing is independent of the cluster and of row order, except
    that rows identical in all three columns may swap positions; each still gets a distinct one. All columns are
    materialized and shuffled once, so drop unneeded columns first. Empty input produces no rows.
    """
    bucket = pmod(xxhash64("doc_id", "piece"), lit(NUM_BUCKETS)).alias("lane")
    bucketed = store(pack_original_columns(chunks, "length", bucket))
    histogram = dict(bucketed.groupBy("length").count().collect())
    placements = [
        dict(zip(PLACEMENT_FIELDS, placement))
        for placement in _places(plan_sequences(histogram, capacity))
    ]
    placement_table = pa.Table.from_pylist(
        placements, pa.schema(dict.fromkeys(PLACEMENT_FIELDS, pa.int64()))
    )
    by_length = chunks.sparkSession.createDataFrame(placement_table).groupBy("length")
    plan = Dimension(
        by_length.agg(collect_list(struct(*PLACEMENT_FIELDS[1:])).alias("places")),
        ["length"],
    )

    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "lane").orderBy("row.doc_id", "row.piece")
    )
    ranked = bucketed.withColumn("in_lane", rank_in_bucket).join(
        _bucket_rank_offsets(bucketed), ["length", "lane"]
    )

    rank = col("ahead") + col("in_lane") - 1
    placement = col("place")
    matching_placement = F.filter(
        "places", lambda p: rank.between(p["first_rank"], p["last_rank"])
    )[0]
    placed = plan.attach_to(ranked, ["lane"]).withColumn("place", matching_placement)
    relative_rank = rank - placement["first_rank"]
    return unpack_with_results(
        placed,
        sequence_id=placement["first_sequence"]
        + call_function("div", relative_rank, placement["per_sequence"]),
        offset=placement["first_offset"]
        + relative_rank % placement["per_sequence"] * col("length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))
    parts = col("parts")
    token_ids = aggregate(parts["ids"], lit(b""), lambda acc, part: concat(acc, part))
    return sequences.select(
        "sequence_id", token_ids, parts["doc_id"], parts["offset"]
    ).toDF("sequence_id", "ids", "doc_ids", "offsets")


def _bucket_rank_offsets(chunks: DataFrame) -> DataFrame:
    """Return each bucket's rank offset: the number of chunks of the same length in preceding buckets.

    Uses a two-level prefix sum, first across bucket groups and then within each group.
    """

    def exclusive_prefix_sum(order_col: str, *partition_cols: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - col("count")

    bucket_counts = chunks.groupBy(
        "length", floor(col("lane") / BUCKETS_PER_GROUP).alias("bundle"), "lane"
    ).count()
    group_counts = bucket_counts.groupBy("length", "bundle").agg(
        F.sum("count").alias("count")
    )
    group_offsets = group_counts.select(
        "length", "bundle", exclusive_prefix_sum("bundle", "length").alias("earlier")
    )
    rank_offset = col("earlier") + exclusive_prefix_sum("lane", "length", "bundle")
    return bucket_counts.join(group_offsets, ["length", "bundle"]).select(
        "length", "lane", rank_offset.alias("ahead")
    )


def _places(plan: Counter[Layout]) -> Iterator[tuple[int, ...]]:
    """Yield a ``PLACEMENT_FIELDS`` tuple for each length in each layout, assigning it a range of chunk ranks."""
    next_rank, first_sequence = Counter(), 0
    for layout, num_sequences in sorted(plan.items()):
        offset = 0
        for length, count in Counter(layout).items():
            yield length, next_rank[length], next_rank[
                length
            ] + num_sequences * count - 1, first_sequence, offset, count
            next_rank[length] += num_sequences * count
            offset += length * count
        first_sequence += num_sequences
