"""SimHash near-duplicate detection: documents match if their 64-bit fingerprints are within a Hamming radius.

Distinct fingerprints are split into tiles of equal population count (popcount). Each pair of tiles is compared
exhaustively using XOR and bit counts, unless their popcounts already differ by more than the radius.

That pruning alone is still quadratic in the corpus size, so tiles are built within cells (hash buckets) of
bounded size. Fingerprints within the radius match exactly in at least one of ``radius + 1`` bit bands, so
hashing them into cells once per band produces no false negatives.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from vitrine.llm.components import component_roots
from vitrine.llm.corpus import (
    TEXT_KEY,
    pack_original_columns,
    text_key,
    unpack_with_results,
)
from vitrine.llm.joins import salted_join
from vitrine.llm.workspace import (
    Materializer,
    scratch_tables,
    distribute_task_code,
    store,
)
from vitrine.operators.ranking import first_per_group
from vitrine.session import get_shuffle_partitions

SEED = 42
SHINGLES_PER_BATCH = 2**16
COMPARISONS_PER_BATCH = 2**16
TILE_CLASS = ["band", "cell", "population"]


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``, its connected component's smallest id.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, after
    ASCII lowercasing. A text with fewer than ``shingle_words`` words forms one shingle, and texts are never
    truncated. Two fingerprints match if their Hamming distance is at most ``radius``.

    Null and empty texts have fingerprint 0, which is matched like any other. Matching uses only the text, so
    ids may be null or duplicated; ``component_id`` is null only if every id in the component is null. Other
    input columns are ignored. Empty input produces empty output.
    """
    fingerprints_df, groups_df = _fingerprints_and_groups(
        documents, shingle_words, radius
    )
    members_df = salted_join(fingerprints_df, groups_df, ["fingerprint"], TEXT_KEY)
    return members_df.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one unmodified row, with the smallest ``doc_id``, from each of the :func:`near_duplicate_groups`.

    Null ids sort last. Ties are broken by a hash of the text and then by the other columns.
    """
    _, groups_df = _fingerprints_and_groups(documents, shingle_words, radius)
    canonical_keys_df = groups_df.filter(col("fingerprint") == col("root")).select(
        "first.text_id", "first.text_check"
    )
    tiebreaker = struct("*").dropFields("text").cast("string")
    candidates_df = first_per_group(
        pack_original_columns(documents, *text_key(), tiebreaker.alias("others")),
        TEXT_KEY,
        ["others"],
    )
    return unpack_with_results(
        candidates_df.join(canonical_keys_df, TEXT_KEY, "left_semi")
    )


def _fingerprints_and_groups(
    documents: DataFrame, shingle_words: int, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Return the document fingerprints and a mapping from each to its component's ``root`` and ``first`` document."""
    if shingle_words < 1 or not 0 <= radius < 64:
        raise ValueError("shingles need a word, and the radius must be from 0 to 63")
    distribute_task_code(documents.sparkSession)
    fingerprints_df = store(
        documents.select(
            "doc_id",
            *text_key(),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    agg_exprs = [F.min("first").alias("first"), count("*").alias("copies")]
    with scratch_tables(documents.sparkSession) as materialize:
        distinct_df = materialize(
            fingerprints_df.withColumn("first", struct(*TEXT_KEY, "doc_id"))
            .groupBy("fingerprint")
            .agg(*agg_exprs)
        )
        roots_df = component_roots(
            find_near_duplicate_pairs(distinct_df, radius, materialize), materialize
        ).withColumnRenamed("node", "fingerprint")
        with_root_df = materialize(
            distinct_df.join(roots_df, "fingerprint", "left").withColumn(
                "root", coalesce("root", "fingerprint")
            )
        )
        components_df = materialize(with_root_df.groupBy("root").agg(*agg_exprs))
        return fingerprints_df, store(
            salted_join(
                with_root_df.drop("first"), components_df, ["root"], ["fingerprint"]
            )
        )


def fingerprint(text: Column | str, shingle_words: int) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer."""

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        contents = texts.cast(pa.large_binary()).fill_null(b"")
        return pa.array(
            [_simhash(content.as_py(), shingle_words) for content in contents],
            pa.int64(),
        )

    return simhash(text)


def _simhash(content: bytes, shingle_words: int) -> int:
    words = content.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts = bit_counts + bits.sum(axis=0, dtype=np.int32)
        num_shingles = num_shingles + len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def find_near_duplicate_pairs(
    fingerprints_df: DataFrame,
    radius: int,
    materialize: Materializer,
    cell_size: int = 2**15,
    tile_size: int = 2**12,
):
    """Return each pair of distinct ``fingerprint`` values within Hamming distance ``radius`` exactly once.

    A skewed cell is split into more tiles rather than larger ones, and its tile pairs are spread across all tasks.
    """
    fingerprint_col = col("fingerprint")
    masks = _band_masks(radius)
    num_cells = max(math.ceil(fingerprints_df.count() / cell_size), 1)
    cell_by_band = array(
        *(
            pmod(xxhash64(fingerprint_col.bitwiseAND(int(mask))), lit(num_cells))
            for mask in masks
        )
    )
    banded_df = fingerprints_df.select(
        fingerprint_col, posexplode(cell_by_band), bit_count(fingerprint_col)
    ).toDF("fingerprint", *TILE_CLASS)
    counts_df = banded_df.groupBy(*TILE_CLASS).agg(count("*").alias("copies"))
    tile_counts_df = materialize(
        counts_df.withColumn("tiles", ceil(col("copies") / tile_size))
    )
    assigned_df = salted_join(
        banded_df, tile_counts_df, TILE_CLASS, [fingerprint_col]
    ).withColumn("tile", pmod(F.hash(fingerprint_col), "tiles"))
    tiles_df = materialize(
        assigned_df.groupBy(*TILE_CLASS, "tile").agg(
            collect_list(fingerprint_col).alias("members")
        )
    )

    # Pair each tile only with tiles in the same cell whose popcount is equal or up to ``radius`` higher.
    left_tiles_df = tiles_df.withColumnsRenamed({"tile": "home", "members": "visitors"})
    probes_df = left_tiles_df.withColumn("more", explode(sequence(lit(0), lit(radius))))
    joined_df = (
        probes_df.withColumn("population", col("population") + col("more"))
        .join(tile_counts_df, TILE_CLASS)
        .withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))
        .filter((col("more") > 0) | (col("home") <= col("tile")))
        .repartition(
            get_shuffle_partitions(fingerprints_df.sparkSession), *TILE_CLASS, "tile"
        )
        .join(tiles_df, [*TILE_CLASS, "tile"])
    )
    is_same_tile = (col("more") == 0) & (col("home") == col("tile"))
    tile_pairs_df = joined_df.select(
        "band", is_same_tile.alias("at_home"), "visitors", "members"
    )
    return tile_pairs_df.mapInArrow(
        partial(_compare_tiles, radius), "one long, other long"
    )


def _band_masks(radius: int) -> np.ndarray:
    boundaries = [64 * band // (radius + 1) for band in range(radius + 2)]
    return np.array(
        [2**high - 2**low for low, high in pairwise(boundaries)], np.uint64
    ).view(np.int64)


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    masks = _band_masks(radius)
    for batch in batches:
        for band, is_same_tile, left_tile, right_tile in zip(*batch.columns):
            left, right = _pairs_within_radius(
                left_tile.values.to_numpy(), right_tile.values.to_numpy(), radius
            )
            first_equal_band = ((left ^ right)[:, None] & masks == 0).argmax(axis=1)
            should_emit = (first_equal_band == band.as_py()) & (
                (left < right) | (not is_same_tile.as_py())
            )
            if should_emit.any():
                yield pa.RecordBatch.from_pydict(
                    {"one": left[should_emit], "other": right[should_emit]}
                )


def _pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs from two tiles within the Hamming radius, comparing in blocks that fit in the CPU cache."""
    block_rows = max(COMPARISONS_PER_BATCH // len(right), 1)
    match_indices = []
    for start in range(0, len(left), block_rows):
        differences = (left[start : start + block_rows, None] ^ right).view(np.uint64)
        match_indices.append(
            np.flatnonzero(np.bitwise_count(differences) <= radius) + start * len(right)
        )
    left_indices, right_indices = np.divmod(np.concatenate(match_indices), len(right))
    return left[left_indices], right[right_indices]
