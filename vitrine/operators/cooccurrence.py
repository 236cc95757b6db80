"""Exact counts of the baskets that items share, without listing the pairs within a basket.

A self-join makes a row of every pair, and a single bulk order of 5,000 products makes 25 million.
Here the items are dealt out to cells, and a basket travels, as one row, to the cells of its items.
A cell adds up the baskets of each of its items and passes on only the partners that can matter.
An item that is in too many baskets for one cell gets several, each with a slice of its baskets;
their counts are added up afterwards.
"""

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count_distinct,
    explode,
    lit,
    pmod,
    size,
    struct,
    transform,
    xxhash64,
)

from vitrine.operators.lookup import Dimension
from vitrine.operators.ranking import top_per_group
from vitrine.session import register_pickle_by_value
from vitrine.storage import materialize

BASKETS_PER_BUCKET = 200_000
COOCCURRENCE_SCHEMA = "item string, item_baskets bigint, partner string, partner_baskets bigint, shared bigint"

# (shared, item_baskets, partner_baskets) -> closeness. It is applied to both NumPy arrays and columns.
SimilarityFunction = Callable
# The same arguments, for one item's partners in id order -> the positions of those to keep.
CandidateSelector = Callable[[np.ndarray, int, np.ndarray], np.ndarray]

register_pickle_by_value(__name__)


def shared_baskets(shared, item_baskets, partner_baskets):
    """Closeness as the number of baskets that hold both items."""
    return shared


def jaccard(shared, item_baskets, partner_baskets):
    """Closeness as the baskets that hold both items over those that hold either."""
    return shared / (item_baskets + partner_baskets - shared)


class Baskets:
    """Sets of items, built from rows of ``basket`` and ``item``; repeats and nulls are left out.

    ``count`` is the number of baskets, and ``items`` has each ``item`` with its number of ``baskets``.
    """

    def __init__(
        self, memberships: DataFrame, baskets_per_cell: int = BASKETS_PER_BUCKET
    ):
        self._memberships = materialize(
            memberships.select("basket", "item").dropna().distinct()
        )
        self._baskets_per_cell = baskets_per_cell
        self.count, entries = self._memberships.agg(
            count_distinct("basket"), F.count("*")
        ).first()
        self.items = self._memberships.groupBy("item").agg(
            F.count("*").alias("baskets")
        )
        self._shards = max(
            ceil(entries / baskets_per_cell),
            memberships.sparkSession.sparkContext.defaultParallelism,
        )

    def contents(self, min_baskets: int = 1) -> DataFrame:
        """Each ``basket`` with its ``members``: the rows of ``items`` that are in at least ``min_baskets``.

        Members are distinct, so a row is never longer than the catalogue, however many lines an order has.
        """
        common = Dimension(self.items.filter(col("baskets") >= min_baskets), ["item"])
        counted = common.attach_to(self._memberships, ["basket"]).dropna(
            subset=["baskets"]
        )
        return counted.groupBy("basket").agg(
            collect_list(struct("item", "baskets")).alias("members")
        )

    def closest_partners(self, count: int, closeness: SimilarityFunction) -> DataFrame:
        """Each item's ``count`` closest partners with their ``ranking``; ties go to the smaller id."""

        def shortlist(*counts) -> np.ndarray:
            return np.argsort(-closeness(*counts), kind="stable")[:count]

        score = closeness(col("shared"), col("item_baskets"), col("partner_baskets"))
        return top_per_group(
            self._partners(self.contents(), shortlist),
            ["item"],
            [score.desc(), "partner"],
            count,
        )

    def frequent_partners(self, contents: DataFrame, min_shared: int) -> DataFrame:
        """Each item's partners with which it shares at least ``min_shared`` of the baskets in ``contents``."""
        partners = self._partners(
            contents, lambda shared, *_: np.flatnonzero(shared >= min_shared)
        )
        return partners.filter(col("shared") >= min_shared)

    def _partners(self, contents: DataFrame, shortlist: CandidateSelector) -> DataFrame:
        def cell_of(member):
            slices = F.ceil(member["baskets"] / self._baskets_per_cell)
            return struct(
                pmod(xxhash64(member["item"]), lit(self._shards)).alias("shard"),
                slices.alias("slices"),
                pmod(xxhash64("basket"), slices).alias("slice"),
            )

        def count_cell(cell: pa.Table) -> pa.Table:
            return _count_cooccurrences(
                cell, shortlist if cell["slices"][0].as_py() == 1 else None
            )

        return (
            contents.filter(size("members") > 1)
            .withColumn("cells", transform("members", cell_of))
            .withColumn("cell", explode(array_distinct("cells")))
            .select(
                "cell.*",
                "members",
                transform("cells", lambda cell: cell == col("cell")).alias("owned"),
            )
            .groupBy("shard", "slices", "slice")
            .applyInArrow(count_cell, COOCCURRENCE_SCHEMA)
            .groupBy("item", "item_baskets", "partner", "partner_baskets")
            .agg(F.sum("shared").alias("shared"))
        )


def _count_cooccurrences(
    cell: pa.Table, shortlist: CandidateSelector | None
) -> pa.Table:
    """For each item that the cell owns, count the other members of its baskets, one item at a time."""
    members = pc.list_flatten(cell["members"]).combine_chunks()
    names = pc.unique(members.field("item")).sort()
    codes = pc.index_in(members.field("item"), names).to_numpy()
    totals = np.zeros(len(names), np.int64)
    totals[codes] = members.field("baskets").to_numpy()

    sizes = pc.list_value_length(cell["members"]).to_numpy()
    baskets = pa.LargeListArray.from_arrays(np.append(0, sizes.cumsum()), codes)
    owned = pc.list_flatten(cell["owned"]).to_numpy()
    holders = pa.table(
        {"item": codes[owned], "basket": np.repeat(np.arange(len(sizes)), sizes)[owned]}
    )
    holders = holders.group_by("item", use_threads=False).aggregate(
        [("basket", "list")]
    )

    found = []
    for item, own_baskets in zip(holders["item"].to_numpy(), holders["basket_list"]):
        neighbours = baskets.take(own_baskets.values).flatten().to_numpy()
        partners, shared = np.unique(neighbours[neighbours != item], return_counts=True)
        if shortlist:
            kept = shortlist(shared, totals[item], totals[partners])
            partners, shared = partners[kept], shared[kept]
        found.append((np.full(len(partners), item), partners, shared))
    items, partners, shared = map(np.concatenate, zip(*found))
    columns = [
        names.take(items),
        totals[items],
        names.take(partners),
        totals[partners],
        shared,
    ]
    return pa.table(
        columns, names=["item", "item_baskets", "partner", "partner_baskets", "shared"]
    )
