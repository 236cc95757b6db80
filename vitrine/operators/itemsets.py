"""Frequent itemset mining for itemsets of any size."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_sort,
    col,
    collect_list,
    explode,
    lit,
    struct,
)

from vitrine.operators.cooccurrence import Baskets
from vitrine.operators.lookup import Dimension
from vitrine.storage import materialize


def find_frequent_itemsets(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return every ``itemset`` contained in at least ``min_baskets`` baskets, with its support count as ``baskets``.

    Itemsets grow by one item per pass, in ascending order of item frequency. A basket extends a frequent
    itemset only with items that form a frequent pair with every member, so even a basket containing the
    whole catalogue generates few candidates. MLlib's FP-growth would build a tree as deep as that basket.
    """
    contents = materialize(baskets.contents(min_baskets))
    pairs = baskets.frequent_partners(contents, min_baskets)
    ordered_pairs = pairs.filter(
        struct("item_baskets", "item") < struct("partner_baskets", "partner")
    )
    successor_lists = ordered_pairs.groupBy("item").agg(
        collect_list("partner").alias("followers")
    )
    successors = Dimension(materialize(successor_lists), ["item"])

    results = [
        baskets.items.filter(col("baskets") >= min_baskets).select(
            array("item").alias("itemset"), "baskets"
        )
    ]
    empty_itemsets = contents.select(
        array().cast("array<string>").alias("itemset"),
        array_sort("members.item").alias("extensions"),
        lit(1).alias("copies"),
    )
    prefixes = _extended(empty_itemsets, successors)
    while True:
        candidates = materialize(
            _extended(prefixes, successors)
            .groupBy("itemset", "extensions")
            .agg(F.sum("copies").alias("copies"))
        )
        support_counts = candidates.groupBy("itemset").agg(
            F.sum("copies").alias("baskets")
        )
        results.append(support_counts.filter(col("baskets") >= min_baskets))
        frequent_itemsets = Dimension(results[-1], ["itemset"])
        if frequent_itemsets.is_empty:
            return reduce(DataFrame.union, results)
        prefixes = frequent_itemsets.attach_to(candidates, ["extensions"]).dropna(
            subset=["baskets"]
        )


def _extended(itemsets: DataFrame, successors: Dimension) -> DataFrame:
    """Extend each itemset by each of its ``extensions``, keeping only the added item's successors as extensions."""
    exploded = successors.attach_to(
        itemsets.withColumn("item", explode("extensions")), ["itemset", "extensions"]
    )
    return exploded.select(
        array_append("itemset", col("item")).alias("itemset"),
        array_intersect("extensions", "followers").alias("extensions"),
        "copies",
    )
