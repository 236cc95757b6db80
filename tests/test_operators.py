"""Tests comparing the generic operators with brute-force results, using inputs that force groups to be split."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, permutations
from math import ceil

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_millis, unix_millis, when

from tests.support import (
    assert_same_rows,
    make_event,
    make_events_df,
    explain_plan,
    collect_rows,
)
from vitrine.operators.cleaning import deduplicate_events
from vitrine.operators.cooccurrence import Baskets, jaccard, shared_baskets
from vitrine.operators.graph import nearest_neighbour_components, propagate
from vitrine.operators.itemsets import find_frequent_itemsets
from vitrine.operators.lookup import BROADCAST_THRESHOLD_BYTES, Dimension
from vitrine.operators.neighbours import IvfIndex
from vitrine.operators.ranking import compute_exact_quantiles
from vitrine.operators.running import (
    after,
    before,
    with_row_number,
    with_running_aggregates,
)
from vitrine.operators.skew import find_skewed_groups
from vitrine.operators.sliding import (
    SlidingWindows,
    aggregate_windows,
    with_trailing_sum,
)
from vitrine.session import session_settings


@pytest.fixture
def chance():
    return random.Random(7)


def test_deduplication_uses_event_type_of_first_valid_record(spark):
    events = [
        make_event("view", event_id="a", dt="2025-05-05"),
        make_event("purchase", event_id="a", dt="2025-05-06"),
        make_event(None, event_id="b", dt="2025-05-05"),
        *[make_event("purchase", event_id="b", dt="2025-05-06")] * 3,
        make_event("purchase", event_id="b", dt="2025-05-07"),
    ]
    purchases = deduplicate_events(make_events_df(spark, events), ["purchase"])
    assert collect_rows(purchases, "event_id", "dt") == [("b", "2025-05-06")]


@pytest.mark.parametrize("partitions", ["1", "8"])
@pytest.mark.parametrize("large_keys", [[], ["hot"], ["hot", "hot", None]], ids=str)
def test_running_aggregates_are_independent_of_partitioning(
    spark, chance, partitions, large_keys
):
    rows = [
        (
            chance.choice([*large_keys, f"cold {chance.randrange(60)}"]),
            position,
            chance.choice([None, *range(-3, 9)]),
        )
        for position in chance.sample(range(-900, 900), 500)
    ]
    df = spark.createDataFrame(rows, "key string, place bigint, value bigint")
    value_col = col("value")
    with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        result = with_running_aggregates(
            df,
            ["key"],
            ["place"],
            earlier=before(F.sum, value_col),
            later=after(F.min, value_col),
        )
    expected = []
    for key, position, current_value in rows:
        group = [
            (other_position, value)
            for other_key, other_position, value in rows
            if other_key == key and value is not None
        ]
        preceding = [
            value for other_position, value in group if other_position < position
        ]
        following = [
            value for other_position, value in group if other_position > position
        ]
        expected.append(
            (
                key,
                position,
                current_value,
                sum(preceding) if preceding else None,
                min(following, default=None),
            )
        )
    assert_same_rows(collect_rows(result), expected)


def test_only_skewed_groups_are_split_and_blocks_stay_balanced_despite_ties(spark):
    row_id = col("id")
    group = when(row_id % 3 == 0, -1).otherwise(row_id % 1000)
    time = when(row_id % 10 > 0, 5000).otherwise(row_id)
    df = spark.range(90_000).select(group.alias("group"), time.alias("time"), "id")
    skewed_groups = find_skewed_groups(df, "group", ["time", "id"])
    assert collect_rows(df.filter(skewed_groups.member).groupBy("group").count()) == [
        (-1, 30_000)
    ]
    rows_per_partition = 90_000 / int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert (
        max(
            size
            for *_, size in collect_rows(
                df.groupBy("group", skewed_groups.block).count()
            )
        )
        < rows_per_partition / 2
    )
    assert (
        find_skewed_groups(df.filter(~skewed_groups.member), "group", ["time", "id"])
        is None
    )


def test_row_numbers_follow_sort_order_with_ties_and_extreme_values(spark):
    values = [
        value
        for value in [None, -1e300, -5.0, -0.001, 0.0, 1e-9, 0.5, 0.5000001, 7.0, 1e18]
        for _ in range(50)
    ]
    df = spark.createDataFrame(
        [(value,) for value in values], "value double"
    ).repartition(3)
    assert collect_rows(
        with_row_number(df, "position", [], ["value"]), "position", "value"
    ) == list(enumerate(values, 1))


def test_exact_quantiles_use_nearest_rank(spark, chance):
    groups = {
        "many": [chance.randrange(50) ** 3 for _ in range(500)],
        "ten": list(range(10)),
        None: [4],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    quantiles = {"median": Fraction(1, 2), "p70": Fraction(7, 10), "top": Fraction(1)}
    result = compute_exact_quantiles(
        spark.createDataFrame(rows, "key string, value bigint"),
        ["key"],
        "value",
        quantiles,
    )
    expected = []
    for key, values in groups.items():
        quantile_values = [
            sorted(values)[ceil(q * len(values)) - 1] for q in quantiles.values()
        ]
        expected.append((key, len(values), sum(values) / len(values), *quantile_values))
    assert_same_rows(collect_rows(result), expected)


@pytest.mark.parametrize(("length", "slide"), [(12, 3), (10, 4), (5, 5)])
def test_window_aggregates_match_builtin_spark_windows(spark, chance, length, slide):
    rows = [(chance.randrange(-400, 400), chance.choice("ab")) for _ in range(600)]
    events = spark.createDataFrame(rows, ["event_time", "key"])
    totals = aggregate_windows(
        events, SlidingWindows(length, slide), ["key"], {"count": (F.sum, lit(1))}
    )
    window = F.window(
        timestamp_millis("event_time"),
        f"{length} milliseconds",
        f"{slide} milliseconds",
    )
    bounds = [unix_millis("window.start"), unix_millis("window.end")]
    assert collect_rows(totals) == collect_rows(
        events.groupBy(window, "key").count().select(*bounds, "key", "count")
    )


def test_sliding_windows_reject_slide_greater_than_length():
    with pytest.raises(ValueError):
        SlidingWindows(10, 11)


def test_trailing_sums_span_block_boundaries(spark, chance):
    counts = {
        slot: chance.randrange(1, 9) for slot in chance.sample(range(-200, 200), 250)
    }
    result = with_trailing_sum(
        spark.createDataFrame(list(counts.items()), ["slot", "count"]), [], "count", 3
    )
    expected = [
        (slot, count, sum(counts.get(slot - lag, 0) for lag in (1, 2, 3)))
        for slot, count in counts.items()
    ]
    assert_same_rows(collect_rows(result), expected)


@pytest.mark.parametrize("broadcast_bytes", [0, BROADCAST_THRESHOLD_BYTES])
def test_broadcast_and_salted_joins_return_same_rows(spark, broadcast_bytes):
    rows = list(enumerate(["hot"] * 300 + ["cold", "unlisted", None]))
    values = {"hot": 1, "cold": None, "unused": 3}
    lookup_df = spark.createDataFrame(list(values.items()), "key string, value bigint")
    dimension = Dimension(lookup_df, ["key"], broadcast_bytes)
    result = dimension.attach_to(
        spark.createDataFrame(rows, "id bigint, key string"), ["id"]
    )
    assert collect_rows(result, "id", "key", "value") == [
        (row_id, key, values.get(key)) for row_id, key in rows
    ]
    assert ("BroadcastHashJoin" in explain_plan(result)) == bool(broadcast_bytes)


@pytest.fixture
def orders(chance):
    items = [f"P{i}" for i in range(12)] + ["", "É", "a,b"]
    baskets = [{"P0", *chance.sample(items, chance.randrange(5))} for _ in range(60)]
    return [*baskets, set(items), {"alone"}]


def make_baskets(spark, orders, **options) -> Baskets:
    rows = [
        (str(basket_id), item)
        for basket_id, order in enumerate(orders)
        for item in order
    ]
    rows += [rows[0], (None, "P0"), ("0", None)]
    return Baskets(spark.createDataFrame(rows, "basket string, item string"), **options)


@pytest.mark.parametrize("baskets_per_cell", [4, 1000])
@pytest.mark.parametrize("closeness", [shared_baskets, jaccard])
def test_top_cooccurring_items_are_exact_when_items_are_sharded(
    spark, orders, baskets_per_cell, closeness
):
    item_counts = Counter(item for order in orders for item in order)
    pair_counts = Counter(pair for order in orders for pair in permutations(order, 2))
    expected = []
    for item in item_counts:
        candidates = [other for other in item_counts if pair_counts[item, other]]
        scored = sorted(
            (
                -closeness(
                    pair_counts[item, other], item_counts[item], item_counts[other]
                ),
                other,
            )
            for other in candidates
        )
        expected += [
            (item, ranking, other, pair_counts[item, other])
            for ranking, (_, other) in enumerate(scored[:3], 1)
        ]
    result = make_baskets(
        spark, orders, baskets_per_cell=baskets_per_cell
    ).closest_partners(3, closeness)
    assert_same_rows(
        collect_rows(result, "item", "ranking", "partner", "shared"), expected
    )


@pytest.mark.parametrize("baskets_per_cell", [4, 1000])
def test_frequent_itemsets_are_all_subsets_meeting_min_support(
    spark, orders, baskets_per_cell
):
    support_counts = Counter(
        subset
        for order in orders
        for size in range(1, 7)
        for subset in combinations(sorted(order), size)
    )
    result = find_frequent_itemsets(
        make_baskets(spark, orders, baskets_per_cell=baskets_per_cell), 3
    )
    assert_same_rows(
        [(tuple(sorted(itemset)), count) for itemset, count in collect_rows(result)],
        [(subset, count) for subset, count in support_counts.items() if count >= 3],
    )


def test_basket_containing_entire_catalogue_is_not_truncated(spark):
    catalogue = [f"P{i:04d}" for i in range(3000)]
    baskets = make_baskets(
        spark, [catalogue, ["P0007", "P2999"], *([item] for item in catalogue)]
    )
    partners = dict(
        collect_rows(baskets.closest_partners(1, shared_baskets), "item", "partner")
    )
    assert partners == {
        **dict.fromkeys(catalogue, "P0000"),
        "P0000": "P0001",
        "P0007": "P2999",
        "P2999": "P0007",
    }
    assert Counter(
        len(itemset) for itemset, _ in collect_rows(find_frequent_itemsets(baskets, 2))
    ) == {1: 3000, 2: 1}


def test_propagation_matches_repeated_matrix_multiplication(spark):
    weights = np.random.default_rng(7).random((6, 6)).round(1) / 3
    edges = [
        (str(source), str(target), float(weights[target, source]))
        for target, source in np.argwhere(weights)
    ]
    initial_values = spark.createDataFrame([("0", 1.0)], ["node", "value"])
    result = propagate(
        spark.createDataFrame(edges, ["source", "target", "weight"]), initial_values, 7
    )
    expected = np.linalg.matrix_power(weights, 7)[:, 0]
    assert_same_rows(
        collect_rows(result),
        [(str(node), float(value)) for node, value in enumerate(expected)],
    )


def test_connected_components_resolve_long_chains(spark):
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(100)] + [("c100", "c099")]
    edges = spark.createDataFrame(
        [*chain, ("x", "y"), ("y", "x"), ("alone", None)], "node string, nearest string"
    )
    roots = dict(collect_rows(nearest_neighbour_components(edges)))
    assert roots == {
        **{node: "c099" for node, _ in chain},
        "x": "x",
        "y": "x",
        "alone": "alone",
    }


@pytest.mark.parametrize(("size", "tile_size"), [(90, 25), (40, 2), (3000, 2000)])
def test_nearest_neighbours_match_brute_force(spark, size, tile_size):
    vectors = np.random.default_rng(7).normal(size=(size, 5))
    rows = [
        (str(vector_id), vector.tolist()) for vector_id, vector in enumerate(vectors)
    ] + [("zero", [0.0] * 5)]
    result = IvfIndex(
        spark.createDataFrame(rows, ["id", "vector"]), 3, recall=1, tile_size=tile_size
    ).neighbours()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest = np.argsort(-unit_vectors @ unit_vectors.T, axis=1)[:, 1:4]
    expected = [
        (str(vector_id), rank + 1, str(neighbour_id))
        for (vector_id, rank), neighbour_id in np.ndenumerate(nearest)
    ]
    assert collect_rows(result, "id", "ranking", "neighbour") == sorted(expected)


def test_identical_vectors_are_nearest_neighbours(spark):
    rows = [
        (f"{cluster}{i}", [sign, 1.0])
        for cluster, sign in [("a", -1.0), ("b", 1.0)]
        for i in range(9)
    ]
    pairs = collect_rows(
        IvfIndex(spark.createDataFrame(rows, ["id", "vector"]), 3).neighbours(),
        "id",
        "neighbour",
    )
    assert len(set(pairs)) == 18 * 3 and all(
        vector_id != neighbour_id and vector_id[0] == neighbour_id[0]
        for vector_id, neighbour_id in pairs
    )
