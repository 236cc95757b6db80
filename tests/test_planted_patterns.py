"""Check that each model recovers a known pattern from a small synthetic dataset that includes edge cases."""

import random
from collections import Counter, defaultdict

import pytest

from tests.support import (
    START_MS,
    assert_same_rows,
    make_event,
    make_events_df,
    collect_rows,
    write_dataset,
)
from vitrine.functions.clock import DAY, HOUR
from vitrine.models import (
    abandonment,
    delivery,
    demand,
    recommendations,
    segments,
    substitutes,
)

DAY_S, HOUR_S = 24 * 3600, 3600
EDGE_CASE_EVENTS = [
    make_event("purchase"),
    make_event("add_to_cart"),
    make_event("view", user_id="invalid", event_id=None),
    make_event("delivery_update", order_id="never bought", delivery_status="entregue"),
]


def dataset(data_dir, events):
    return write_dataset(
        data_dir, shop_events=[*events, *events[:9], *EDGE_CASE_EVENTS]
    )


def test_abandonment_probability_is_highest_for_repeat_abandoner(spark, tmp_path):
    item, events = {"price": 10.0, "quantity": 1}, []
    for start in range(0, 9 * DAY_S, DAY_S):
        events += [
            make_event("add_to_cart", start, user_id=user, **item)
            for user in ("buyer", "browser")
        ]
        events.append(make_event("purchase", start + 60, user_id="buyer", **item))
    events.append(make_event("add_to_cart", 8 * DAY_S, user_id="newcomer"))
    scored_df = abandonment.cart_abandonment_model(spark, dataset(tmp_path, events))
    latest_scores = dict(
        collect_rows(
            scored_df.filter(scored_df.dt == events[-1]["dt"]), "user_id", "probability"
        )
    )
    assert latest_scores["buyer"] < latest_scores["newcomer"] < latest_scores["browser"]


@pytest.mark.parametrize(
    "model", [delivery.delivery_delay_model, delivery.delivery_time_model]
)
def test_delivery_prediction_for_unseen_city_is_between_near_and_far(
    spark, tmp_path, model
):
    def make_order(day, city, hours):
        start, order_id = day * DAY_S, f"{city} {day}"
        statuses = ["atrasado", "entregue"] if hours > 5 else ["entregue"]
        updates = [
            make_event(
                "delivery_update",
                start + hours * HOUR_S,
                order_id=order_id,
                delivery_status=s,
            )
            for s in statuses
        ]
        return [make_event("purchase", start, order_id=order_id, city=city), *updates]

    events = [
        row
        for day in range(20)
        for row in make_order(day, "near", 2) + make_order(day, "far", 10)
    ]
    events += make_order(19, "unseen", 3) + make_order(19, None, 3)
    predicted = {
        order_id: value
        for order_id, _, value in collect_rows(model(spark, dataset(tmp_path, events)))
    }
    assert len(predicted) == 12
    assert (
        predicted["near 19"]
        < predicted["unseen 19"]
        == predicted["None 19"]
        < predicted["far 19"]
    )


def test_forecast_reproduces_constant_daily_seasonality(spark):
    midnight = START_MS - 10 * HOUR
    units_by_hour = {9: 2, 20: 6}
    sales = [
        ("moda", midnight + day * DAY + hour * HOUR, units)
        for day in range(5)
        for hour, units in units_by_hour.items()
    ]
    products = spark.createDataFrame([("moda",), ("moda",), ("unsold",)], ["category"])
    start = midnight + 5 * DAY
    forecast = demand.forecast_units(
        spark.createDataFrame(sales, ["category", "hour", "units"]),
        products,
        start,
        DAY,
    )
    expected = [
        ("moda", start + hour * HOUR, float(units_by_hour.get(hour, 0)))
        for hour in range(24)
    ]
    assert_same_rows(
        collect_rows(forecast),
        expected + [("unsold", hour, 0.0) for _, hour, _ in expected],
    )


@pytest.mark.parametrize("kinds", [1, 2, 5])
def test_each_user_behaviour_maps_to_one_distinct_segment(spark, tmp_path, kinds):
    event_types = ["view", "add_to_cart", "remove_from_cart", "purchase", "unknown"][
        :kinds
    ]
    events = [
        make_event(event_type, user_id=f"{event_type} {i}")
        for event_type in event_types
        for i in [0, 1, 2] * 4
    ]
    assignments = collect_rows(
        segments.shopper_segments(spark, dataset(tmp_path, events)),
        "user_id",
        "segment",
    )
    pairs = {(user.split()[0], segment) for user, segment in assignments}
    assert len(pairs) == len({segment for _, segment in pairs}) == kinds


def test_recommendations_match_brute_force_top_scores(spark):
    rng = random.Random(7)
    categories = {
        f"P{i:02d}": rng.choice(["moda", "casa", "livros", None]) for i in range(60)
    }
    viewed_by_user = {
        f"U{size}": set(rng.choices(list(categories), range(1, 61), k=size))
        for size in range(1, 30)
    }
    viewed_by_user["guest"] = set(list(categories)[3:])
    interactions = [
        make_event(
            "view", user_id=user, product_id=product, category=categories[product]
        )
        for user, products in viewed_by_user.items()
        for product in [*products] * 2
    ]
    product_counts = Counter(
        product for products in viewed_by_user.values() for product in products
    )
    category_counts = Counter(
        categories[product] for product in product_counts.elements()
    )
    prior = recommendations.PRIOR_INTERACTIONS

    def score_candidates(products):
        user_category_counts = Counter(map(categories.get, products))
        for candidate in product_counts.keys() - products:
            weight = (
                user_category_counts[categories[candidate]]
                / category_counts[categories[candidate]]
                + prior / product_counts.total()
            )
            yield product_counts[candidate] * weight / (len(products) + prior)

    actual_scores = defaultdict(list)
    for user, _, _, score in collect_rows(
        recommendations.recommend(make_events_df(spark, interactions))
    ):
        actual_scores[user].append(score)
    for user, products in viewed_by_user.items():
        assert actual_scores[user] == pytest.approx(
            sorted(score_candidates(products), reverse=True)[:10]
        )


def test_substitutes_are_co_viewed_products(spark, tmp_path):
    rng = random.Random(7)
    events = [
        make_event(
            "view",
            step,
            session_id=f"{group}{session}",
            product_id=f"{group}{rng.randrange(6)}",
        )
        for group in "abc"
        for session in range(20)
        for step in range(6)
    ]
    pairs = collect_rows(
        substitutes.similar_products(spark, dataset(tmp_path, events)),
        "product_id",
        "similar_id",
    )
    assert len(pairs) == 18 * 5 and all(
        product_id[0] == similar_id[0] for product_id, similar_id in pairs
    )
