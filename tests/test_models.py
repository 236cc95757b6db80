"""Tests that the models beat their baselines on holdout data, avoid data leakage and handle edge cases."""

from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    sample_data_dir,
    write_dataset,
)
from vitrine.definitions import load_sql_definition
from vitrine.functions.clock import DAY
from vitrine.models import (
    abandonment,
    delivery,
    demand,
    recommendations,
    segments,
    substitutes,
)
from vitrine.models.workbench import ModelFolder, is_holdout
from vitrine.operators.neighbours import IvfIndex
from vitrine.plans.navigation import count_page_transitions
from vitrine.sources.dataset import read_history

PREDICTORS = {
    abandonment.cart_abandonment_model: "held_out_carts",
    delivery.delivery_delay_model: "held_out_orders",
    delivery.delivery_time_model: "held_out_orders",
    demand.category_demand_forecast: "held_out_demand",
    segments.shopper_segments: "user_activity",
}


@pytest.fixture
def large_data():
    return sample_data_dir("sf0.1")


def query_sql_definition(data_dir, name, columns):
    return run_sql(
        data_dir, f"SELECT {', '.join(columns)} FROM ({load_sql_definition(name)})"
    )[1]


def root_mean_square(errors):
    return np.sqrt(np.mean(np.square(errors)))


@pytest.mark.parametrize("model", PREDICTORS, ids=lambda model: model.__name__)
def test_every_row_gets_a_valid_prediction(spark, data_dir, model):
    result = model(spark, data_dir)
    rows = collect_rows(result)
    assert_same_rows(
        [row[:-1] for row in rows],
        query_sql_definition(data_dir, PREDICTORS[model], result.columns[:-1]),
    )
    upper_bound = {"probability": 1, "segment": 4}.get(result.columns[-1], np.inf)
    assert all(0 <= row[-1] <= upper_bound for row in rows)


@pytest.mark.parametrize(
    ("model", "least_area"),
    [(abandonment.cart_abandonment_model, 0.58), (delivery.delivery_delay_model, 0.6)],
)
def test_classifiers_meet_minimum_auc_on_holdout(
    spark, large_data, tmp_path, model, least_area
):
    *_, labels, probabilities = map(
        np.array, zip(*collect_rows(model(spark, large_data, str(tmp_path))))
    )
    auc = (
        np.mean(np.sign(probabilities[labels][:, None] - probabilities[~labels]) + 1)
        / 2
    )
    assert auc >= least_area
    assert ModelFolder(spark, str(tmp_path)).quality()[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.005)


def test_delivery_time_model_beats_mean_baseline(spark, large_data):
    _, actual, predicted = map(
        np.array, zip(*collect_rows(delivery.delivery_time_model(spark, large_data)))
    )
    all_hours = [
        hours
        for (hours,) in query_sql_definition(
            large_data, "order_outcomes", ["lead_hours"]
        )
        if hours is not None
    ]
    train_mean = (sum(all_hours) - actual.sum()) / (len(all_hours) - len(actual))
    assert root_mean_square(actual - predicted) <= 0.95 * root_mean_square(
        actual - train_mean
    )


@pytest.mark.parametrize(
    "model",
    [delivery.DELAY_MODEL, delivery.LEAD_TIME_MODEL],
    ids=lambda model: model.outcome,
)
@pytest.mark.parametrize("history", [0, 30], ids=["no history", "one outcome only"])
def test_delivery_models_score_unseen_features_with_degenerate_training_data(
    spark, tmp_path, model, history
):
    schema = "traits array<string>, delayed boolean, actual_hours double"
    model_folder = ModelFolder(spark, str(tmp_path))
    model.train(
        spark.createDataFrame([(["city Recife"], False, 0.0)] * history, schema),
        model_folder,
    )
    new_orders = spark.createDataFrame(
        [(["city Recife"],), (["city", "category new"],)], "traits array<string>"
    )
    predictions = [
        value
        for (value,) in collect_rows(
            model.score(new_orders, model_folder), model.prediction
        )
    ]
    assert len(predictions) == 2 and all(
        0 <= value <= model.prior * 1.001 for value in predictions
    )


def test_delivery_time_model_is_robust_to_timestamp_outliers(spark, tmp_path):
    rows = [(["city Recife"], 20.0)] * 999 + [(["city Recife"], 7e7)]
    orders = spark.createDataFrame(rows, ["traits", "actual_hours"])
    model_folder = ModelFolder(spark, str(tmp_path))
    delivery.LEAD_TIME_MODEL.train(orders, model_folder)
    assert delivery.LEAD_TIME_MODEL.score(
        orders, model_folder
    ).first().predicted_hours == pytest.approx(20, abs=3)


def test_delivery_time_model_learns_rare_city_despite_high_cardinality(spark, tmp_path):
    typical_orders = spark.range(60_000).selectExpr(
        "array('city ' || id % 6000) as traits", "20d as actual_hours"
    )
    remote_orders = spark.range(9).selectExpr(
        "array('city remote') as traits", "200d as actual_hours"
    )
    model_folder = ModelFolder(spark, str(tmp_path))
    delivery.LEAD_TIME_MODEL.train(typical_orders.union(remote_orders), model_folder)
    assert (
        delivery.LEAD_TIME_MODEL.score(remote_orders, model_folder)
        .first()
        .predicted_hours
        > 100
    )


def test_forecast_includes_sales_of_any_age(spark):
    sales = spark.range(240).selectExpr(
        "'moda' as category", "id * 3600000 as hour", "3L as units"
    )
    forecast = demand.forecast_units(sales, sales.select("category"), start=400 * DAY)
    assert [
        units for (units,) in collect_rows(forecast, "forecast_units")
    ] == pytest.approx([3] * 72)


def test_forecast_beats_previous_week_baseline(spark, large_data, tmp_path):
    result = demand.category_demand_forecast(spark, large_data, str(tmp_path))
    *_, actual, forecast = map(np.array, zip(*collect_rows(result)))
    baseline_rmse = root_mean_square(
        query_sql_definition(
            large_data, "held_out_demand", ["actual_units - week_before"]
        )
    )
    assert root_mean_square(actual - forecast) <= baseline_rmse
    assert ModelFolder(spark, str(tmp_path)).quality()[
        "baseline_rmse"
    ] == pytest.approx(baseline_rmse)


def test_segments_are_compact_and_saved_model_scores_new_users(
    spark, large_data, tmp_path
):
    users = segments.shopper_segments(spark, large_data, str(tmp_path)).toPandas()
    log_counts = np.log1p(users[list(segments.ACTIONS)])
    features = (log_counts - log_counts.mean()) / log_counts.std(ddof=0)
    sq_distances = (
        (
            features.to_numpy()[:, None]
            - features.groupby(users.segment).mean().to_numpy()
        )
        ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(users)), users.segment]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.95
    assert assigned_sq_distances.sum() <= 0.35 * (features.to_numpy() ** 2).sum()

    new_users = spark.createDataFrame(users.head(20).drop(columns="segment"))
    scored = segments.assign_segments(
        new_users, ModelFolder(spark, str(tmp_path))
    ).toPandas()
    pd.testing.assert_frame_equal(scored, users.head(20))


def contacts(data_dir):
    train_products_by_user = defaultdict(set)
    holdout_pairs = set()
    for user, product, held_out in query_sql_definition(
        data_dir, "product_contacts", ["user_id", "product_id", "held_out"]
    ):
        if held_out:
            holdout_pairs.add((user, product))
        else:
            train_products_by_user[user].add(product)
    return train_products_by_user, holdout_pairs


def test_recommends_ten_unseen_products_per_user_when_available(spark, data_dir):
    train_products_by_user, _ = contacts(data_dir)
    catalogue = set().union(*train_products_by_user.values())
    recommendations_by_user = defaultdict(list)
    for user, *entry in collect_rows(
        recommendations.product_recommendations(spark, data_dir)
    ):
        recommendations_by_user[user].append(entry)
    assert set(recommendations_by_user) == {
        user for user, seen in train_products_by_user.items() if seen != catalogue
    }
    for user, entries in recommendations_by_user.items():
        rankings, products, scores = map(list, zip(*entries))
        candidates = catalogue - train_products_by_user[user]
        assert rankings == list(range(1, min(10, len(candidates)) + 1))
        assert len(candidates.intersection(products)) == len(
            products
        ) and scores == sorted(scores, reverse=True)


def test_recommendations_beat_popularity_baseline(spark, large_data, tmp_path):
    train_products_by_user, holdout_pairs = contacts(large_data)
    user_counts = Counter(
        product for seen in train_products_by_user.values() for product in seen
    )
    popular_products = sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )
    baseline = {
        (user, product)
        for user, seen in train_products_by_user.items()
        for product in islice(
            (candidate for candidate in popular_products if candidate not in seen), 10
        )
    }
    result = recommendations.product_recommendations(spark, large_data, str(tmp_path))
    hits = len(
        holdout_pairs.intersection(collect_rows(result, "user_id", "product_id"))
    )
    assert hits >= 1.25 * len(holdout_pairs & baseline)
    assert ModelFolder(spark, str(tmp_path)).quality()["hits"] == hits


def test_substitutes_are_ranked_lists_of_other_products(spark, data_dir):
    substitutes_by_product = defaultdict(list)
    for product, *entry in collect_rows(substitutes.similar_products(spark, data_dir)):
        substitutes_by_product[product].append(entry)
    transitions = collect_rows(
        count_page_transitions(read_history(spark, data_dir)).where(
            "product_id != next_id"
        )
    )
    assert set(substitutes_by_product) == {
        product for transition in transitions for product in transition[:2]
    }
    for product, entries in substitutes_by_product.items():
        rankings, similar_ids, similarities = map(list, zip(*entries))
        assert rankings == [1, 2, 3, 4, 5] and len({product, *similar_ids}) == 6
        assert similarities == sorted(similarities, reverse=True)


def test_substitutes_predict_next_view_on_holdout(spark, large_data):
    views = read_history(spark, large_data, ["view"])
    held_out = is_holdout(spark, large_data, 3)
    result = substitutes.find_substitutes(
        substitutes.train_product_embeddings(views.where(~held_out))
    )
    pairs = set(collect_rows(result, "product_id", "similar_id"))
    transitions = collect_rows(
        count_page_transitions(views.where(held_out)).where("product_id != next_id")
    )
    hit_rate = sum(count for *pair, count in transitions if tuple(pair) in pairs) / sum(
        count for *_, count in transitions
    )
    random_hit_rate = 5 / len({product for product, _ in pairs})
    assert hit_rate >= 20 * random_hit_rate


def test_ivf_index_prunes_most_comparisons_with_high_recall(spark, large_data):
    embeddings = substitutes.train_product_embeddings(
        read_history(spark, large_data, ["view"])
    ).toDF("id", "vector")
    ids, vectors = map(np.array, zip(*embeddings.collect()))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    top5_thresholds = dict(
        zip(ids, np.partition(unit_vectors @ unit_vectors.T, -6, axis=1)[:, -6])
    )
    index = IvfIndex(embeddings, count=5)
    neighbours = collect_rows(index.neighbours(), "id", "similarity")
    assert sum(
        similarity > top5_thresholds[product] - 1e-9
        for product, similarity in neighbours
    ) >= 0.9 * 5 * len(ids)
    assert vectors.shape[1] == 48 and index.comparisons() < 0.4 * len(ids) ** 2


def assert_no_leakage(spark, output_dir, model, make_future_event):
    """Assert that adding a future event for each scored row changes the labels but none of the predictions."""
    data_dir = sample_data_dir("sf0.01")
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in ("shop_events", "products")
    }
    latest_times = {
        name: max(row[name] for row in tables["shop_events"] if row[name])
        for name in ("dt", "event_time")
    }
    before = collect_rows(model(spark, data_dir))
    future_events = [
        {
            **latest_times,
            "event_id": f"new {scored_row}",
            **make_future_event(scored_row, tables),
        }
        for scored_row in before
    ]
    after = collect_rows(
        model(
            spark,
            write_dataset(
                output_dir,
                **{**tables, "shop_events": tables["shop_events"] + future_events},
            ),
        )
    )
    assert [row[-2] for row in after] != [row[-2] for row in before]
    assert [row[-1] for row in after] == pytest.approx(
        [row[-1] for row in before], rel=1e-6
    )


def test_delivery_delay_model_has_no_leakage_from_holdout_order_updates(
    spark, tmp_path
):
    def make_delay_update(scored_row, _):
        return {
            "event_type": "delivery_update",
            "order_id": scored_row[0],
            "delivery_status": "atrasado",
            "city": "A",
        }

    assert_no_leakage(spark, tmp_path, delivery.delivery_delay_model, make_delay_update)


def test_delivery_time_model_has_no_leakage_from_holdout_order_updates(spark, tmp_path):
    def make_instant_delivery(scored_row, tables):
        order_lines = [
            row
            for row in tables["shop_events"]
            if row["order_id"] == scored_row[0] and row["event_type"] == "purchase"
        ]
        placed_at = min(
            row["event_time"]
            for row in order_lines
            if row["event_time"] and row["event_id"]
        )
        update = {
            "event_type": "delivery_update",
            "order_id": scored_row[0],
            "delivery_status": "entregue",
        }
        return {**update, "event_time": placed_at}

    assert_no_leakage(
        spark, tmp_path, delivery.delivery_time_model, make_instant_delivery
    )


def test_abandonment_model_has_no_leakage_from_later_same_day_events(spark, tmp_path):
    def make_future_purchase(scored_row, _):
        return {
            "event_type": "purchase",
            "user_id": scored_row[1],
            "price": 1.0,
            "quantity": 1,
        }

    assert_no_leakage(
        spark, tmp_path, abandonment.cart_abandonment_model, make_future_purchase
    )


def test_forecast_has_no_leakage_from_sales_within_horizon(spark, tmp_path):
    def make_future_sale(_, tables):
        return {
            "event_type": "purchase",
            "product_id": tables["products"][0]["product_id"],
            "quantity": 9,
        }

    assert_no_leakage(
        spark, tmp_path, demand.category_demand_forecast, make_future_sale
    )
