"""Evaluate the models on held-out or unlabeled offers and suppliers."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import fmean, median

import numpy as np
import pytest

from offermill.functions.clock import next_weekly_report_time
from offermill.models.categories import CategoryModel
from offermill.models.idleness import predict_idle_risk
from offermill.models.picture_matches import (
    classify_conflicts,
    compare_with_representative,
)
from offermill.models.prices import PriceModel
from offermill.models.segments import supplier_segments
from offermill.operators.messages import validate_payloads
from offermill.plans import predictions
from offermill.policy import IDLE_THRESHOLD
from offermill.sources.snapshot import Snapshot
from tests.builders import (
    NOON,
    collect_sorted,
    make_mart_df,
    make_message,
    make_offer,
    payload,
)
from tests.snapshots import write_snapshot


@pytest.fixture(scope="module")
def split(spark, snapshots):
    """Split the medium snapshot into training and held-out test rows."""
    splits = ([], [])
    for row in Snapshot(spark, snapshots["medium"]).table("price_mart").collect():
        splits[hashlib.md5(row.title.encode()).hexdigest()[0] in "012"].append(row)
    return splits


def test_category_model_beats_majority_class_baseline(spark, snapshots, split):
    train_rows, test_rows = split
    ((majority_class, _),) = Counter(row.category_id for row in train_rows).most_common(
        1
    )
    results = collect_sorted(predictions.suggest_categories(spark, snapshots["medium"]))
    assert Counter(row[2] for row in results) == Counter(row.title for row in test_rows)
    accuracy = fmean(label == predicted for *_, label, predicted in results)
    assert (
        accuracy >= fmean(row.category_id == majority_class for row in test_rows) + 0.4
    )
    assert (
        collect_sorted(predictions.suggest_categories(spark, snapshots["medium"]))
        == results
    )


def test_category_model_handles_unseen_words_and_empty_training_set(spark):
    labeled_offers = [
        make_offer(title="Лампа", category_id=1),
        *[make_offer(title="cord", category_id=2)] * 2,
    ]
    titles = ("ЛАМПА 5", "", "new")
    test_df = make_mart_df(
        spark, [make_offer(title=title, description=None) for title in titles]
    )
    for train_rows, expected in ((labeled_offers, [2, 2, 1]), ([], [None] * 3)):
        predictions_df = CategoryModel.fit(make_mart_df(spark, train_rows)).predict(
            test_df
        )
        assert [
            row[1]
            for row in collect_sorted(predictions_df, "title", "predicted_category_id")
        ] == expected


def test_word_in_many_categories_still_contributes_to_prediction(spark):
    lamps = [
        make_offer(title="lamp", description=None, category_id=n) for n in range(1, 26)
    ]
    cords = [make_offer(title="cord", description=None, category_id=99)] * 30
    predictions_df = CategoryModel.fit(make_mart_df(spark, lamps + cords)).predict(
        make_mart_df(spark, lamps[:1])
    )
    assert collect_sorted(predictions_df, "predicted_category_id") == [(1,)]


def test_price_model_beats_category_median_baseline(spark, snapshots, split):
    train_rows, test_rows = (
        [row for row in subset if row.price > 0] for subset in split
    )
    prices_by_category = defaultdict(list)
    for row in train_rows:
        prices_by_category[row.category_id].append(row.price)
    all_prices = [row.price for row in train_rows]
    baseline_ratios = [
        median(prices_by_category.get(row.category_id, all_prices)) / row.price
        for row in test_rows
    ]
    results = predictions.estimate_offer_prices(spark, snapshots["medium"]).collect()
    assert Counter(row.price for row in results) == Counter(
        row.price for row in test_rows
    )
    mean_abs_log_error = fmean(
        abs(math.log(row.estimated_price / float(row.price))) for row in results
    )
    assert mean_abs_log_error <= 0.8 * fmean(
        abs(math.log(ratio)) for ratio in baseline_ratios
    )


@pytest.mark.parametrize(
    ("prices", "estimate"), [(["0"], None), (["5"], 5), (["1", "1"], 1)]
)
def test_price_model_handles_minimal_training_data(spark, prices, estimate):
    model = PriceModel.fit(
        make_mart_df(spark, [make_offer(price=price) for price in prices])
    )
    test_df = make_mart_df(
        spark, [make_offer(99, title="", category_id=-1, description=None)]
    )
    assert model.predict(test_df).first().estimated_price == pytest.approx(estimate)


def test_segments_are_compact_and_deterministic(spark, snapshots):
    rows = collect_sorted(predictions.segment_suppliers(spark, snapshots["medium"]))
    features, segments = np.array([row[1:4] for row in rows]), np.array(
        [row[4] for row in rows]
    )
    features = (features - features.mean(0)) / features.std(0)
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array([features[segments == n].mean(0) for n in range(4)])
    nearest_segments = ((features[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (nearest_segments == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.6 * (features**2).sum()
    assert (
        collect_sorted(predictions.segment_suppliers(spark, snapshots["medium"]))
        == rows
    )


@pytest.mark.parametrize("days", [[3, 3, 3], [3, 3, 9]])
def test_suppliers_with_identical_features_share_a_segment(spark, days):
    mart_df = make_mart_df(
        spark, [make_offer(n, delivery_days=value) for n, value in enumerate(days)]
    )
    assignments = set(
        collect_sorted(supplier_segments(mart_df), "mean_delivery_days", "segment")
    )
    assert (
        len(assignments)
        == len({segment for _, segment in assignments})
        == len(set(days))
    )


def test_exploding_words_does_not_duplicate_titles(spark, configure, capsys):
    configure({"spark.sql.debug.maxToStringFields": "1000"})
    titles = ["red desk", "red desk lamp 40", "lamp 40", "garden hose"]
    offers = [
        make_offer(n, "a", ["shared", f"own{n}"], title=title)
        for n, title in enumerate(titles)
    ]
    compared_df = compare_with_representative(make_mart_df(spark, offers * 2))
    assert collect_sorted(
        compared_df, "image_name", "supplier_id", "typical_supplier_id"
    ) == [("shared", n, 1) for n in range(4)]
    compared_df.explain()
    passthrough_columns = re.findall(
        r"Generate .*\), \[(.*)\], false, \[trait", capsys.readouterr().out
    )
    assert passthrough_columns
    assert not re.search("title|image_name|item_uid", " ".join(passthrough_columns))


def test_detects_misused_pictures_without_labels(spark):
    rng = random.Random(1)

    def make_random_product():
        words = ["".join(rng.choices("abcdefgh", k=3)) for _ in range(5)]
        return words, 10 ** rng.uniform(1, 4), rng.randrange(8)

    offers = []
    for picture_id in range(150):
        pictured_product = make_random_product()
        for supplier_id, label in enumerate(
            ["same_product"] * 4 + ["misused_picture"] * (picture_id % 2)
        ):
            words, price, category_id = (
                pictured_product if label == "same_product" else make_random_product()
            )
            overrides = {
                "title": " ".join(rng.sample(words, 4)),
                "price": f"{price * rng.uniform(0.8, 1.3):.2f}",
                "category_id": category_id if rng.random() < 0.95 else 99,
            }
            offers.append(
                make_offer(supplier_id, label, [f"p{picture_id}"], **overrides)
            )
    verdicts = collect_sorted(
        classify_conflicts(make_mart_df(spark, offers)), "item_uid", "verdict"
    )
    assert len(verdicts) == len(offers)
    for label in ("same_product", "misused_picture"):
        assert (
            fmean(
                verdict == label
                for true_label, verdict in verdicts
                if true_label == label
            )
            >= 0.9
        )


def test_two_conflicting_offers_are_both_undecided(spark):
    conflicting_offer = make_offer(
        2, "b", ["p"], title="Garden hose", price="900", category_id=1
    )
    verdicts_df = classify_conflicts(
        make_mart_df(spark, [make_offer(1, "a", ["p"]), conflicting_offer])
    )
    assert collect_sorted(verdicts_df, "role", "verdict") == [
        ("compared", "undecided"),
        ("typical", "undecided"),
    ]


def test_matches_agree_with_held_out_reviews(spark, data_root):
    snapshot = Snapshot(spark, f"{data_root}/sf0.1")
    reviews_df = snapshot.table("item_reviews").dropna()
    is_held_out = "crc32(item_uid) % 2 = 0"
    chronological_reviews = collect_sorted(
        reviews_df.filter(is_held_out),
        "reviewed_at",
        "supplier_id",
        "item_uid",
        "product_id",
    )
    product_ids = {
        (supplier_id, item_uid): product_id
        for _, supplier_id, item_uid, product_id in chronological_reviews
    }
    predictions_df = classify_conflicts(
        snapshot.table("price_mart"), reviews_df.filter(f"NOT {is_held_out}")
    )
    correct_by_label = defaultdict(list)
    for row in predictions_df.filter("role = 'compared'").collect():
        item_keys = (row.supplier_id, row.item_uid), (
            row.typical_supplier_id,
            row.typical_item_uid,
        )
        if all(key in product_ids for key in item_keys):
            is_same_product = product_ids[item_keys[0]] == product_ids[item_keys[1]]
            correct_by_label[is_same_product].append(
                (row.same_product_probability >= 0.5) == is_same_product
            )
    assert (
        fmean(correct_by_label[True]) >= 0.9 and fmean(correct_by_label[False]) >= 0.9
    )


def test_idle_risk_model_beats_baseline_on_held_out_report(spark, data_root):
    history_df = validate_payloads(
        spark.read.parquet(f"{data_root}/sf0.1/feed_history.parquet")
    )
    now = datetime(2025, 12, 20, 20)
    report_at = next_weekly_report_time(now)
    assert report_at == datetime(2025, 12, 26, 20)
    forecast_df = predict_idle_risk(history_df, make_mart_df(spark, []), now)
    at_risk_by_supplier = dict(collect_sorted(forecast_df, "supplier_id", "is_at_risk"))
    accepted_messages = collect_sorted(
        history_df.filter("verdict = 'accepted'"), "supplier_id", "received_at"
    )
    active_suppliers = {
        supplier_id
        for supplier_id, received_at in accepted_messages
        if report_at - IDLE_THRESHOLD <= received_at <= report_at
    }
    error_rate = fmean(
        at_risk == (supplier_id in active_suppliers)
        for supplier_id, at_risk in at_risk_by_supplier.items()
    )
    assert error_rate <= 0.85 * fmean(
        supplier_id not in active_suppliers for supplier_id in at_risk_by_supplier
    )


def test_producer_clock_skew_does_not_affect_forecast(spark, tmp_path_factory):
    rng = random.Random(1)
    runs = [
        {"batch_id": day, "started_at": NOON + timedelta(days=day)} for day in range(28)
    ]
    messages = [
        make_message(
            payload(supplier_id=supplier_id),
            batch_id=day,
            sent_at=NOON + timedelta(days=day),
        )
        for supplier_id in range(1, 41)
        for day in range(28 if supplier_id % 2 else supplier_id // 3 + 1)
        if day == 0 or rng.random() < 0.8
    ]
    forecasts = []
    for sent_at in (NOON, NOON + timedelta(days=365)):
        messages[0]["sent_at"] = sent_at
        snapshot_dir = write_snapshot(
            tmp_path_factory.mktemp("clock"), offer_feed=messages, ingest_runs=runs
        )
        forecast_df = predictions.predict_idle_suppliers(spark, snapshot_dir)
        forecasts.append(
            dict(collect_sorted(forecast_df, "supplier_id", "idle_probability"))
        )
    assert forecasts[1] == pytest.approx(forecasts[0])
    assert {
        supplier_id for supplier_id, risk in forecasts[1].items() if risk > 0.5
    } == {*range(2, 41, 2)}


@pytest.mark.parametrize(
    ("plan", "is_sane"),
    [
        (predictions.suggest_categories, "predicted_category_id IS NOT NULL"),
        (predictions.estimate_offer_prices, "estimated_price BETWEEN 0.009 AND 1.1e13"),
        (predictions.segment_suppliers, "segment BETWEEN 0 AND 3"),
        (
            predictions.classify_picture_conflicts,
            "same_product_probability BETWEEN 0 AND 1",
        ),
        (predictions.predict_idle_suppliers, "idle_probability BETWEEN 0 AND 1"),
    ],
)
def test_models_handle_edge_case_rows(spark, snapshots, plan, is_sane):
    assert set(
        collect_sorted(plan(spark, snapshots["awkward"]).selectExpr(is_sane))
    ) == {(True,)}
