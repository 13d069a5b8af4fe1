"""Tests for scoring rows with fitted linear models."""

import numpy as np
import pytest

from nightrate.columns import FEATURES, LISTING_KEY
from nightrate.models.filling import FillingModel
from nightrate.operators.lookup import lookup_join
from nightrate.plans import scoring, streams
from nightrate.plans.preparation_sql import (
    MODEL_ROWS,
    parse_columns_sql,
    parse_number_sql,
    hash_split_sql,
)
from nightrate.session import create_small_dataframe
from tests.support.brute_force import linear
from tests.support.compare import assert_same_rows

EVENTS = parse_columns_sql("(SELECT DISTINCT * FROM listing_feed)")


def predict_where_finite(events, model):
    finite = np.isfinite(events[list(FEATURES)])
    return np.where(
        finite.all(axis=1), model(events[list(FEATURES)].where(finite, 0.0)), None
    )


def test_holdout_predictions_match_reference(spark, tables):
    expected = tables.test[[*LISTING_KEY, "price"]].assign(
        prediction=linear(tables.train)(tables.test)
    )
    assert_same_rows(scoring.score_test_rows(spark, tables.folder), expected)


def test_errors_by_host(spark, tables):
    test = tables.frame(
        f"SELECT *, {parse_number_sql('host_id')} AS host FROM ({MODEL_ROWS}) WHERE side = 'test'"
    )
    test["error"] = test.price - linear(tables.train)(test)
    expected = [
        (
            rows.host.iloc[0],
            len(rows),
            rows.listing_id.nunique(),
            rows.error.mean(),
            np.sqrt((rows.error**2).mean()),
        )
        for _, rows in test.groupby(test.host.astype(str))
    ]
    assert_same_rows(scoring.errors_by_host(spark, tables.folder), expected)


def test_scores_events_with_market_model_or_global_fallback(spark, tables):
    market_models = {
        market: linear(rows, 0.5) for market, rows in tables.train.groupby("market")
    }
    global_model = linear(tables.train, 0.5)
    expected = []
    for market, events in tables.frame(EVENTS).groupby("market", dropna=False):
        scope = "market" if market in market_models else "overall"
        predictions = predict_where_finite(
            events, market_models.get(market, global_model)
        )
        expected += zip(
            events.event_id, events.listing_id, [scope] * len(events), predictions
        )
    assert_same_rows(scoring.score_feed_by_market(spark, tables.folder), expected)


def test_streaming_events_are_scored_exactly_once(spark, tables):
    events = tables.frame(EVENTS)
    labels = np.where(events.price.notna(), events.price, None)
    expected = zip(
        events.event_id,
        events.listing_id,
        labels,
        predict_where_finite(events, linear(tables.train)),
    )
    assert_same_rows(streams.stream_score_feed(spark, tables.folder), expected)


@pytest.mark.parametrize(
    ("broadcast_bytes", "join"), [(1 << 20, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_lookup_table_is_broadcast_only_within_size_threshold(
    spark, capsys, broadcast_bytes, join
):
    keys = ["hot"] * 50 + ["cold", "unknown", None]
    df = create_small_dataframe(
        spark, enumerate(keys), "id int, key string"
    ).repartition(5)
    values = {"hot": 1, "cold": 2}
    lookup_df = create_small_dataframe(
        spark, [*values.items(), (None, 3)], "key string, value int"
    )
    joined_df = lookup_join(df, lookup_df, "key", broadcast_bytes=broadcast_bytes)
    assert_same_rows(
        joined_df, [(key, i, values.get(key)) for i, key in enumerate(keys)]
    )
    joined_df.explain()
    assert join in capsys.readouterr().out


def test_imputes_missing_features_with_lower_median_per_market(spark, tables, tmp_path):
    rows = tables.frame(hash_split_sql(parse_columns_sql("listings"))).fillna(
        {"market": "no market"}
    )
    features = list(FEATURES)
    rows[features] = rows[features].filter(np.isfinite(rows[features]))
    train_mask = (
        (rows.side == "train")
        & (rows.price > 0)
        & (rows.price < 9e8)
        & ~(rows.bedrooms <= 0)
    )
    market_medians = (
        rows[train_mask]
        .groupby("market")[features]
        .quantile(0.5, interpolation="lower")
    )
    global_medians = rows.loc[train_mask, features].quantile(0.5, interpolation="lower")
    imputed = rows.fillna(
        market_medians.reindex(rows.market).set_axis(rows.index)
    ).fillna(global_medians)
    model = linear(imputed[train_mask], 0.5)
    expected = rows[[*LISTING_KEY, "side"]].assign(
        n_filled=rows[features].isna().sum(axis=1),
        features=imputed[features].values.tolist(),
        prediction=model(imputed),
    )
    actual = scoring.price_incomplete_listings(
        spark, tables.folder, output_dir=str(tmp_path)
    )
    assert_same_rows(actual.drop("label"), expected)

    schema = "market string, " + ", ".join(f"{name} double" for name in features)
    unseen_market_df = FillingModel.load(spark, str(tmp_path)).transform(
        create_small_dataframe(spark, [("unseen", *[None] * 15)], schema)
    )
    assert_same_rows(
        unseen_market_df.select("n_filled", "prediction"),
        [(15, *model(global_medians.to_frame().T))],
    )
