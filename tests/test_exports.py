"""Tests for model comparison on files without IDs and batch scoring with a saved pipeline."""

import logging
from math import sqrt

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer

from nightrate.columns import FEATURES, MODEL_COLUMNS
from nightrate.models.candidates import FOREST, LINEAR, TREE, Candidate
from nightrate.models.stages import NumericCellParser, ModelStage
from nightrate.models.validation import CrossValidation, select_cv_train_rows
from nightrate.plans import exports
from nightrate.plans.ingest_sql import numbered_records_sql
from nightrate.plans.inputs import model_rows
from nightrate.plans.preparation_sql import ALL_FINITE, PASSES_RULES, parse_columns_sql
from nightrate.sources.outputs import OutputTable
from nightrate.sources.tables import read_table
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.made_up import csv_text, listing

PENALTIES = {"linear[0.5]": 0.0, "glm[0.5]": 0.5, "glm[1.0]": 1.0}


def test_random_split_comparison_is_unbiased_deterministic_and_uses_best_model(
    spark, made_up, tmp_path
):
    actual = exports.compare_models_without_ids(
        spark, made_up.folder, output_dir=str(tmp_path)
    )
    assert_same_rows(actual, exports.compare_models_without_ids(spark, made_up.folder))
    rows = actual.toPandas().rename(columns={"label": "price", "fold": "bucket"})
    rows = rows.join(pd.DataFrame(rows.features.tolist(), columns=FEATURES))
    records_sql = parse_columns_sql(
        f"({numbered_records_sql('listing_exports', MODEL_COLUMNS)})"
    )
    expected = made_up.frame(
        f"SELECT * EXCLUDE (record_no) FROM ({records_sql}) WHERE {PASSES_RULES} AND {ALL_FINITE}"
    )
    assert_same_rows(rows[expected.columns], expected)

    train = rows[rows.side == "train"]
    assert abs(len(train) - 0.7 * len(rows)) <= 5 * sqrt(0.21 * len(rows))
    assert abs(train.bucket.sum() - len(train) / 2) <= 2.5 * sqrt(len(train))
    assert rows.bucket.isna().equals(rows.side == "test")
    cv_scores = {
        name: brute_force.cv_score(train, 2, "r2", brute_force.linear, penalty)
        for name, penalty in PENALTIES.items()
    }
    best_candidate = max(cv_scores, key=cv_scores.get)
    assert_same_rows(
        rows[["candidate", "mean_r2"]].drop_duplicates(),
        [(best_candidate, cv_scores[best_candidate])],
    )
    assert rows.prediction.tolist() == pytest.approx(
        brute_force.linear(train, PENALTIES[best_candidate])(rows)
    )
    expected_counts = {"leaderboard": 6, "coefficients": 16}
    assert {
        name: OutputTable(spark, f"{tmp_path}/{name}").read().count()
        for name in expected_counts
    } == expected_counts


def test_scores_all_records_and_reuses_saved_pipeline_on_new_files(
    spark, made_up, empty, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "nightrate")
    actual = exports.price_files_with_winner(
        spark, made_up.folder, output_dir=str(tmp_path)
    )
    best_candidate = actual.first().candidate
    records = made_up.frame(
        parse_columns_sql(
            f"(SELECT *, '' AS price FROM ({numbered_records_sql('listing_exports', FEATURES)}))"
        )
    )
    finite = np.isfinite(records[list(FEATURES)])
    predictions = brute_force.linear(made_up.train, PENALTIES[best_candidate])(
        records[list(FEATURES)].where(finite, 0.0)
    )
    expected = records[["file_id", "record_no"]].assign(
        n_missing=(~finite).sum(axis=1),
        candidate=best_candidate,
        prediction=np.where(finite.all(axis=1), predictions, None),
    )
    assert_same_rows(actual, expected)

    (pipeline_dir,) = map(str, tmp_path.glob("pipeline-*"))
    assert pipeline_dir in caplog.text
    (path := tmp_path / "new.csv").write_text(csv_text([listing(1)], FEATURES))
    scored_row = exports.price_files_with_winner(
        spark, empty.folder, paths=str(path), pipeline_dir=pipeline_dir
    ).first()
    assert scored_row[1:4] == (1, 0, best_candidate) and scored_row.prediction > 0
    assert exports.price_files_with_winner(
        spark, empty.folder, paths=str(path)
    ).first()[1:] == (1, 0, None, None)


@pytest.mark.parametrize(
    "candidate",
    [
        Candidate(TREE),
        Candidate(FOREST, {"numTrees": 2}),
        Candidate(LINEAR, {}, "price ~ beds + room_type"),
    ],
)
def test_model_stage_round_trips_through_saved_pipeline(
    spark, made_up, tmp_path, candidate
):
    train = select_cv_train_rows(
        model_rows(spark, made_up.folder), 2, [*MODEL_COLUMNS, "room_type"]
    )
    model = CrossValidation(train, 2).refit(candidate)
    raw_df = read_table(spark, made_up.folder, "listings")
    weekly_price_stage = SQLTransformer(
        statement="SELECT listing_id, 7 * nightly FROM __THIS__"
    )
    Pipeline(
        stages=[
            NumericCellParser(),
            ModelStage(model, output="nightly"),
            weekly_price_stage,
        ]
    ).fit(raw_df).save(f"{tmp_path}/chain")
    expected = model.transform(NumericCellParser().transform(raw_df)).selectExpr(
        "listing_id", "7 * prediction"
    )
    assert_same_rows(
        PipelineModel.load(f"{tmp_path}/chain").transform(raw_df), expected, tolerance=0
    )
