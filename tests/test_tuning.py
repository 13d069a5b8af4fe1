"""Tests for hyperparameter search over stored parameter grids."""

import pytest

from nightrate.models.validation import CrossValidation
from nightrate.plans.tuning import cv_stored_grids
from nightrate.plans.tuning_sql import GRID_CANDIDATES
from nightrate.sources.outputs import OutputTable
from tests.support.brute_force import cv_score, linear, tree
from tests.support.made_up import listing
from tests.support.tables import Tables

ALL_FAMILIES = [
    {
        "entry_id": 1,
        "grid_name": "all",
        "param_name": "penalty",
        "param_values": [1.0, 9.0],
    }
]


def test_every_valid_candidate_is_scored_and_ranked(spark, tables, caplog):
    results = {
        (row.grid_name, row.candidate_no): row
        for row in cv_stored_grids(spark, tables.folder).collect()
    }
    candidates = tables.frame(GRID_CANDIDATES).fillna({"l1_share": 0.0})
    train = tables.train
    assert len(results) == len(candidates)
    for candidate in candidates.itertuples():
        row = results[candidate.grid_name, candidate.candidate_no]
        assert row.model_family == candidate.model_family
        if not candidate.is_valid:
            assert (row.mean_r2, row.place) == (None, None)
            assert (
                f"Candidate {row.candidate_no} of grid {row.grid_name!r} is invalid"
                in caplog.text
            )
        elif candidate.model_family == "tree":
            expected = cv_score(
                train, 2, "r2", tree, candidate.min_gain, candidate.max_depth
            )
            assert row.mean_r2 == pytest.approx(expected, abs=0.05)
        else:
            assert row.mean_r2 == pytest.approx(
                cv_score(train, 2, "r2", linear, candidate.penalty, candidate.l1_share)
            )
    for grid_name in candidates.grid_name.unique():
        scored = [
            row
            for row in results.values()
            if row.grid_name == grid_name and row.mean_r2 is not None
        ]
        ranking = sorted(
            scored, key=lambda row: (-round(row.mean_r2, 9), row.candidate_no)
        )
        assert [row.place for row in ranking] == list(range(1, len(scored) + 1))
    assert "unknown family" in caplog.text and "unknown parameter" in caplog.text


def test_search_resumes_after_interruption_and_restarts_on_new_data(
    spark, tmp_path, monkeypatch
):
    tables = Tables.create(
        tmp_path, listings=[listing(i) for i in range(99)], tuning_grids=ALL_FAMILIES
    )
    original_fold_metrics = CrossValidation.fold_metrics
    fitted_families = []
    interrupt_on = {"tree"}

    def spy_fold_metrics(validation, candidates, metrics):
        families = [candidate.family.name for candidate in candidates]
        if interrupt_on.intersection(families):
            raise InterruptedError
        fitted_families.extend(families)
        return original_fold_metrics(validation, candidates, metrics)

    def run_search():
        fitted_families.clear()
        return cv_stored_grids(
            spark, tables.folder, output_dir=f"{tmp_path}/out"
        ).collect()

    monkeypatch.setattr(CrossValidation, "fold_metrics", spy_fold_metrics)
    with pytest.raises(InterruptedError):
        run_search()
    assert sorted(fitted_families) == ["glm", "glm", "linear", "linear"]

    interrupt_on.clear()
    assert sorted(row.place for row in run_search()) == [1, 2, 3, 4, 5]
    assert fitted_families == ["tree"]
    assert OutputTable(spark, f"{tmp_path}/out/scores").read().count() == 5

    tables.add("listings", [listing(i) for i in range(100, 120)])
    assert len(run_search()) == len(fitted_families) == 5
