"""End-to-end tests for the regression job through the Python API and the CLI."""

import gzip
import logging

import pytest

from nightrate.cli import main
from nightrate.plans.ingest_sql import PREPARED_RECORDS
from nightrate.plans.preparation_sql import model_rows
from nightrate.plans.price_model import price_model_job
from nightrate.sources.outputs import OutputTable
from tests.support.brute_force import cv_score, linear, scores, tree
from tests.support.compare import assert_same_rows
from tests.support.made_up import HEADER, csv_text, listing

CANDIDATES = [
    (linear, 0.0),
    (linear, 0.0),
    (linear, 0.5),
    (linear, 1.0),
    (tree, 0.01),
    (tree, 0.3),
]


@pytest.fixture
def download(tmp_path):
    path = tmp_path / "city.csv.gz"
    records = [*map(listing, range(400)), listing(400, price=""), listing(401, beds="")]
    path.write_bytes(
        gzip.compress(csv_text(records, header=("id", *HEADER[1:])).encode())
    )
    return str(path)


def test_job_selects_and_evaluates_best_model_from_raw_files(
    spark, tables, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "nightrate")
    rows = tables.frame(model_rows(PREPARED_RECORDS))
    train = rows.query("side == 'train'")
    test = rows.query("side == 'test'")
    report = sorted(
        price_model_job(spark, tables.folder, output_dir=str(tmp_path)).collect()
    )

    for row, (fit, hyperparameter) in zip(report, CANDIDATES, strict=True):
        tolerance = 0.1 if fit is tree else 1e-9
        assert row.mean_r2 == pytest.approx(
            cv_score(train, 2, "r2", fit, hyperparameter), abs=tolerance
        )
        assert (row.n_train, row.n_test) == (len(train), len(test))
        test_r2 = (
            scores(fit(train, hyperparameter), test)["r2"] if row.place == 1 else None
        )
        assert row.test_r2 == pytest.approx(test_r2, abs=tolerance)
    assert [
        row.place for row in sorted(report, key=lambda row: -round(row.mean_r2, 9))
    ] == [1, 2, 3, 4, 5, 6]

    expected_counts = {"leaderboard": 6, "coefficients": 16, "test_scores": len(test)}
    assert {
        name: OutputTable(spark, f"{tmp_path}/{name}").read().count()
        for name in expected_counts
    } == expected_counts
    assert (
        "raw records" in caplog.text
        and "Using the formula price ~ accommodates + bedrooms" in caplog.text
    )


def test_cli_trains_with_row_limit_and_scores_file_with_best_model(
    spark, download, tmp_path, capsys
):
    common_args = [download, "--id-column", "id", "--output", f"{tmp_path}/out"]
    main(
        [
            "price-model",
            *common_args,
            "--param",
            "penalty=0.0,2.0",
            "--folds",
            "3",
            "--metric",
            "mae",
            "--limit",
            "90",
        ]
    )
    assert "glm[2.0]" in capsys.readouterr().out
    assert (
        OutputTable(spark, f"{tmp_path}/out/coefficients").read().first().n_train == 90
    )
    assert (
        OutputTable(spark, f"{tmp_path}/out/leaderboard")
        .read()
        .filter("mean_mae > 0")
        .count()
        == 5
    )

    main(["score", *common_args, "--model", f"{tmp_path}/out/model"])
    scores_df, test_scores_df = (
        OutputTable(spark, f"{tmp_path}/out/{name}").read()
        for name in ("scores", "test_scores")
    )
    assert (scores_df.count(), test_scores_df.count()) == (402, 90)
    assert test_scores_df.exceptAll(scores_df).isEmpty()
    assert_same_rows(
        scores_df.filter("prediction IS NULL").select("listing_id"), [("401",)]
    )


def test_formula_overrides_default_features(spark, download, tmp_path):
    formula = "price ~ accommodates + beds:bedrooms"
    main(
        [
            "price-model",
            download,
            "--id-column",
            "id",
            "--output",
            f"{tmp_path}/out",
            "--formula",
            formula,
        ]
    )
    coefficients = {
        row.term: row.coefficient
        for row in OutputTable(spark, f"{tmp_path}/out/coefficients").read().collect()
    }
    assert coefficients == pytest.approx(
        {"accommodates": 90, "beds:bedrooms": 8, "intercept": 115}, rel=0.1
    )


def test_pi_profile_and_job_commands(spark, download, made_up, tmp_path, capsys):
    main(["pi", "--points", "1000000", "--partitions", "3"])
    assert " 3.1" in capsys.readouterr().out
    main(["profile", download])
    assert "|beds|402|0|0|1|" in capsys.readouterr().out.replace(" ", "")
    main(
        [
            "job",
            "fits.fit_glm_ridge",
            made_up.folder,
            "--set",
            "penalties=[3.0]",
            "--write",
            f"{tmp_path}/fit",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/fit").drop("penalty"),
        linear(made_up.train, 3.0).terms(),
    )


@pytest.mark.parametrize(
    "command", ["job fits.nothing data", "price-model in --output out --param penalty"]
)
def test_invalid_commands_exit_with_usage_message(command, capsys):
    with pytest.raises(SystemExit):
        main(command.split())
    assert "usage:" in capsys.readouterr().err
