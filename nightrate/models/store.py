"""Save and load fitted models.

A model directory is an output table with a single row of JSON metadata. Fitted MLlib stages are stored in a
subdirectory referenced by the metadata, so committing the row replaces the model atomically.
"""

import json
import logging
import uuid

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import SparkSession

from nightrate.models.formula import FittedFormula, FormulaModel
from nightrate.models.linear import LinearModel
from nightrate.models.mllib import MllibModel
from nightrate.models.scoring import Model
from nightrate.models.search import SearchResult
from nightrate.models.tree import Node, TreeModel
from nightrate.session import create_small_dataframe
from nightrate.sources.outputs import OutputTable

log = logging.getLogger(__name__)

_SCHEMA = "description string"


def save_model(spark: SparkSession, model: Model | None, path: str) -> None:
    """Save a model to `path`, replacing the current one. Passing None records that no model could be fitted."""
    match model:
        case None:
            metadata = None
        case LinearModel():
            metadata = {"features": model.features, "weights": model.weights}
        case TreeModel():
            metadata = {"features": model.features, "nodes": model.nodes}
        case MllibModel():
            metadata = {
                "features": model.features,
                "stages": _save_stages([model.regressor], path),
            }
        case FormulaModel(FittedFormula(columns, levels, terms, encoder), regressor):
            stages_dir = _save_stages([encoder, regressor], path)
            metadata = {
                "columns": columns,
                "levels": levels,
                "terms": terms,
                "stages": stages_dir,
            }
        case _:
            raise TypeError(f"A {type(model).__name__} cannot be saved.")
    OutputTable(spark, path).replace(
        create_small_dataframe(spark, [(json.dumps(metadata),)], _SCHEMA)
    )
    log.info("Saved the model to %s.", path)


def has_model(spark: SparkSession, path: str) -> bool:
    """Return whether model metadata exists at `path`."""
    return OutputTable(spark, path).exists()


def load_model(spark: SparkSession, path: str) -> Model | None:
    """Load the latest model from `path`, or return None if None was saved."""
    if not has_model(spark, path):
        raise FileNotFoundError(f"No model has been saved to {path}.")
    match json.loads(OutputTable(spark, path, _SCHEMA).read().first().description):
        case None:
            return None
        case {"features": features, "weights": weights}:
            return LinearModel(tuple(features), weights)
        case {"features": features, "nodes": nodes}:
            return TreeModel(
                tuple(features),
                {int(node_id): Node(*node) for node_id, node in nodes.items()},
            )
        case {"features": features, "stages": stages_dir}:
            return MllibModel(
                tuple(features), *PipelineModel.load(f"{path}/{stages_dir}").stages
            )
        case {
            "columns": columns,
            "levels": levels,
            "terms": terms,
            "stages": stages_dir,
        }:
            encoder, regressor = PipelineModel.load(f"{path}/{stages_dir}").stages
            return FormulaModel(
                FittedFormula(columns, levels, terms, encoder), regressor
            )
        case _:
            raise ValueError(f"{path} holds a model of an unknown kind.")


def save_search(spark: SparkSession, result: SearchResult, path: str) -> None:
    """Save the leaderboard and the refitted best model to the `leaderboard` and `model` subdirectories of `path`."""
    OutputTable(spark, f"{path}/leaderboard").replace(
        result.leaderboard(spark).coalesce(1)
    )
    save_model(spark, result.model, f"{path}/model")


def _save_stages(stages: list[Transformer], path: str) -> str:
    stages_dir = f"stages-{uuid.uuid4().hex[:12]}"
    PipelineModel(stages).save(f"{path}/{stages_dir}")
    return stages_dir
