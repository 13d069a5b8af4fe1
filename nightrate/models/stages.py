"""MLlib transformers for parsing and prediction that can be chained, saved and loaded as `Pipeline` stages."""

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.param.shared import HasInputCols, HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame

from nightrate.columns import FEATURES
from nightrate.models.scoring import Model, predict
from nightrate.models.store import load_model, save_model
from nightrate.operators.cleaning import parse_columns


class NumericCellParser(
    Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Replaces string input columns with their parsed numeric values."""

    def __init__(self, columns: Sequence[str] = FEATURES):
        super().__init__()
        self._set(inputCols=list(columns))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return parse_columns(dataset, self.getInputCols())


class ModelStage(
    Transformer, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Wraps any fitted model and its `name`, and adds a prediction column that is null if there is no model."""

    def __init__(
        self,
        model: Model | None = None,
        name: str | None = None,
        output: str = "prediction",
    ):
        super().__init__()
        self.model = model
        self.name = name
        self._set(predictionCol=output)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return predict(self.model, dataset, self.getPredictionCol())

    def write(self) -> DefaultParamsWriter:
        """Return the writer that MLlib uses to save this stage."""
        return _ModelStageWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return the reader that MLlib uses to load this stage."""
        return _ModelStageReader(cls)


class _ModelStageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.saveMetadata(
            self.instance, path, self.sparkSession, {"name": self.instance.name}
        )
        save_model(self.sparkSession, self.instance.model, f"{path}/model")


class _ModelStageReader(DefaultParamsReader):
    def load(self, path: str) -> ModelStage:
        stage = super().load(path)
        stage.name = self.loadMetadata(path, self.sparkSession)["name"]
        stage.model = load_model(self.sparkSession, f"{path}/model")
        return stage
