"""Define regression model families and build candidate models from hyperparameter grids."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product
from typing import Any

from pyspark.ml import Estimator, regression
from pyspark.ml.param import Param

from nightrate.operators.splitting import SEED

log = logging.getLogger(__name__)

# Maps parameter aliases to MLlib parameter names. Either form is accepted.
MLLIB_PARAM_NAMES = {
    "penalty": "regParam",
    "l1_share": "elasticNetParam",
    "min_gain": "minInfoGain",
    "max_depth": "maxDepth",
}

ParameterLists = Mapping[str, Sequence[Any]]


@dataclass(frozen=True)
class Family:
    """An MLlib regressor class with a short name and default parameters shared by its candidates."""

    name: str
    regressor: type[Estimator]
    defaults: Mapping[str, Any] = field(default_factory=dict)

    def takes(self, name: str) -> bool:
        """Return whether the regressor has a parameter with this alias or MLlib name."""
        return isinstance(
            getattr(self.regressor, MLLIB_PARAM_NAMES.get(name, name), None), Param
        )


LINEAR = Family("linear", regression.LinearRegression)
GLM = Family("glm", regression.GeneralizedLinearRegression)
# Use enough bins for the tree to evaluate nearly every possible split threshold of the listing features.
TREE = Family("tree", regression.DecisionTreeRegressor, {"maxBins": 1024})
FOREST = Family(
    "forest",
    regression.RandomForestRegressor,
    {"maxBins": 128, "featureSubsetStrategy": "0.7"},
)
BOOSTED = Family("boosted", regression.GBTRegressor, {"maxBins": 64})

FAMILIES = {family.name: family for family in (LINEAR, GLM, TREE, FOREST, BOOSTED)}


@dataclass(frozen=True)
class Candidate:
    """A model family with one value per tuned hyperparameter. Uses the base features if no formula is given."""

    family: Family
    params: Mapping[str, Any] = field(default_factory=dict)
    formula: str | None = None

    @property
    def name(self) -> str:
        """The leaderboard label, such as 'glm[0.5]'."""
        return f"{self.family.name}[{', '.join(map(str, self.params.values()))}]"

    @property
    def settings(self) -> dict[str, Any]:
        """The family defaults merged with the candidate's parameters, keyed by MLlib name."""
        return {
            MLLIB_PARAM_NAMES.get(name, name): value
            for name, value in {**self.family.defaults, **self.params}.items()
        }

    def estimator(self, **overrides: Any) -> Estimator:
        """Return a new, unfitted regressor with a fixed seed, since MLlib's default seed varies between runs."""
        seed = {"seed": SEED} if self.family.takes("seed") else {}
        return self.family.regressor(**seed | self.settings | overrides)


def build_grid(
    family: Family | type[Estimator],
    param_grid: ParameterLists | None = None,
    formula: str | None = None,
) -> list[Candidate]:
    """Return a candidate for each combination of parameter values, with the last parameter varying fastest.

    Unsupported parameters are skipped with a warning, so one grid can be shared across model families.
    An empty grid produces a single candidate with default parameters.
    """
    if not isinstance(family, Family):
        family = Family(family.__name__, family)
    supported = {}
    for name, values in (param_grid or {}).items():
        if family.takes(name):
            supported[name] = values
        else:
            log.warning(
                "The %s family has no parameter %r, so it is skipped there.",
                family.name,
                name,
            )
    return [
        Candidate(family, dict(zip(supported, values)), formula)
        for values in product(*supported.values())
    ]


def build_standard_candidates(
    shared_grid: ParameterLists | None = None, formula: str | None = None
) -> list[Candidate]:
    """Return the linear, GLM and tree price model candidates: two per family, or from `shared_grid` if given."""
    default_grids = (
        (LINEAR, {"l1_share": [0.5, 1.0]}),
        (GLM, {"penalty": [0.5, 1.0]}),
        (TREE, {"min_gain": [0.01, 0.3]}),
    )
    return [
        candidate
        for family, grid in default_grids
        for candidate in build_grid(family, shared_grid or grid, formula)
    ]
