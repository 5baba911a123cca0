"""Registry of the models that jobs select by name, with their default hyperparameters and search grids."""

from collections.abc import Mapping, Sequence
from dataclasses import fields, replace
from itertools import product
from typing import Any, NamedTuple

from joulebook.models.base import Regressor
from joulebook.models.ensembles import BoostedTrees, RandomForest
from joulebook.models.kernel import KernelSVR
from joulebook.models.linear import BayesianRidge, ElasticNet, Huber, Ridge
from joulebook.models.neighbors import NearestNeighbors
from joulebook.models.network import NeuralNetwork
from joulebook.settings import TrainingSettings

MODELS: Mapping[str, Regressor] = {
    "least_squares": Ridge(alpha=0.0),
    "sgd": ElasticNet(alpha=1e-4, l1_ratio=0.0),
    "ridge": Ridge(),
    "lasso": ElasticNet(l1_ratio=1.0),
    "elastic_net": ElasticNet(),
    "bayesian_ridge": BayesianRidge(),
    "huber": Huber(),
    "forest": RandomForest(),
    "boosted_trees": BoostedTrees(),
    "boosting": BoostedTrees(
        n_trees=100, learning_rate=0.1, max_depth=6, min_leaf=1, row_share=1.0
    ),
    "deep_boosting": BoostedTrees(max_depth=10, min_leaf=20, row_share=1.0),
    "sampled_boosting": BoostedTrees(
        n_trees=400, max_depth=6, min_leaf=1, column_share=0.8
    ),
    "knn": NearestNeighbors(),
    "neural_net": NeuralNetwork(),
    "svr": KernelSVR(),
}


class ParamGrid(NamedTuple):
    """A model's feature scaling method and the hyperparameter values to search. Ties go to the earlier combination."""

    scaling: str
    choices: Mapping[str, Sequence[Any]]


PARAM_GRIDS: Mapping[str, ParamGrid] = {
    "ridge": ParamGrid("standard", {"alpha": (0.01, 0.1, 0.2, 1.0, 2.0, 10.0, 100.0)}),
    "lasso": ParamGrid("standard", {"alpha": (0.001, 0.01, 0.1, 1.0)}),
    "forest": ParamGrid(
        "robust",
        {"max_depth": (10, 20, 30), "min_split": (2, 5), "n_trees": (100, 200)},
    ),
    "boosting": ParamGrid(
        "robust",
        {"max_depth": (4, 6, 8), "learning_rate": (0.01, 0.1), "n_trees": (100, 300)},
    ),
    "svr": ParamGrid(
        "standard",
        {
            "cost": (0.1, 1.0, 10.0, 100.0),
            "gamma": ("scale", "auto"),
            "epsilon": (0.01, 0.1, 0.5),
        },
    ),
}


def regressor(name: str, **settings: Any) -> Regressor:
    """Return the named regressor, with ``settings`` overriding its default hyperparameters."""
    if name not in MODELS:
        raise ValueError(f"Unknown model {name!r}; choose from {list(MODELS)}")
    valid_params = [field.name for field in fields(MODELS[name])]
    if unknown_params := sorted(set(settings) - set(valid_params)):
        raise ValueError(
            f"Model {name!r} has no settings {unknown_params}; choose from {valid_params}"
        )
    return replace(MODELS[name], **settings)


def get_param_grid(name: str, settings: TrainingSettings) -> ParamGrid:
    """Return a model's parameter grid, replacing the default choices with those in ``training.grids`` if set."""
    grid = PARAM_GRIDS.get(name, ParamGrid(settings.scaling, {}))
    return grid._replace(choices=settings.grids.get(name, grid.choices))


def candidates(name: str, grid: ParamGrid) -> list[Regressor]:
    """Return one regressor for each hyperparameter combination in the grid."""
    combinations = product(*grid.choices.values())
    return [
        regressor(name, **dict(zip(grid.choices, c, strict=True))) for c in combinations
    ]
