"""Random forests and boosted trees, with every split chosen from all training rows.

Spark ML trains the models that fit in a single process, and their trees are shipped to executors without a shuffle.
A fully grown forest has about one node per row and tree, so above ``SMALL_FOREST_ROWS`` it is trained and
stored as a table by :mod:`joulebook.models.large_forest`, using the same rules but different random draws.
Likewise, :mod:`joulebook.models.boosting` trains the boosters that have many rows or need many passes.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joulebook.models import boosting, large_forest
from joulebook.models.base import LABEL_COL, PREDICTION_COL, Regressor, PersistableModel
from joulebook.models.large_forest import LargeForestModel
from joulebook.models.layout import Layout, get_layout
from joulebook.models.spark_ml import VECTOR_COLUMN, checkpoint_training_vectors
from joulebook.models.trees import PredictionSpec, Trees, extract_trees
from joulebook.operators.matrices import as_lists, rebatch_matrices
from joulebook.operators.staging import run_concurrently

SMALL_FOREST_ROWS = 10_000
SMALL_BOOSTER_ROWS = 10_000
# Spark ML runs one job per level of each tree of each booster.
SMALL_BOOSTER_JOBS = 3_000
# Spark ML's bookkeeping for a fit is single-threaded, so a forest is fitted in concurrent batches.
TREES_PER_FIT = 20
# With smaller scoring batches, iterating over a tree's nodes takes longer than evaluating the rows.
SCORED_ROWS = 40_000
# Every boosting task includes all trees added since the last checkpoint.
_TREES_PER_CHECKPOINT = 4


@dataclass(eq=False)
class TreeEnsembleModel(PersistableModel):
    """Fitted trees and the :class:`PredictionSpec` fields used to predict with them."""

    trees: Trees
    weights: Sequence[float]
    max_depth: int
    min_split: int = 2
    bounds: Sequence[float] = (-np.inf, np.inf)

    def importances(self, layout: Layout) -> np.ndarray:
        """Return each feature's fraction of the total squared error reduction across all splits."""
        reductions = self.trees.error_reductions(len(layout.names), self.min_split)
        return reductions / (reductions.sum() or 1)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = _with_predictions(dataset, [self])
        return scored_df.withColumn(PREDICTION_COL, F.col("predictions")[0]).drop(
            "predictions"
        )


class TreeEnsemble(Regressor):
    """Base class for ensembles whose candidates share fits: smaller ensembles are derived from larger ones."""

    @classmethod
    def try_candidates(
        cls, candidates: Sequence[Self], train: DataFrame, rows: DataFrame
    ) -> DataFrame:
        models = cls.fit_all(candidates, train)
        predict = (
            large_forest.with_votes
            if isinstance(models[0], LargeForestModel)
            else _with_predictions
        )
        return predict(rows, models)

    def _fit(self, dataset: DataFrame) -> TreeEnsembleModel | LargeForestModel:
        return self.fit_all([self], dataset)[0]


@dataclass(eq=False)
class RandomForest(TreeEnsemble):
    """Random forest regressor that averages trees, each trained on its own bootstrap sample.

    ``column_share`` is the fraction of encoded features considered at each node, or 'sqrt'.
    """

    n_trees: int = 100
    max_depth: int = 30
    min_split: int = 2
    min_leaf: int = 1
    column_share: float | str = 1 / 3
    max_bins: int = 32
    seed: int = 42

    @classmethod
    def fit_all(
        cls, candidates: Sequence[Self], train: DataFrame
    ) -> list[TreeEnsembleModel | LargeForestModel]:
        max_params = {
            name: max(getattr(candidate, name) for candidate in candidates)
            for name in ("n_trees", "max_depth")
        }
        full_forests = [
            replace(candidate, min_split=2, **max_params) for candidate in candidates
        ]
        # Rounding error could push the mean of the trees outside the label range.
        n_rows, *bounds = train.selectExpr(
            "count(1)", f"min({LABEL_COL})", f"max({LABEL_COL})"
        ).first()
        if n_rows <= SMALL_FOREST_ROWS:
            return [
                TreeEnsembleModel(
                    trees,
                    [1 / candidate.n_trees] * candidate.n_trees,
                    candidate.max_depth,
                    candidate.min_split,
                    bounds,
                )
                for candidate, trees in zip(
                    candidates, _fit_distinct_configs(full_forests, train), strict=True
                )
            ]
        configs = [
            forest._recipe(len(get_layout(train).names)) for forest in full_forests
        ]
        fitted_forests = {
            config: large_forest.fit_forest(train, n_rows, bounds, config)
            for config in dict.fromkeys(configs)
        }
        return [
            LargeForestModel(
                fitted_forests[config],
                candidate.n_trees,
                candidate.max_depth,
                candidate.min_split,
            )
            for candidate, config in zip(candidates, configs, strict=True)
        ]

    def _recipe(self, width: int) -> large_forest.ForestConfig:
        subset_size = _feature_subset_size(self, width)
        return large_forest.ForestConfig(
            self.n_trees,
            self.max_depth,
            self.min_leaf,
            subset_size,
            self.max_bins,
            self.seed,
        )

    def _grow(self, vectors_df: DataFrame) -> Trees:
        def fit_batch(first_tree: int) -> Trees:
            forest = RandomForestRegressor(
                numTrees=min(TREES_PER_FIT, self.n_trees - first_tree),
                seed=int(
                    np.random.default_rng([self.seed, first_tree]).integers(2**62)
                ),
                cacheNodeIds=True,
                **_common_spark_params(self),
            )
            return extract_trees(vectors_df.sparkSession, forest.fit(vectors_df))

        fit_tasks = [
            partial(fit_batch, first_tree)
            for first_tree in range(0, self.n_trees, TREES_PER_FIT)
        ]
        return Trees.joined(run_concurrently(vectors_df.sparkSession, fit_tasks))


@dataclass(eq=False)
class BoostedTrees(TreeEnsemble):
    """Gradient boosting with squared loss, each tree fitted to a random subsample of all rows.

    The first tree is the initial estimate, and the learning rate applies from the second tree onward.
    """

    n_trees: int = 300
    learning_rate: float = 0.05
    max_depth: int = 5
    min_leaf: int = 2
    row_share: float = 0.8
    column_share: float | str = 1.0
    max_bins: int = 64
    seed: int = 42

    @classmethod
    def fit_all(
        cls, candidates: Sequence[Self], train: DataFrame
    ) -> list[TreeEnsembleModel]:
        max_trees = max(candidate.n_trees for candidate in candidates)
        full_boosters = [
            replace(candidate, n_trees=max_trees) for candidate in candidates
        ]
        fitted_trees = (
            _fit_boosters
            if _needs_histogram_boosting(full_boosters, train)
            else _fit_distinct_configs
        )(full_boosters, train)
        return [
            TreeEnsembleModel(
                trees,
                [1.0] + [candidate.learning_rate] * (candidate.n_trees - 1),
                candidate.max_depth,
            )
            for candidate, trees in zip(candidates, fitted_trees, strict=True)
        ]

    def _recipe(self, width: int) -> boosting.BoosterConfig:
        subset_size = _feature_subset_size(self, width)
        return boosting.BoosterConfig(
            self.learning_rate,
            self.max_depth,
            self.min_leaf,
            self.row_share,
            subset_size,
        )

    def _grow(self, vectors_df: DataFrame) -> Trees:
        booster = GBTRegressor(
            maxIter=self.n_trees,
            # Spark ML fits each tree after the first to twice the residual.
            stepSize=self.learning_rate / 2,
            subsamplingRate=self.row_share,
            seed=self.seed,
            checkpointInterval=_TREES_PER_CHECKPOINT,
            **_common_spark_params(self),
        )
        trees = extract_trees(vectors_df.sparkSession, booster.fit(vectors_df))
        if self.n_trees > 1:
            trees.nodes["value"][trees.roots[1] :] /= 2
            trees.nodes["reduction"][trees.roots[1] :] *= (
                self.learning_rate * (2 - self.learning_rate) / 4
            )
        return trees


def _common_spark_params(settings: RandomForest | BoostedTrees) -> dict:
    strategy = settings.column_share
    return {
        "featuresCol": VECTOR_COLUMN,
        "labelCol": LABEL_COL,
        "maxDepth": settings.max_depth,
        "minInstancesPerNode": settings.min_leaf,
        "maxBins": settings.max_bins,
        "featureSubsetStrategy": (
            strategy if isinstance(strategy, str) else str(float(strategy))
        ),
    }


def _feature_subset_size(settings: RandomForest | BoostedTrees, width: int) -> int:
    named_sizes = {
        "all": width,
        "auto": width / 3,
        "onethird": width / 3,
        "sqrt": width**0.5,
        "log2": math.log2(width),
    }
    strategy = _common_spark_params(settings)["featureSubsetStrategy"].lower()
    size = (
        named_sizes[strategy]
        if strategy in named_sizes
        else int(strategy) if strategy.isdigit() else float(strategy) * width
    )
    return min(max(math.ceil(size), 1), width)


def _needs_histogram_boosting(
    boosters: Sequence[BoostedTrees], train: DataFrame
) -> bool:
    """Check for too many rows or passes for Spark ML. Trees too wide for a single pass always use Spark ML."""
    if not all(
        boosting.level_fits_in_one_pass(
            get_layout(train), booster.max_depth, booster.max_bins
        )
        for booster in boosters
    ):
        return False
    n_jobs = sum(
        {
            astuple(booster): booster.n_trees * booster.max_depth
            for booster in boosters
        }.values()
    )
    return train.count() > (SMALL_BOOSTER_ROWS if n_jobs <= SMALL_BOOSTER_JOBS else 0)


def _fit_boosters(boosters: Sequence[BoostedTrees], train: DataFrame) -> list[Trees]:
    """Fit the trees of each booster. Boosters with the same tree count, binning and seed share their passes."""
    width = len(get_layout(train).names)
    trees_by_group = {}
    keyed_configs = [
        ((booster.n_trees, booster.max_bins, booster.seed), booster._recipe(width))
        for booster in boosters
    ]
    for group_key in dict(keyed_configs):
        configs = [
            config for key, config in dict.fromkeys(keyed_configs) if key == group_key
        ]
        trees_by_group[group_key] = dict(
            zip(configs, boosting.boost(train, configs, *group_key), strict=True)
        )
    return [trees_by_group[group_key][config] for group_key, config in keyed_configs]


def _fit_distinct_configs(
    recipes: Sequence[RandomForest | BoostedTrees], train: DataFrame
) -> list[Trees]:
    """Fit the trees of each config. Configs are deduplicated and then fitted concurrently."""
    distinct_configs = {astuple(config): config for config in recipes}
    vectors_df = checkpoint_training_vectors(train)
    fitted_trees = run_concurrently(
        train.sparkSession,
        [partial(config._grow, vectors_df) for config in distinct_configs.values()],
    )
    trees_by_config = dict(zip(distinct_configs, fitted_trees, strict=True))
    return [trees_by_config[astuple(config)] for config in recipes]


def _with_predictions(df: DataFrame, models: Sequence[TreeEnsembleModel]) -> DataFrame:
    """Add a ``predictions`` array column with one element per model."""
    layout, (lower_bounds, upper_bounds) = (
        get_layout(df),
        np.array([model.bounds for model in models]).T,
    )
    specs_by_trees = {}
    for model_index, model in enumerate(models):
        specs_by_trees.setdefault(model.trees, {})[model_index] = PredictionSpec(
            model.weights, model.max_depth, model.min_split
        )

    @F.arrow_udf("array<double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed in rebatch_matrices(batches, SCORED_ROWS):
            predictions = np.empty((len(packed), len(lower_bounds)))
            for trees, specs in specs_by_trees.items():
                predictions[:, list(specs)] = trees.predict(
                    packed, layout, list(specs.values())
                )
            yield as_lists(predictions.clip(lower_bounds, upper_bounds))

    return df.withColumn("predictions", predict("features"))
