"""Deterministic, stratified train/test splitting with cross-validation folds."""

from pyspark.sql import DataFrame

from joulebook.functions.sql import count_true, literal, quoted
from joulebook.operators.joins import lookup_join
from joulebook.operators.quantiles import order_statistics
from joulebook.operators.reshape import derive_columns
from joulebook.operators.staging import materialize_summary


def assign_split(
    df: DataFrame,
    key_col: str,
    stratify_col: str,
    test_fraction: float = 0.2,
    n_folds: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Add ``split`` and ``fold`` columns, with exact proportions in every stratum.

    Hashing the unique integer ``key_col`` gives a pseudorandom row order with no collisions.
    Only the hashes at each stratum's fold boundaries are computed, and every row is compared
    against them. This avoids sorting large strata or shuffling the rows.
    """

    def fold_boundaries_sql(n_rows: str) -> str:
        n_test = f"floor({n_rows} * {literal(test_fraction)} + 0.5D)"
        return f"transform(sequence(0, {n_folds - 1}), _k -> {n_test} + _k * ({n_rows} - {n_test}) DIV {n_folds})"

    hash_expr = f"xxhash64({seed}, bigint({quoted(key_col)}))"
    boundaries = order_statistics(
        df, [stratify_col], {"_starts": hash_expr}, fold_boundaries_sql
    )
    bucket_expr = count_true(
        f"{hash_expr} >= _starts[{fold}]" for fold in range(n_folds)
    )
    bucketed = derive_columns(
        lookup_join(df, materialize_summary(boundaries), [stratify_col]),
        {"_passed": bucket_expr},
    )
    split_exprs = {
        "split": "if(_passed = 0, 'test', 'train')",
        "fold": "nullif(_passed, 0) - 1",
    }
    return derive_columns(bucketed, split_exprs).drop("_starts", "_passed")


def require_disjoint(train_df: DataFrame, test_df: DataFrame, key_col: str) -> None:
    """Raise a ``ValueError`` if any key appears in both the training and test sets."""
    if (
        not test_df.select(key_col)
        .join(train_df.select(key_col), key_col, "semi")
        .isEmpty()
    ):
        raise ValueError(f"Training and test rows share a {key_col}")
