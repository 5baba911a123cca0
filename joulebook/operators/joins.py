"""A lookup join that handles skewed keys and lookup tables of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joulebook.functions.sql import quoted
from joulebook.operators.reshape import derive_columns, summarize
from joulebook.operators.staging import LOCAL_ROWS, has_large_input, stage

BROADCAST_BYTES = 64 * 2**20
ROWS_PER_SALT = 200_000
KEY_SAMPLE_SHARE = 0.01


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` to ``rows`` using null-safe equality on the join keys.

    The lookup table is broadcast if it is a local relation or its estimated size is at most
    ``BROADCAST_BYTES``. Otherwise both sides are shuffled, with hot keys salted across tasks.
    Estimating the size scans the lookup table (only the first rows of a large one), so pass
    one that is materialized, staged or a plain scan.
    """
    if lookup_df.isLocal() or _fits_broadcast(lookup_df):
        return _null_safe_join(rows, F.broadcast(lookup_df), on, how)
    return _salted_join(rows, lookup_df, on, how)


def _fits_broadcast(df: DataFrame) -> bool:
    min_row_bytes = 16 + 8 * len(df.columns)
    if has_large_input(df) and df.select().offset(
        BROADCAST_BYTES // min_row_bytes
    ).take(1):
        return False
    size_exprs = [str(min_row_bytes)]
    for name, data_type in df.dtypes:
        if data_type in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({quoted(name)}), 0)")
        elif "<" in data_type:
            size_exprs.append(f"2 * coalesce(octet_length(to_json({quoted(name)})), 0)")
    return (
        df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]
        <= BROADCAST_BYTES
    )


def _salted_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join, salting each hot key in proportion to its row count.

    Sampling only determines the salt counts; every row is joined. The salt is derived from the
    row's source partition ID, which is stable across task retries and also spreads out
    duplicate rows.
    """
    n_salts_col, salt_col = (
        _unique_column_name(prefix, rows, lookup_df) for prefix in ("_salts", "_salt")
    )
    sample_rows_per_salt = ROWS_PER_SALT * KEY_SAMPLE_SHARE
    key_sample = rows.select(*map(quoted, on)).sample(KEY_SAMPLE_SHARE, seed=0)
    salt_counts = summarize(
        key_sample, on, {n_salts_col: f"int(ceil(count(1) / {sample_rows_per_salt}))"}
    )
    hot_keys = F.broadcast(
        stage(
            salt_counts.where(f"{n_salts_col} > 1")
            .sort(F.desc(n_salts_col))
            .limit(LOCAL_ROWS)
        )
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return derive_columns(
            _null_safe_join(df, hot_keys, on, "left"), {salt_col: salt_expr}
        ).drop(n_salts_col)

    left = add_salt(rows, f"spark_partition_id() % coalesce({n_salts_col}, 1)")
    right = add_salt(lookup_df, f"explode(sequence(0, coalesce({n_salts_col}, 1) - 1))")
    return _null_safe_join(left, right.hint("merge"), [*on, salt_col], how).drop(
        salt_col
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {
        key: _unique_column_name(f"_lookup_{i}", left, right)
        for i, key in enumerate(on)
    }
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(key_aliases), F.expr(condition), how)
    return joined.drop(*key_aliases.values())


def _unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    existing_cols = {column.lower() for df in dfs for column in df.columns}
    while name in existing_cols:
        name += "_"
    return name
