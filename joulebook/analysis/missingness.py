"""Check whether missingness depends on a category or is correlated across columns."""

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from joulebook.functions.distributions import chi_square_sf, zero_negligible_p_value
from joulebook.functions.sql import literal, quoted
from joulebook.operators.joins import lookup_join
from joulebook.operators.matrices import sum_batches
from joulebook.operators.reshape import derive_columns, expand, summarize, summary_rows
from joulebook.operators.staging import create_local_df, materialize_summary


def missing_by_group(
    df: DataFrame, columns: Sequence[str], factors: Sequence[str]
) -> DataFrame:
    """Count missing values per column and category, with a chi-square test per column and factor."""
    projections = [
        {"factor": literal(name), "label": f"string({quoted(name)})"}
        for name in factors
    ]
    aggregates = [
        {
            "variable": literal(name),
            "n_reports": "count(1)",
            "n_missing": f"count(1) - count({quoted(name)})",
        }
        for name in columns
    ]
    labelled_df = expand(df, projections, columns).where("label IS NOT NULL")
    counts_df = materialize_summary(
        summary_rows(labelled_df, aggregates, ["factor", "label"])
    )

    keys = ["variable", "factor"]
    null_rates_df = materialize_summary(
        summarize(counts_df, keys, {"share": "sum(n_missing) / sum(n_reports)"})
    )
    chi2_term = "try_divide(pow(n_missing - n_reports * share, 2), n_reports * share * (1 - share))"
    chi2_aggregates = {
        "chi2": f"if(count(1) > 1, sum({chi2_term}), NULL)",
        "dof": "count(1) - 1",
    }
    results_df = summarize(
        lookup_join(counts_df, null_rates_df, keys), keys, chi2_aggregates
    )
    results_df = derive_columns(results_df, {"p_value": chi_square_sf("chi2", "dof")})
    results_df = materialize_summary(
        derive_columns(results_df, {"p_value": zero_negligible_p_value("p_value")})
    )
    return lookup_join(
        counts_df.select(*keys, "label", "n_reports", "n_missing"), results_df, keys
    )


def correlate_missingness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the correlation of null indicators for each pair of partially null columns.

    All pair counts come from one matrix product of the null indicators per batch of rows.
    """
    names = sorted(columns)

    def count_joint_nulls(batch: pa.RecordBatch) -> np.ndarray:
        is_null = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch], np.float64
        )
        return is_null @ is_null.T

    indicators_df = df.selectExpr(
        *(f"{quoted(name)} IS NULL" for name in names), "true"
    )
    counts = (
        sum_batches(indicators_df, count_joint_nulls, (len(names) + 1,) * 2)
        .astype(np.int64)
        .tolist()
    )
    n = counts[-1][-1]
    rows = []
    for a, b in combinations([i for i in range(len(names)) if 0 < counts[i][i] < n], 2):
        nulls_a = counts[a][a]
        nulls_b = counts[b][b]
        nulls_both = counts[a][b]
        covariance = n * nulls_both - nulls_a * nulls_b
        r_squared = covariance**2 / (nulls_a * (n - nulls_a) * nulls_b * (n - nulls_b))
        rows.append(
            (
                names[a],
                names[b],
                nulls_both,
                math.copysign(math.sqrt(r_squared), covariance),
            )
        )
    schema = "column_a string, column_b string, n_both_null bigint, correlation double"
    return create_local_df(df.sparkSession, rows, schema)
