"""SQL aggregate expressions that give exact results for constant columns.

Merging partial variances can introduce floating-point error where the true variance is zero. These
expressions detect constant columns by comparing the minimum and maximum instead.
"""


def is_non_constant(value: str) -> str:
    """Build a predicate that checks whether a group has at least two distinct values."""
    return f"coalesce(min({value}) < max({value}), false)"


def sample_std(value: str) -> str:
    """Build SQL for the sample standard deviation: null for fewer than two values, exactly 0 if constant."""
    return f"CASE WHEN {is_non_constant(value)} THEN stddev_samp({value}) WHEN count({value}) > 1 THEN 0D END"


def variance_or_null(value: str) -> str:
    """Build SQL for the population variance, with null instead of zero so it is safe as a divisor."""
    return f"if({is_non_constant(value)}, nullif(var_pop({value}), 0D), NULL)"


def pairwise_complete(value: str, other: str) -> str:
    """Build SQL that returns ``value`` where ``other`` is non-null, and null otherwise."""
    return f"if({other} IS NULL, NULL, {value})"


def pearson(x: str, y: str) -> str:
    """Build SQL for the Pearson correlation of non-null pairs; null if x or y is constant over them."""
    stddevs = [
        f"sqrt({variance_or_null(expr)})"
        for expr in (pairwise_complete(x, y), pairwise_complete(y, x))
    ]
    return clamp_correlation(f"covar_pop({x}, {y}) / {stddevs[0]} / {stddevs[1]}")


def clamp_correlation(correlation: str) -> str:
    """Build SQL that clamps a correlation to [-1, 1] to guard against rounding error."""
    return f"if(abs({correlation}) > 1, signum({correlation}), {correlation})"


def linear_fit(x: str, y: str) -> tuple[str, str]:
    """Build SQL for the least-squares slope and intercept of y on x; both are null if x is constant."""
    slope = f"covar_pop({x}, {y}) / {variance_or_null(pairwise_complete(x, y))}"
    return (
        slope,
        f"avg({pairwise_complete(y, x)}) - {slope} * avg({pairwise_complete(x, y)})",
    )


def sample_skewness(value: str) -> str:
    """Build SQL for bias-corrected sample skewness; null for fewer than three values."""
    n = f"double(count({value}))"
    corrected = f"skewness({value}) * sqrt({n} * ({n} - 1)) / ({n} - 2)"
    return f"CASE WHEN {n} < 3 THEN NULL WHEN {is_non_constant(value)} THEN {corrected} ELSE 0D END"


def sample_kurtosis(value: str) -> str:
    """Build SQL for bias-corrected sample excess kurtosis; null for fewer than four values."""
    n = f"double(count({value}))"
    corrected = (
        f"(({n} + 1) * kurtosis({value}) + 6) * ({n} - 1) / (({n} - 2) * ({n} - 3))"
    )
    return f"CASE WHEN {n} < 4 THEN NULL WHEN {is_non_constant(value)} THEN {corrected} ELSE 0D END"
