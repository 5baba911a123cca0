"""Probability distribution functions used by the statistical tests."""

import math

import numpy as np

from joulebook.functions.sql import all_not_null, literal

NEGLIGIBLE_P = 1e-9

# Hart's (1968) rational approximation of the normal tail, highest power first.
_TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)


def normal_cdf(z: str) -> str:
    """Build SQL for the standard normal CDF, with an error below 1e-14."""
    abs_z = f"abs({z})"
    tail = (
        f"exp(-{abs_z} * {abs_z} / 2) * {_polynomial(_TAIL_NUMERATOR, abs_z)}"
        f" / {_polynomial(_TAIL_DENOMINATOR, abs_z)}"
    )
    return f"(0.5D + signum({z}) * (0.5D - {tail}))"


def chi_square_sf(statistic: str, dof: str) -> str:
    """Build SQL for the survival function (upper tail) of the chi-square distribution."""
    return _special("Gamma", "regularizedGammaQ", f"{dof} / 2", f"{statistic} / 2")


def f_sf(statistic: str, dof_between: str, dof_within: str) -> str:
    """Build SQL for the survival function of the F distribution."""
    x = f"double({dof_within}) / ({dof_within} + {dof_between} * {statistic})"
    return _special(
        "Beta", "regularizedBeta", x, f"{dof_within} / 2", f"{dof_between} / 2"
    )


def kolmogorov_sf(x: str) -> str:
    """Build SQL for the survival function of the limiting Kolmogorov distribution."""
    term = f"2 * pow(-1, k - 1) * exp(-2 * pow(k * {x}, 2))"
    series = f"aggregate(sequence(1, 100), 0D, (total, k) -> total + {term})"
    return f"if({x} < 0.18, 1D, {series})"


def zero_negligible_p_value(p: str) -> str:
    """Build SQL that reports p-values below ``NEGLIGIBLE_P`` as 0."""
    return f"if({p} < {literal(NEGLIGIBLE_P)}, 0D, {p})"


def studentized_range_sf(q: np.ndarray, n_groups: int, dof: int) -> np.ndarray:
    """Compute the survival function of the studentized range distribution by numerical integration."""
    z, step = np.linspace(-8, 8, 1601, retstep=True)
    cdf = np.array([math.erfc(-point / math.sqrt(2)) / 2 for point in z])
    density = np.exp(-z * z / 2) / math.sqrt(2 * math.pi)

    widths = np.linspace(0, 12, 1201)
    interval_probs = cdf - np.interp(z - widths[:, None], z, cdf)
    range_cdf = (
        n_groups * step * (density * interval_probs ** (n_groups - 1)).sum(axis=1)
    )

    # The estimated standard deviation is integrated out on a log scale, where its density is bell-shaped.
    bound = 6 / math.sqrt(dof)
    log_scale = np.linspace(-bound - 12 / dof, bound, 2001)
    weights = np.exp(dof * (log_scale - np.expm1(2 * log_scale) / 2))
    q_cdf = (
        np.interp(np.outer(q, np.exp(log_scale)), widths, range_cdf)
        @ weights
        / weights.sum()
    )
    return np.clip(1 - q_cdf, 0, 1)


def _polynomial(coefficients: tuple[float, ...], x: str) -> str:
    expr = literal(coefficients[0])
    for coefficient in coefficients[1:]:
        expr = f"({expr} * {x} + {literal(coefficient)})"
    return expr


def _special(class_name: str, method_name: str, *arguments: str) -> str:
    """Build SQL to call a Commons Math special function (bundled with Spark); null if any argument is null."""
    double_args = ", ".join(f"double({argument})" for argument in arguments)
    call = f"reflect('org.apache.commons.math3.special.{class_name}', '{method_name}', {double_args})"
    return f"if({all_not_null(*arguments)}, double({call}), NULL)"
