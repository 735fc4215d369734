"""Critical values of Student's t distribution, which Spark SQL does not provide."""

import functools
import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldbrief.functions.columns import ColumnOrName, as_column

_POLYNOMIAL_DEGREE = 20


def critical_t(dof: ColumnOrName, alpha: float) -> Column:
    """Return the two-sided critical t value at significance level ``alpha``.

    ``dof`` may be fractional but must be at least 1. The log of the critical value is a smooth
    function of ``1 / dof``, so a single polynomial evaluated in the JVM is accurate to about ten digits.
    """
    x = 2 / as_column(dof) - 1
    leading_coeff, *other_coeffs = _fit_log_critical_polynomial(alpha)
    return F.exp(
        functools.reduce(
            lambda acc, coeff: acc * x + coeff, other_coeffs, leading_coeff
        )
    )


@functools.cache
def _fit_log_critical_polynomial(alpha: float) -> list[float]:
    """Fit the log critical value as a polynomial in ``2 / dof - 1``; return coefficients, highest degree first."""
    chebyshev_coeffs = np.polynomial.chebyshev.chebinterpolate(
        lambda x: np.log(_solve_critical_t(2 / (x + 1), alpha)), _POLYNOMIAL_DEGREE
    )
    return np.polynomial.chebyshev.cheb2poly(chebyshev_coeffs)[::-1].tolist()


def _solve_critical_t(dof: np.ndarray, alpha: float) -> np.ndarray:
    """Find critical values by bisection on ``u``, where ``t = sqrt(dof) * sinh(u)``.

    The density of ``u`` is proportional to ``cosh(u) ** -dof``.
    """
    nodes, weights = np.polynomial.legendre.leggauss(96)
    norm_constant = np.exp(
        [math.lgamma((v + 1) / 2) - math.lgamma(v / 2) for v in dof]
    ) / np.sqrt(np.pi)
    low, high = np.zeros_like(dof), 40 / np.sqrt(dof)
    for _ in range(60):
        mid = (low + high) / 2
        density = np.cosh(np.outer((nodes + 1) / 2, mid)) ** -dof
        is_below_root = norm_constant * mid * (weights @ density) < 1 - alpha
        low = np.where(is_below_root, mid, low)
        high = np.where(is_below_root, high, mid)
    return np.sqrt(dof) * np.sinh(high)
