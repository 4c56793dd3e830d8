"""Probability functions that Spark SQL lacks."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, least, lit, when

# Chebyshev fit of the complementary error function, lowest power first; its relative error is
# below 1.2e-7 everywhere (Press et al., Numerical Recipes, section 6.2).
_ERFC_COEFFICIENTS = (
    -1.26551223,
    1.00002368,
    0.37409196,
    0.09678418,
    -0.18628806,
    0.27886807,
    -1.13520398,
    1.48851587,
    -0.82215223,
    0.17087277,
)


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def two_sided_normal_p(z: Column) -> Column:
    """Return the two-sided p-value of `z` under the standard normal distribution."""
    x = F.abs(z) / math.sqrt(2)
    t = 1 / (1 + x / 2)
    polynomial = lit(_ERFC_COEFFICIENTS[-1])
    for coefficient in _ERFC_COEFFICIENTS[-2::-1]:
        polynomial = polynomial * t + coefficient
    return when(z.isNotNull(), least(t * exp(polynomial - x * x), lit(1.0)))
