"""Loss-curve families as Spark column expressions and as numpy functions.

Families (three parameters a, b, c unless noted):

* weibull    a * (1 - exp(-(x / b) ** c))
* lognormal  a * Phi((ln x - b) / c), 0 at x <= 0
* gompertz   a * exp(-b * exp(-c * x))
* linear     a * x + b

The column forms run inside whole-stage codegen; the numpy forms serve the
vectorised refinement that runs per segment inside ``applyInPandas``.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

FAMILIES = ("weibull", "lognormal", "gompertz", "linear")

# Standard normal lower tail to double precision: exp(-z^2/2) times a quotient of two polynomials,
# highest power first, up to TAIL_FROM, and a continued fraction beyond it.
TAIL_ABOVE = (0.0352624965998911, 0.700383064443688, 6.37396220353165, 33.912866078383, 112.079291497871,
              221.213596169931, 220.206867912376)
TAIL_BELOW = (0.0883883476483184, 1.75566716318264, 16.064177579207, 86.7807322029461, 296.564248779674,
              637.333633378831, 793.826512519948, 440.413735824752)
TAIL_FROM = 7.07106781186547


def _polynomial(factors: tuple[float, ...], x: Column) -> Column:
    out = F.lit(factors[0])
    for factor in factors[1:]:
        out = out * x + F.lit(factor)
    return out


def normal_cdf(z: Column) -> Column:
    """Standard normal CDF of a column; the lower tail is computed directly, not as a difference from 1."""
    x = F.abs(z)
    fraction = x + 0.65
    for k in (4.0, 3.0, 2.0, 1.0):
        fraction = x + F.lit(k) / fraction
    tail = F.exp(-x * x / 2.0) * F.when(x < TAIL_FROM, _polynomial(TAIL_ABOVE, x) / _polynomial(TAIL_BELOW, x)).otherwise(
        F.lit(1.0 / math.sqrt(2.0 * math.pi)) / fraction)
    return F.when(z > 0, F.lit(1.0) - tail).otherwise(tail)


def weibull_cdf(x: Column, scale: Column, shape: Column) -> Column:
    """1 - exp(-(x/scale)^shape) for x >= 0."""
    return F.lit(1.0) - F.exp(-F.pow(x / scale, shape))


def curve_value(model: Column | str, x: Column, a: Column, b: Column, c: Column) -> Column:
    """Value of a named curve family at ``x`` with parameters a, b, c."""
    m = F.lit(model) if isinstance(model, str) else model
    xd = x.cast("double")
    weib = a * weibull_cdf(xd, b, c)
    logn = F.when(xd <= 0, F.lit(0.0)).otherwise(a * normal_cdf((F.log(F.when(xd > 0, xd)) - b) / c))
    gomp = a * F.exp(-b * F.exp(-c * xd))
    lin = a * xd + b
    return (
        F.when(m == "weibull", weib)
        .when(m == "lognormal", logn)
        .when(m == "gompertz", gomp)
        .when(m == "linear", lin)
    )


def np_normal_cdf(z: np.ndarray) -> np.ndarray:
    """Vectorised standard normal CDF (same formula as ``normal_cdf``)."""
    x = np.abs(z)
    fraction = x + 0.65
    for k in (4.0, 3.0, 2.0, 1.0):
        fraction = x + k / fraction
    near = np.minimum(x, TAIL_FROM)  # keeps the polynomials finite where the fraction is used
    quotient = np.polyval(TAIL_ABOVE, near) / np.polyval(TAIL_BELOW, near)
    tail = np.exp(-x * x / 2.0) * np.where(x < TAIL_FROM, quotient, 1.0 / math.sqrt(2.0 * math.pi) / fraction)
    return np.where(z > 0, 1.0 - tail, tail)


def np_shape(model: str, x: np.ndarray, b, c) -> np.ndarray:
    """Unit-amplitude curve g(x; b, c) so that the family equals a * g.

    ``x``, ``b`` and ``c`` broadcast against each other, so a row vector of
    months and column vectors of parameters give every candidate's curve at
    once.
    """
    x = np.asarray(x, dtype=float)
    if model == "weibull":
        with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
            return 1.0 - np.exp(-np.power(np.maximum(x, 0.0) / b, c))
    if model == "lognormal":
        pos = x > 0
        with np.errstate(divide="ignore", invalid="ignore"):
            z = (np.log(np.where(pos, x, 1.0)) - b) / c
        return np.where(pos, np_normal_cdf(z), 0.0)
    if model == "gompertz":
        with np.errstate(over="ignore"):
            return np.exp(-b * np.exp(-c * x))
    raise ValueError(f"unknown curve family: {model}")
