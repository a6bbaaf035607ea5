"""Statistical distributions as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Steps of the continued fraction; it settles after a few dozen for common sample sizes.
STEPS = 600
_SHIFT = 7
# Keeps divisors from being 0 and changes no other number.
_TINY = 1e-300


def f_upper_tail(f: Column, between: Column, within: Column) -> Column:
    """Chance of an F value of at least ``f`` with ``between`` and ``within`` degrees of freedom.

    This is the regularised incomplete beta function, by its continued fraction. Null if an
    argument is null or a number of degrees is not positive.
    """
    a, b = within.cast("double") / 2, between.cast("double") / 2
    x = within / (within + between * f)
    # Each side of this point the fraction of one of both equal forms settles quickly.
    direct = x < (a + 1) / (a + b + 2)
    chosen = {name: F.when(direct, one).otherwise(other) for name, one, other in (("x", x, 1 - x), ("a", a, b), ("b", b, a))}
    # Bound to a lambda's argument, the three are computed once and not wherever they occur.
    bound = F.array(F.struct(*[column.alias(name) for name, column in chosen.items()]))
    part = F.transform(bound, lambda s: _beta_part(s["x"], s["a"], s["b"]))[0]
    value = F.when(direct, part).otherwise(1 - part)
    sound = f.isNotNull() & (between > 0) & (within > 0)
    return F.when(sound, F.when(f <= 0, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), value))))


def _beta_part(x: Column, a: Column, b: Column) -> Column:
    front = F.exp(_log_rising(F.greatest(a, b), F.least(a, b)) + a * F.log(x) + b * F.log(1 - x)) / a

    def step(state: Column, k: Column) -> Column:
        m = F.floor(k / 2)
        even = m * (b - m) / ((a + k - 1) * (a + k))
        odd = -(a + m) * (a + b + m) / ((a + k - 1) * (a + k))
        term = F.when(k % 2 == 0, even).otherwise(odd) * x
        return F.struct((1 + term / state["c"] + _TINY).alias("c"), (1 / (1 + term * state["d"] + _TINY)).alias("d"), state["h"].alias("h"))

    def product(state: Column, k: Column) -> Column:
        return F.transform(F.array(step(state, k)), lambda s: F.struct(s["c"], s["d"], (s["h"] * s["c"] * s["d"]).alias("h")))[0]

    first = 1 / (1 - (a + b) * x / (a + 1) + _TINY)
    start = F.struct(F.lit(1.0).alias("c"), first.alias("d"), first.alias("h"))
    counted = F.transform(F.sequence(F.lit(2), F.lit(STEPS)), lambda k: k.cast("double"))
    return front * F.aggregate(counted, start, product)["h"]


def _log_rising(large: Column, small: Column) -> Column:
    """log of gamma(large + small) / (gamma(large) * gamma(small)), without a difference of huge terms."""
    moved = large + _SHIFT
    ratio = (moved - 0.5) * F.log1p(small / moved) + small * F.log(moved + small) - small
    ratio += _correction(moved + small) - _correction(moved)
    for k in range(_SHIFT):
        ratio -= F.log1p(small / (large + k))
    return ratio - _log_gamma(small)


def _log_gamma(z: Column) -> Column:
    moved = z + _SHIFT
    value = (moved - 0.5) * F.log(moved) - moved + 0.5 * math.log(2 * math.pi) + _correction(moved)
    for k in range(_SHIFT):
        value -= F.log(z + k)
    return value


def _correction(z: Column) -> Column:
    """The first terms of Stirling's series."""
    return 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - 1 / (1680 * z**7)
