"""Rating and ranking formulas as Column expressions.

All are pure expressions, so they stay inside whole-stage code generation
and are constant-folded where their inputs are literals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-sided 95% normal quantile, Phi^-1(0.975).
Z_95 = 1.959964


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vote_difference(up, down) -> Column:
    """Up votes minus down votes."""
    return _col(up) - _col(down)


def vote_ratio(up, down) -> Column:
    """Share of up votes; 0 without votes."""
    up, down = _col(up), _col(down)
    n = up + down
    return F.when(n == 0, F.lit(0.0)).otherwise(up.cast("double") / n)


def wilson_lower_bound(up, down, z: float = Z_95) -> Column:
    """Lower bound of the Wilson score interval for the up-vote share; 0 without votes."""
    up, down = _col(up).cast("double"), _col(down).cast("double")
    n = up + down
    z2 = z * z
    bound = (F.lit(2.0) * up + F.lit(z2)
             - F.lit(z) * F.sqrt(F.lit(z2) + F.lit(4.0) * up * down / n)) / (F.lit(2.0) * (n + F.lit(z2)))
    return F.when(n == 0, F.lit(0.0)).otherwise(bound)


def bayesian_rating(star_counts: list, z: float = Z_95) -> Column:
    """Bayesian average rating of a star histogram (counts for 1..K stars).

    p_k = (n_k + 1) / (N + K), m = sum k p_k and the score is
    m - z * sqrt((sum k^2 p_k - m^2) / (N + K + 1)); 0 when N = 0.
    """
    counts = [_col(c).cast("double") for c in star_counts]
    k = len(counts)
    total = counts[0]
    for c in counts[1:]:
        total = total + c
    probs = [(c + F.lit(1.0)) / (total + F.lit(float(k))) for c in counts]
    first = probs[0] * F.lit(1.0)
    second = probs[0] * F.lit(1.0)
    for i, p in enumerate(probs[1:], start=2):
        first = first + p * F.lit(float(i))
        second = second + p * F.lit(float(i * i))
    score = first - F.lit(z) * F.sqrt((second - first * first) / (total + F.lit(float(k + 1))))
    return F.when(total == 0, F.lit(0.0)).otherwise(score)


def shrunk_rating(rating, votes, prior_votes: float, prior_mean) -> Column:
    """(v r + M C) / (v + M): a rating shrunk toward the prior mean C by M votes."""
    r, v = _col(rating).cast("double"), _col(votes).cast("double")
    c = prior_mean if isinstance(prior_mean, Column) else F.lit(float(prior_mean))
    return (v * r + F.lit(float(prior_votes)) * c) / (v + F.lit(float(prior_votes)))


def scale_to_range(c, lo: Column, hi: Column, a: float = 1.0, b: float = 5.0) -> Column:
    """Min-max map of ``c`` from [lo, hi] onto [a, b]; a constant column maps to a."""
    c = _col(c).cast("double")
    span = hi - lo
    return F.when(span == 0, F.lit(a)).otherwise(F.lit(a) + F.lit(b - a) * (c - lo) / span)
