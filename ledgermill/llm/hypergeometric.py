"""Column expressions for sampling without replacement.

Uses the ratio-of-uniforms method (Stadlober, J. Comput. Appl. Math. 31, 1990), which takes constant
time regardless of population size. Random numbers are derived by hashing a seed, so results are
deterministic across task retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Envelope width that covers any hypergeometric distribution, linear in its standard deviation.
_ENVELOPE_SLOPE = 2 * math.sqrt(2 / math.e)
_ENVELOPE_INTERCEPT = 3 - 2 * math.sqrt(3 / math.e)
# The acceptance rate is over 20%, so fewer than 1 in 10^24 draws reject this many proposals.
_MAX_PROPOSALS = 256
# Error of Stirling's approximation to ln Gamma(z) for small z, where the series is inaccurate.
_STIRLING_ERRORS = [
    math.lgamma(z) - (z - 0.5) * math.log(z) + z - math.log(2 * math.pi) / 2
    for z in range(1, 17)
]


def hypergeometric(
    n_good: Column, n_bad: Column, n_sample: Column, seed: Column
) -> Column:
    """Draw the number of good items in a sample of size ``n_sample``. All arguments are bigints."""
    return _evaluate_once(
        F.array(n_good, n_bad, n_sample, seed),
        lambda args: _rejection_sample(args[0], args[1], args[2], args[3]),
    )


def multivariate_hypergeometric(
    bin_sizes: Column, n_sample: Column, seed: Column
) -> Column:
    """Sample ``n_sample`` items from bins of the given sizes, and return the count per bin."""

    def sample_bin(acc: Column, size: Column) -> Column:
        def update_state(count: Column) -> Column:
            counts = F.array_append(acc.counts, count)
            return _sampling_state(acc.items_left - size, acc.wanted - count, counts)

        bin_seed = F.xxhash64(seed, F.size(acc.counts))
        count = hypergeometric(size, acc.items_left - size, acc.wanted, bin_seed)
        return _evaluate_once(count, update_state)

    n_items = F.aggregate(
        bin_sizes, F.lit(0).cast("bigint"), lambda total, size: total + size
    )
    initial_state = _sampling_state(n_items, n_sample, F.array().cast("array<bigint>"))
    return F.aggregate(bin_sizes, initial_state, sample_bin).counts


def _rejection_sample(
    n_good: Column, n_bad: Column, n_sample: Column, seed: Column
) -> Column:
    min_count = F.greatest(n_sample - n_bad, F.lit(0))
    max_count = F.least(n_sample, n_good)
    total = (n_good + n_bad).cast("double")
    mean = n_sample * F.try_divide(n_good, total)
    variance = F.try_divide(mean * n_bad * (total - n_sample), total * (total - 1))
    width = _ENVELOPE_SLOPE * F.sqrt(variance + 0.5) + _ENVELOPE_INTERCEPT
    mode = F.floor((n_sample + 1.0) * (n_good + 1) / (total + 2))

    def log_pmf_ratio(shift: Column) -> Column:
        """Return the log probability of ``mode + shift`` relative to that of the mode."""
        # The PMF is inversely proportional to four factorials: good/bad by sampled/unsampled.
        mode_counts = F.array(
            mode, n_good - mode, n_sample - mode, n_bad - n_sample + mode
        )
        terms = F.zip_with(
            mode_counts, F.array(shift, -shift, -shift, shift), _log_factorial_step
        )
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc - term)

    def propose(accepted: Column, attempt: Column) -> Column:
        u = _uniform(seed, attempt)
        v = _uniform(seed, -attempt) - 0.5

        def accept_or_null(shift: Column) -> Column:
            count = F.when(2 * F.log(u) <= log_pmf_ratio(shift), mode + shift)
            return F.when((mode + shift).between(min_count, max_count), count)

        proposal = F.floor(mean + 0.5 + width * v / u)
        return F.coalesce(accepted, _evaluate_once(proposal - mode, accept_or_null))

    attempts = F.sequence(F.lit(1), F.lit(_MAX_PROPOSALS))
    sampled_count = F.aggregate(
        attempts, F.when(min_count == max_count, min_count), propose
    )
    return F.coalesce(
        sampled_count, F.raise_error("More items were to be taken than there are.")
    )


def _sampling_state(items_left: Column, draws_left: Column, counts: Column) -> Column:
    return F.struct(
        items_left.alias("items_left"),
        draws_left.alias("wanted"),
        counts.alias("counts"),
    )


def _log_factorial_step(start: Column, step: Column) -> Column:
    """Compute ``step + ln((start + step)! / start!)``, avoiding catastrophic cancellation."""
    z_start, z_end = start + 1.0, start + step + 1.0
    leading_terms = step * F.log(z_end) + (z_start - 0.5) * F.log1p(step / z_start)
    return leading_terms + _stirling_error(z_end) - _stirling_error(z_start)


def _stirling_error(argument: Column) -> Column:
    table = F.expr(f"array({', '.join(f'{error!r}D' for error in _STIRLING_ERRORS)})")

    def compute_error(z: Column) -> Column:
        series = (1 / 12 - (1 / 360 - 1 / 1260 / z**2) / z**2) / z
        precomputed = F.when(
            z <= len(_STIRLING_ERRORS), F.element_at(table, z.cast("int"))
        )
        return precomputed.otherwise(series)

    return _evaluate_once(argument, compute_error)


def _uniform(*seed_cols: Column) -> Column:
    """Hash the seed columns to a uniform value in (0, 1]."""
    return (F.shiftrightunsigned(F.xxhash64(*seed_cols), 11) + 1) / float(2**53)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Inside a lambda, Spark would otherwise recompute the expression at every reference.
    """
    return F.transform(F.array(value), func)[0]
