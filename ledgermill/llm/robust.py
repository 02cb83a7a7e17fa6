"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

The estimate is the mean and covariance of the fixed-size subset of a group's points with the
smallest covariance determinant. It is computed with concentration steps (Rousseeuw and Van
Driessen, 1999), each of which refits on the points closest to the previous fit. A minimum spread
per axis keeps constant features from making the covariance singular (Boudt et al., 2020).

Each step is a single aggregation over all points and never collects a group in one task. Moments
are summed in distance buckets ("shells"), which are narrowest (0.25%) at the previous subset's
boundary. The innermost shells form the next subset, with the boundary shell weighted fractionally.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.llm.workers import apply_scalar_udf
from ledgermill.operators.frames import union_all
from ledgermill.operators.joins import SkewedJoinSide
from ledgermill.storage.scratch import save, save_step

# A fit has converged when a step reduces its determinant by less than 0.1%.
_TOLERANCE = 1e-3
# Shells are evenly spaced in asinh(log(squared distance / edge) / _FINE_RANGE).
_FINE_RANGE = 0.01
_SHELLS_PER_UNIT = 4
_FITS_PER_TASK = 1_000
_MODEL_SCHEMA = "center array<double>, whitening array<double>, edge double, log_det double, points long"


def squared_mahalanobis(num_axes: int) -> Column:
    """Return the squared Mahalanobis distance of column ``point`` under column ``model``."""

    def build_whitening_sql(row: int) -> str:
        return " + ".join(
            f"model.whitening[{row * num_axes + axis}] * (point[{axis}] - model.center[{axis}])"
            for axis in range(row + 1)
        )

    return F.expr(
        " + ".join(f"pow({build_whitening_sql(row)}, 2)" for row in range(num_axes))
    )


def fit_mcd(
    points_df: DataFrame, least_spreads: Sequence[float], support: float = 0.75
) -> DataFrame:
    """Fit a ``model`` per ``group`` on the most concentrated ``support`` fraction of its points.

    ``points_df`` needs a non-null ``group`` and a ``point`` array of finite doubles. It is scanned
    once per step, so it should be materialized. Two fits, initialized from the median and the mean,
    run to convergence, and the one with the lower determinant is returned. Distances are scaled to
    be consistent for normally distributed data.
    """
    if not 0.5 <= support < 1:
        raise ValueError("The support must be at least a half and less than one.")
    num_axes = len(least_spreads)
    refit = partial(
        _refit,
        least_spreads=np.array(least_spreads),
        support=support,
        inflation=_consistency_factor(num_axes, support),
    )
    points_by_group = SkewedJoinSide(points_df, "group")
    converged_dfs = []
    active_fits = save(_initialize_models(points_df, least_spreads))
    while not converged_dfs or active_fits.rows:
        refitted_df = (
            _sum_shells(points_by_group.join(active_fits), num_axes)
            .join(active_fits.frame, ["group", "start"])
            .coalesce(math.ceil((active_fits.rows + 1) / _FITS_PER_TASK))
            .withColumn(
                "next",
                apply_scalar_udf(refit, F.struct("model", "shells"), _MODEL_SCHEMA),
            )
        )
        has_improved = F.col("next.log_det") < F.col("model.log_det") - _TOLERANCE
        step = save_step(
            refitted_df.select(
                "group",
                "start",
                F.col("next").alias("model"),
                has_improved.alias("gains"),
            ),
            moving=F.count_if("gains"),
        )
        converged_dfs.append(step.frame.where(~F.col("gains")))
        active_fits = step.where(F.col("gains"), step.measures["moving"])
    best_model = F.min_by("model", F.struct("model.log_det", "start")).alias("model")
    return union_all(converged_dfs).groupBy("group").agg(best_model)


def _initialize_models(
    points_df: DataFrame, least_spreads: Sequence[float]
) -> DataFrame:
    """Build two diagonal models per group: from the median and IQR, and the mean and stddev."""
    axes = range(len(least_spreads))
    agg_exprs = []
    for axis, min_spread in enumerate(least_spreads):
        value = F.col("point")[axis]
        # Round first so that the exact percentile only has a few distinct values to count.
        rounded = F.round(value / (min_spread / 4)) * (min_spread / 4)
        agg_exprs += [
            F.percentile(rounded, [0.25, 0.5, 0.75]).alias(f"quartiles{axis}"),
            F.avg(value).alias(f"mean{axis}"),
            F.stddev_pop(value).alias(f"deviation{axis}"),
        ]

    def build_model_sql(center_template: str, spread_template: str) -> str:
        whitening = (
            (
                f"1 / hypot({spread_template.format(axis)}, {least_spreads[axis]}D)"
                if axis == row
                else "0D"
            )
            for row in axes
            for axis in axes
        )
        return f"""named_struct(
            'center', array({", ".join(map(center_template.format, axes))}),
            'whitening', array({", ".join(whitening)}),
            'edge', {len(axes)}D,
            'log_det', double('infinity'))"""

    # The interquartile range of a normal distribution is 1.349 standard deviations.
    robust_sql = build_model_sql(
        "quartiles{0}[1]", "(quartiles{0}[2] - quartiles{0}[0]) / 1.349D"
    )
    models_sql = f"posexplode(array({robust_sql}, {build_model_sql('mean{0}', 'deviation{0}')})) AS (start, model)"
    return points_df.groupBy("group").agg(*agg_exprs).selectExpr("`group`", models_sql)


def _sum_shells(joined_df: DataFrame, num_axes: int) -> DataFrame:
    """Sum the pairwise products of (1, point - center) per shell; each fit has under 100 shells."""
    log_ratio = F.log(
        F.greatest(squared_mahalanobis(num_axes) / F.col("model.edge"), F.lit(1e-9))
    )
    shell = F.ceil(_SHELLS_PER_UNIT * F.asinh(log_ratio / _FINE_RANGE)).alias("shell")
    offsets = [
        F.expr(f"point[{axis}] - model.center[{axis}] AS offset{axis}")
        for axis in range(num_axes)
    ]
    factors = ["1D", *(f"offset{axis}" for axis in range(num_axes))]
    sums_sql = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(factors, 2)
    )
    return (
        joined_df.select("group", "start", shell, *offsets)
        .groupBy("group", "start", "shell")
        .agg(F.expr(f"array({sums_sql}) AS sums"))
        .groupBy("group", "start")
        .agg(F.array_sort(F.collect_list(F.struct("shell", "sums"))).alias("shells"))
    )


def _refit(
    fit: dict, least_spreads: np.ndarray, support: float, inflation: float
) -> dict:
    """Refit the model on the closest ``support`` fraction of a group's points."""
    sums = np.array([shell["sums"] for shell in fit["shells"]])
    counts = sums[:, 0]
    subset_size = support * counts.sum()
    shell_weights = np.clip((subset_size - (counts.cumsum() - counts)) / counts, 0, 1)
    moments = np.zeros((len(least_spreads) + 1,) * 2)
    moments[np.triu_indices_from(moments)] = shell_weights @ sums / subset_size
    moments += np.triu(moments, 1).T
    shift = moments[0, 1:]
    covariance = inflation * (moments[1:, 1:] - np.outer(shift, shift)) + np.diag(
        least_spreads**2
    )
    cholesky_factor = np.linalg.cholesky(covariance)
    boundary = (
        fit["shells"][np.flatnonzero(shell_weights)[-1]]["shell"] / _SHELLS_PER_UNIT
    )
    return {
        "center": fit["model"]["center"] + shift,
        "whitening": np.linalg.inv(cholesky_factor).ravel(),
        "edge": fit["model"]["edge"] * math.exp(_FINE_RANGE * math.sinh(boundary)),
        "log_det": 2 * np.log(cholesky_factor.diagonal()).sum(),
        "points": int(counts.sum()),
    }


def _consistency_factor(num_axes: int, support: float) -> float:
    """Return the ratio of a Gaussian's covariance to that of its central ``support`` fraction."""
    radius = np.linspace(0, math.sqrt(num_axes) + 8, 100_000)
    density = radius ** (num_axes - 1) * np.exp(-(radius**2) / 2)
    in_support = density.cumsum() <= support * density.sum()
    return num_axes / np.average(radius[in_support] ** 2, weights=density[in_support])
