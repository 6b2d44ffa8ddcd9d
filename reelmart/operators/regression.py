"""Ordinary least squares in one pass over the data."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame

from reelmart.runtime.frames import create_local_df

# Features are treated as collinear if their correlation matrix has an eigenvalue below this threshold.
COLLINEARITY_TOLERANCE = 1e-12


def symmetric_inverse(matrix: np.ndarray) -> np.ndarray:
    """Invert by eigendecomposition. ``np.linalg.inv`` can deadlock in OpenBLAS after forking to start Spark."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    return (eigenvectors / eigenvalues) @ eigenvectors.T


def least_squares(
    df: DataFrame, target: Column, features: Mapping[str, Column]
) -> DataFrame:
    """Regress ``target`` on an intercept and the non-null ``features``.

    Returns ``term``, ``coefficient``, ``std_error`` and ``rows``. The fit is derived from means and covariances
    aggregated in Spark. Estimates are null if the solution is not unique or has no residual degrees of freedom;
    MLlib would instead fall back to an arbitrary solution.
    """
    variables = [*features.values(), target]
    names = [f"x{index}" for index in range(len(variables))]
    pairs = list(combinations_with_replacement(names, 2))
    n, means, moments, all_features_vary = (
        df.select(
            *(
                variable.cast("double").alias(name)
                for name, variable in zip(names, variables)
            )
        )
        .selectExpr(
            "count(*)",
            f"array({', '.join(f'avg({name})' for name in names)})",
            f"array({', '.join(f'covar_pop({a}, {b})' for a, b in pairs)})",
            " AND ".join(f"min({name}) < max({name})" for name in names[:-1]),
        )
        .first()
    )
    fit = (
        _solve_ols(n, np.array(means), moments)
        if n > len(variables) and all_features_vary
        else None
    )
    estimates = fit or [(None, None)] * len(variables)
    return create_local_df(
        df.sparkSession,
        [
            (term, *estimate, n)
            for term, estimate in zip(["intercept", *features], estimates)
        ],
        "term string, coefficient double, std_error double, rows bigint",
    )


def _solve_ols(
    n: int, means: np.ndarray, moments: list[float]
) -> list[tuple[float, float]] | None:
    covariance = np.zeros((len(means), len(means)))
    covariance[np.triu_indices(len(means))] = moments
    covariance += np.triu(covariance, 1).T
    cov_xx = covariance[:-1, :-1]
    cov_xy = covariance[:-1, -1]
    feature_means = means[:-1]
    std_devs = np.sqrt(np.diag(cov_xx))
    if (
        np.linalg.eigvalsh(cov_xx / np.outer(std_devs, std_devs))[0]
        < COLLINEARITY_TOLERANCE
    ):
        return None
    inverse = symmetric_inverse(cov_xx)
    slopes = inverse @ cov_xy
    variance_scale = max(covariance[-1, -1] - slopes @ cov_xy, 0) / (n - len(means))
    coefficients = [means[-1] - slopes @ feature_means, *slopes]
    variances = variance_scale * np.array(
        [1 + feature_means @ inverse @ feature_means, *np.diag(inverse)]
    )
    return [
        (float(coef), float(std_error))
        for coef, std_error in zip(coefficients, np.sqrt(variances))
    ]
