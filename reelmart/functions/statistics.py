"""Aggregate and scalar statistics that return null when undefined, rather than an error or floating-point noise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atanh,
    avg,
    count,
    covar_pop,
    lit,
    sqrt,
    stddev_pop,
    tanh,
    try_divide,
    var_samp,
    when,
)

# Standard normal quantile for a two-sided 95% confidence interval.
Z_95 = 1.96


def has_variation(value: Column) -> Column:
    """Aggregate: return whether the values differ. Exact, unlike a variance check, which has rounding error."""
    return F.min(value) < F.max(value)


def pearson(x: Column, y: Column) -> Column:
    """Aggregate: compute the Pearson correlation over non-null pairs; null if either is constant over those pairs."""
    both_present = x.isNotNull() & y.isNotNull()
    x = when(both_present, x.cast("double"))
    y = when(both_present, y.cast("double"))
    return when(
        has_variation(x) & has_variation(y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )


def correlation_interval(r: Column, n: Column) -> tuple[Column, Column]:
    """Return the Fisher 95% confidence interval for a correlation of ``n`` pairs; null if ``abs(r)`` is almost 1."""
    fisher_z = when((n > 3) & (F.abs(r) <= 0.999999), atanh(r))
    margin = try_divide(lit(Z_95), sqrt(n - 3))
    return tanh(fisher_z - margin), tanh(fisher_z + margin)


def welch_test(a: Column, b: Column) -> tuple[Column, Column]:
    """Aggregate: compute Welch's t-statistic for ``mean(a) - mean(b)`` and its degrees of freedom.

    Each column must be null on rows outside its sample. Both results are null if either sample has fewer than
    two values or both samples are constant.
    """
    sizes = [count(sample) for sample in (a, b)]
    se_squared = [
        try_divide(var_samp(sample), size) for sample, size in zip((a, b), sizes)
    ]
    dof_terms = [
        try_divide(se2 * se2, size - 1) for se2, size in zip(se_squared, sizes)
    ]
    variance = se_squared[0] + se_squared[1]
    is_defined = (sizes[0] > 1) & (sizes[1] > 1) & (has_variation(a) | has_variation(b))
    t_value = try_divide(avg(a) - avg(b), sqrt(variance))
    return when(is_defined, t_value), when(
        is_defined, try_divide(variance * variance, dof_terms[0] + dof_terms[1])
    )
