"""Numerically stable multi-stage aggregation of means and standard deviations.

The moments of ``name`` are three columns: the count ``<name>_n``, the mean ``<name>_mean``, and ``<name>_scatter``, the
sum of squared deviations from that mean. Raw values are never squared, so a large common offset does not cause
catastrophic cancellation.
"""


def moments_sql(name: str, value_sql: str) -> list[str]:
    """Return SQL aggregates for the moments of the non-null values. The mean is exact if all values are equal."""
    return [
        f"count({value_sql}) AS {name}_n",
        f"IF(var_pop({value_sql}) = 0, min({value_sql}), avg({value_sql})) AS {name}_mean",
        f"var_pop({value_sql}) * count({value_sql}) AS {name}_scatter",
    ]


def merge_moments_sql(name: str) -> list[str]:
    """Return SQL aggregates that merge per-group moments into pooled moments.

    The between-group scatter, the sum of ``n * (mean - pooled_mean) ** 2``, is expressed with covariances, which
    Spark accumulates around running means.
    """
    n, mean = f"{name}_n", f"{name}_mean"
    pooled_mean = f"IF(min({mean}) = max({mean}), min({mean}), try_divide(sum({n} * {mean}), sum({n})))"
    between_scatter = f"count({mean}) * (covar_pop({n} * {mean}, {mean}) - {pooled_mean} * covar_pop({n}, {mean}))"
    total_scatter = f"sum({name}_scatter) + greatest({between_scatter}, 0D)"
    return [
        f"sum({n}) AS {n}",
        f"{pooled_mean} AS {mean}",
        f"{total_scatter} AS {name}_scatter",
    ]


def sample_stddev_sql(name: str) -> str:
    """Return SQL for the sample standard deviation (divisor n - 1), which is null for fewer than two values."""
    return f"IF({name}_n > 1, sqrt({name}_scatter / ({name}_n - 1)), NULL)"
