"""Least squares with a level for every group, from distributed sums."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake.tables import stored


def fit_with_group_levels(rows: DataFrame, target: str, factors: list[str], group: str) -> tuple[dict[str, float], DataFrame]:
    """The slope of each factor, and per ``group`` the ``level`` to add to the weighted factors.

    The levels are swept out first: within a group, only deviations from its
    means count.  So one aggregate per group is enough, and what the driver
    solves has one row per factor however many groups there are.  Factors that
    depend on each other share their effect; the fitted values stay the same.
    """
    columns = [*factors, target]
    pairs = [(a, b) for k, a in enumerate(factors) for b in columns[k:]]
    groups = stored(rows.groupBy(group).agg(
        F.count("*").alias("_n"), *[F.avg(c).alias(f"_mean_{c}") for c in columns],
        *[F.covar_pop(a, b).alias(f"_cov_{a}_{b}") for a, b in pairs]), "group-sums")
    sums = groups.agg(*[F.sum(F.col(f"_cov_{a}_{b}") * F.col("_n")).alias(f"{a} {b}") for a, b in pairs]).first().asDict()
    products = np.array([[sums.get(f"{a} {b}", sums.get(f"{b} {a}")) or 0.0 for b in factors] for a in factors])
    with_target = np.array([sums[f"{a} {target}"] or 0.0 for a in factors])
    # In units of each factor's own spread, so that the rank does not depend on the units.
    spread = np.sqrt(np.diag(products))
    spread[spread == 0] = 1
    slopes = np.linalg.pinv(products / np.outer(spread, spread), rcond=1e-10, hermitian=True) @ (with_target / spread) / spread
    found = dict(zip(factors, map(float, slopes)))
    level = F.col(f"_mean_{target}") - sum((F.col(f"_mean_{c}") * b for c, b in found.items()), F.lit(0.0))
    return found, groups.select(group, level.alias("level"))
