"""Empirical-Bayes rates: what a group's own rows and the other groups say."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def beta_prior(groups: DataFrame, bad: str = "bad", rows: str = "rows") -> tuple[float, float]:
    """Mean and strength (in rows) of the beta law that the groups' rates follow,
    by the method of moments. Without groups the prior is (0, 1)."""
    mean = F.sum(bad) / F.sum(rows)
    m = groups.agg(mean.alias("mean"), F.count("*").alias("groups"), F.sum(rows).alias("rows"),
                   F.sum(F.col(bad) * F.col(bad) / F.col(rows)).alias("squares")).first()
    if not m["rows"]:
        return 0.0, 1.0
    even = m["mean"] * (1 - m["mean"])
    between = m["squares"] / m["rows"] - m["mean"] ** 2 - even * m["groups"] / m["rows"]
    return float(m["mean"]), float(min(1e6, max(2.0, even / between - 1))) if between > 1e-9 else 1e6


def shrunk(bad: Column, rows: Column, mean: Column | float, strength: float) -> Column:
    """Posterior mean of a rate under a beta prior of that mean and strength."""
    mean = F.lit(mean) if isinstance(mean, float) else mean
    return (F.coalesce(bad, F.lit(0)) + mean * strength) / (F.coalesce(rows, F.lit(0)) + strength)
