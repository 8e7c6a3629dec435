"""Expressions for computing the Population Stability Index (PSI)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from tickloom.functions.numeric import ColumnOrName, as_column

# Lower bound on a bucket's proportion, which keeps the logarithm finite.
MIN_SHARE = 1e-6


@dataclass(frozen=True)
class DriftPolicy:
    """Quantile bucket count and the PSI thresholds for warning and critical drift."""

    buckets: int = 10
    warning: float = 0.1
    critical: float = 0.2

    def __post_init__(self) -> None:
        if self.buckets < 2:
            raise ValueError(f"Drift needs at least two buckets, not {self.buckets}")

    @property
    def quantiles(self) -> list[float]:
        """The ``buckets + 1`` evenly spaced quantile probabilities from 0 to 1."""
        return [i * (1.0 / self.buckets) for i in range(self.buckets)] + [1.0]

    def status(self, psi: ColumnOrName) -> Column:
        psi = as_column(psi)
        return (
            when(psi.isNull(), "no_data")
            .when(psi >= self.critical, "critical")
            .when(psi >= self.warning, "warning")
            .otherwise("ok")
        )

    def bucket_of(self, value: str, edges: str = "edges") -> str:
        """Build SQL for the zero-based bucket index of ``value``, or null if it is out of range.

        Buckets include their lower edge. The last bucket also includes its upper edge.
        """
        bucket_index = " + ".join(
            f"if({i} < size({edges}) - 1 AND get({edges}, {i}) <= {value}, 1, 0)"
            for i in range(1, self.buckets)
        )
        in_range = (
            f"{value} >= get({edges}, 0) AND {value} <= try_element_at({edges}, -1)"
        )
        return f"if({in_range}, {bucket_index}, NULL)"

    def fractional_ranks(self, count: str) -> list[str]:
        """Build SQL for each quantile's zero-based fractional rank among ``count`` sorted values."""
        return [f"(({count} - 1) * {quantile!r}D)" for quantile in self.quantiles]


def interpolate_sql(low: str, high: str, rank: str) -> str:
    """Build SQL that linearly interpolates between the values on either side of a fractional ``rank``.

    Interpolates from the nearer endpoint to match NumPy. The result must be bit-exact because
    it determines the bucket of any value that lies on an edge.
    """
    fraction = f"({rank} - floor({rank}))"
    return f"if({fraction} < 0.5D, {low} + ({high} - {low}) * {fraction}, {high} - ({high} - {low}) * (1 - {fraction}))"


def array_sum_sql(counts: str) -> str:
    """Build SQL that sums an array of counts."""
    return f"aggregate({counts}, 0L, (sum, count) -> sum + count)"


def population_stability_index(
    baseline_counts: str, current_counts: str, edges: str = "edges"
) -> Column:
    """Compute the PSI of two arrays of bucket counts; 0 for a single edge, null if either array is null."""

    def build_proportions_sql(counts: str) -> str:
        return f"transform({counts}, n -> greatest(n / greatest({array_sum_sql(counts)}, 1), {MIN_SHARE}D))"

    term = f"if(size({edges}) < 2, 0D, (now - before) * ln(now / before))"
    terms = f"zip_with({build_proportions_sql(baseline_counts)}, {build_proportions_sql(current_counts)}, (before, now) -> {term})"
    return expr(f"aggregate({terms}, 0D, (psi, term) -> psi + term)")
