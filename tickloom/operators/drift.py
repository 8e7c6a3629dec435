"""Measure drift of current values against a baseline using the Population Stability Index (PSI).

Bucket edges are the baseline's distinct quantiles. Current values outside the edges are not
bucketed and do not affect the PSI, so every result also reports ``n_out_of_range``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, size, sort_array

from tickloom.functions.drift import (
    DriftPolicy,
    interpolate_sql,
    population_stability_index,
    array_sum_sql,
)
from tickloom.functions.numeric import is_finite
from tickloom.operators.joins import LookupTable
from tickloom.operators.quantiles import compute_baseline_profile


def unpivot_features(
    df: DataFrame, features: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per finite ``value`` of each ``feature``, retaining ``id_columns``."""
    missing = [feature for feature in features if feature not in df.columns]
    if missing:
        raise ValueError(f"No column for drift features: {', '.join(missing)}")
    numeric_df = df.selectExpr(
        *id_columns, *(f"double(`{name}`) AS `{name}`" for name in features)
    )
    return numeric_df.unpivot(list(id_columns), None, "feature", "value").where(
        is_finite("value")
    )


def count_buckets(
    df: DataFrame, keys: Sequence[str], policy: DriftPolicy = DriftPolicy()
) -> DataFrame:
    """Compute ``n_current`` and ``current_counts`` per group from the ``value`` and ``edges`` columns.

    This is a single aggregation with fixed-size state, so it is suitable for streaming.
    """
    counts_sql = ", ".join(
        f"count_if(bucket = {bucket})" for bucket in range(policy.buckets)
    )
    return (
        df.withColumn("bucket", expr(policy.bucket_of("value")))
        .groupBy(*keys)
        .agg(
            expr("count(1) AS n_current"),
            expr(f"array({counts_sql}) AS current_counts"),
        )
    )


def merge_bucket_counts(
    counts_df: DataFrame, keys: Sequence[str], policy: DriftPolicy = DriftPolicy()
) -> DataFrame:
    """Sum the results of :func:`count_buckets` by ``keys``."""
    sums_sql = ", ".join(
        f"sum(current_counts[{bucket}])" for bucket in range(policy.buckets)
    )
    return counts_df.groupBy(*keys).agg(
        expr("sum(n_current) AS n_current"),
        expr(f"array({sums_sql}) AS current_counts"),
    )


def with_psi(counts_df: DataFrame, policy: DriftPolicy = DriftPolicy()) -> DataFrame:
    """Add ``n_out_of_range``, ``psi`` and ``status`` to rows with edges, baseline counts and current counts."""
    out_of_range_sql = f"if(baseline_counts IS NOT NULL, n_current - {array_sum_sql('current_counts')}, NULL)"
    return counts_df.withColumns(
        {
            "n_out_of_range": expr(out_of_range_sql),
            "psi": population_stability_index("baseline_counts", "current_counts"),
        }
    ).withColumn("status", policy.status("psi"))


class DriftBaseline:
    """Precomputed baseline bucket edges and counts per group, for comparison with current values."""

    def __init__(
        self,
        profile_df: DataFrame,
        keys: Sequence[str],
        policy: DriftPolicy = DriftPolicy(),
    ) -> None:
        self.keys = list(keys)
        self.policy = policy
        self.profile = LookupTable(profile_df, keys)

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], policy: DriftPolicy = DriftPolicy()
    ) -> DriftBaseline:
        """Build a baseline from rows with the ``keys`` columns and a finite ``value``."""
        return cls(compute_baseline_profile(df, keys, policy), keys, policy)

    @classmethod
    def saved(
        cls,
        profile_df: DataFrame,
        keys: Sequence[str],
        policy: DriftPolicy = DriftPolicy(),
    ) -> DriftBaseline:
        """Load a baseline from a saved profile, whose bucket count must match the policy."""
        if not profile_df.where(size("baseline_counts") != policy.buckets).isEmpty():
            raise ValueError(
                f"The saved baseline does not have {policy.buckets} buckets"
            )
        return cls(profile_df, keys, policy)

    def count(
        self,
        current_df: DataFrame,
        period_columns: Sequence[str] = (),
        how: str = "inner",
    ) -> DataFrame:
        """Compute bucket counts per group and period; a ``left`` join keeps groups without a baseline."""
        return count_buckets(
            self.profile.attach(current_df, how),
            [*self.keys, *period_columns],
            self.policy,
        )

    def judge(self, counts_df: DataFrame) -> DataFrame:
        """Compute the PSI and status for each row from :meth:`count` that has a baseline."""
        return with_psi(self.profile.attach(counts_df), self.policy)

    def compare(self, current_df: DataFrame) -> DataFrame:
        """Return one drift result per group in either dataset, with status ``no_data`` if one side is empty."""
        joined_df = self.profile.table.join(
            self.count(current_df, how="left"), self.keys, "full"
        )
        return with_psi(joined_df, self.policy).fillna(0, ["n_baseline", "n_current"])


def build_drift_report(
    baseline_df: DataFrame,
    current_df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = (),
    policy: DriftPolicy = DriftPolicy(),
) -> DataFrame:
    """Compute drift between two DataFrames per group and feature. Both must contain every feature column."""
    baseline_values, current_values = (
        unpivot_features(df, features, keys) for df in (baseline_df, current_df)
    )
    return DriftBaseline.of(baseline_values, [*keys, "feature"], policy).compare(
        current_values
    )


def compute_array_drift(
    df: DataFrame,
    baseline_column: str,
    current_column: str,
    policy: DriftPolicy = DriftPolicy(),
) -> DataFrame:
    """Compute row-wise drift between two array columns."""
    ranks_sql = ", ".join(policy.fractional_ranks("size(_before)"))
    edge_sql = interpolate_sql(
        "get(_before, int(floor(rank)))",
        "get(_before, int(least(floor(rank) + 1, size(_before) - 1)))",
        "rank",
    )

    def bucket_counts_sql(buckets_column: str) -> str:
        count_sql = (
            f"size({buckets_column}) - size(array_remove({buckets_column}, bucket))"
        )
        return f"if(size({buckets_column}) > 0, transform(sequence(0, {policy.buckets - 1}), bucket -> {count_sql}), NULL)"

    counts_df = (
        df.withColumns(
            {
                "_before": sort_array(F.filter(baseline_column, is_finite)),
                "_now": F.filter(current_column, is_finite),
            }
        )
        .withColumn(
            "edges",
            expr(
                f"array_distinct(transform(array({ranks_sql}), rank -> {edge_sql} + 0D))"
            ),
        )
        .withColumns(
            {
                name: expr(f"transform({name}, x -> {policy.bucket_of('x')})")
                for name in ("_before", "_now")
            }
        )
        .withColumns(
            {
                "n_current": size("_now"),
                "baseline_counts": expr(bucket_counts_sql("_before")),
                "current_counts": expr(bucket_counts_sql("_now")),
            }
        )
    )
    return with_psi(counts_df.drop("_before", "_now"), policy)
