"""Expressions for validating and populating a model version's governance tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    expr,
    lit,
    map_concat,
    map_entries,
    map_filter,
    map_from_arrays,
    map_from_entries,
    sort_array,
    to_json,
    when,
)

import tickloom
from tickloom.functions.numeric import is_finite

# Tags required on every registered model version.
REQUIRED_TAGS = (
    "fairness_checked",
    "git_sha",
    "metrics",
    "model_name",
    "model_type",
    "model_version",
    "owner",
    "risk_level",
    "training_data_version",
)
# Defaults for missing tags, and the strings parsed as true.
TAG_DEFAULTS = {"owner": "unknown", "risk_level": "medium", "git_sha": "local"}
TRUTHY_VALUES = ("1", "true", "yes")


def _tag(name: str) -> Column:
    """Return a run's tag value, or null if it is missing or empty."""
    return expr(f"nullif(tags['{name}'], '')")


def missing_tags() -> Column:
    """Return the names of a run's missing or empty required tags."""
    return array_compact(
        array(*(when(_tag(name).isNull(), name) for name in REQUIRED_TAGS))
    )


def metrics_json() -> Column:
    """Serialize a run's finite metrics as a JSON object with sorted keys."""
    finite_metrics = map_filter("metrics", lambda _, value: is_finite(value))
    return coalesce(
        to_json(map_from_entries(sort_array(map_entries(finite_metrics)))), lit("{}")
    )


def fill_required_tags() -> Column:
    """Populate a run's required tags, preserving any additional tags."""
    is_fairness_checked = _tag("fairness_checked").rlike(
        rf"(?i)\A({'|'.join(TRUTHY_VALUES)})\z"
    )
    tag_exprs = {
        name: coalesce(_tag(name), lit(default))
        for name, default in TAG_DEFAULTS.items()
    } | {
        "fairness_checked": when(is_fairness_checked, "true").otherwise("false"),
        "metrics": metrics_json(),
        "model_name": coalesce(_tag("model_name"), concat(lit("lstm."), "symbol")),
        "model_type": lit("regression"),
        "model_version": coalesce(_tag("model_version"), lit(tickloom.__version__)),
        "training_data_version": col("data_version").cast("string"),
    }
    required_tags = map_from_arrays(
        lit(list(REQUIRED_TAGS)), array(*(tag_exprs[name] for name in REQUIRED_TAGS))
    )
    extra_tags = map_filter("tags", lambda name, _: ~name.isin(*REQUIRED_TAGS))
    return coalesce(map_concat(required_tags, extra_tags), required_tags)
