"""Select snapshots of stored train and test samples, decode their sequences, and order them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size, when
from pyspark.sql.types import StringType

from tickloom.functions.jsontext import window_from_json
from tickloom.functions.numeric import (
    all_finite,
    finite_or_null,
    split_row_count,
    value_range,
)
from tickloom.operators.joins import join_lookup
from tickloom.operators.ordered import (
    group_size,
    group_row_number,
    with_window_measures,
)

# Fraction of a model's train samples used for fitting; the remaining tail is the validation set.
FIT_RATIO = 0.9


def get_latest_data_versions(samples: DataFrame) -> DataFrame:
    """Return the highest ``data_version`` for each symbol."""
    return samples.groupBy("symbol").agg(F.max("data_version").alias("data_version"))


def filter_to_snapshots(samples: DataFrame, versions: DataFrame) -> DataFrame:
    """Keep only rows that belong to the snapshots listed in ``versions``."""
    return join_lookup(samples, versions, ["symbol", "data_version"], "left_semi")


def decode_samples(samples: DataFrame) -> DataFrame:
    """Make ``sequence``, JSON text or an array, an ``array<float>``, and add ``reject_reason``.

    A rejected row keeps what it held in ``raw_sequence``.
    """
    is_text = isinstance(samples.schema["sequence"].dataType, StringType)
    sequence = (
        window_from_json("sequence")
        if is_text
        else col("sequence").cast("array<float>")
    )
    reject_reason = (
        when(expr("(dataset IN ('train', 'test')) IS NOT TRUE"), "bad_dataset")
        .when(finite_or_null("target").isNull(), "bad_target")
        .when(~all_finite("_window") | (size("_window") == 0), "bad_sequence")
    )
    raw_sequence = expr("if(reject_reason IS NOT NULL, string(sequence), NULL)")
    return (
        samples.withColumn("_window", sequence)
        .withColumn("reject_reason", reject_reason)
        .withColumns({"raw_sequence": raw_sequence, "sequence": col("_window")})
        .drop("_window")
    )


def filter_valid_samples(decoded: DataFrame) -> DataFrame:
    """Return the decoded samples that were not rejected."""
    # Use a generator: a filter would be pushed down below the decoding and parse each sequence again.
    valid_sequence = expr("explode(if(reject_reason IS NULL, array(sequence), NULL))")
    return decoded.withColumn("sequence", valid_sequence).drop(
        "reject_reason", "raw_sequence"
    )


def number_samples(samples: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Add the 1-based chronological row number ``sample_no`` and the group size ``n_samples``."""
    return with_window_measures(
        samples,
        keys,
        ["bar_time", "sample_id"],
        sample_no=group_row_number(),
        n_samples=group_size(),
    )


def is_fit_sample() -> Column:
    """Return whether a numbered train sample comes before the validation split."""
    return col("sample_no") <= split_row_count("n_samples", FIT_RATIO)


def compute_label_scalers(samples: DataFrame) -> DataFrame:
    """Compute the range of unscaled train and test labels per snapshot; null if any is missing or non-finite."""
    all_labeled_sql = "count(label) = count(1)"
    return (
        samples.withColumn("label", finite_or_null("target_unscaled"))
        .groupBy("symbol", "data_version")
        .agg(
            expr("count(1) AS n_labels"),
            expr(f"if({all_labeled_sql}, min(label), NULL) AS label_min"),
            expr(f"if({all_labeled_sql}, max(label), NULL) AS label_max"),
        )
        .withColumn("label_range", value_range("label_min", "label_max"))
    )
