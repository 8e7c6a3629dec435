"""Validating and scoring prediction requests, whose body is ``{"sequences": [[...], ...]}``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, forall, size, transform, when

from tickloom.functions.jsontext import object_from_json
from tickloom.functions.numeric import all_finite
from tickloom.operators.inference import predict
from tickloom.operators.joins import join_lookup

_REJECT_REASON_SQL = """CASE
    WHEN sequences IS NULL THEN 'malformed'
    WHEN coalesce(array_min(lengths), 0) = 0 THEN 'empty'
    WHEN array_min(lengths) != array_max(lengths) THEN 'ragged'
    WHEN version IS NULL THEN 'no_model'
    WHEN lengths[0] != sequence_length THEN 'wrong_length' END"""


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse ``sequences`` from the body; null unless they are lists of numbers that fit in 32-bit floats."""
    parsed = object_from_json("body", "sequences: array<array<double>>")["sequences"]
    is_valid = forall(
        "sequences", lambda sequence: all_finite(sequence.cast("array<float>"))
    )
    return requests.withColumn("sequences", parsed).withColumn(
        "sequences", when(is_valid, col("sequences"))
    )


def validate_requests(requests: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``sequences``, their counts, and either a ``reject_reason`` or the serving ``run_id`` and ``version``."""
    model_metadata = models.select("symbol", "run_id", "version", "sequence_length")
    return (
        parse_requests(join_lookup(requests, model_metadata, ["symbol"], "left"))
        .withColumn("lengths", transform("sequences", lambda sequence: size(sequence)))
        .withColumn("reject_reason", expr(_REJECT_REASON_SQL))
        .selectExpr(
            *requests.columns,
            "reject_reason",
            *(
                f"if(reject_reason IS NULL, {name}, NULL) AS {name}"
                for name in ("run_id", "version")
            ),
            "bigint(array_size(lengths)) AS n_sequences",
            "aggregate(lengths, 0L, (total, length) -> total + length) AS n_values",
            "sequences",
        )
    )


def rejected_requests(validated: DataFrame) -> DataFrame:
    """Return rejected requests with their original columns and ``reject_reason``."""
    rejected = validated.where("reject_reason IS NOT NULL")
    return rejected.drop("run_id", "version", "n_sequences", "n_values", "sequences")


def score_requests(validated: DataFrame, models: DataFrame) -> DataFrame:
    """Return one ``prediction`` per sequence of each valid request, without rescaling inputs or outputs."""
    sequences = validated.where("reject_reason IS NULL").selectExpr(
        "request_id", "symbol", "version", "posexplode(sequences) AS (at, sequence)"
    )
    return predict(sequences, models, ["symbol"]).selectExpr(
        "request_id", "at + 1 AS sequence_no", "symbol", "version", "prediction"
    )
