"""Verify that scans, windows and joins return the same rows whether or not skewed groups are split."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, desc, lit, repeat, struct

from tests.support import assert_same_rows, to_records, settings
from tickloom.operators import blocks
from tickloom.operators.blocks import BLOCK_COLUMN, plan_block_boundaries
from tickloom.operators.joins import (
    SALT_COLUMN,
    LookupTable,
    measure_table_bytes,
    salt_hot_keys,
)
from tickloom.operators.ordered import (
    tie_row_number,
    group_max,
    group_min,
    group_size,
    group_row_number,
    lag_value,
    running_max,
    with_window_measures,
)
from tickloom.sizing import BLOCK_ROWS, BROADCAST_BYTES

SCHEMA = "key string, time int, id int, value double"


def make_skewed_rows(n_duplicates: int = 0) -> list[tuple]:
    """Build a hot key with many null and tied times, a hot null key, small groups, and duplicates of one row."""
    rng = random.Random(3)
    keys = (
        ["hot"] * 500
        + [None] * 150
        + [f"cold{i % 30}" for i in range(200)]
        + ["single"]
    )
    rows = [
        (key, rng.choice([None, 7, rng.randrange(100)]), i, rng.gauss(0, 5))
        for i, key in enumerate(keys)
    ]
    rows += [rows[0]] * n_duplicates
    rng.shuffle(rows)
    return rows


def reference_scan(rows: list[tuple], grouped: bool = True) -> list[dict]:
    groups = {}
    for row in sorted(rows, key=lambda row: (row[1] is None, row[1], row[2])):
        groups.setdefault(row[0] if grouped else 0, []).append(row)
    expected = []
    for group_rows in groups.values():
        values = [row[3] for row in group_rows]
        for row_number, (row, previous, peak) in enumerate(
            zip(group_rows, [None, *values], accumulate(values, max)), 1
        ):
            measures = dict(
                no=row_number,
                n=len(values),
                before=previous,
                peak=peak,
                low=min(values),
                high=max(values),
            )
            expected.append(dict(zip(["key", "time", "id", "value"], row)) | measures)
    return expected


def scan_all_aggregates(df, keys):
    return with_window_measures(
        df,
        keys,
        ["time", "id"],
        no=group_row_number(),
        n=group_size(),
        before=lag_value("value"),
        peak=running_max("value"),
        low=group_min("value"),
        high=group_max("value"),
    )


@pytest.mark.parametrize("copies", [0, 400])
def test_scan_matches_sequential_reference(spark, any_limits, copies):
    rows = make_skewed_rows(copies)
    assert_same_rows(
        scan_all_aggregates(spark.createDataFrame(rows, SCHEMA), ["key"]),
        reference_scan(rows),
    )


@pytest.mark.parametrize("copies", [3, 400])
def test_duplicates_are_numbered_in_row_number_order(spark, any_limits, copies):
    rows = make_skewed_rows(copies)
    seen = Counter()
    expected = []
    for row in reference_scan(rows):
        seen[row["id"]] += 1
        expected.append(dict(id=row["id"], no=row["no"], copy=seen[row["id"]]))
    numbered_df = with_window_measures(
        spark.createDataFrame(rows, SCHEMA),
        ["key"],
        ["time", "id"],
        no=group_row_number(),
        copy=tie_row_number(),
    )
    assert_same_rows(numbered_df.select("id", "no", "copy"), expected)


@pytest.mark.parametrize("copies", [0, 400])
def test_downstream_transform_receives_each_complete_group_once(
    spark, any_limits, copies
):
    def sum_row_numbers(numbered_df):
        return numbered_df.groupBy("key").agg(F.sum("no").alias("total"))

    rows = make_skewed_rows(copies)
    expected = [
        dict(key=key, total=n * (n + 1) // 2)
        for key, n in Counter(row[0] for row in rows).items()
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    assert_same_rows(
        with_window_measures(
            df, ["key"], ["time", "id"], then=sum_row_numbers, no=group_row_number()
        ),
        expected,
    )


def test_scan_without_keys_treats_all_rows_as_one_series(spark, tight_limits):
    rows = make_skewed_rows()
    assert_same_rows(
        scan_all_aggregates(spark.createDataFrame(rows, SCHEMA), []),
        reference_scan(rows, grouped=False),
    )


def test_scan_handles_empty_input(spark, any_limits):
    assert scan_all_aggregates(spark.createDataFrame([], SCHEMA), ["key"]).count() == 0


def test_skewed_group_is_split_into_blocks_near_row_limit(spark):
    columns = (
        "if(id < 20000, -1, id div 50) AS key",
        "if(id < 9000, NULL, id) AS time",
        "id",
    )
    df = spark.range(60_000).selectExpr(*columns)
    with settings(spark, {BLOCK_ROWS.setting: "1000"}):
        boundaries = plan_block_boundaries(df, ["key"], ["time", "id"])
    sizes = to_records(
        boundaries.locate(df, "inner").groupBy("key", BLOCK_COLUMN).count()
    )
    assert {row["key"] for row in sizes} == {-1}
    assert max(row["count"] for row in sizes) < 2_500


def test_block_size_grows_to_respect_max_boundary_count(
    spark, tight_limits, monkeypatch
):
    monkeypatch.setattr(blocks, "MAX_CUTS", 5)
    rows = make_skewed_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    assert (
        1
        <= plan_block_boundaries(df, ["key"], ["time", "id"])
        .table.selectExpr("sum(size(_cuts))")
        .first()[0]
        <= 5
    )
    assert_same_rows(scan_all_aggregates(df, ["key"]), reference_scan(rows))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, tight_limits, how):
    df = spark.createDataFrame(make_skewed_rows(100), SCHEMA)
    lookup_rows = [("hot", 1), ("hot", 2), ("cold3", 3), ("absent", 4), (None, 5)]
    lookup_df = spark.createDataFrame(lookup_rows, "key string, tag int")
    lookup = LookupTable(lookup_df, ["key"])
    assert not lookup.is_broadcast
    assert_same_rows(lookup.attach(df, how), df.join(lookup_df, "key", how))


def test_salting_applies_only_to_hot_keys(spark):
    df = spark.range(30_000).selectExpr("if(id < 10000, -1, id div 10) AS key", "id")
    salted_df, _ = salt_hot_keys(df, df.select("key").distinct(), ["key"], 1_000)
    sizes = Counter((row["key"], row[SALT_COLUMN]) for row in to_records(salted_df))
    assert max(sizes.values()) < 2_000
    assert all(salt == 0 for key, salt in sizes if key != -1)


def test_salting_is_deterministic_when_retry_reorders_rows(spark):
    df = spark.range(2_000).selectExpr("0 AS key", "id")
    attempts = df, df.sortWithinPartitions(desc("id"))
    assert_same_rows(
        *(salt_hot_keys(attempt, df.limit(1), ["key"], 16)[0] for attempt in attempts)
    )


def test_lookup_broadcast_depends_on_measured_size(spark):
    df = spark.range(10).select(
        "id", array_repeat(struct(repeat(lit("x"), 100)), 50).alias("nested")
    )
    assert measure_table_bytes(df) > 50_000
    with settings(spark, {BROADCAST_BYTES.setting: "50000"}):
        assert not LookupTable(df, ["id"]).is_broadcast
        assert LookupTable(df.select("id"), ["id"]).is_broadcast
