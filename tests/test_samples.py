"""Tests for decoding stored samples and processing their change feed."""

import pyarrow.compute as pc

from tests.support import (
    append_input_file,
    assert_same_rows,
    read_input_table,
    index_by_key,
    run_sql,
)
from tickloom.operators.samples import decode_samples, filter_valid_samples
from tickloom.plans import samples, samples_sql
from tickloom.sources.tables import SnapshotTable


def test_undecodable_samples_are_quarantined_with_raw_text(spark, odd_dir, tmp_path):
    loaded = index_by_key(
        samples.load_sample_tables(spark, odd_dir, output_dir=str(tmp_path)),
        "sample_id",
    )
    rejected = index_by_key(
        SnapshotTable(spark, str(tmp_path), "rejected_samples").read(), "sample_id"
    )
    current = index_by_key(
        run_sql(samples_sql.MERGE_SAMPLE_CHANGES, odd_dir), "sample_id"
    )
    assert sorted([*loaded, *rejected]) == sorted(current)
    assert all(
        row["raw_sequence"] == current[sample_id]["sequence"]
        for sample_id, row in rejected.items()
    )
    assert {row["reject_reason"] for row in rejected.values()} == {
        "bad_dataset",
        "bad_target",
        "bad_sequence",
    }


def test_decode_accepts_array_typed_sequences(spark):
    rows = [("train", [0.25, 0.5], 1.0), ("train", [0.25, None], 1.0)]
    stored_df = spark.createDataFrame(
        rows, "dataset string, sequence array<double>, target double"
    )
    valid_df = filter_valid_samples(decode_samples(stored_df))
    assert dict(valid_df.dtypes)["sequence"] == "array<float>"
    assert valid_df.collect() == rows[:1]


def test_change_feed_reads_from_starting_version(spark, odd_dir):
    expected = run_sql(
        f"SELECT * FROM ({samples_sql.SAMPLE_CHANGE_FEED}) WHERE data_version >= 2",
        odd_dir,
    )
    assert_same_rows(
        samples.sample_change_feed(spark, odd_dir, from_version=2), expected
    )


def test_merge_resumes_from_last_applied_version(spark, odd_dir, tmp_path):
    data_dir = tmp_path / "input"
    history = read_input_table(odd_dir, "stored_samples")
    version = pc.field("data_version")
    for batch_filter in (version <= 1, version == 2, version > 2, version < 0):
        append_input_file(data_dir, "stored_samples", history.filter(batch_filter))
        merged_df = samples.merge_sample_changes(
            spark, str(data_dir), output_dir=str(tmp_path)
        )
        assert_same_rows(merged_df, run_sql(samples_sql.MERGE_SAMPLE_CHANGES, data_dir))


def test_new_snapshot_rewrites_one_bucket_and_rerun_rewrites_none(
    spark, odd_dir, tmp_path
):
    data_dir = tmp_path / "input"
    history = read_input_table(odd_dir, "stored_samples")
    is_late = (pc.field("symbol") == "GONE") & (pc.field("data_version") == 2)
    buckets_written = []
    for batch in (history.filter(~is_late), history.filter(is_late), history[:0]):
        append_input_file(data_dir, "stored_samples", batch)
        samples.merge_sample_changes(spark, str(data_dir), output_dir=str(tmp_path))
        buckets_written.append(
            len(list(max(tmp_path.glob("sample_copy/commit=*")).glob("bucket=*")))
        )
    assert buckets_written[0] > 2 and buckets_written[1:] == [1, 0]
