"""Tests that each corpus pipeline stage transforms the output of the previous stage."""

import hashlib

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import index_by_key

# Dummy address, not real PII.
EMAIL_ADDRESS = "someone@mail.example.org"
LANGS = ["en", "de", "es"] * 40
TEXTS = [generate_text(lang, 80, seed) for seed, lang in enumerate(LANGS)]
LONG_TEXT = generate_text("de", 50_000, -1)
EDGE_CASE_ROWS = [
    (200, None, "en", "src1", None),
    (201, "", None, None, 0),
    (202, "12 34 !", "en", "src1", 7),
    (203, TEXTS[0].upper(), "en", "src1", 1),
    (204, LONG_TEXT, None, None, None),
    (205, LONG_TEXT + " ende", "de", "src1", 1),
    *[(206, f"{generate_text('es', 80, -2)} {EMAIL_ADDRESS}", "es", "src2", 1)] * 2,
    (207, "今天天气很好，我们一起去公园散步，然后在湖边吃午饭。", None, "src1", 26),
    (None, generate_text("en", 80, -3), "en", "src3", 1),
]


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> dict[str, dict]:
    base_dir = tmp_path_factory.mktemp("pipeline")
    docs = documents(spark, TEXTS, LANGS).union(
        spark.createDataFrame(EDGE_CASE_ROWS, DOCUMENTS_SCHEMA)
    )
    with_conflicting_columns(docs, "score", "lang_pred", "domain").write.parquet(
        f"{base_dir}/documents.parquet"
    )
    result = corpus_pipeline.run(spark, str(base_dir), str(base_dir))
    (run_dir,) = base_dir.glob("run-*")
    outputs = {
        name: spark.read.parquet(f"{run_dir}/{name}/attempt-1")
        for name, _ in corpus_pipeline.STAGES[:-1]
    }
    assert all(df.dtypes == docs.dtypes for df in outputs.values())
    assert outputs.pop("language_id").count() == docs.count() - 4
    return {
        name: index_by_key(df, "doc_id")
        for name, df in (outputs | {"bpe": result}).items()
    }


def test_drops_unidentified_languages_and_near_duplicates(stages):
    assert set(stages["simhash_near_dedup"]) == {*range(len(TEXTS)), 204, 206, None}
    assert stages["simhash_near_dedup"][204]["lang"] == "de"


def test_pii_stage_modifies_only_rows_with_pii(stages):
    before = stages["simhash_near_dedup"]
    after = stages["pii"]
    assert [doc_id for doc_id in before if before[doc_id] != after[doc_id]] == [206]
    assert EMAIL_ADDRESS not in after[206]["text"] and after[206]["n_chars"] == len(
        after[206]["text"]
    )


def test_tokenises_sampled_documents(stages):
    sampled = stages["source_mix"]
    assert sampled and all(
        row == stages["pii"][doc_id] for doc_id, row in sampled.items()
    )
    digests = {
        doc_id: hashlib.sha256(row["text"].encode()).hexdigest()
        for doc_id, row in sampled.items()
    }
    assert {
        doc_id: row["decoded_sha256"] for doc_id, row in stages["bpe"].items()
    } == digests


def test_mix_downsamples_overrepresented_source(spark):
    docs = documents(spark, TEXTS).selectExpr(
        "doc_id",
        "text",
        "lang",
        "if(doc_id < 90, 'flood', 'src1') AS source",
        "n_chars",
    )
    # 80% of 120 equal-length texts, split by weights 0.45 and 0.2, gives budgets of 66.5 and 29.5 texts.
    sampled = corpus_pipeline.mix_sources(spark, docs, "")
    assert dict(sampled.groupBy("source").count().collect()) == {
        "flood": 67,
        "src1": 30,
    }


def test_run_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    def filter_stage(spark, docs, sf_dir):
        stage_calls.append("first")
        return docs.where("doc_id > 0")

    def fail_once_stage(spark, docs, sf_dir):
        stage_calls.append("second")
        return (
            docs.where("assert_true(doc_id < 2) IS NULL")
            if stage_calls.count("second") == 1
            else docs
        )

    stage_calls = []
    dir_args = ["--data-dir", str(tmp_path), "--output-dir", str(tmp_path)]
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", filter_stage), ("second", fail_once_stage)],
    )
    documents(spark, TEXTS[:3]).write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.main([*dir_args, "--job-run-id", "monday"])
    corpus_pipeline.main([*dir_args, "--job-run-id", "monday"])
    result = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path), "monday")
    assert stage_calls == ["first", "second", "second"]
    assert sorted(row.doc_id for row in result.collect()) == [1, 2]
    corpus_pipeline.main(dir_args)
    assert stage_calls[3:] == ["first", "second"]


def test_stage_output_is_plain_parquet_and_requires_success_marker(
    spark, tmp_path, monkeypatch
):
    def run_pipeline(job_run_id: str) -> list[int]:
        return sorted(
            row.doc_id
            for row in corpus_pipeline.run(
                spark, str(tmp_path), str(output_dir), job_run_id
            ).collect()
        )

    output_dir = tmp_path / "out"
    conditions = iter(["doc_id = 0", "doc_id > 0", "false"])
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("only", lambda spark, docs, sf_dir: docs.where(next(conditions)))],
    )
    documents(spark, TEXTS[:3]).write.parquet(f"{tmp_path}/documents.parquet")
    assert run_pipeline("monday") == [0]
    first_attempt_dir = output_dir / "run-monday/only/attempt-1"
    assert list(output_dir.rglob("_*")) == [first_attempt_dir / "_SUCCESS"]

    (first_attempt_dir / "_SUCCESS").unlink()
    orphaned_files = set(first_attempt_dir.iterdir())
    assert run_pipeline("monday") == run_pipeline("monday") == [1, 2]
    assert set(first_attempt_dir.iterdir()) == orphaned_files
    assert run_pipeline("../*: {ç}=%") == run_pipeline("../*: {ç}=%") == []
    assert len(list(output_dir.iterdir())) == 2


@pytest.mark.parametrize(
    "stage, n_kept", list(zip(dict(corpus_pipeline.STAGES).values(), [0, 1, 2, 0, 2]))
)
def test_each_stage_handles_all_null_rows_and_empty_input(spark, stage, n_kept):
    null_docs = with_conflicting_columns(
        spark.createDataFrame([(None,) * 5] * 2, DOCUMENTS_SCHEMA),
        "row",
        "epoch",
        "n_replaced",
        "decoded",
    )
    assert [
        stage(spark, docs, "").count() for docs in (null_docs, null_docs.limit(0))
    ] == [n_kept, 0]
