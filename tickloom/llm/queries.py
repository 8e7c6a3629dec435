"""Jobs that run each operator on a directory of tables with production settings."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    when,
)

from tickloom.llm import (
    bpe,
    embedding_dedup,
    language,
    mixing,
    pii,
    quality,
    sharding,
    simhash,
    substring_dedup,
    suffix_dedup,
)
from tickloom.session import resolve_output_dir
from tickloom.sizing import repartition_if_small

SECRET_SETTING = "spark.tickloom.surrogateSecret"
# Sources for each curated domain. All other sources are treated as web text.
DOMAINS = {
    "encyclopedia": ("src1", "src2", "src3"),
    "books": ("src4", "src5"),
    "news": ("src6", "src7", "src8", "src9"),
}
# Sources are weighted equally within a language, so overrepresented sources are downsampled.
TRAINING_MIX = (
    mixing.MixLevel(
        "domain", {"web": 0.45, "encyclopedia": 0.2, "books": 0.2, "news": 0.15}
    ),
    mixing.MixLevel("lang", {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}, default=0.05),
    mixing.MixLevel("source"),
)
SHARD_BYTES = 16 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table (doc_id, text, lang, source, n_chars)."""
    return repartition_if_small(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )


def is_held_out() -> Column:
    """Return a predicate for the 25% holdout set excluded from classifier training. Null ids are not held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def surrogate_secret(spark: SparkSession) -> str:
    """Return the session's surrogate secret. The default is public, so set your own before releasing a corpus."""
    if secret := spark.conf.get(SECRET_SETTING, None):
        return secret
    logging.getLogger(__name__).warning(
        "%s is not set, so anyone can test guesses against surrogates", SECRET_SETTING
    )
    return "tickloom"


def with_domain(docs: DataFrame) -> DataFrame:
    """Add a ``domain`` column derived from each document's source."""
    domain_cases = (
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAINS.items()
    )
    return docs.withColumn("domain", coalesce(*domain_cases, lit("web")))


def token_digests() -> list[Column]:
    """Return token count and SHA-256 digest columns for the output of :func:`tickloom.llm.bpe.round_trip`."""
    return [
        (octet_length("packed_ids") / 4).cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report its token count with digests of the ids and the text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return bpe.round_trip(docs, bpe.load_vocabulary(tokenizer_file)).select(
        "doc_id", *token_digests()
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict the language of every document."""
    docs = read_documents(spark, data_dir)
    model = language.train_language_model(docs.where(~is_held_out()))
    predictions = language.identify_languages(docs, model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHash fingerprints of 3-word shingles differ in at most two bits."""
    components = simhash.simhash_components(
        read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label at cosine similarity >= 0.93, and keep the first of each cluster."""
    return embedding_dedup.embedding_components(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), threshold=0.93
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 200-byte substring that is repeated in the corpus, and report removal statistics per document."""
    deduplicated = suffix_dedup.remove_repeated_bytes(
        read_documents(spark, data_dir), window=200
    )
    n_spans = size("spans").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def word_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 35-word sequence that is repeated in the corpus, and report removal statistics per document."""
    deduplicated = substring_dedup.remove_repeated_words(
        read_documents(spark, data_dir), window=35
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept", 256).alias("kept_sha256")
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets in every document with surrogates, and report the replacement count and types."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    replaced = pii.replace_personal_data(docs, surrogate_secret(spark))
    return replaced.withColumn("kinds", array_join("kinds", ","))


def quality_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess each document's quality by length, repetition and divergence from its language's reference."""
    return quality.assess_quality(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a training mix with the corpus's word count in up to three epochs, with one row per document and epoch."""
    sampled = mixing.mix_corpus(
        with_domain(read_documents(spark, data_dir)),
        TRAINING_MIX,
        corpus_share=1.0,
        max_epochs=3,
    )
    return sampled.select("doc_id", "epoch", "domain", "lang", "source", "n_tokens")


def hash_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as shards of at most 16 MiB of text, and return each document's shard assignment."""
    sharded = sharding.write_shards(
        read_documents(spark, data_dir),
        resolve_output_dir(spark, output_dir),
        SHARD_BYTES,
    )
    return sharded.select("doc_id", "shard", "depth", "n_bytes")


JOBS = (
    language_id,
    quality_divergence,
    simhash_near_duplicates,
    embedding_near_duplicates,
    suffix_array_dedup,
    word_substring_dedup,
    pii_surrogates,
    source_mix,
    hash_shards,
    bpe_round_trip,
)
