"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Force shuffle joins and make AQE split every join partition larger than the median.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
}
COMMON_WORDS = {
    "en": "the of and to is that with was for this which they have",
    "de": "der die und den von das nicht sich für ist auch eine über",
    "nl": "de het een van en dat niet zijn voor ook maar bij worden",
    "es": "de la que el los las una por para con más pero también",
    "pt": "de que não uma os com para mais são também pelo ao seu",
    "ru": "и в не на что с как это по но они для также",
}
SYLLABLES = {
    "en": "th ing sh ea ly ou wh er ight",
    "de": "sch ein ung ä keit tz ge ber ß",
    "nl": "ij oe aa sch lijk ui ge heid oo",
    "es": "ción ll ñ os ar ue do ja ie",
    "pt": "ção lh nh ões ar ei do ã ou",
    "ru": "ст ов ен ни пр ый ка ть ло",
}


def generate_text(lang: str, n_words: int, seed: int) -> str:
    """Generate sentences from a language's common words and random combinations of its syllables."""
    rng = random.Random(f"{lang} {seed}")
    common_words = COMMON_WORDS[lang].split()
    words = [
        (
            rng.choice(common_words)
            if rng.random() < 0.35
            else "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def documents(spark, texts, langs=None):
    """Create a documents DataFrame with sequential ids starting at 0."""
    langs = langs or ["en"] * len(texts)
    rows = [
        (i, text, lang, f"src{i % 5}", text and len(text) or 0)
        for i, (text, lang) in enumerate(zip(texts, langs))
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df, *names: str):
    """Add dummy columns whose names collide with those an operator uses."""
    return df.selectExpr("*", *(f"'decoy' AS `{name}`" for name in names))


def collect_sorted(df, key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key]))


def reference_connected_components(n_nodes: int, edges) -> list[int]:
    """Return the smallest node id in each node's connected component."""
    components = [{node} for node in range(n_nodes)]
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            for node in components[left]:
                components[node] = components[left]
    return [min(component) for component in components]
