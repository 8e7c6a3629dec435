"""Two-stage language identification: predict the language family, then the language within it.

Both stages use voting among one-vs-one linear support vector machines (SVMs) over hashed character n-grams.
A within-family classifier is trained on only two related languages, so it learns the features that distinguish them.
Voting always returns a label, so the score is also reduced if the text does not fit that language's n-gram profile.

Each classifier is trained in its own task on a bounded sample. Prediction is map-only and needs no shuffle.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    xxhash64,
)

from tickloom.llm.batches import make_arrow_udf, byte_view, map_groups, sizes_to_offsets
from tickloom.llm.staging import column, materialize, with_struct_fields
from tickloom.session import ship_package_with_tasks

UNDETERMINED = "und"
# ISO 639-1 codes by family. Any other label is treated as its own family.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "malayo-polynesian": "id jv mg ms su tl",
    "romance": "ca es fr gl it la oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tr tt uz",
    "uralic": "et fi hu",
}
# Limits the size of the collected and broadcast model, which takes 32 KiB per classifier and per language.
MAX_CLASSIFIERS = 4_096

_FEATURE_BITS = 13
_NUM_FEATURES = 1 << _FEATURE_BITS
_SLICE_BYTES = 1 << 19
# Maps a margin of 1, the training target for every example, to a confidence of 0.98.
_MARGIN_SCALE = 4.0
_SAMPLING_BUCKETS = 1 << 40
# Relative frequencies are summed as fixed-point integers at this scale, so the sum is order-independent.
_SHARE_SCALE = 1 << 30
# Minimum weight of uniform smoothing in a language profile, to cover n-grams missing from its sample.
_UNSEEN_SHARE = 0.05
# Scales the score by 1/e if the n-grams are on average 0.25 nats less likely in the language than by chance.
_NOVELTY_SCALE = 4.0


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of the relative frequencies of its hashed 2- to 4-byte n-grams.

    Text is lowercased, and each run of non-letter ASCII bytes is collapsed to one space.
    """
    data, offsets = byte_view(
        pc.binary_join_element_wise(" ", pc.utf8_lower(texts.fill_null("")), " ", "")
    )
    is_letter = (data >= 0x80) | (data >= ord("a")) & (data <= ord("z"))
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    sizes = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    symbols = np.where(is_letter, data, 0x20)[keep_mask].astype(np.uint32)
    row_offsets = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS, sizes
    )
    ends = sizes_to_offsets(sizes)[1:]
    n_buckets = len(texts) << _FEATURE_BITS
    counts = np.zeros(n_buckets, np.float32)
    ngrams = symbols
    for shift in (1, 2, 3):
        ngrams = ngrams << 8 | np.roll(symbols, -shift)
        buckets = row_offsets | ngrams * np.uint32(0x9E3779B1) >> 32 - _FEATURE_BITS
        buckets[np.maximum(ends[:, None] - np.arange(1, shift + 1), 0)] = n_buckets
        counts += np.bincount(buckets, minlength=n_buckets + 1)[:n_buckets]
    counts = counts.reshape(len(texts), _NUM_FEATURES)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))


def _extract_sparse_features(texts: pa.Array) -> pa.Array:
    features = _extract_features(texts)
    rows, indices = np.nonzero(features)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
    fields = [
        pa.ListArray.from_arrays(offsets, values)
        for values in (indices.astype(np.int16), features[rows, indices])
    ]
    return pa.StructArray.from_arrays(fields, ["slots", "values"])


def _sum_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a partition's document frequency and summed relative frequency for each label and feature."""
    totals = defaultdict(lambda: np.zeros((2, _NUM_FEATURES), np.int64))
    for label, *features in (row for batch in batches for row in zip(*batch.columns)):
        (doc_freqs, term_freqs), (indices, values) = totals[label.as_py()], (
            field.values.to_numpy() for field in features
        )
        doc_freqs[indices] += 1
        term_freqs[indices] += (values**2 * _SHARE_SCALE).astype(np.int64)
    for label, (doc_freqs, term_freqs) in totals.items():
        key_columns = {
            "label": pa.repeat(label, _NUM_FEATURES),
            "slot": np.arange(_NUM_FEATURES),
        }
        yield pa.record_batch(key_columns | {"uses": doc_freqs, "share": term_freqs})


def _fit_profiles(sample_df: DataFrame) -> dict[str, np.ndarray]:
    """Compute each language's per-feature log-likelihood ratio against a uniform distribution.

    Smaller samples are smoothed more. With fewer n-grams than features, the profile is uniform and penalises no text.
    """
    ship_package_with_tasks()
    totals = (
        sample_df.select("label", "slots", "values")
        .mapInArrow(_sum_shares, "label string, slot long, uses long, share long")
        .groupBy("label", "slot")
        .agg(F.sum("uses").alias("uses"), F.sum("share").alias("share"))
        .toArrow()
        .sort_by([("label", "ascending"), ("slot", "ascending")])
    )
    doc_freqs, term_freqs = (
        totals[name].to_numpy().reshape(-1, _NUM_FEATURES) for name in ("uses", "share")
    )
    smoothing = np.clip(1 / doc_freqs.mean(1, keepdims=True), _UNSEEN_SHARE, 1)
    ratios = (1 - smoothing) * term_freqs / term_freqs.mean(
        1, keepdims=True
    ) + smoothing
    return dict(
        zip(
            totals["label"][::_NUM_FEATURES].to_pylist(),
            np.log(ratios).astype(np.float32),
        )
    )


def _profile_similarity(features: np.ndarray, profiles: np.ndarray) -> np.ndarray:
    """Score each row: 1 if its n-grams are at least as likely under its profile as by chance, else decaying to 0."""
    return np.exp(
        _NOVELTY_SCALE
        * np.minimum(np.einsum("rf,rf,rf->r", features, features, profiles), 0)
    )


def _train_svm(
    examples: pa.Table, cost: float = 4.0, tolerance: float = 0.02
) -> Iterator[pa.RecordBatch]:
    """Train a squared-hinge SVM by dual coordinate descent (Hsieh et al., 2008). The last weight is the bias."""
    order = pc.sort_indices(
        examples, [("draw", "ascending"), ("side", "ascending")]
    ).to_numpy()
    indices, values = (
        [row.values.to_numpy() for row in examples[name]]
        for name in ("slots", "values")
    )
    targets = examples["side"].to_pylist()
    weights = np.zeros(_NUM_FEATURES + 1, np.float32)
    duals = [0.0] * len(targets)
    ridge = 0.5 / cost
    rng = np.random.default_rng(0)
    for _ in range(40):
        max_step = 0.0
        for i in rng.permutation(order).tolist():
            gradient = (
                targets[i] * float(weights.take(indices[i]) @ values[i] + weights[-1])
                - 1
                + ridge * duals[i]
            )
            if step := max(-duals[i], -gradient / (2 + ridge)):
                duals[i] += step
                weights[indices[i]] += step * targets[i] * values[i]
                weights[-1] += step * targets[i]
                max_step = max(max_step, abs(step))
        if max_step < tolerance:
            break
    yield pa.record_batch(
        {
            "machine": examples["machine"].combine_chunks()[:1],
            "weights": pa.array([weights]),
        }
    )


def _predict_one_vs_one(
    features: np.ndarray, weights: np.ndarray, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's most-voted class and a confidence based on its smallest margin, which also breaks ties."""
    margins = np.full((len(features), n_classes, n_classes), np.inf, np.float32)
    first, second = np.triu_indices(n_classes, 1)
    # Unlike a matrix product, this sums each row in an order that does not depend on the batch.
    margins[:, first, second] = (
        np.einsum("rf,mf->rm", features, weights[:, :-1]) + weights[:, -1]
    )
    margins[:, second, first] = -margins[:, first, second]
    confidence = 0.5 + 0.5 * np.tanh(
        _MARGIN_SCALE / 2 * margins.min(2).astype(np.float64)
    )
    predictions = ((margins > 0).sum(2) + confidence / 2).argmax(1)
    return predictions, confidence[np.arange(len(features)), predictions]


@dataclass(frozen=True)
class LanguageModel:
    """Languages grouped by family, the between-family classifiers, and each family's classifiers and profiles."""

    languages: list[list[str]]
    between: np.ndarray
    within: list[np.ndarray]
    profiles: list[np.ndarray]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the predicted language and score for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_rows = np.flatnonzero(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        if self.languages and len(valid_rows):
            features = _extract_features(texts.take(valid_rows))
            families, family_scores = _predict_one_vs_one(
                features, self.between, len(self.languages)
            )
            for family in np.unique(families):
                mask = families == family
                names = np.array(self.languages[family], object)
                predictions, confidence = _predict_one_vs_one(
                    features[mask], self.within[family], len(names)
                )
                confidence *= _profile_similarity(
                    features[mask], self.profiles[family][predictions]
                )
                labels[valid_rows[mask]], scores[valid_rows[mask]] = (
                    names[predictions],
                    family_scores[mask] * confidence,
                )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )


def _group_by_family(
    labels: Sequence[str], families: Mapping[str, str]
) -> list[list[str]]:
    family_by_code = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    groups: dict[tuple[str, str], list[str]] = {}
    for label in sorted(labels):
        code = re.split("[-_]", label.lower())[0]
        family = family_by_code.get(label) or family_by_code.get(code)
        groups.setdefault((family, "") if family else ("", code), []).append(label)
    return list(groups.values())


def _create_broadcast_table(df: DataFrame, rows: list[dict]) -> DataFrame:
    """Create a broadcast DataFrame in the session of ``df``. ``MAX_CLASSIFIERS`` keeps the row count bounded."""
    return broadcast(df.sparkSession.createDataFrame(pa.Table.from_pylist(rows)))


def _sample_per_language(
    labelled_df: DataFrame, label_counts: Mapping[str, int], per_language: int
) -> DataFrame:
    """Sample somewhat more than ``per_language`` distinct texts per language and materialize their features."""
    # Sample before the shuffle, with some headroom, so that a dominant language does not overload one task.
    fractions = [
        {"label": name, "odds": (1.25 * per_language + 50) / count}
        for name, count in label_counts.items()
    ]
    sample_df = labelled_df.join(
        _create_broadcast_table(labelled_df, fractions), "label"
    ).where(col("draw") < col("odds") * _SAMPLING_BUCKETS)
    features_udf = make_arrow_udf(
        lambda: _extract_sparse_features,
        "slots array<smallint>, values array<float>",
        _SLICE_BYTES,
        _NUM_FEATURES // 4,
    )
    return materialize(
        with_struct_fields(
            sample_df.dropDuplicates(["label", "draw"]),
            features_udf("text"),
            "slots",
            "values",
        ).drop("text")
    )


def _fit_classifiers(
    sample_df: DataFrame,
    class_pairs: Sequence[tuple[list[str], list[str]]],
    per_side: int,
) -> np.ndarray:
    """Train one binary classifier per pair of language groups and return their weights."""
    weights = np.zeros((len(class_pairs), _NUM_FEATURES + 1), np.float32)
    if not class_pairs:
        return weights
    quotas = [
        {
            "label": name,
            "machine": classifier_id,
            "side": target,
            "places": max(1, per_side // len(group)),
        }
        for classifier_id, pair in enumerate(class_pairs)
        for target, group in zip((1, -1), pair)
        for name in group
    ]
    rank = row_number().over(Window.partitionBy("label").orderBy("draw")).alias("place")
    assignments_df = (
        sample_df.select("label", "draw", rank)
        .join(_create_broadcast_table(sample_df, quotas), "label")
        .where("place <= places")
    )
    examples_df = sample_df.join(assignments_df, ["label", "draw"]).select(
        "machine", "draw", "side", "slots", "values"
    )
    classifiers = map_groups(
        examples_df, ["machine"], _train_svm, "machine long, weights array<float>"
    ).toArrow()
    weights[classifiers["machine"].to_numpy()] = np.stack(
        classifiers["weights"].to_numpy()
    )
    return weights


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    sample_per_side: int = 3_000,
    families: Mapping[str, str] = FAMILIES,
) -> LanguageModel:
    """Train the classifiers, each on at most ``sample_per_side`` distinct, untruncated texts per class.

    Texts are sampled by hash, so row order and duplicates do not affect the result. A family's sample is split
    evenly among its languages. Rows with a null or ``und`` label or with no letters are ignored, and a model with
    no training data predicts ``und``. Raises ``ValueError`` if the labels need over ``MAX_CLASSIFIERS`` classifiers.
    """
    labelled_df = (
        docs.select(
            column(label_col).cast("string").alias("label"),
            make_valid_utf8(column(text_col)).alias("text"),
        )
        .where((col("label") != UNDETERMINED) & col("text").rlike(r"\p{L}"))
        .withColumn("draw", pmod(xxhash64("text"), lit(_SAMPLING_BUCKETS)))
    )
    label_counts = dict(
        labelled_df.groupBy("label")
        .agg(approx_count_distinct("draw"))
        .take(MAX_CLASSIFIERS + 2)
    )
    languages = _group_by_family(list(label_counts), families)
    class_sets = [languages, *([[name] for name in family] for family in languages)]
    bounds = np.cumsum(
        [len(classes) * (len(classes) - 1) // 2 for classes in class_sets]
    )
    if bounds[-1] > MAX_CLASSIFIERS:
        raise ValueError(
            f"These labels need over {MAX_CLASSIFIERS} machines; group them into families"
        )
    if not languages:
        return LanguageModel([], np.zeros((0, _NUM_FEATURES + 1), np.float32), [], [])

    sample_df = _sample_per_language(labelled_df, label_counts, sample_per_side)
    class_pairs = [pair for classes in class_sets for pair in combinations(classes, 2)]
    between, *within = np.split(
        _fit_classifiers(sample_df, class_pairs, sample_per_side), bounds[:-1]
    )
    profile_by_label = _fit_profiles(sample_df)
    profiles = [
        np.stack([profile_by_label[name] for name in family]) for family in languages
    ]
    return LanguageModel(languages, between, within, profiles)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), computed from each row's full text only.

    Text that is null or has no letters gets ``und`` with score 0. Text in a script not seen in training gets
    one of the trained labels with a low score. Exact ties resolve to the first label in sort order. Returns one
    row per input row. Other columns pass through; existing ``lang_pred`` and ``score`` columns are replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    predict_udf = make_arrow_udf(
        lambda: LanguageModel(**broadcast_model.value).predict,
        "lang_pred string, score double",
        _SLICE_BYTES,
        _NUM_FEATURES // 4,
    )
    return with_struct_fields(
        docs, predict_udf(make_valid_utf8(column(text_col))), "lang_pred", "score"
    )
