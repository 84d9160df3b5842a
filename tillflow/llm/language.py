"""Hierarchical language identification: predict the family first, then the language within it.

Every classifier is a linear SVM over hashed character n-grams. Families are classified one-vs-rest.
Languages within the predicted family are classified one-vs-one, so each SVM learns only what separates
its two languages. Families come from a lookup table, and languages missing from it are grouped by
n-gram similarity.
"""

import math
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from tillflow.llm.batches import decode_utf8, map_partitions, map_values, to_utf8_bytes
from tillflow.llm.tables import balanced_sample, unpack_rows

UNDETERMINED = "und"

# ISO 639-1 codes of related languages.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("hi", "mr", "ne"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
}

_FEATURE_BITS = 15
_BIAS = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_CHUNK_SIZE = 1 << 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_EPOCHS, _TOLERANCE = 30, 0.1
# Shrinking heuristic: examples outside the margin are only revisited on a full pass.
_EPOCHS_PER_FULL_PASS = 6
_EXCERPT_WORDS = 4
_EXAMPLES_SCHEMA = (
    "doc_id long, lang string, features binary, values binary, excerpt string"
)
# Assumes that a text lying on the SVM margin is classified correctly 98% of the time.
_LOG_ODDS_PER_MARGIN = 4.0


class _NgramProfile(NamedTuple):
    """Sparse vector of the square roots of a text's relative n-gram frequencies, plus a constant bias term."""

    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class LanguageFamily:
    """Related languages, with the family's one-vs-rest SVM and a one-vs-one SVM per language pair."""

    languages: tuple[str, ...]
    against_rest: np.ndarray
    duels: Mapping[tuple[str, str], np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    families: tuple[LanguageFamily, ...]

    def predict(self, text: str) -> tuple[str, float]:
        """Return the language with the most one-vs-one votes and a confidence. Ties break by total margin, then name."""
        profile = _build_profile(text)
        if profile is None or not self.families:
            return UNDETERMINED, 0.0
        family_margins = [
            _margin(family.against_rest, profile) for family in self.families
        ]
        family = self.families[int(np.argmax(family_margins))]
        best_margin, *other_margins = sorted(family_margins, reverse=True)

        pairwise_margins: dict[str, list[float]] = {
            language: [] for language in family.languages
        }
        for (first, second), weights in family.duels.items():
            margin = _margin(weights, profile)
            pairwise_margins[first].append(margin)
            pairwise_margins[second].append(-margin)
        prediction = max(
            pairwise_margins,
            key=lambda language: (
                sum(m > 0 for m in pairwise_margins[language]),
                sum(pairwise_margins[language]),
            ),
        )
        min_margins = [
            (best_margin - other) / 2 for other in other_margins[:1]
        ] + sorted(pairwise_margins[prediction])[:1]
        return prediction, math.prod(
            (_confidence(margin) for margin in min_margins), start=1.0
        )


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_examples: int = 4000,
    cost: float = 10.0,
    min_similarity: float = 0.7,
) -> LanguageModel:
    """Train on the `text` and `lang` of at most `max_examples` documents, balanced across languages.

    Each document gives two examples, its full text and a short excerpt, so short texts are recognised too.
    A language missing from `families` joins the family of its most similar language if their n-gram
    similarity is at least `min_similarity`. `cost` is the SVM penalty (C) for margin violations.

    Rows with a null id, a null language or no letters are ignored. A model trained on no examples predicts
    `UNDETERMINED` for every text.
    """
    labelled = docs.select("doc_id", "lang").dropna()
    sampled_keys = balanced_sample(labelled, "doc_id", "lang", max_examples).select(
        "doc_id", "lang"
    )
    texts = docs.select("doc_id", "lang", to_utf8_bytes("text")).join(
        broadcast(sampled_keys), ["doc_id", "lang"], "left_semi"
    )
    profiles = map_partitions(texts, _featurise_examples, _EXAMPLES_SCHEMA)
    # An id may match several rows, so apply the limit again after the join.
    rows = (
        profiles.orderBy(xxhash64("doc_id"), *profiles.columns)
        .limit(max_examples)
        .collect()
    )
    full_text_examples = [
        (
            _NgramProfile(
                np.frombuffer(row[2], np.uint16), np.frombuffer(row[3], np.float16)
            ),
            row.lang,
        )
        for row in rows
    ]
    examples = full_text_examples + [
        (profile, row.lang) for row in rows if (profile := _build_profile(row.excerpt))
    ]

    def fit_classifier(positive: Sequence[str], negative: Sequence[str]) -> np.ndarray:
        signs = dict.fromkeys(negative, -1) | dict.fromkeys(positive, 1)
        return _fit_linear_svm(
            [(x, signs[label]) for x, label in examples if label in signs], cost
        )

    languages = sorted({row.lang for row in rows})
    return LanguageModel(
        tuple(
            LanguageFamily(
                group,
                fit_classifier(group, languages),
                {(a, b): fit_classifier([a], [b]) for a, b in combinations(group, 2)},
            )
            for group in _group_into_families(
                full_text_examples, families, min_similarity
            )
        )
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a confidence `score` from 0 to 1, computed solely from the full `text`.

    A text that is null or has no letters gets "und" with score 0. No shuffle is required.
    """
    prediction = map_values(
        to_utf8_bytes("text"),
        lambda text: model.predict(decode_utf8(text)),
        "lang string, score double",
    )
    scored_docs = docs.select(struct("*").alias("row"), prediction.alias("verdict"))
    return unpack_rows(
        scored_docs, lang_pred=col("verdict.lang"), score=col("verdict.score")
    )


def _featurise_examples(rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, language, text in rows:
        if profile := _build_profile(text := decode_utf8(text)):
            features = profile.features.astype(np.uint16)
            values = profile.values.astype(np.float16)
            yield doc_id, language, features.tobytes(), values.tobytes(), _sample_excerpt(
                text
            )


def _sample_excerpt(text: str) -> str:
    """Return a few consecutive words selected by the text's hash, or a few dozen characters in unspaced scripts."""
    words = text.split()
    start, extra_words = divmod(zlib.crc32(text.encode()), _EXCERPT_WORDS)
    start %= len(words)
    return " ".join(word[:32] for word in words[start : start + 1 + extra_words])


def _group_into_families(
    examples: Sequence[tuple[_NgramProfile, str]],
    known_families: Mapping[str, Sequence[str]],
    min_similarity: float,
) -> list[tuple[str, ...]]:
    """Group the examples' languages into families, measuring similarity by the Bhattacharyya coefficient."""
    frequencies = {
        language: np.zeros(_BIAS + 1)
        for language in sorted({label for _, label in examples})
    }
    for (features, values), language in examples:
        frequencies[language][features] += values.astype(float) ** 2
    sqrt_frequencies = {
        language: np.sqrt(sums[:_BIAS] / sums[:_BIAS].sum())
        for language, sums in frequencies.items()
    }

    family_by_language = {
        language: set(members)
        for members in known_families.values()
        for language in members
    }
    groups = {
        language: family_by_language.get(language, {language}) & set(sqrt_frequencies)
        for language in sqrt_frequencies
    }
    for language in (
        language for language in sqrt_frequencies if language not in family_by_language
    ):
        similarities = (
            (sqrt_frequencies[language] @ vector, other)
            for other, vector in sqrt_frequencies.items()
            if other != language
        )
        similarity, nearest = max(similarities, default=(0.0, language))
        if similarity >= min_similarity:
            merged = groups[language] | groups[nearest]
            groups.update(dict.fromkeys(merged, merged))
    return sorted({tuple(sorted(group)) for group in groups.values()})


def _build_profile(text: str) -> _NgramProfile | None:
    """Build a profile from all n-grams that contain a letter, treating non-letters as spaces."""
    padded = f" {text.lower()} "
    counts = sum(
        np.bincount(
            _hash_ngrams(padded[start : start + _CHUNK_SIZE + _MAX_NGRAM_LENGTH - 1]),
            minlength=_BIAS + 1,
        )
        for start in range(0, len(padded), _CHUNK_SIZE)
    )
    counts[_BIAS] = total = counts.sum()
    if not total:
        return None
    features = np.flatnonzero(counts > 0)
    return _NgramProfile(features, np.sqrt(counts[features] / total).astype(np.float32))


def _hash_ngrams(chunk: str) -> np.ndarray:
    code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
    is_letter = np.char.isalpha(code_points.view("<U1"))
    code_points = np.where(is_letter, code_points, np.uint32(ord(" ")))
    hashes = np.zeros_like(code_points)
    has_letter = np.zeros_like(is_letter)
    ngram_hashes = []
    for offset in range(min(_MAX_NGRAM_LENGTH, len(code_points))):
        count = len(code_points) - offset
        hashes = (hashes[:count] + code_points[offset:]) * _HASH_MULTIPLIER
        has_letter = has_letter[:count] | is_letter[offset:]
        ngram_hashes.append(hashes[:_CHUNK_SIZE][has_letter[:_CHUNK_SIZE]])
    return np.concatenate(ngram_hashes) >> np.uint32(32 - _FEATURE_BITS)


def _margin(weights: np.ndarray, profile: _NgramProfile) -> float:
    return float(weights.take(profile.features) @ profile.values)


def _confidence(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(_LOG_ODDS_PER_MARGIN * margin / 2)


def _fit_linear_svm(
    examples: Sequence[tuple[_NgramProfile, int]], cost: float
) -> np.ndarray:
    """Fit hinge-loss SVM weights by dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(_BIAS + 1, np.float32)
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    active_indices: list[int] = []
    for epoch in range(_EPOCHS):
        is_full_pass = epoch % _EPOCHS_PER_FULL_PASS == 0
        max_step = 0.0
        indices = rng.permutation(
            len(examples) if is_full_pass else active_indices
        ).tolist()
        active_indices = []
        for index in indices:
            (features, values), sign = examples[index]
            values = values.astype(np.float32)
            margin_violation = 1 - sign * _margin(
                weights, _NgramProfile(features, values)
            )
            step = (
                min(
                    max(duals[index] + margin_violation / float(values @ values), 0.0),
                    cost,
                )
                - duals[index]
            )
            if step:
                duals[index] += step
                weights[features] += sign * step * values
                max_step = max(max_step, abs(step))
                active_indices.append(index)
        if is_full_pass and max_step < _TOLERANCE:
            break
    return weights
