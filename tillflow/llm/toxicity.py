"""Lexicon-based toxicity scoring, using Aho-Corasick matching on normalised text.

Normalisation reverses common obfuscations: mixed case, homoglyphs, leetspeak, invisible characters,
repeated characters and spaced-out letters. Matches inside an exception phrase are ignored. The weights of
the remaining matches are summed, normalised by a square root of the text length, and treated as log odds.
"""

import math
import re
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, islice

import ahocorasick
import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, log, xxhash64

from tillflow.llm.batches import decode_utf8, map_partitions, map_values, to_utf8_bytes
from tillflow.llm.tables import balanced_sample
from tillflow.storage import Scratch

# Maps each Latin letter to its Cyrillic, Greek, Armenian and phonetic homoglyphs and its leetspeak substitutes.
# An uppercase letter is listed only if it looks different from its lowercase form. The digit 1 can replace both
# i and l, so those two letters normalise to the same character.
HOMOGLYPHS = {
    "a": "аαɑ4@",
    "b": "вβ8",
    "c": "с",
    "d": "ԁ",
    "e": "еε3€",
    "g": "ɡ9",
    "h": "нһΗհ",
    "i": "іӏιıl1",
    "j": "ј",
    "k": "кκ",
    "m": "мΜ",
    "n": "ηΝո",
    "o": "оοօ0",
    "p": "рρ",
    "q": "ԛ",
    "s": "ѕ5$",
    "t": "тτ7",
    "u": "υս",
    "v": "ѵν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уΥ",
    "z": "Ζ",
}

# Common English insults, and harmless phrases that contain one. A trailing * matches any suffix.
INSULTS = (
    "asshole*",
    "bastard*",
    "bitch*",
    "cretin*",
    "dimwit*",
    "dumbass*",
    "fuck*",
    "halfwit*",
    "idiot*",
    "imbecile*",
    "jackass*",
    "kill yourself",
    "loser",
    "losers",
    "moron*",
    "scum",
    "scumbag*",
    "stupid",
)
HARMLESS_PHRASES = (
    "bastard file",
    "bastard sword",
    "clown fish",
    "idiot proof",
    "idiot savant",
    "keep it simple stupid",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
    "winners and losers",
)

_INNER_EXCLAMATION_PATTERN = re.compile(r"!(?<=\w!)(?=\w)")
# Four or more single letters joined by the same separator. Matching starts at the first separator for speed.
_SPELLED_OUT_PATTERN = re.compile(
    r"([-.* ]){0}\1(?<={0}...)(?<!{0}....)(?:{0}\1)+{0}(?!{0})".format(r"[\w@$]")
)
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1\1+")
_STEM_LENGTHS = range(4, 9)
# Length normalisation has little effect on texts up to roughly this many words.
_SHORT_TEXT_WORDS = 100
_TEXTS_PER_BATCH = 1000
_SPARSITY = 0.5
_STIFFNESS = 0.02
_FIT_STEPS = 2000
_LEAST_GAIN = 0.002


@dataclass(frozen=True)
class Lexicon:
    """Log-odds weights for words, phrases and stems (ending in *), plus exception phrases."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = HARMLESS_PHRASES
    bias: float = -4.0


SEED_LEXICON = Lexicon(dict.fromkeys(INSULTS, 4.0))


class _CharFoldingTable(dict):
    """A `str.translate` table that lazily computes and caches each character's normalised form."""

    def __init__(self) -> None:
        super().__init__(
            {
                ord(glyph): letter
                for letter, glyphs in HOMOGLYPHS.items()
                for glyph in glyphs
            }
        )

    def __missing__(self, code_point: int) -> str | None:
        category = unicodedata.category(chr(code_point))
        lowercase = chr(code_point).lower()[0]
        letter = self.get(ord(lowercase), lowercase)
        self[code_point] = (
            None
            if category in ("Cf", "Mn")
            else letter if category[0] in "LMN" else " "
        )
        return self[code_point]

    def words(self, text: str) -> list[str]:
        joined = _SPELLED_OUT_PATTERN.sub(
            lambda match: match[0][1::2], unicodedata.normalize("NFKC", text)
        )
        return _REPEATED_CHAR_PATTERN.sub(
            r"\1", _INNER_EXCLAMATION_PATTERN.sub("i", joined).translate(self)
        ).split()

    def terms(self, text: str) -> set[str]:
        """Return the distinct normalised words in `text` and their stems."""
        words = set(self.words(text))
        return words | {
            word[:length] + "*"
            for length in _STEM_LENGTHS
            for word in words
            if len(word) > length
        }


class _LexiconMatcher:
    """Finds all terms and exception phrases in one pass over a text."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]):
        self._folding = _CharFoldingTable()
        self._automaton = ahocorasick.Automaton()
        for term_id, term in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            if words := self._folding.words(term):
                pattern = " " + " ".join(words) + ("" if term.endswith("*") else " ")
                self._automaton.add_word(pattern, (term_id, len(pattern)))
        self._automaton.make_automaton()

    def evidence(self, text: str) -> dict[int, float]:
        """Return length-normalised match counts by term id, excluding matches inside exception phrases."""
        words = self._folding.words(text)
        counts = Counter(
            term_id for _, _, term_id in self._matches(f" {' '.join(words)} ")
        )
        length_norm = math.sqrt(1 + len(words) / _SHORT_TEXT_WORDS)
        return {term_id: count / length_norm for term_id, count in counts.items()}

    def phrases(self, text: str) -> set[str]:
        """Return the phrases formed by extending each match with either the previous or the next word."""
        padded = f" {' '.join(self._folding.words(text))} "
        contexts = set()
        for start, end, _ in self._matches(padded):
            word_end = padded.index(" ", end)
            if start:
                contexts.add(padded[padded.rindex(" ", 0, start) + 1 : word_end])
            if word_end + 1 < len(padded):
                contexts.add(padded[start + 1 : padded.index(" ", word_end + 1)])
        return contexts

    def _matches(self, padded: str) -> list[tuple[int, int, int]]:
        """Return (start, inclusive end, term id) for each match not contained in an exception phrase."""
        if not len(self._automaton):
            return []
        matches = [
            (end - length + 1, end, term_id)
            for end, (term_id, length) in self._automaton.iter(padded)
        ]
        exception_spans = sorted(
            (start, end) for start, end, term_id in matches if term_id is None
        )
        starts = [start for start, _ in exception_spans]
        max_ends = [-1, *accumulate((end for _, end in exception_spans), max)]
        return [
            (start, end, term_id)
            for start, end, term_id in matches
            if max_ends[bisect_right(starts, start)] < end
        ]


def score_toxicity(docs: DataFrame, lexicon: Lexicon = SEED_LEXICON) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, computed only from each row's full `text`. Requires no shuffle.

    Texts with no matches, including null and empty ones, get the baseline score set by the lexicon's bias.
    """
    return docs.withColumn("score", _toxicity_score(lexicon))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = SEED_LEXICON, threshold: float = 0.3
) -> DataFrame:
    """Return the rows of `docs` with a toxicity score below `threshold`."""
    return docs.filter(_toxicity_score(lexicon) < threshold)


def _toxicity_score(lexicon: Lexicon) -> Column:
    matcher = _LexiconMatcher(lexicon.weights, lexicon.exceptions)
    weights = list(lexicon.weights.values())

    def score_text(text: bytes) -> float:
        features = matcher.evidence(decode_utf8(text))
        return float(
            _sigmoid(
                lexicon.bias
                + sum(weights[term_id] * value for term_id, value in features.items())
            )
        )

    return map_values(to_utf8_bytes("text"), score_text, "double")


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon = SEED_LEXICON,
    max_examples: int = 20_000,
    max_terms: int = 2000,
) -> Lexicon:
    """Extend and reweight `seed` using up to `max_examples` documents with a 0/1 `toxic` label in `labels`.

    The `max_terms` words and stems most associated with toxic examples become candidates, and a sparse
    logistic regression drops the redundant ones. If a candidate is benign next to a particular word, the
    pair is added as an exception phrase. Null labels and ids are ignored, and duplicate texts count once.
    Returns `seed` unchanged if either class has no examples.
    """
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).alias("toxic")
    ).dropna()
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = balanced_sample(matched_labels, "doc_id", "toxic", max_examples)
    texts = docs.select("doc_id", to_utf8_bytes("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    with Scratch() as scratch:
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        examples = scratch.table(
            texts.select("toxic", "population", "text")
            .distinct()
            .repartition(parallelism)
        )
        classes = {
            row.toxic: row
            for row in examples.groupBy("toxic", "population").count().collect()
        }
        if len(classes) < 2:
            return seed
        examples = examples.select("toxic", "text")
        lift = (col("toxic") / classes[True]["count"]) / (
            (col("clean") + 0.5) / (classes[False]["count"] + 1)
        )
        candidates = _select_toxic_terms(examples, lift, max_terms)
        terms = list(
            dict.fromkeys(
                [
                    *(term for term in candidates if term not in seed.weights),
                    *seed.weights,
                ]
            )
        )
        phrases = _select_benign_phrases(
            examples, _LexiconMatcher(terms, seed.exceptions), lift, max_terms
        )
        matcher = _LexiconMatcher(terms, [*seed.exceptions, *phrases])

        def extract_features(rows: Iterator[tuple]) -> Iterator[tuple]:
            for row_hash, toxic, text in rows:
                features = matcher.evidence(decode_utf8(text))
                yield row_hash, toxic, list(features), list(features.values())

        hashed = examples.select(xxhash64("toxic", "text"), "toxic", "text")
        matches = map_partitions(
            hashed,
            extract_features,
            "draw long, toxic boolean, terms array<int>, values array<double>",
        )
        training_data = (
            matches.orderBy("draw").limit(max_examples).toArrow().combine_chunks()
        )

    weights, bias = _fit_logistic_regression(
        pc.list_parent_indices(training_data["terms"]).to_numpy(),
        pc.list_flatten(training_data["terms"]).to_numpy(),
        pc.list_flatten(training_data["values"]).to_numpy(),
        training_data["toxic"].to_numpy(),
        np.array([seed.weights.get(term, 0.0) for term in terms]),
    )
    # The sample is class-balanced, so correct the bias to match the class prior of the full labelled set.
    bias += math.log(classes[True].population / classes[True]["count"])
    bias -= math.log(classes[False].population / classes[False]["count"])
    term_weights = {
        term: float(weight) for term, weight in zip(terms, weights) if weight > 0
    }
    return Lexicon(
        term_weights,
        (
            *seed.exceptions,
            *filter(_LexiconMatcher(term_weights, ()).evidence, phrases),
        ),
        bias,
    )


def _select_toxic_terms(examples: DataFrame, lift: Column, limit: int) -> list[str]:
    """Return the terms most over-represented in toxic texts, ranked by toxic document frequency times log `lift`."""
    candidates = _compute_document_frequencies(
        examples, _CharFoldingTable().terms
    ).filter((col("toxic") >= 2) & (lift >= 4))
    return [
        row.term
        for row in candidates.orderBy(-col("toxic") * log(lift), "term")
        .limit(limit)
        .collect()
    ]


def _select_benign_phrases(
    examples: DataFrame, matcher: _LexiconMatcher, lift: Column, limit: int
) -> list[str]:
    """Return the phrases around matches that occur in several clean texts and at no higher rate in toxic ones."""
    benign = _compute_document_frequencies(examples, matcher.phrases).filter(
        (col("clean") >= 3) & (lift <= 1)
    )
    return [
        row.term for row in benign.orderBy(desc("clean"), "term").limit(limit).collect()
    ]


def _compute_document_frequencies(
    examples: DataFrame, terms_of: Callable[[str], set[str]]
) -> DataFrame:
    """Count the `toxic` and `clean` documents that contain each `term`."""
    counts = map_partitions(
        examples, partial(_count_terms, terms_of), "term string, toxic long, clean long"
    )
    return counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _count_terms(
    terms_of: Callable[[str], set[str]], rows: Iterator[tuple]
) -> Iterator[tuple]:
    while True:
        counts, num_rows = {True: Counter(), False: Counter()}, 0
        for num_rows, (toxic, text) in enumerate(islice(rows, _TEXTS_PER_BATCH), 1):
            counts[toxic].update(terms_of(decode_utf8(text)))
        if not num_rows:
            return
        yield from (
            (term, counts[True][term], counts[False][term])
            for term in {*counts[True], *counts[False]}
        )


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_logistic_regression(
    rows: np.ndarray,
    term_ids: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    prior: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit non-negative logistic regression weights and a bias to a sparse matrix in COO format.

    Uses greedy coordinate descent, updating the weight with the largest gain at each step. New terms
    have an L1 penalty, and a weak L2 penalty shrinks all weights towards `prior`.
    """
    weights, bias = prior.copy(), 0.0
    log_odds = np.bincount(rows, values * weights[term_ids], len(labels)).astype(float)
    for _ in range(_FIT_STEPS):
        probs = _sigmoid(log_odds + bias)
        bias_step = np.clip(
            (labels - probs).sum() / ((probs * (1 - probs)).sum() + 1), -1, 1
        )
        bias += float(bias_step)
        probs = _sigmoid(log_odds + bias)
        penalty = _SPARSITY * (prior == 0) + _STIFFNESS * (weights - prior)
        gradient = (
            np.bincount(term_ids, values * (labels - probs)[rows], len(prior)) - penalty
        )
        hessian_diag = (
            np.bincount(term_ids, values**2 * (probs * (1 - probs))[rows], len(prior))
            + _STIFFNESS
        )
        step = np.clip(gradient / hessian_diag, -np.minimum(weights, 1), 1)
        gain = step * gradient - hessian_diag * step**2 / 2
        if gain.max(initial=0) >= _LEAST_GAIN:
            best_term = gain.argmax()
            weights[best_term] += step[best_term]
            log_odds[rows[term_ids == best_term]] += (
                step[best_term] * values[term_ids == best_term]
            )
        elif abs(bias_step) < _LEAST_GAIN:
            break
    return weights, bias
