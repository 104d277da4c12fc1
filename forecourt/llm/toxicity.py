"""Score toxicity with a weighted lexicon, and train the lexicon on labelled documents."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.folding import fold, normalize_words
from forecourt.llm.labelled import sample_training_documents
from forecourt.llm.texts import apply_text_udf
from forecourt.llm.trees import sigmoid
from forecourt.workspace import materialize

# Benign English phrases containing words that are insults in other contexts.
ALLOWED_PHRASES = (
    "trash can",
    "trash bag",
    "trash bin",
    "trash collection",
    "take out the trash",
    "garbage can",
    "garbage collect*",
    "pond scum",
    "soap scum",
    "clown fish",
    "circus clown",
    "idiot proof",
    "fool proof",
    "april fool*",
    "dumb waiter",
    "jerk chicken",
    "knee jerk",
    "guinea pig*",
    "pathetic fallacy",
    "ugly duckling",
)

# Added to the word count when computing matches per 100 words, so a single match does not flag a very short text.
_SMOOTHING_WORDS = 100
_STEM_LENGTHS = range(4, 9)
_MAX_SEARCHES = 3
_SIGNIFICANT_Z_SCORE = 6


@dataclass(frozen=True)
class Lexicon:
    """Words and phrases with their ``weights``. A trailing ``*`` makes a term a prefix match.

    The log odds that a text is toxic are ``bias`` plus its weighted matches per 100 words. Matches inside any of the
    ``exceptions`` are ignored.
    """

    weights: Mapping[str, float]
    bias: float = -4.0
    exceptions: Sequence[str] = ALLOWED_PHRASES


class _Matcher:
    """Aho-Corasick matcher that finds all terms and exceptions in a single pass over the normalized text."""

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str]):
        self._automaton = ahocorasick.Automaton()
        for term_id, term in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            if normalized := fold(term):
                pattern = f" {normalized}" if term.endswith("*") else f" {normalized} "
                self._automaton.add_word(
                    pattern, (term_id, len(pattern), len(normalized))
                )
        self._automaton.make_automaton()

    def densities(self, text: str) -> list[tuple[int, float]]:
        """Return the index of each matched term with its smoothed frequency per 100 words."""
        words = normalize_words(text)
        matches = (
            self._automaton.iter(f" {' '.join(words)} ") if len(self._automaton) else ()
        )
        spans = [
            (end - pattern_len, end - pattern_len + term_len, term_id)
            for end, (term_id, pattern_len, term_len) in matches
        ]
        allowed = sorted(
            (start, end) for start, end, term_id in spans if term_id is None
        )
        max_end = [-1, *accumulate((end for _, end in allowed), max)]
        counts = Counter(
            term_id
            for start, end, term_id in spans
            if max_end[bisect_left(allowed, (start + 1,))] < end
        )
        return [
            (term_id, 100 * count / (len(words) + _SMOOTHING_WORDS))
            for term_id, count in counts.items()
        ]


def toxicity(text: Column | str, lexicon: Lexicon) -> Column:
    """Return the probability that the full text is toxic. Null or empty text is scored as having no matches."""
    matcher = _Matcher(list(lexicon.weights), lexicon.exceptions)
    weights = list(lexicon.weights.values())
    bias = lexicon.bias

    def lexicon_score(document: str) -> float:
        return sigmoid(
            bias
            + sum(
                weights[term_id] * density
                for term_id, density in matcher.densities(document)
            )
        )

    return apply_text_udf(lexicon_score, text, "double")


def drop_toxic(
    documents: DataFrame, lexicon: Lexicon, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose ``text`` scores below the threshold. Each row is scored independently, including duplicates."""
    return documents.filter(toxicity("text", lexicon) < threshold)


def _select_candidate_terms(
    sample: DataFrame, toxic_rate: float, limit: int
) -> dict[str, float]:
    """Return the words and prefixes most strongly associated with toxic texts, with their z-scores."""
    doc_words = sample.select(
        "label", F.explode(F.array_distinct(F.split("text", " "))).alias("word")
    ).filter("word != ''")
    word_counts = doc_words.groupBy("word").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("uses")
    )
    stems = [
        F.when(F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("*")))
        for n in _STEM_LENGTHS
    ]
    terms = word_counts.select(
        F.explode(F.array("word", *stems)).alias("term"), "toxic", "uses"
    ).dropna()
    n_toxic, n_total = F.sum("toxic"), F.sum("uses")
    z_score = (n_toxic - n_total * toxic_rate) / F.sqrt(
        n_total * toxic_rate * (1 - toxic_rate)
    )
    scored = terms.groupBy("term").agg(
        F.when((n_toxic >= 2) & (2 * n_toxic > n_total), z_score).alias("z")
    )
    return dict(scored.filter("z > 0").orderBy(F.desc("z"), "term").take(limit))


def _fit_weights(
    labels: np.ndarray,
    row_ids: np.ndarray,
    term_ids: np.ndarray,
    densities: np.ndarray,
    costs: np.ndarray,
) -> tuple[np.ndarray, float, np.ndarray]:
    """Fit logistic regression on sparse term densities; return non-negative weights, bias and per-text log odds.

    An elastic net penalty gives zero weight to words that merely co-occur with insults.
    """
    order = np.lexsort((row_ids, term_ids))
    offsets = np.searchsorted(term_ids[order], np.arange(1, len(costs)))
    columns = list(
        zip(np.split(row_ids[order], offsets), np.split(densities[order], offsets))
    )
    weights = np.zeros(len(costs))
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), bias)
    for iteration in range(60):
        for term_id in (
            np.flatnonzero(weights)
            if iteration % 10
            else np.argsort(costs, kind="stable")
        ):
            rows, density = columns[term_id]
            probs = sigmoid(log_odds[rows])
            gradient = density @ (probs - labels[rows]) + costs[term_id] * (
                1 + weights[term_id]
            )
            hessian = density**2 @ (probs * (1 - probs)) + costs[term_id]
            step = min(1.0, max(-1.0, -weights[term_id], -gradient / hessian))
            weights[term_id] += step
            log_odds[rows] += step * density
        probs = sigmoid(log_odds)
        # A toxic pseudo-observation with no matches keeps the bias finite when the classes are perfectly separable.
        step = np.clip(
            ((labels - probs).sum() + 1) / (probs @ (1 - probs) + 1), -1.0, 1.0
        )
        bias, log_odds = bias + step, log_odds + step
    return weights, float(bias), log_odds


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = ALLOWED_PHRASES,
    max_rows: int = 20_000,
    max_terms: int = 1000,
) -> Lexicon:
    """Learn terms and weights for ``labels.toxic`` from at most ``max_rows`` documents outside the holdout set.

    Spark counts the sample's words and selects ``max_terms`` candidates; only their matches are collected. If the limit
    excludes significant terms, e.g. because near-duplicates dominate, more are selected from the false negatives. Exact
    duplicates count once. Unless both classes are present, the lexicon is empty and rejects nothing.
    """
    normalized = sample_training_documents(documents, labels, "toxic", max_rows).select(
        "label", apply_text_udf(fold, "text", "string")
    )
    sample = (
        normalized.toDF("label", "text")
        .distinct()
        .withColumn("key", F.xxhash64("label", "text"))
    )
    sample = materialize(sample, "toxicity-sample")
    n_toxic, n_non_toxic = sample.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()

    lexicon, z_scores, search_sample = Lexicon({}, exceptions=exceptions), {}, sample
    for _ in range(_MAX_SEARCHES if n_toxic and n_non_toxic else 0):
        candidates = _select_candidate_terms(
            search_sample, n_toxic / (n_toxic + n_non_toxic), max_terms
        )
        if candidates.keys() <= z_scores.keys():
            break
        z_scores = candidates | z_scores
        densities = apply_text_udf(
            _Matcher(list(z_scores), exceptions).densities,
            "text",
            "array<struct<term: int, n: double>>",
        )
        table = (
            sample.select("key", "label", densities.alias("hits"))
            .toArrow()
            .sort_by("key")
        )
        is_toxic, matches = table["label"].to_numpy(), table["hits"].combine_chunks()
        coo_arrays = [
            column.to_numpy()
            for column in (matches.value_parent_indices(), *matches.flatten().flatten())
        ]
        weights, bias, log_odds = _fit_weights(
            is_toxic, *coo_arrays, costs=2 / np.array([*z_scores.values()]) ** 2
        )
        lexicon = Lexicon(
            {
                term: weight
                for term, weight in zip(z_scores, weights.tolist())
                if weight
            },
            bias,
            exceptions,
        )

        false_negatives = (
            table["key"].to_numpy()[(is_toxic == 1) & (log_odds < 0)].tolist()
        )
        if (
            len(false_negatives) < 2
            or len(candidates) < max_terms
            or min(candidates.values()) < _SIGNIFICANT_Z_SCORE
        ):
            break
        search_sample = sample.filter(
            (F.col("label") == 0) | F.col("key").isin(false_negatives)
        )
    return lexicon
