"""Quality filtering with two heuristic rules, followed by gradient-boosted trees over document statistics."""

import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from forecourt.llm.labelled import sample_training_documents
from forecourt.llm.texts import apply_text_udf, encode_utf8
from forecourt.llm.trees import Forest, fit_boosted_trees, sigmoid

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_top_word",
    "n_capitals",
    "n_digits",
    "n_exclamations",
    "n_stops",
)

# Each feature is (numerator, optional denominator, monotonic constraint): 1 is increasing, -1 decreasing and
# 0 unconstrained. The constraints keep predictions sensible for documents outside the training distribution.
FEATURES = (
    ("n_words", None, 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_stops", "n_words", 0),
    ("n_distinct_words", "n_words", 1),
    ("n_symbols", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_top_word", "n_words", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_exclamations", "n_words", -1),
)

_WINDOW_WORDS = 8
_CHAR_CLASSES = (
    b"#*$%&|<>",
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b"!",
    b".,",
)
# One byte membership mask per character class. The last mask matches the leading bytes of non-whitespace code points.
_BYTE_CLASSES = np.array(
    [[byte in char_class for byte in range(256)] for char_class in _CHAR_CLASSES]
    + [[not bytes([byte]).isspace() and byte >> 6 != 2 for byte in range(256)]],
    np.int64,
)


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[shift:] for shift in range(_WINDOW_WORDS))))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(ngram_counts.__getitem__, ngrams), np.int64) > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(_WINDOW_WORDS)))


def _counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_freqs = Counter(words).values()
    n_symbols, *class_counts, word_chars = (
        _BYTE_CLASSES @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    ).tolist()
    repeat_counts = len(lines) - len(set(lines)), _count_repeated_words(words)
    return (
        len(words),
        word_chars,
        n_symbols,
        *repeat_counts,
        len(lines),
        len(word_freqs),
        max(word_freqs, default=0),
        *class_counts,
    )


def text_counts(text: Column | str) -> Column:
    """Return a struct of ``COUNT_COLUMNS`` for the full text. All counts are 0 for null or empty text.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words covered
    by any repeated 8-gram, including its first occurrence.
    """
    return apply_text_udf(
        _counts, text, ", ".join(f"{name} long" for name in COUNT_COLUMNS), decode=False
    )


def _build_features(counts: np.ndarray) -> np.ndarray:
    columns = dict(zip(COUNT_COLUMNS, counts.reshape(-1, len(COUNT_COLUMNS)).T))
    return np.column_stack(
        [
            columns[numer] / np.maximum(columns.get(denom, 1), 1)
            for numer, denom, _ in FEATURES
        ]
    )


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> Forest:
    """Fit a model of ``labels.quality`` on at most ``max_rows`` documents, collecting only their counts to the driver.

    If there are no labels, the model predicts a quality of 0.5 for every document.
    """
    sample = sample_training_documents(
        documents, labels, "quality", max_rows
    ).withColumn("counts", text_counts("text"))
    table = (
        sample.select("label", "counts.*")
        .distinct()
        .orderBy("label", *COUNT_COLUMNS)
        .limit(max_rows)
        .toArrow()
    )
    rows = np.column_stack([column.to_numpy() for column in table.columns])
    return fit_boosted_trees(
        _build_features(rows[:, 1:]),
        rows[:, 0],
        [constraint for _, _, constraint in FEATURES],
    )


def score_quality(
    documents: DataFrame,
    model: Forest,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_quality: float = 0.5,
) -> DataFrame:
    """Add ``COUNT_COLUMNS``, a ``quality`` score in [0, 1], ``base_failed`` and ``kept``, based on the full ``text``.

    A document fails the base rules if it has too few words (including null or empty text) or too many repeated words.
    ``kept`` is true if it passes them and scores at least ``min_quality``. Rows are scored independently and none are
    dropped. Input columns are preserved unless a new column of the same name overwrites them.
    """
    fields = [
        *(pa.field(name, pa.int64()) for name in COUNT_COLUMNS),
        pa.field("quality", pa.float64()),
    ]

    @F.arrow_udf(from_arrow_type(pa.struct(fields)))
    def count_and_score(texts: pa.Array) -> pa.Array:
        counts = np.array([_counts(text.as_py()) for text in texts], np.int64).reshape(
            -1, len(COUNT_COLUMNS)
        )
        return pa.StructArray.from_arrays(
            [*counts.T.copy(), sigmoid(model.predict(_build_features(counts)))],
            fields=fields,
        )

    stats = count_and_score(encode_utf8("text"))
    base_failed = (stats.n_words < min_words) | (
        100 * stats.n_repeat_words > max_repeat_percent * stats.n_words
    )
    flags = {
        "base_failed": base_failed,
        "kept": ~base_failed & (stats.quality >= min_quality),
    }
    return documents.withColumns(
        {field.name: stats[field.name] for field in fields} | flags
    )
