"""Quality filtering with two heuristic rules followed by gradient-boosted trees over document statistics.

Words are delimited by ASCII whitespace. Every statistic is computed over the full text.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from cartloom.llm.boosting import BoostedTrees, BoostingConfig, fit_boosted_trees
from cartloom.llm.sampling import sample_by_lowest_hash
from cartloom.llm.texts import (
    Tokens,
    to_list_array,
    to_struct_array,
    map_texts,
    concat_ranges,
    split_words,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_TRAINING_ROWS = 20_000
# Distinct words are counted per block because the type-token ratio of any prose falls as the text gets longer.
BLOCK_WORDS = 100

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
VERDICT_COLUMN_TYPES = {
    "base_failed": "boolean",
    "kept": "boolean",
    "quality_score": "double",
}

# Each feature is a (numerator, denominator) pair of counts from `compute_text_counts`.
FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbols": ("n_symbols", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "capitals": ("n_capital_words", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repetition": ("n_repeat_words", "n_words"),
}
# The score is non-increasing (-1) or non-decreasing (1) in these features, regardless of label noise.
MONOTONIC_CONSTRAINTS = {
    "symbols": -1,
    "non_letters": -1,
    "capitals": -1,
    "distinct_words": 1,
    "duplicate_lines": -1,
    "repetition": -1,
}


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    monotonic: Mapping[str, int] = MONOTONIC_CONSTRAINTS,
    boosting: BoostingConfig = BoostingConfig(),
    seed: int = 0,
) -> BoostedTrees:
    """Train a classifier for ``labels.quality`` (1 good, 0 bad) on at most ``max_rows`` labelled documents.

    The documents with the lowest seeded hash of ``doc_id`` are sampled, and only their features are collected to
    the driver. Labels with a null id, a null value or no matching document are ignored, and multiple labels for
    a document are averaged. Documents are deduplicated by id. With no labels, the model always predicts 0.5.
    """
    if unknown_features := monotonic.keys() - FEATURES.keys():
        raise ValueError(f"no such features: {sorted(unknown_features)}")
    labelled_df = (
        labels.groupBy("doc_id")
        .agg(avg(col("quality").cast("double")).alias("label"))
        .dropna()
    )
    labelled_df = labelled_df.join(docs.select("doc_id").distinct(), "doc_id", "semi")
    sample_df = sample_by_lowest_hash(
        labelled_df.withColumn("draw", xxhash64(lit(seed), "doc_id")), max_rows
    )

    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            build_feature_matrix(compute_text_counts(texts)).ravel(),
            np.full(len(texts), len(FEATURES)),
        )

    training_table = (
        docs.select("doc_id", "text")
        .join(broadcast(sample_df), "doc_id")
        .withColumn("features", map_texts(extract_features, "array<double>"))
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        pc.list_flatten(training_table["features"])
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    constraints = np.array([monotonic.get(name, 0) for name in FEATURES])
    return fit_boosted_trees(
        features, training_table["label"].to_numpy(), constraints, boosting
    )


def score_quality(
    docs: DataFrame, model: BoostedTrees, min_score: float = 0.5
) -> DataFrame:
    """Add text statistics, a quality score and filter flags to each document, in one pass with no shuffle.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols``: the number of ``#*$%&|<>`` characters.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by an 8-gram that occurs more than once.
    - ``base_failed``: whether the document has fewer than 20 words, or more than 30% are in repeated 8-grams.
    - ``quality_score``: the predicted probability that the document is good.
    - ``kept``: whether it passes the base rules and scores at least ``min_score``.

    A null text is treated as empty: all counts are zero and ``kept`` is false. Rows are scored independently, so
    null ids and duplicate rows pass through. Empty input returns no rows.
    """
    quality_struct = _quality_column(model, min_score)
    return docs.withColumns(
        {name: quality_struct[name] for name in [*COUNT_COLUMNS, *VERDICT_COLUMN_TYPES]}
    )


def drop_low_quality(
    docs: DataFrame, model: BoostedTrees, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`score_quality` flags as ``kept``, unchanged."""
    return docs.where(_quality_column(model, min_score)["kept"])


def _quality_column(model: BoostedTrees, min_score: float) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        counts = compute_text_counts(texts)
        n_words = counts["n_words"]
        base_failed = (n_words < MIN_WORDS) | (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        )
        score = model.probability(build_feature_matrix(counts))
        verdicts = {
            "base_failed": base_failed,
            "kept": ~base_failed & (score >= min_score),
            "quality_score": score,
        }
        return to_struct_array(
            {name: counts[name] for name in COUNT_COLUMNS} | verdicts
        )

    field_types = dict.fromkeys(COUNT_COLUMNS, "bigint") | VERDICT_COLUMN_TYPES
    return map_texts(
        score_batch, ", ".join(f"{name} {dtype}" for name, dtype in field_types.items())
    )


def build_feature_matrix(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one row per text and one column per entry of ``FEATURES``."""
    return np.column_stack(
        [counts[num] / np.maximum(counts[denom], 1) for num, denom in FEATURES.values()]
    )


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute exact counts for each text. ``n_distinct_words`` is the sum of the per-block distinct counts."""
    words = split_words(texts)
    lines = Tokens.of(pc.split_pattern(texts, "\n"))
    word_ids = _ids_by_text(words)
    counts = {
        "n_words": words.count(),
        "word_chars": words.total(pc.utf8_length(words.vocabulary)),
        "n_symbols": words.total(
            pc.count_substring_regex(words.vocabulary, r"[#*$%&|<>]")
        ),
        "n_non_letters": words.total(
            pc.count_substring_regex(words.vocabulary, r"[^\pL\pM]")
        ),
        "n_capital_words": words.total(pc.utf8_is_upper(words.vocabulary)),
        "n_distinct_words": words.count(_is_first_occurrence(_ids_by_block(words))),
        "n_repeat_words": words.count(_in_repeated_window(word_ids)),
        "n_lines": lines.count(),
        "n_dup_lines": lines.count(~_is_first_occurrence(_ids_by_text(lines))),
    }
    return {name: values.astype(np.int64) for name, values in counts.items()}


def _ids_by_text(tokens: Tokens) -> np.ndarray:
    """Encode each distinct (text, token) pair as an integer id, in order of first appearance."""
    return pd.factorize(tokens.owners * len(tokens.vocabulary) + tokens.ids)[0]


def _ids_by_block(words: Tokens) -> np.ndarray:
    """Like :func:`_ids_by_text`, but per block of ``BLOCK_WORDS`` words. A text's last block may be shorter."""
    lengths = words.count()
    block_ids = np.cumsum(
        concat_ranges(np.zeros_like(lengths), lengths) % BLOCK_WORDS == 0
    )
    return pd.factorize(block_ids * len(words.vocabulary) + words.ids)[0]


def _is_first_occurrence(ids: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0


def _in_repeated_window(ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a repeated 8-gram. An 8-gram that spans two texts never repeats."""
    ngram_ids = ids
    for half_width in (1, 2, 4):
        ngram_ids = pd.factorize(
            ngram_ids[:-half_width] * len(ids) + ngram_ids[half_width:]
        )[0]
    starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    is_covered = np.zeros(len(ids), bool)
    for offset in range(8):
        is_covered[starts + offset] = True
    return is_covered
