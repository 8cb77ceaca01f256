"""Detect benchmark items in a corpus, including copies with changed numbers, names or units.

Both sides are split into token windows, literal and templated (see :mod:`cartloom.llm.templates`), and joined
on the window hash. A size-capped Bloom filter drops nearly all corpus windows before the shuffle. It has no
false negatives, so it never changes the result, regardless of benchmark size. Texts with the same hits at the
same relative positions are deduplicated before the join, which keeps widely repeated passages cheap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    expr,
    flatten,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from cartloom.llm.joins import unique_column_name, join_lookup
from cartloom.llm.templates import WINDOWS_SCHEMA, Templates
from cartloom.llm.texts import chunk_slices, map_texts, coalesce_text, text_digest
from cartloom.staging import StagedFrame, checkpoint, lookup, stage

FILTER_BITS_PER_WINDOW = 256
MAX_FILTER_BITS = 2**27


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a text contains a benchmark item.

    Matching runs of ``window`` tokens must cover ``min_tokens`` or ``min_share`` of the item's tokens. In a
    template, a multi-token value occupies a single window position, so "Tom" can match "Mary Ann".
    An item shorter than a window must match in full. An item with fewer than ``min_item_tokens`` positions,
    including arithmetic operators, is indistinguishable from ordinary prose, so it must also span one or more
    complete lines or sentences. Template-only matches count if their slot bindings are consistent: within a
    passage, the item's values must map one-to-one to the text's values for at least ``min_consistency`` of the
    value pairs.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.7
    min_item_tokens: int = 5
    min_consistency: float = 0.8


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Annotate documents with their matches in a benchmark (``item_id``, ``text``), ignoring case and punctuation.

    - ``contaminated``, ``n_items``: whether any items matched, and how many.
    - ``item_id``: the item with the most ``matched_tokens``; ties go to the smallest id.
    - ``reparameterised``: whether some of those tokens match only with different slot values.
    - ``first_token``, ``last_token``: the zero-based span of that item's matches in the text.

    Clean documents get false, zero and nulls. Texts are searched in full, and null or empty texts are clean.
    Results depend only on the text, so null ids and duplicate rows pass through. Duplicate items count once,
    items without text are ignored, and an empty benchmark leaves every document clean.
    """

    def build_columns(match: Column) -> dict[str, Column]:
        summary = {
            "contaminated": match.isNotNull(),
            "n_items": coalesce(match["n_items"], lit(0)),
        }
        item = {
            name: match[name]
            for name in ("item_id", "matched_tokens", "reparameterised")
        }
        return (
            summary
            | item
            | {
                name: match["origin"] + match[name]
                for name in ("first_token", "last_token")
            }
        )

    return join_lookup(
        docs,
        _find_contaminated_texts(docs, benchmark, config),
        {"text_digest": text_digest()},
        build_columns,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, leaving the rest unchanged."""
    contaminated = _find_contaminated_texts(docs, benchmark, config)
    clean_col = unique_column_name(docs, "clean")
    flagged = join_lookup(
        docs,
        contaminated,
        {"text_digest": text_digest()},
        lambda match: {clean_col: match.isNull()},
    )
    return flagged.filter(col(clean_col)).drop(clean_col)


def _find_contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> StagedFrame:
    """Return one row per contaminated ``text_digest``, with its best match and that span relative to ``origin``."""
    items = benchmark.select("item_id", coalesce_text().alias("text")).distinct()
    n_steps = explode(
        map_texts(lambda texts: Templates.of(texts).n_steps(), "array<bigint>")
    ).alias("n_steps")
    item_width = least("n_steps", lit(config.window))
    width_rows = items.select(n_steps).select(item_width).distinct().collect()
    widths = sorted(width for (width,) in width_rows if width)
    floor = min(config.min_item_tokens, config.window)
    hashed_items = items.withColumn("wording", xxhash64("text"))
    item_windows = _extract_windows(
        hashed_items, widths, lambda keys: np.arange(len(keys)), floor
    )
    index = stage(item_windows.filter(col("width") == item_width))

    texts = docs.select(
        text_digest().alias("text_digest"), coalesce_text().alias("text")
    )
    windows = _extract_windows(texts, widths, _build_bloom_filter(index), floor)
    hits = checkpoint(
        _normalize_hits(
            windows.join(index.lookup(index.frame.select("key")), "key", "semi")
        )
    )
    pairs = (
        hits.drop("text_digest", "origin")
        .distinct()
        .join(index.lookup(), ["key", "width"])
    )

    matches = _find_covered_items(pairs, config)
    best = F.min(
        struct(
            (-col("matched_tokens")).alias("rank"),
            *matches.drop("arrangement", "wording").columns,
        )
    )
    # An item can match at several window widths, so count it only once.
    n_items = count_distinct(struct("item_id", "wording"))
    best_matches = matches.groupBy("arrangement").agg(
        n_items.alias("n_items"), best.alias("best")
    )
    arrangements = hits.select("text_digest", "arrangement", "origin").distinct()
    return stage(
        arrangements.join(lookup(best_matches), "arrangement").select(
            "text_digest", "origin", "n_items", "best.*"
        )
    )


def _normalize_hits(hits: DataFrame) -> DataFrame:
    """Make each distinct text's hit positions relative to its first hit (``origin``) and hash them as ``arrangement``."""
    text_window = Window.partitionBy("text_digest")
    is_templated = size("fillers") > 0
    origin = F.min("start").over(text_window)
    first_step = when(
        is_templated, F.min(when(is_templated, col("step"))).over(text_window)
    ).otherwise(origin)
    offsets = {
        "position": col("step") - first_step,
        "first_token": col("start") - origin,
        "last_token": col("stop") - 1 - origin,
    }
    return (
        hits.select(
            "text_digest",
            "key",
            "width",
            "step",
            "start",
            "stop",
            col("slots").alias("fillers"),
        )
        .distinct()
        .withColumns({"origin": origin, **offsets})
        .withColumn(
            "arrangement",
            bit_xor(xxhash64("key", *offsets, "fillers")).over(text_window),
        )
        .drop("step", "start", "stop")
    )


def _extract_windows(
    texts: DataFrame,
    widths: Sequence[int],
    key_filter: Callable[[np.ndarray], np.ndarray],
    floor: int,
) -> DataFrame:
    """Return one row per window of ``text`` that passes ``key_filter``, keeping the source row's other columns."""
    passthrough = texts.drop("text")
    columns = passthrough.columns

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in chunk_slices(batch["text"])
        ):
            for windows in Templates.of(rows["text"]).windows(
                widths, key_filter, floor
            ):
                row_indices = windows.pop("owner")
                yield pa.record_batch(
                    {name: rows[name].take(row_indices) for name in columns} | windows
                )

    return texts.mapInArrow(
        extract_batches, f"{passthrough.schema.toDDL()}, {WINDOWS_SCHEMA}"
    )


def _build_bloom_filter(index: StagedFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast a Bloom filter on ``key`` (at most 16 MiB) and return a function from hashes to candidate indices."""
    n_bits = min(
        1 << (FILTER_BITS_PER_WINDOW * max(index.n_rows, 1)).bit_length(),
        MAX_FILTER_BITS,
    )
    shifts = (8, 36)
    bits = array(
        *(shiftrightunsigned("key", shift).bitwiseAND(n_bits - 1) for shift in shifts)
    )
    nonzero_words = (
        index.frame.select(explode(bits).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64))) AS value"))
        .toArrow()
    )
    words = np.zeros(n_bits // 64, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["value"].to_numpy()
    broadcast_words = index.frame.sparkSession.sparkContext.broadcast(words)

    def is_set(keys: np.ndarray, shift: int) -> np.ndarray:
        bit = (keys.view(np.int64) >> shift) & (n_bits - 1)
        return (broadcast_words.value[bit >> 6] >> (bit & 63)) & 1 == 1

    def find_candidates(keys: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(is_set(keys, shifts[0]))
        return candidates[is_set(keys[candidates], shifts[1])]

    return find_candidates


def _find_covered_items(hits: DataFrame, config: MatchConfig) -> DataFrame:
    """Aggregate matching window pairs and return the items whose consistent passages meet the coverage threshold.

    A passage groups one item's hits at one offset in a text, so the collected arrays are bounded by item length.
    """
    group_keys = ["arrangement", "item_id", "wording", "n_tokens", "width"]
    offset = col("position") - col("step")
    is_templated = size("slots") > 0
    span = [
        F.min("first_token").alias("first_token"),
        F.max("last_token").alias("last_token"),
    ]
    passages = hits.groupBy(
        *group_keys, "strict", offset.alias("offset"), is_templated.alias("templated")
    ).agg(
        collect_set(struct("start", "stop")).alias("runs"),
        array_distinct(flatten(collect_set(arrays_zip("slots", "fillers")))).alias(
            "bindings"
        ),
        *span,
    )
    n_values = least(
        *(size(array_distinct(col("bindings")[side])) for side in ("slots", "fillers"))
    )
    consistent = passages.filter(n_values >= config.min_consistency * size("bindings"))

    runs = transform("runs", lambda run: sequence(run["start"], run["stop"] - 1))
    tokens = consistent.withColumn("token", explode(array_distinct(flatten(runs))))
    coverage = tokens.groupBy(*group_keys).agg(
        size(collect_set("token")).cast("long").alias("matched_tokens"),
        size(collect_set(when(~col("templated"), col("token")))).alias(
            "literal_tokens"
        ),
        *span,
    )
    threshold = least(lit(config.min_tokens), config.min_share * col("n_tokens"))
    reparameterised = (col("literal_tokens") < col("matched_tokens")).alias(
        "reparameterised"
    )
    return coverage.filter(col("matched_tokens") >= threshold).select(
        "arrangement",
        "item_id",
        "wording",
        "matched_tokens",
        reparameterised,
        "first_token",
        "last_token",
    )
