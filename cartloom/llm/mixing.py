"""Mix corpus sources to target weights by capped water-filling, using only built-in Spark operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

from cartloom.llm.joins import unique_column_name, join_lookup
from cartloom.llm.texts import coalesce_text, word_count
from cartloom.operators.ranking import with_global_row_number
from cartloom.staging import StagedFrame, checkpoint, stage

MAX_EPOCHS = 3


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = with_global_row_number(
        docs.select("source").distinct(), col("source").asc_nulls_last()
    )
    weights = array(*(lit(float(weight)) for weight in cycle))
    return sources.select(
        "source", weights[((col("place") - 1) % len(cycle)).cast("int")].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size`` in words and ``repeats``, and its source's ``source_size`` and ``target``.

    The budget is ``share`` times the corpus word count, split according to ``weights`` (``source``, ``weight``).
    Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed to the other sources by
    weight. If every source reaches its cap, the mix is smaller than the budget. Each document is repeated once
    per full epoch of its source. For the remaining partial epoch, documents are sampled in seeded random order
    while that brings the source closer to its target, so the error is at most half a document.

    Null is treated as a regular source. Multiple weights for a source are summed, and sources without a positive
    weight are excluded from the mix. A null text has zero words. Rows of a source with duplicate ids are all
    counted and get the same repeat count; rows with a null id are distinguished by their text. The result does
    not depend on row order or partitioning. Empty input returns no rows.
    """
    quotas = _compute_quotas(docs, weights, share, max_epochs, seed)

    def build_plan_columns(quota: Column) -> dict[str, Column]:
        source_cols = {name: quota[name] for name in ("source_size", "target")}
        return {
            "size": word_count(),
            **source_cols,
            "repeats": _repeat_count(quota, seed),
        }

    return join_lookup(docs, quotas, {"source": col("source")}, build_plan_columns)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, with each row repeated unchanged as many times as :func:`plan_mix` specifies."""
    quotas = _compute_quotas(docs, weights, share, max_epochs, seed)
    repeat_col = unique_column_name(docs, "copy")
    planned_df = join_lookup(
        docs,
        quotas,
        {"source": col("source")},
        lambda quota: {repeat_col: _repeat_count(quota, seed)},
    )
    return planned_df.withColumn(
        repeat_col, explode(array_repeat(lit(0), col(repeat_col)))
    ).drop(repeat_col)


def allocate_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add a ``target`` of ``min(cap, level * weight)`` to the sources (``source_size``, ``weight``) by water-filling.

    Each iteration clamps the sources that reach their cap at the current level, then raises the level so that the
    others share the remaining budget. Only two sums are collected to the driver, so this scales to any number
    of sources.
    """
    cap = (max_epochs * col("source_size")).cast("double")
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = level * weight >= cap
        capped_total, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_level = (
            (budget - (capped_total or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(cap, level * weight))
        level = next_level


def _sampling_hash(seed: int) -> Column:
    """Return a seeded hash in [0, 2**63) that determines the sampling order of documents."""
    fallback_key = when(col("doc_id").isNull(), coalesce_text())
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id", fallback_key), 1)


def _repeat_count(quota: Column, seed: int) -> Column:
    return (
        quota["epochs"]
        + when(_sampling_hash(seed) <= quota["last_draw"], 1).otherwise(0)
    ).cast("int")


def _compute_quotas(
    docs: DataFrame, weights: DataFrame, share: float, max_epochs: int, seed: int
) -> StagedFrame:
    """Compute each source's size, target, full ``epochs`` and ``last_draw``, the hash cutoff for one extra repeat."""
    if share < 0 or max_epochs < 1 or max_epochs != int(max_epochs):
        raise ValueError(
            "the share must not be negative, and the most epochs must be a positive integer"
        )
    join_keys = {"source": col("source")}
    doc_sizes = checkpoint(
        docs.select(
            "source", _sampling_hash(seed).alias("draw"), word_count().alias("size")
        )
    )
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    source_weights = stage(
        weights.groupBy("source").agg(F.sum(nanvl("weight", lit(0.0))).alias("weight"))
    )
    sources = join_lookup(
        totals,
        source_weights,
        join_keys,
        lambda row: {"weight": greatest(row["weight"], lit(0.0))},
    )
    sources = stage(sources, words=F.sum("source_size"))

    targets = allocate_targets(
        sources.frame, share * (sources.totals["words"] or 0), max_epochs
    )
    epochs = floor(col("target") / greatest("source_size", lit(1)))
    targets = stage(
        targets.withColumns(
            {"epochs": epochs, "rest": col("target") - epochs * col("source_size")}
        )
    )
    hashed_docs = join_lookup(
        doc_sizes,
        targets,
        join_keys,
        lambda row: {"rest": row["rest"], "n_docs": row["n_docs"]},
    )
    cutoffs = stage(_find_hash_cutoffs(hashed_docs.filter("rest > 0")))
    return stage(
        join_lookup(
            targets.frame,
            cutoffs,
            join_keys,
            lambda row: {"last_draw": row["last_draw"]},
        )
    )


def _find_hash_cutoffs(hashed_docs: DataFrame) -> DataFrame:
    """Find, per source, the hash cutoff at which the cumulative size is closest to the remainder ``rest``.

    The hashes of a source with n documents are split into sqrt(n) range buckets. A running sum over the buckets
    finds the one that reaches the remainder, and a second runs within that bucket, so no task sorts a whole source.
    """

    def preceding_size(order_col: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - col("size")

    bucketed = hashed_docs.withColumn(
        "range", floor(col("draw") / 2.0**63 * ceil(sqrt("n_docs")))
    )
    bucket_sizes = bucketed.groupBy("source", "rest", "range").agg(
        F.sum("size").alias("size")
    )
    bucket_sizes = bucket_sizes.select(
        "source",
        "range",
        "size",
        (col("rest") - preceding_size("range")).alias("missing"),
    )
    cutoff_buckets = stage(bucket_sizes.filter("missing > 0 AND missing <= size"))

    keys = {"source": col("source"), "range": col("range")}
    candidates = join_lookup(
        bucketed, cutoff_buckets, keys, lambda row: {"missing": row["missing"]}
    ).filter("missing IS NOT NULL")
    candidates = candidates.groupBy("source", "missing", "draw").agg(
        F.sum("size").alias("size")
    )
    flagged = candidates.withColumn(
        "taken", preceding_size("draw") + col("size") / 2 < col("missing")
    )
    cutoff = coalesce(F.max(when(col("taken"), col("draw"))), F.min("draw") - 1)
    return flagged.groupBy("source").agg(cutoff.alias("last_draw"))
