"""Incrementally maintain a corpus's token totals by source, language and tokenizer version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    octet_length,
    raise_error,
    struct,
    when,
    xxhash64,
)

from cartloom.functions.aggregates import sum_columns
from cartloom.llm.texts import coalesce_text
from cartloom.llm.token_counters import TokenCounter
from cartloom.sources.tables import create_empty_table
from cartloom.sources.versions import VersionedTable
from cartloom.staging import StagedFrame, checkpoint, stage

KEY_COLUMNS = ["source", "lang", "tokenizer"]
MEASURE_COLUMNS = ["n_docs", "n_bytes", "n_tokens"]
TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_docs bigint, n_bytes bigint, n_tokens bigint"
ENTRIES_SCHEMA = f"doc_id bigint, {TOTALS_SCHEMA}"


class TokenLedger:
    """A versioned table of signed per-document entries and their totals, with one version per batch of changes.

    Each batch tokenizes only its own texts. It retracts the existing counts for its documents, records the new
    counts, and applies both to the previous totals. Entries, totals and the batch ID are committed atomically,
    so a batch is applied exactly once even if it is replayed or interrupted. Every ``snapshot_every`` batches,
    the entries are compacted into a snapshot of per-document counts, so batch cost does not grow with history.
    """

    def __init__(self, spark: SparkSession, path: str, snapshot_every: int = 20):
        if snapshot_every < 1:
            raise ValueError("snapshots must be at least one batch apart")
        self.spark = spark
        self.table = VersionedTable(spark, path)
        self.snapshot_every = snapshot_every

    def commit(
        self, batch_id: str, changes: DataFrame, counters: Sequence[TokenCounter]
    ) -> bool:
        """Apply a batch unless its ID is already committed, and return whether it was applied.

        ``changes`` must have ``doc_id``, ``source``, ``lang``, ``text`` and ``change``; other columns are ignored.

        - ``insert`` and ``revise`` both upsert the document's counts for the given tokenizers. Counts for other
          tokenizer versions are unchanged, so a new tokenizer can be backfilled alongside an old one.
        - ``delete`` removes all of the document's counts, and is a no-op for an unknown document.
        - Null defaults to ``insert``. Any other value fails the batch and leaves the ledger unchanged.

        A null text counts as an empty document, and a null source or language forms its own group. If a document
        has multiple rows, a delete takes precedence, then the longest text, with ties broken by text hash. Rows
        with a null ID are each counted and can never be revised. An empty batch leaves the totals unchanged.
        """
        versions = [counter.version for counter in counters]
        if not versions or len(set(versions)) < len(versions):
            raise ValueError(
                "a batch needs one or more tokenizers, each with a version of its own"
            )
        if self.table.find(batch=batch_id):
            return False
        states = _compute_new_states(changes, counters)
        entries = checkpoint(
            _compute_net_totals(
                _to_ledger_entries(states.frame).unionByName(
                    self._taken_back(states, versions)
                ),
                "doc_id",
            )
        )
        parts = {
            "entries": entries,
            "totals": _compute_net_totals(
                self.totals().unionByName(entries.drop("doc_id"))
            ),
        }
        if self.table.next_number() % self.snapshot_every == 0:
            # Sort by doc_id so that a batch of recent documents can skip the row groups of older ones.
            snapshot = _compute_net_totals(
                self._since_snapshot().unionByName(entries), "doc_id"
            )
            parts["snapshot"] = snapshot.sortWithinPartitions("doc_id")
        self.table.commit(parts, batch=batch_id)
        return True

    def totals(self) -> DataFrame:
        """Return ``n_docs``, ``n_bytes`` and ``n_tokens`` for each source, language and tokenizer with documents."""
        return (
            self.table.read("totals")
            if self.table.latest()
            else create_empty_table(self.spark, TOTALS_SCHEMA)
        )

    def entries(self) -> DataFrame:
        """Return the signed entries of all batches. Summing them by document gives the current counts."""
        return (
            self.table.read_all("entries")
            if self.table.latest()
            else create_empty_table(self.spark, ENTRIES_SCHEMA)
        )

    def counts(self) -> DataFrame:
        """Return current counts per document and tokenizer. Documents with a null ID are summed by ``KEY_COLUMNS``."""
        return _compute_net_totals(self._since_snapshot(), "doc_id")

    def _since_snapshot(self) -> DataFrame:
        """Return the latest snapshot plus all later entries, which sum to the same counts as the full history."""
        versions = self.table.since("snapshot")
        if not versions or "snapshot" not in versions[0].schemas:
            return self.entries()
        snapshot = self.table.read("snapshot", versions[0])
        return (
            snapshot.unionByName(self.table.read_all("entries", versions[1:]))
            if versions[1:]
            else snapshot
        )

    def _taken_back(self, states: StagedFrame, versions: list[str]) -> DataFrame:
        entries_in_range = self._since_snapshot().filter(
            col("doc_id").between(states.totals["lowest"], states.totals["highest"])
        )
        affected = entries_in_range.join(
            states.lookup(states.frame.select("doc_id", "deleted")), "doc_id"
        )
        outdated = affected.filter(col("deleted") | col("tokenizer").isin(versions))
        return outdated.select(
            "doc_id",
            *KEY_COLUMNS,
            *((-col(name)).alias(name) for name in MEASURE_COLUMNS),
        )


def _compute_new_states(
    changes: DataFrame, counters: Sequence[TokenCounter]
) -> StagedFrame:
    """Reduce a batch to one state per document, replacing texts with their counts before any shuffle."""
    change = coalesce("change", lit("insert"))
    invalid_change_error = raise_error(
        concat(lit("a change must be insert, revise or delete, got "), change)
    )
    counts = [
        struct(lit(version).alias("tokenizer"), n_tokens.alias("n_tokens"))
        for version, n_tokens in counters
    ]
    state = struct(
        when(change.isin("insert", "revise", "delete"), change == "delete")
        .otherwise(invalid_change_error)
        .alias("deleted"),
        octet_length(coalesce_text()).cast("long").alias("n_bytes"),
        xxhash64(coalesce_text()).alias("text_hash"),
        *(col(name).cast("string").alias(name) for name in ("source", "lang")),
        array(*counts).alias("counts"),
    )
    has_null_id = col("doc_id").isNull()
    return stage(
        changes.select(col("doc_id").cast("long"), state.alias("state"))
        .groupBy("doc_id", when(has_null_id, col("state")).alias("anonymous"))
        .agg(F.max("state").alias("state"), count("*").alias("n_rows"))
        .select(
            "doc_id",
            "state.*",
            when(has_null_id, col("n_rows")).otherwise(1).alias("n_docs"),
        ),
        lowest=F.min("doc_id"),
        highest=F.max("doc_id"),
    )


def _to_ledger_entries(states: DataFrame) -> DataFrame:
    upserts = states.filter(~col("deleted")).select("*", inline("counts"))
    return upserts.selectExpr(
        "doc_id",
        *KEY_COLUMNS,
        "n_docs",
        "n_docs * n_bytes AS n_bytes",
        "n_docs * n_tokens AS n_tokens",
    )


def _compute_net_totals(entries: DataFrame, *group_cols: str) -> DataFrame:
    """Sum signed entries by ``group_cols`` and ``KEY_COLUMNS``, dropping groups whose measures all net to zero."""
    return (
        entries.groupBy(*group_cols, *KEY_COLUMNS)
        .agg(*sum_columns(*MEASURE_COLUMNS))
        .filter(" OR ".join(f"{name} != 0" for name in MEASURE_COLUMNS))
    )
