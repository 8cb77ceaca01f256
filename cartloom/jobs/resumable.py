"""Level-wise mining that checkpoints each itemset size so an interrupted run can resume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, count, lit, xxhash64

from cartloom.functions.thresholds import FractionLike, checked_support, min_count
from cartloom.operators.levels import mine_levels
from cartloom.sources.versions import VersionedTable
from cartloom.staging import cached


def mine_with_checkpoints(
    baskets: DataFrame, min_support: FractionLike, checkpoint_table: VersionedTable
) -> DataFrame:
    """Mine the levels not yet checkpointed, and return all itemsets tagged with the run that saved them.

    Level ``k`` is committed as version ``k`` of the checkpoint table, so partially written levels are ignored.
    Raises ``ValueError`` if the checkpoints were created for different baskets or a different minimum support.
    """
    support = str(checked_support(min_support))
    with cached(baskets):
        n_baskets, digest = baskets.agg(
            count("*"), bit_xor(xxhash64("basket_id", "items"))
        ).first()
        fingerprint = {"min_support": support, "n_baskets": n_baskets, "digest": digest}
        checkpoints = checkpoint_table.versions()
        if checkpoints and checkpoints[0].notes["task"] != fingerprint:
            raise ValueError(
                f"{checkpoint_table.path} was begun for another input or support: {checkpoints[0].notes['task']}"
            )
        run_number = checkpoints[-1].notes["run"] + 1 if checkpoints else 1

        def save_level(level_df: DataFrame) -> DataFrame:
            version = checkpoint_table.commit(
                {"itemsets": level_df.withColumn("saved_by_run", lit(run_number))},
                task=fingerprint,
                run=run_number,
            )
            return checkpoint_table.read("itemsets", version)

        completed_levels = [
            checkpoint_table.read("itemsets", version) for version in checkpoints
        ]
        return mine_levels(
            baskets,
            min_count(n_baskets, min_support),
            finished=completed_levels,
            save=save_level,
        )
