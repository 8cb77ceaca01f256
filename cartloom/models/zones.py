"""Assign items to load-balanced picking zones so that each order visits few zones.

This is label propagation with a balance constraint. Each pass uses Spark to compute every item's affinity for each
zone, based on the zones of the other items in its baskets. Each zone then gets a price just high enough to keep it
within capacity, and each item is assigned to the zone with the highest affinity net of price.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count_if,
    greatest,
    inline,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
    zip_with,
)

from cartloom.operators.baskets import explode_baskets, item_supports
from cartloom.staging import StagedFrame, cached, choose_parallelism, stage

ITEMS_PER_TASK = 100_000
PRICE_ROUNDS = 8


def assign_picking_zones(
    baskets: DataFrame, n_zones: int, slack: float = 0.05, passes: int = 10
) -> DataFrame:
    """Return each ``item_id`` with its ``support_count`` and ``zone_no``, from the pass with the fewest zone visits.

    A zone's load is the sum of its items' support counts. Excluding its least frequent item, the load exceeds
    the mean zone load by at most the fraction ``slack``.
    """
    if n_zones < 2 or slack <= 0 or passes < 1:
        raise ValueError(
            "there must be two or more zones, some slack and at least one pass"
        )
    with cached(baskets):
        initial_affinities = array(
            *(xxhash64("item_id", lit(zone)) / 2.0**70 for zone in range(n_zones))
        )
        items = stage(
            item_supports(baskets).withColumn("pulls", initial_affinities),
            load=F.sum("support_count"),
        )
        even_load = (items.totals["load"] or 0) / n_zones
        results = []
        for _ in range(passes if items.n_rows else 1):
            assignments = _assign_zones(items, n_zones, even_load, slack)
            items = stage(
                _update_affinities(baskets, assignments, n_zones),
                stops=F.round(F.sum("stops")),
            )
            results.append((items.totals["stops"], assignments.frame))
    return min(results, key=lambda result: result[0])[1].select(
        "item_id", "support_count", "zone_no"
    )


def _update_affinities(
    baskets: DataFrame, assignments: StagedFrame, n_zones: int
) -> DataFrame:
    """Return each item's updated zone affinities (``pulls``) and its share of zone visits (``stops``).

    The new affinities are the mean of the previous ones and the zone distribution of co-purchased items.
    """
    zones = range(n_zones)
    item_zone = col("zone_no")
    zone_counts = array(*(count_if(item_zone == zone) for zone in zones)).alias(
        "by_zone"
    )
    basket_items = (
        explode_baskets(baskets)
        .join(
            assignments.lookup(assignments.frame.select("item_id", "zone_no")),
            "item_id",
        )
        .groupBy("basket_id")
        .agg(collect_list(struct("item_id", "zone_no")).alias("cells"), zone_counts)
        .select(
            inline("cells"),
            "by_zone",
            greatest(size("cells") - 1, lit(1)).alias("n_others"),
        )
    )
    shares = (
        avg((col("by_zone")[zone] - (item_zone == zone).cast("int")) / col("n_others"))
        for zone in zones
    )
    stats = basket_items.groupBy("item_id").agg(
        array(*shares).alias("shares"),
        F.sum(1 / col("by_zone")[item_zone]).alias("stops"),
    )
    # Round so that Spark's floating-point summation order does not affect tie-breaking.
    affinities = zip_with(
        "pulls", "shares", lambda affinity, share: (affinity + F.round(share, 9)) / 2
    )
    return stats.join(assignments.lookup(), "item_id").select(
        "item_id", "support_count", affinities.alias("pulls"), "stops"
    )


def _assign_zones(
    items: StagedFrame, n_zones: int, even_load: float, slack: float
) -> StagedFrame:
    """Assign each item a ``zone_no``: the few heavy items first, then the rest in blocks that split the spare capacity.

    An item is heavy if its load exceeds a block's share of a zone's slack, so every other item fits in some zone.
    There is at least one block per core, so the assignment may differ between clusters of different sizes.
    """
    n_blocks = max(
        choose_parallelism(items.frame.sparkSession),
        math.ceil(items.n_rows / ITEMS_PER_TASK),
    )
    items_df = items.frame.select("item_id", "support_count", "pulls")
    is_heavy = col("support_count") > slack * even_load / (2 * n_blocks)
    schema = items_df.withColumn("zone_no", lit(0)).schema.toNullable()
    heavy, capacity = _assign_greedily(
        items_df.filter(is_heavy).toArrow(), np.full(n_zones, (1 + slack) * even_load)
    )
    light_load = n_zones * even_load - (pc.sum(heavy["support_count"]).as_py() or 0)

    def assign_block(block: pa.Table) -> pa.Table:
        return _assign_greedily(
            block,
            np.maximum(capacity, 0)
            * pc.sum(block["support_count"]).as_py()
            / light_load,
        )[0]

    blocks = items_df.filter(~is_heavy).withColumn(
        "block", pmod(xxhash64("item_id"), lit(n_blocks)).cast("int")
    )
    # Repartition explicitly, or adaptive query execution would coalesce these small blocks into one task.
    light = (
        blocks.repartitionById(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(assign_block, schema)
    )
    return stage(light.union(items_df.sparkSession.createDataFrame(heavy, schema)))


def _assign_greedily(
    items: pa.Table, capacity: np.ndarray
) -> tuple[pa.Table, np.ndarray]:
    """Assign items to zones in descending order of load, and return them with each zone's remaining capacity.

    An item that does not fit in any zone goes to the one with the most remaining capacity.
    """
    items = items.select(["item_id", "support_count", "pulls"])
    items = items.sort_by([("support_count", "descending"), ("item_id", "ascending")])
    loads = items["support_count"].to_numpy()
    affinities = pc.list_flatten(items["pulls"]).to_numpy().reshape(-1, len(capacity))
    remaining, zones = capacity.tolist(), []
    for load, ranked_zones in zip(
        loads.tolist(),
        np.argsort(
            _compute_zone_prices(affinities, loads, capacity) - affinities
        ).tolist(),
    ):
        zones.append(
            next(
                (zone for zone in ranked_zones if remaining[zone] >= load),
                remaining.index(max(remaining)),
            )
        )
        remaining[zones[-1]] -= load
    return items.append_column("zone_no", pa.array(zones, pa.int32())), np.array(
        remaining
    )


def _compute_zone_prices(
    affinities: np.ndarray, loads: np.ndarray, capacity: np.ndarray
) -> np.ndarray:
    """Iteratively set each zone's price to the highest bid among the items that do not fit within its capacity."""
    prices = np.zeros(len(capacity))
    for zone in [*range(len(capacity))] * PRICE_ROUNDS:
        bids = affinities[:, zone] - np.delete(affinities - prices, zone, axis=1).max(
            axis=1
        )
        order = np.argsort(-bids, kind="stable")
        prices[zone] = bids[order][np.cumsum(loads[order]) > capacity[zone]].max(
            initial=0
        )
    return prices
