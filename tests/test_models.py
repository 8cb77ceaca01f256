"""Tests that models beat simple baselines on held-out baskets and handle minimal training data."""

from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from cartloom.models.clusters import cluster_baskets
from cartloom.models.compression import compress_baskets, detect_outlier_baskets
from cartloom.models.copurchase import CoPurchaseModel, hold_out_one_item
from cartloom.models.returns import ReturnModel
from cartloom.models.vectors import train_item_embeddings
from cartloom.models.zones import _assign_zones, assign_picking_zones
from cartloom.plans import models
from cartloom.plans.sql import ITEMS_WITH_RECEIPTS_SQL, build_basket_ctes
from cartloom.staging import stage
from tests.helpers import (
    TEXTBOOK_BASKETS,
    make_baskets_df,
    frame,
    collect_as_dict,
    run_sql,
)

LABELLED_BASKETS_SCHEMA = (
    "basket_id bigint, items array<bigint>, channel string, returned boolean"
)


def load_items_by_owner(data_dir, key_col, comparison):
    """Return the items per basket or shopper before (``<``) or on and after (``>=``) the holdout start date."""
    _, rows = run_sql(
        data_dir,
        f"""SELECT {key_col}, list(item_id) FROM {ITEMS_WITH_RECEIPTS_SQL}
        WHERE paid_at {comparison} '{models.HELD_OUT_FROM}' AND item_id IS NOT NULL AND {key_col} IS NOT NULL GROUP BY 1""",
    )
    return {key: set(items) for key, items in rows}


def make_popularity_baseline(train_items, limit):
    """Return a function that recommends the ``limit`` most popular training items not in an exclusion set."""
    ranked = sorted(
        Counter(item for items in train_items.values() for item in items).items(),
        key=lambda x: (-x[1], x[0]),
    )
    return lambda excluded: [
        item for item, _ in ranked[: limit + len(excluded)] if item not in excluded
    ][:limit]


def test_completion_beats_popularity_baseline(spark, sample_dir):
    data_dir = sample_dir("0.01")
    test_baskets = {
        n: items
        for n, items in load_items_by_owner(data_dir, "basket_id", ">=").items()
        if len(items) > 1
    }
    held_out = {n: sorted(items)[n % len(items)] for n, items in test_baskets.items()}
    baseline = make_popularity_baseline(
        load_items_by_owner(data_dir, "basket_id", "<"), 5
    )

    predictions = collect_as_dict(
        models.basket_completion_model(spark, data_dir),
        "basket_id item_id",
        "rank",
        "is_hit",
    )
    ranks = sorted((n, rank) for (n, _), (rank, _) in predictions.items())
    assert ranks == [(n, rank) for n in sorted(test_baskets) for rank in range(1, 6)]
    assert all(
        is_hit == (item == held_out[n]) == (item in test_baskets[n])
        for (n, item), (_, is_hit) in predictions.items()
    )
    baseline_hits = sum(
        held_out[n] in baseline(items - {held_out[n]})
        for n, items in test_baskets.items()
    )
    assert sum(is_hit for _, is_hit in predictions.values()) >= 1.5 * baseline_hits


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    data_dir = sample_dir("0.01")
    train_items = load_items_by_owner(data_dir, "shopper_id", "<")
    test_items = load_items_by_owner(data_dir, "shopper_id", ">=")
    recommendations = collect_as_dict(
        models.shopper_recommendations(spark, data_dir),
        "shopper_id rank",
        "item_id",
        "score",
    )
    assert len(recommendations) == 10 * len(train_items)

    baseline = make_popularity_baseline(train_items, 10)
    hits = 0
    baseline_hits = 0
    for shopper, purchased in train_items.items():
        items, scores = zip(*(recommendations[shopper, rank] for rank in range(1, 11)))
        assert len(set(items) - purchased) == 10 and list(scores) == sorted(
            scores, reverse=True
        )
        hits += len(test_items.get(shopper, set()).intersection(items))
        baseline_hits += len(
            test_items.get(shopper, set()).intersection(baseline(purchased))
        )
    assert hits > 1.05 * baseline_hits


def test_completion_returns_all_remaining_items_for_small_catalog(spark):
    model = CoPurchaseModel.fit(make_baskets_df(spark, TEXTBOOK_BASKETS))
    predictions = model.complete(
        make_baskets_df(spark, {1: {1, 2, 3}, 2: {77}, 3: {1, 2, 3, 4, 5}}), limit=3
    )
    assert collect_as_dict(predictions, "basket_id rank", "item_id") == {
        (1, 1): 5,
        (1, 2): 4,
        (2, 1): 2,
        (2, 2): 3,
        (2, 3): 5,
    }


def test_holdout_handles_negative_basket_id(spark):
    test_baskets = hold_out_one_item(
        make_baskets_df(spark, {-1: {2, 7, 10}, 4: {-8, 3}, 5: {1}})
    )
    assert collect_as_dict(test_baskets, "basket_id", "hidden", "items") == {
        -1: (10, (2, 7)),
        4: (-8, (3,)),
    }


def test_copurchased_items_have_similar_embeddings(spark, sample_dir):
    vectors = collect_as_dict(
        models.item_vectors(spark, sample_dir("0.01")), "item_id", "vector"
    )
    matrix = np.array(list(vectors.values()))
    assert matrix.shape[1] == 32 and np.allclose(np.linalg.norm(matrix, axis=1), 1)
    p90_similarity = np.quantile(
        (matrix @ matrix.T)[np.triu_indices(len(matrix), 1)], 0.9
    )
    jaccard_filter = "support_count >= 0.2 * (count_a + count_b - support_count)"
    _, pairs = run_sql(
        sample_dir("0.01"),
        f"{build_basket_ctes()} SELECT item_a, item_b FROM pairs WHERE {jaccard_filter}",
    )
    assert (
        np.mean(
            [
                np.dot(vectors[a], vectors[b]) > p90_similarity
                for a, b in pairs
                if a in vectors and b in vectors
            ]
        )
        > 0.9
    )


def test_embeddings_have_unit_norm_with_minimal_cooccurrence(spark):
    vectors = collect_as_dict(
        train_item_embeddings(make_baskets_df(spark, {1: {1, 2}, 2: {1}}), 0.5),
        "item_id",
        "vector",
    )
    assert {
        item: np.linalg.norm(vector) for item, vector in vectors.items()
    } == pytest.approx({1: 1, 2: 1})


def test_clusters_explain_part_of_the_variance(spark, sample_dir, tmp_path):
    clustered = models.basket_clusters(
        spark, sample_dir("0.01"), str(tmp_path / "profiles")
    )
    clusters = collect_as_dict(clustered, "basket_id", "cluster_no")
    _, nonzero_entries = run_sql(
        sample_dir("0.01"),
        f"""{build_basket_ctes()}
        SELECT basket_id, item_id FROM purchases JOIN singles USING (item_id) WHERE n >= 0.003 * (FROM total)""",
    )

    def compute_inertia(get_cluster):
        sizes = Counter(map(get_cluster, clusters))
        return sum(
            n - n * n / sizes[cluster]
            for (cluster, _), n in Counter(
                (get_cluster(b), item) for b, item in nonzero_entries
            ).items()
        )

    assert set(clusters.values()) == set(range(12))
    assert compute_inertia(clusters.get) <= 0.86 * compute_inertia(lambda _: 0)
    assert Counter(
        collect_as_dict(clustered, "basket_id", "n_frequent_items")
    ) == Counter(basket for basket, _ in nonzero_entries)
    profiles = (
        spark.read.parquet(str(tmp_path / "profiles"))
        .select("cluster_no", "cluster_size")
        .distinct()
    )
    assert collect_as_dict(profiles, "cluster_no", "cluster_size") == Counter(
        clusters.values()
    )


def test_fewer_distinct_baskets_than_clusters(spark):
    baskets = make_baskets_df(spark, {1: {1, 2}, 2: {1, 2, 8}, 3: {9}})
    clusters = collect_as_dict(
        cluster_baskets(baskets, 0.5, 12), "basket_id", "cluster_no"
    )
    assert clusters[1] == clusters[2] != clusters[3]
    assert (
        len(
            set(
                collect_as_dict(
                    cluster_baskets(baskets, 0.1, 12), "basket_id", "cluster_no"
                ).values()
            )
        )
        == 3
    )
    assert collect_as_dict(
        cluster_baskets(baskets, 1, 12), "basket_id", "cluster_no"
    ) == {1: 0, 2: 0, 3: 0}


def test_return_classifier_meets_min_auc_and_is_calibrated(spark, sample_dir):
    probabilities = collect_as_dict(
        models.return_classifier(spark, sample_dir("0.01")), "basket_id", "probability"
    )
    assert (
        probabilities.keys()
        == load_items_by_owner(sample_dir("0.01"), "basket_id", ">=").keys()
    )
    labels = dict(
        run_sql(sample_dir("0.01"), "SELECT basket_id, returned FROM receipts")[1]
    )
    positives, negatives = (
        np.array([p for n, p in probabilities.items() if labels[n] is label])
        for label in (True, False)
    )
    assert (np.sign(positives[:, None] - negatives).mean() + 1) / 2 >= 0.68
    assert np.r_[positives, negatives].mean() == pytest.approx(
        len(positives) / (len(positives) + len(negatives)), abs=0.02
    )


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([None], 0.5), ([False, False], 0.25), ([True, False], 0.5)],
)
def test_return_model_handles_uninformative_training_data(
    spark, tmp_path, labels, expected
):
    ReturnModel.fit(
        frame(
            spark,
            LABELLED_BASKETS_SCHEMA,
            [(n, [1], "web", x) for n, x in enumerate(labels)],
        ),
        0.1,
    ).save(str(tmp_path))
    scored = ReturnModel.load(spark, str(tmp_path)).score(
        frame(spark, LABELLED_BASKETS_SCHEMA, [(9, [77], None, None)])
    )
    assert collect_as_dict(scored, "basket_id", "probability") == pytest.approx(
        {9: expected}
    )


def test_compression_finds_planted_itemsets_and_is_lossless(spark):
    baskets = {
        n: set(range(1, 6) if n % 2 else range(10, 13)) | {100 + n % 97}
        for n in range(300)
    }
    baskets[999] = set(range(500, 506))
    compressed = compress_baskets(make_baskets_df(spark, baskets), 0.02)
    assert collect_as_dict(compressed.codes.filter("k > 1"), "items", "usage") == {
        (1, 2, 3, 4, 5): 150,
        (10, 11, 12): 150,
    }
    assert sum(
        2**-bits for bits in collect_as_dict(compressed.codes, "items", "bits").values()
    ) == pytest.approx(1)
    decoded = {
        n: sorted(item for itemset in cover for item in itemset)
        for n, cover in compressed.baskets.collect()
    }
    assert decoded == {n: sorted(items) for n, items in baskets.items()}
    assert collect_as_dict(
        detect_outlier_baskets(compressed).filter("is_unusual"), "basket_id"
    ).keys() == {999}


@pytest.mark.parametrize("n_planted", [0, 20])
def test_outliers_are_flagged_by_score_rather_than_fixed_fraction(spark, n_planted):
    baskets = {
        n: set(range(1, 6) if n % 2 else range(10, 13)) | {100 + n % 19}
        for n in range(380)
    }
    outliers = {
        1000 + n: set(range(1000 + 5 * n, 1005 + 5 * n)) for n in range(n_planted)
    }
    flags = detect_outlier_baskets(
        compress_baskets(make_baskets_df(spark, baskets | outliers), 0.02)
    )
    assert (
        collect_as_dict(flags.filter("is_unusual"), "basket_id").keys()
        == outliers.keys()
    )


@pytest.mark.parametrize("items_per_task", [100_000, 2000])
def test_picking_zones_are_balanced_and_reduce_zone_visits(
    spark, sample_dir, items_per_task
):
    _, baskets = run_sql(
        sample_dir("0.01"), f"{build_basket_ctes()} SELECT items FROM baskets"
    )
    with patch("cartloom.models.zones.ITEMS_PER_TASK", items_per_task):
        result = models.picking_zones(spark, sample_dir("0.01"))
    assert result.dtypes == [
        ("item_id", "bigint"),
        ("support_count", "bigint"),
        ("zone_no", "int"),
    ]
    support = collect_as_dict(result, "item_id", "support_count")
    zone_by_item = collect_as_dict(result, "item_id", "zone_no")
    assert support == Counter(item for (items,) in baskets for item in items)
    loads_by_zone = [
        [support[item] for item in zone_by_item if zone_by_item[item] == zone_no]
        for zone_no in range(8)
    ]
    assert all(
        sum(loads) - min(loads) <= 1.05 * sum(support.values()) / 8
        for loads in loads_by_zone
    )
    zone_visits = sum(
        len({zone_by_item[item] for item in items}) for (items,) in baskets
    )
    assert zone_visits <= 0.8 * sum(
        8 * (1 - (7 / 8) ** len(items)) for (items,) in baskets
    )


def test_zone_assignment_uses_all_cores_for_small_catalog(spark):
    rows = [
        (item, 1, affinities)
        for item, affinities in enumerate(
            np.random.default_rng(0).random((4000, 4)).tolist()
        )
    ]
    items = stage(
        frame(spark, "item_id bigint, support_count bigint, pulls array<double>", rows)
    )
    assignments = _assign_zones(items, n_zones=4, even_load=1000, slack=0.05).frame
    partition_sizes = collect_as_dict(
        assignments.groupBy(spark_partition_id().alias("task")).count(), "task", "count"
    )
    assert (
        len(partition_sizes) == spark.sparkContext.defaultParallelism
        and sum(partition_sizes.values()) == 4000
    )
    assert (
        max(
            Counter(
                collect_as_dict(assignments, "item_id", "zone_no").values()
            ).values()
        )
        <= 1050
    )


def test_item_exceeding_zone_capacity_gets_dedicated_zone(spark):
    baskets = make_baskets_df(spark, {n: {0, 1 + n % 9} for n in range(90)})
    zone_by_item = collect_as_dict(
        assign_picking_zones(baskets, 4, passes=2), "item_id", "zone_no"
    )
    assert (
        len(zone_by_item) == 10
        and list(zone_by_item.values()).count(zone_by_item[0]) == 1
    )


def test_scoring_partitions_scale_with_basket_count(spark, every_mode):
    edges = [(a, b, 1 / (2 + b)) for a in range(20) for b in range(20) if a != b]
    model = CoPurchaseModel(
        frame(spark, "item_id bigint, partner_id bigint, chance double", edges),
        frame(
            spark,
            "item_id bigint, chance double, place bigint",
            [(item, 0.01, item + 1) for item in range(20)],
        ),
    )
    for n_baskets in (200, 800):
        baskets = {n: {n % 20, n % 7} for n in range(n_baskets)}
        with patch("cartloom.models.copurchase.SCORES_PER_TASK", 2000, create=True):
            predictions = model.complete(make_baskets_df(spark, baskets), 1).withColumn(
                "task", spark_partition_id()
            )
        actual = collect_as_dict(predictions, "basket_id", "item_id", "task")
        expected = {n: min(set(range(20)) - items) for n, items in baskets.items()}
        assert {n: item for n, (item, _) in actual.items()} == expected
        assert max(Counter(task for _, task in actual.values()).values()) < 100
