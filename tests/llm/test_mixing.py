"""Tests for source mixing against a reference water-filling implementation that uses exact fractions."""

from collections import Counter
from fractions import Fraction

import pytest

from cartloom.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from cartloom.settings import BROADCAST_BYTES, configured
from tests.helpers import frame, collect_as_dict
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_preserves_input_columns,
    make_documents_df,
    get_executed_plan,
    with_conflicting_columns,
    words,
)

WEIGHTS_SCHEMA = "source string, weight double"
SOURCE_SIZES = {"hot": 600, "mid": 60, "small": 20, "tiny": 2}
ROWS = [
    (1000 * n + i, "w " * (1 + i * 7 % 23), "en", name)
    for name, n in SOURCE_SIZES.items()
    for i in range(n)
]


def reference_water_filling(sizes, weights, max_epochs=3):
    targets, budget = {}, Fraction(sum(sizes.values()))
    while remaining_sources := [
        source for source in sizes if source not in targets and weights.get(source)
    ]:
        shares = {
            s: budget * weights[s] / sum(weights[other] for other in remaining_sources)
            for s in remaining_sources
        }
        clamped = {
            s: max_epochs * sizes[s]
            for s in remaining_sources
            if shares[s] > max_epochs * sizes[s]
        }
        targets |= clamped or shares
        budget -= sum(clamped.values())
    return {source: targets.get(source, 0) for source in sizes}


def assert_mixed(plan_rows, input_rows, weights):
    source_sizes = Counter()
    sampled_sizes = Counter()
    sizes_by_key = Counter()
    for doc_id, text, _, source in input_rows:
        source_sizes[source] += len(words(text))
        sizes_by_key[source, doc_id] += len(words(text))
    targets = reference_water_filling(source_sizes, weights)
    assert len(plan_rows) == len(input_rows)
    for row in plan_rows:
        assert (row["size"], row.source_size) == (
            len(words(row.text)),
            source_sizes[row.source],
        )
        assert row.target == pytest.approx(float(targets[row.source]))
        assert 0 <= row.repeats <= 3
        sampled_sizes[row.source] += row["size"] * row.repeats
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(
                size
                for (key_source, _), size in sizes_by_key.items()
                if key_source == source
            )
            / 2
        )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    weights = {"hot": 1, "mid": 1, "small": 1, "tiny": 10}
    assert reference_water_filling(SOURCE_SIZES, weights) == {
        "hot": 436,
        "mid": 180,
        "small": 60,
        "tiny": 6,
    }
    plan_df = plan_mix(
        make_documents_df(spark, ROWS), frame(spark, WEIGHTS_SCHEMA, weights.items())
    )
    assert_mixed(plan_df.collect(), ROWS, weights)
    assert "Python" not in get_executed_plan(plan_df)


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark):
    docs_df = make_documents_df(spark, ROWS)
    weights_df = frame(spark, WEIGHTS_SCHEMA, [("hot", 5), ("mid", 1), ("small", None)])
    plan_rows = plan_mix(docs_df, weights_df).collect()
    assert_mixed(plan_rows, ROWS, {"hot": 5, "mid": 1})
    repeats = Counter({row[:4]: row.repeats for row in plan_rows})
    with configured(spark, {BROADCAST_BYTES.key: 0}):
        assert (
            Counter(
                mix_sources(
                    make_documents_df(spark, ROWS[::-1]).repartition(7), weights_df
                ).collect()
            )
            == repeats
        )
    assert Counter(mix_sources(docs_df, weights_df, seed=1).collect()) != repeats


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS))
    weights_df = assign_cyclic_weights(docs_df, (1, 2, 3))
    expected = {"Books": 1, "web": 2, "éditions": 3, None: 1}
    assert collect_as_dict(weights_df, "source", "weight") == expected
    plan_df = plan_mix(docs_df, weights_df)
    assert_mixed(plan_df.collect(), EDGE_CASE_DOCUMENTS, expected)
    assert_preserves_input_columns(plan_df, "size", "target")


@pytest.mark.parametrize(
    "arguments", [{"share": -1}, {"max_epochs": 0}, {"max_epochs": 1.5}]
)
def test_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(ValueError):
        plan_mix(
            make_documents_df(spark, []), frame(spark, WEIGHTS_SCHEMA, []), **arguments
        )
