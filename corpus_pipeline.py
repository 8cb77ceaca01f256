"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the previous stage's output and the directory containing the ``documents``, ``labels`` and
``benchmark`` tables. All stages preserve the input columns; the last adds ``shard`` and ``slot``, overwriting any
existing columns with those names. Empty input produces empty output at every stage, and text is never truncated.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cartloom.llm.decontamination import drop_contaminated
from cartloom.llm.mixing import assign_cyclic_weights, mix_sources
from cartloom.llm.quality import drop_low_quality
from cartloom.llm.queries import (
    N_SHARDS,
    WEIGHT_CYCLE,
    quality_model,
    read_corpus_table,
)
from cartloom.llm.sharding import assign_shards, write_shards
from cartloom.llm.simhash import drop_near_duplicates
from cartloom.session import build_session
from cartloom.sources import folders
from cartloom.sources.versions import VersionedTable
from cartloom.staging import new_work_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base rules or the tree model, including null and empty texts.

    Duplicate rows are all kept or all dropped.
    """
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ID. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target weight. A row appears up to three times and keeps its ID."""
    return mix_sources(docs, assign_cyclic_weights(docs, WEIGHT_CYCLE))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and a unique slot. Identical texts, including upsampled copies, share a shard."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, progress: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet.

    Outputs are written to ``progress``, which defaults to a new path under the shared checkpoint directory.
    Passing the same path again resumes an interrupted run after its last completed stage. The input must not
    change between runs.
    """
    stage_outputs = VersionedTable(spark, progress or new_work_folder(spark, "corpus"))
    source_path = folders.qualify_path(spark, sf_dir)
    latest_version = stage_outputs.latest()
    if latest_version and latest_version.notes.get("origin") != source_path:
        raise ValueError(
            f"{progress} holds the progress of another corpus than {source_path}"
        )
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        version = stage_outputs.find(name) or stage_outputs.commit(
            {name: stage(spark, docs, sf_dir)}, batch=name, origin=source_path
        )
        docs = stage_outputs.read(name, version)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the shards. Entry point for ``python`` and ``spark-submit``."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate, mix and shard documents."
    )
    parser.add_argument(
        "data_dir", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the shards")
    parser.add_argument(
        "--progress",
        help="a folder for each stage's result, from which a stopped run goes on",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    if folders.exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    sharded_docs = run(spark, args.data_dir, args.progress)
    write_shards(sharded_docs, args.output)
    print(f"{sharded_docs.count()} documents written to {args.output}")


if __name__ == "__main__":
    main()
