"""Test the built-in corpus queries against reference SQL, on empty tables, and as an end-to-end pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from cartloom.llm import queries
from tests.helpers import assert_matches_sql, stopping_before_commit
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_preserves_input_columns,
    make_documents_df,
    make_document_rows,
    prose,
    with_conflicting_columns,
    words,
    write_corpus,
)

SCHEMAS = {
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint,",
    queries.document_quality: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
    "n_repeat_words:bigint,base_failed:boolean,kept:boolean,",
    queries.language_model_scores: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
    "base_score:double,score:double,",
    queries.balanced_shards: "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,"
    "grown_shard:int",
    queries.page_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string,",
    queries.benchmark_contamination: "doc_id:bigint,contaminated:boolean,n_items:bigint,",
    queries.simhash_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    corpus_pipeline.run: "doc_id:bigint,text:string,lang:string,source:string,shard:int,slot:bigint",
}


@pytest.mark.parametrize("query", SCHEMAS, ids=lambda query: query.__name__)
def test_empty_tables_return_empty_result_with_expected_schema(spark, tmp_path, query):
    result = query(spark, write_corpus(tmp_path))
    assert result.schema.simpleString().startswith(f"struct<{SCHEMAS[query]}")
    assert result.collect() == []


@pytest.mark.parametrize(
    ("query", "n_columns", "sql"),
    [
        (queries.source_mix, 3, queries.SOURCE_SIZES_SQL),
        (queries.document_quality, 6, queries.DOCUMENT_STATISTICS_SQL),
        (queries.language_model_scores, 6, queries.UNIGRAM_SCORES_SQL),
        (queries.url_verdicts, 4, queries.SITE_RULES_SQL),
    ],
    ids=["mix", "quality", "scores", "urls"],
)
def test_exact_columns_match_reference_sql(spark, sample_dir, query, n_columns, sql):
    result = query(spark, sample_dir("0.001"))
    exact_df = result.select(result.columns[:n_columns])
    assert (
        assert_matches_sql(
            exact_df, sample_dir("0.001"), sql, tables=["documents", "pages"]
        )
        > 0
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean = [(n, prose(n, 100), "en", "ab"[n % 2]) for n in range(60)] + [
        (60, prose(60, 3000), "en", "c")
    ]
    low_quality = [
        (100 + n, prose(100 + n).replace(" ", "$$$ "), "en", "a") for n in range(20)
    ]
    duplicates = [
        (200, prose(0, 100), "en", "b"),
        (201, f"{prose(60, 3000)} more", "en", "a"),
    ]
    contaminated = (300, f"{prose(300)} {prose('item', 20)}", "en", "a")
    data_dir = write_corpus(
        tmp_path,
        documents=[
            *clean,
            *low_quality,
            (150, "too short", "en", "a"),
            *duplicates,
            contaminated,
        ],
        labels=[(row[0], int(row in clean)) for row in clean[::2] + low_quality[::2]],
        benchmark=[(1, prose("item", 20))],
    )
    rows = corpus_pipeline.run(spark, data_dir).collect()
    assert {row[:4] for row in rows} <= set(clean)
    assert Counter(row.source for row in rows for _ in words(row.text)) == {
        "a": 1500,
        "b": 3000,
        "c": 3000,
    }
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)
    assert {row.shard for row in rows} == set(range(queries.N_SHARDS))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, name, stage
):
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS))
    result = stage(
        spark,
        docs,
        write_corpus(
            tmp_path, documents=make_document_rows([prose(0)]), labels=[(0, 1)]
        ),
    )
    assert result.columns == docs.columns
    assert {row[:4] for row in result.collect()} <= set(EDGE_CASE_DOCUMENTS)
    assert_preserves_input_columns(
        result, *(["shard", "slot"] if name == "sharding" else [])
    )


def test_interrupted_pipeline_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    started_stages = []
    progress_dir = str(tmp_path / "progress")

    def make_drop_stage(doc_id):
        def stage(spark, docs, data_dir):
            started_stages.append(doc_id)
            return docs.filter(f"doc_id != {doc_id}")

        return f"without_{doc_id}", stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*map(make_drop_stage, range(3)), corpus_pipeline.STAGES[-1]],
    )
    data_dir = write_corpus(
        tmp_path, documents=make_document_rows(map(prose, range(5)))
    )
    with stopping_before_commit(lambda table, version: version.number == 2):
        corpus_pipeline.run(spark, data_dir, progress_dir)
    corpus_pipeline.main(
        [data_dir, str(tmp_path / "shards"), "--progress", progress_dir]
    )
    assert started_stages == [0, 1, 1, 2]
    assert sorted(
        row.doc_id for row in spark.read.parquet(str(tmp_path / "shards")).collect()
    ) == [3, 4]

    with pytest.raises(SystemExit):
        corpus_pipeline.main([data_dir, str(tmp_path / "shards")])
    with pytest.raises(ValueError, match="another corpus"):
        corpus_pipeline.run(spark, str(tmp_path / "other"), progress_dir)
