"""Test incrementally maintained token totals against a full recomputation."""

import os
from collections import defaultdict

import pytest
import sentencepiece
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from cartloom.llm.token_counters import (
    MAX_RUN_CHARS,
    load_token_counter,
    make_word_counter,
)
from cartloom.llm.token_ledger import MEASURE_COLUMNS, TokenLedger
from tests.helpers import frame, collect_as_dict, stopping_before_commit
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_document_rows,
    prose,
    with_conflicting_columns,
    words,
)

CHANGES_SCHEMA = f"{DOCUMENTS_SCHEMA}, change string"


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def recompute_totals(rows):
    totals = defaultdict(lambda: (0, 0, 0))
    for _, text, lang, source in rows:
        measures = (1, len((text or "").encode()), len(words(text)))
        totals[source, lang, "words"] = tuple(
            map(sum, zip(totals[source, lang, "words"], measures))
        )
    return totals


def totals(ledger):
    return collect_as_dict(ledger.totals(), "source lang tokenizer", *MEASURE_COLUMNS)


def test_totals_track_inserts_updates_and_deletes_across_replays_and_failures(
    spark, tmp_path
):
    batches = {
        "first": [(n, prose(n, 10 + n), "en", f"s{n % 2}", "insert") for n in range(6)]
        + [(6, "a", "fr", "s0", None)],
        "second": [
            (0, "shorter", "en", "s0", "revise"),
            (1, prose(1, 11), "de", "moved", "revise"),
            (2, "sent twice", "en", "s0", "insert"),
            (6, None, None, None, "delete"),
            (98, "never inserted", None, None, "revise"),
            (99, None, None, None, "delete"),
        ],
        "third": [
            (6, None, None, None, "delete"),
            (0, None, None, None, "delete"),
            (99, "b", "en", "s1", "insert"),
        ],
        "empty": [],
    }
    corpus = {}
    for batch_id, rows in batches.items():
        changes = frame(spark, CHANGES_SCHEMA, rows)
        if batch_id == "second":
            with stopping_before_commit():
                TokenLedger(spark, str(tmp_path)).commit(
                    batch_id, changes, [make_word_counter()]
                )
        ledger = TokenLedger(spark, str(tmp_path))
        assert ledger.commit(batch_id, changes, [make_word_counter()])
        assert not TokenLedger(spark, str(tmp_path)).commit(
            "first", changes, [make_word_counter()]
        )
        corpus |= {row[0]: row for row in rows}
        assert totals(ledger) == recompute_totals(
            row[:4] for row in corpus.values() if row[4] != "delete"
        )


def test_reads_skip_entries_older_than_latest_snapshot(spark, tmp_path):
    batches = [
        [
            (1, "a b c", "en", "web", "insert"),
            (2, "a", "en", "web", "insert"),
            (None, "a b", "en", "web", None),
        ],
        [(1, "a b c d", "en", "web", "revise"), (3, "a", "en", "web", "insert")],
        [(2, None, None, None, "delete"), (3, "a b c d e", "de", "web", "revise")],
    ]
    for batch_number, rows in enumerate(batches):
        ledger = TokenLedger(spark, str(tmp_path), snapshot_every=2)
        ledger.commit(
            f"batch {batch_number}",
            frame(spark, CHANGES_SCHEMA, rows),
            [make_word_counter()],
        )
    assert totals(ledger) == {
        ("web", "en", "words"): (2, 10, 6),
        ("web", "de", "words"): (1, 9, 5),
    }
    assert collect_as_dict(ledger.counts(), "doc_id", "n_tokens") == {
        None: 2,
        1: 4,
        3: 5,
    }
    input_dirs = {
        (file.split("/")[-3][:2], file.split("/")[-2])
        for file in ledger.counts().inputFiles()
    }
    assert input_dirs == {("v2", "snapshot"), ("v3", "entries")}


def test_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    rows = [(*row, "insert") for row in EDGE_CASE_DOCUMENTS] + [
        (21, None, None, None, "delete")
    ]
    ledger.commit(
        "odd",
        with_conflicting_columns(frame(spark, CHANGES_SCHEMA, rows)),
        [make_word_counter()],
    )
    longest_by_id = {
        row[0]: row
        for row in sorted(EDGE_CASE_DOCUMENTS, key=lambda row: len(row[1] or ""))
    }
    rows_with_id = [
        row for doc_id, row in longest_by_id.items() if doc_id not in (21, None)
    ]
    expected = recompute_totals(
        rows_with_id + [row for row in EDGE_CASE_DOCUMENTS if row[0] is None]
    )
    assert totals(ledger) == expected

    with pytest.raises(PySparkException, match="got upsert"):
        ledger.commit(
            "bad",
            frame(spark, CHANGES_SCHEMA, [(1, "a", "en", "web", "upsert")]),
            [make_word_counter()],
        )
    assert totals(ledger) == expected


def test_backfill_keeps_existing_tokenizer_and_delete_applies_to_both(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    bpe_counter = load_token_counter(spark, vocabulary("piece_bpe_32k.model"))
    docs = make_documents_df(
        spark, make_document_rows(["Hello world", "Hello"])
    ).withColumn("change", lit("insert"))
    ledger.commit("words", docs, [make_word_counter()])
    ledger.commit("pieces", docs, [bpe_counter])
    ledger.commit(
        "takedown",
        frame(spark, CHANGES_SCHEMA, [(1, None, None, None, "delete")]),
        [make_word_counter()],
    )
    assert totals(ledger) == {
        ("web", "en", "words"): (1, 11, 2),
        ("web", "en", bpe_counter.version): (1, 11, 2),
    }


def test_token_counts_match_tokenizer_libraries(spark):
    texts = [
        "",
        " \n\n",
        "naïve 😀 <|endoftext|> it's 2024",
        prose(1, 6000),
        "z" * (2 * MAX_RUN_CHARS),
    ]
    hf_tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    hf_tokenizer.encode_special_tokens = True
    encoders = {
        "byte_bpe_50k.json": hf_tokenizer.encode,
        "byte_bpe_50k.tiktoken": hf_tokenizer.encode,
        "piece_bpe_32k.model": sentencepiece.SentencePieceProcessor(
            vocabulary("piece_bpe_32k.model")
        ).encode,
    }
    for name, encode in encoders.items():
        n_tokens = load_token_counter(spark, vocabulary(name)).n_tokens
        counts_df = make_documents_df(
            spark, make_document_rows([None, *texts])
        ).withColumn("n", n_tokens)
        expected = [
            0,
            *(len(encode(text)) for text in texts[:-1]),
            2 * len(encode("z" * MAX_RUN_CHARS)),
        ]
        assert collect_as_dict(counts_df, "doc_id", "n") == dict(enumerate(expected))
