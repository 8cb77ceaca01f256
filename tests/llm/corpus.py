"""Small test corpora and helpers. All texts are synthetic."""

import random
import re

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.helpers import make_arrow_table, frame

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
PAGES_SCHEMA = "page_id bigint, url string, html string"
LABELS_SCHEMA = "doc_id bigint, quality int"
BENCHMARK_SCHEMA = "item_id bigint, text string"

_SYLLABLES = "ka lo mi ren tu vos el an dri po".split()
VOCABULARY = [a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in _SYLLABLES]

# Output and intermediate column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = """
    found row key key_source key_doc_id size count group shard slot place range draw weight target copy clean
    fingerprint text_digest text_hash n_rows identity n_words kept score word address rule verdict state a.b
""".split()


def prose(seed, n_words=120):
    """Generate random text with ten words per line."""
    tokens = random.Random(seed).choices(VOCABULARY, k=n_words)
    return "\n".join(
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    )


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text):
    return words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÄÖ äö İ no\xa0break\u2003here\x1c \x00 😀 #*$%&|<>",
    "same line\nsame line\n\n\n \n \nsame line\r\n",
    "echo " * 300,
    "x" * 300_000,
    prose("long", 400_000),
]
EDGE_CASE_DOCUMENTS = [
    *(
        (n, text, "en", ["web", "Books", None][n % 3])
        for n, text in enumerate(EDGE_CASE_TEXTS, -3)
    ),
    *[(20, prose("repeated"), None, "web")] * 3,
    (21, prose("repeated"), "de", "éditions"),
    (22, prose("first under one id"), "de", "web"),
    (22, prose("second under one id"), "de", "web"),
    (None, prose("anonymous"), "fr", "web"),
    *[(None, None, None, None)] * 2,
]


def make_documents_df(spark, rows):
    return frame(spark, DOCUMENTS_SCHEMA, rows)


def make_document_rows(texts):
    """Build one document row per text, with sequential IDs."""
    return [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]


def with_conflicting_columns(df):
    return df.withColumns({name: lit("own") for name in CONFLICTING_COLUMNS})


def assert_preserves_input_columns(df, *overwritten):
    """Assert that each :func:`with_conflicting_columns` column appears once and only ``overwritten`` ones changed."""
    row = df.first().asDict()
    assert len(row) == len(df.columns)
    assert {name for name in CONFLICTING_COLUMNS if row[name] != "own"} == set(
        overwritten
    )


def write_corpus(directory, **tables):
    """Write the corpus tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "pages": PAGES_SCHEMA,
        "labels": LABELS_SCHEMA,
        "benchmark": BENCHMARK_SCHEMA,
    }.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


def read_sample_rows(data_dir, table_name, columns):
    return duckdb.sql(
        f"SELECT {columns} FROM '{data_dir}/{table_name}.parquet'"
    ).fetchall()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
