"""Queries that run the corpus operators with default settings over a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``benchmark`` (item_id,
text) and ``pages`` (page_id, url, html). Each ``*_SQL`` constant is a DuckDB reference query for a result, or
for the part of it that can be reproduced exactly.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, lower, lpad, when

from cartloom.llm import (
    decontamination,
    html_text,
    language_model,
    mixing,
    quality,
    sharding,
    simhash,
    url_filter,
)
from cartloom.llm.boosting import BoostedTrees
from cartloom.llm.html_training import train_on_markup
from cartloom.llm.texts import WORD_PATTERN, coalesce_text, text_digest
from cartloom.sources.tables import create_small_table

WEIGHT_CYCLE = (1, 2, 3)
N_SHARDS = 16
HOLDOUT_MODULUS = 10

# Default site rules as (host, path, verdict).
SITES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
# Blocklist for gambling, pharmacy, adult, spam, advertising and executable URLs. Applies if no site rule matches.
BLOCKED_URL_PATTERNS = """
    ^casino^ ^bets^ ^betting^ ^poker^ ^jackpot^ ^pills^ ^viagra^ ^porn^ ^xxx^ ||adult-
    ^spam^ ||ads^ ||adserver^ ^click-track^ .exe| .apk|
""".split()


def _words_sql(text_expr: str = "text") -> str:
    return f"regexp_extract_all(coalesce({text_expr}, ''), '{WORD_PATTERN}')"


def _lower_sql(text_expr: str) -> str:
    return f"translate({text_expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir`` with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


SOURCE_SIZES_SQL = f"""
SELECT doc_id, len({_words_sql()}) AS size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mix, capped at three epochs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan_df = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, WEIGHT_CYCLE))
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * repeats AS taken",
        "source",
        "repeats",
    )


def quality_model(spark: SparkSession, data_dir: str) -> BoostedTrees:
    """Train the quality classifier on the labelled documents in ``data_dir``."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.train_quality_model(docs, labels)


DOCUMENT_STATISTICS_SQL = f"""
WITH split AS (
    SELECT doc_id, {_words_sql()} AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '{WORD_PATTERN}')] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, start FROM (SELECT doc_id, words, unnest(range(1, len(words) - 6)) AS start FROM split)
    QUALIFY count(*) OVER (PARTITION BY doc_id, words[start : start + 7]) > 1),
repeated AS (SELECT DISTINCT doc_id, unnest(range(start, start + 8)) FROM windows)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    coalesce(len(regexp_extract_all(array_to_string(words, ''), '[#*$%&|<>]')), 0) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    (SELECT count(*) FROM repeated WHERE doc_id = split.doc_id) AS n_repeat_words
FROM split"""


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the quality classifier."""
    scored_df = quality.score_quality(
        read_corpus_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", *quality.COUNT_COLUMNS, *quality.VERDICT_COLUMN_TYPES
    )


# DuckDB has no CRC-32 function, so the query computes the checksum bit by bit.
UNIGRAM_SCORES_SQL = f"""
WITH bits AS (
    SELECT *, flatten([[ascii(digit) >> n & 1 FOR n IN range(8)] FOR digit IN split(doc_id::TEXT, '')]) AS bits
    FROM documents),
folds AS (
    SELECT doc_id, text, xor(4294967295, list_reduce([4294967295] || bits,
        lambda crc, b: xor(crc >> 1, 3988292384 * xor(crc & 1, b)))) % {HOLDOUT_MODULUS} = 0 AS held_out
    FROM bits),
tokens AS (SELECT doc_id, held_out, unnest({_words_sql(_lower_sql("text"))} || ['']) AS word FROM folds),
counts AS (SELECT word, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY word),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.1) / (n + 0.1 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (word), totals GROUP BY doc_id, held_out, n"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on the corpus with a 10% holdout."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % HOLDOUT_MODULUS
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(0)
    )
    model = language_model.train_language_model(docs.filter("NOT held_out"))
    scored_df = language_model.score_documents(docs, model, keep=["doc_id", "held_out"])
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards of nearly equal byte size, co-locating identical texts."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.stored_size_bytes().alias("size"),
        crc32(coalesce_text().cast("binary")).alias("text_crc32"),
        text_digest().alias("text_digest"),
    )
    sharded_df = sharding.assign_shards(
        docs, N_SHARDS, group=col("text_digest"), size=col("size")
    )
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and its length in code points, using a classifier trained on the markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted_df = html_text.extract_main_text(pages, train_on_markup(pages))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


SITE_RULES_SQL = f"""
WITH parts AS (
    SELECT page_id, {_lower_sql("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, arg_max(site || prefix, length(site || prefix)) AS rule
FROM parts LEFT JOIN (VALUES {", ".join(map(str, SITES))}) AS sites(site, prefix, verdict)
    ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
GROUP BY page_id, host, path"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each URL's verdict from the longest matching site ``rule``, falling back to a blocklist ``pattern``."""
    site_rules = url_filter.build_site_rules(
        create_small_table(spark, "host string, path string, verdict string", SITES)
    )
    blocklist = [(pattern, pattern, "block", 0) for pattern in BLOCKED_URL_PATTERNS]
    rules = site_rules.union(
        create_small_table(
            spark,
            "rule string, pattern string, verdict string, priority int",
            blocklist,
        )
    )
    verdicts_df = url_filter.apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), rules
    )
    matched_rule = col("rule")
    is_pattern = col("rule").isin(BLOCKED_URL_PATTERNS)
    rule = when(~is_pattern, matched_rule).alias("rule")
    pattern = when(is_pattern, matched_rule).alias("pattern")
    return verdicts_df.select("page_id", "host", "path", rule, "verdict", pattern)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains a benchmark item, verbatim or with substituted values."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.flag_contaminated(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).drop("text")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
