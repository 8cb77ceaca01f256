"""Allow or block URLs using any number of pattern rules, with built-in Spark operators only.

A rule is a row with a name (``rule``), a ``pattern``, a ``verdict`` and a ``priority``. Patterns are matched
against a URL's *address*: its lowercased host, its path and its query. They use ad blocker filter syntax:

- a leading ``||`` anchors the pattern to the start of the host or of one of its labels;
- a trailing ``|`` anchors it to the end of the address;
- ``*`` matches any sequence of characters;
- ``^`` matches one character that is not an ASCII letter or digit, or either end of the address.

A *token* is a maximal sequence of ASCII letters and digits. Each rule is indexed by its literal token that occurs
in the fewest addresses. Addresses are joined to rules on token, and only those candidates are evaluated as regexes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    translate,
    when,
)

from cartloom.llm.joins import join_lookup
from cartloom.llm.texts import coalesce_text
from cartloom.staging import checkpoint, lookup, stage

RULE_COLUMNS = ["rule", "pattern", "verdict", "priority"]

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Index key for rules without a complete literal token. It is added to the tokens of every address.
_WILDCARD_TOKEN = ""


def parse_url_parts(column: str = "url") -> tuple[Column, Column, Column]:
    """Extract the ASCII-lowercased host, path and query after the first ``://``. All are empty if it is missing."""
    host, path, query = (
        regexp_extract(coalesce_text(column), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()), path, query


def build_site_rules(sites: DataFrame) -> DataFrame:
    """Build rules from ``host``, ``path`` and ``verdict`` rows, named by host and path. Longer names take priority.

    Each rule matches its host and all subdomains by path prefix. A null or empty path matches every path.
    """
    rule_name = concat(
        translate("host", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()),
        coalesce_text("path"),
    )
    host_terminators = when(
        coalesce_text("path") == "", lit(["/", "?", "|"])
    ).otherwise(lit([""]))
    rules = sites.select(
        rule_name.alias("rule"), "verdict", explode(host_terminators).alias("end")
    )
    return rules.select(
        "rule", concat(lit("||"), "rule", "end"), "verdict", length("rule")
    ).toDF(*RULE_COLUMNS)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each page's ``url``, the best matching ``rule`` and the ``verdict``.

    The highest priority wins, with ties broken in favor of ``block`` and then by rule name. If no rule matches,
    ``rule`` is null and the verdict is ``default``. A URL that is null or has no ``://`` has an empty address. Each
    distinct address is evaluated once, and duplicate rows are preserved. Rules with a null pattern or verdict are
    ignored, and a null priority is treated as zero. Empty ``pages`` returns no rows, and empty ``rules`` gives every
    page the default verdict.
    """
    host, path, query = parse_url_parts()
    address = concat(host, path, query)
    addresses = checkpoint(pages.select(address.alias("address")).distinct())
    rank = struct(-col("priority"), col("verdict") != "block", "rule", "verdict")
    matches = find_candidate_rules(addresses, rules).filter(
        regexp_like("address", "regex")
    )
    best_matches = stage(matches.groupBy("address").agg(F.min(rank).alias("winner")))

    def build_columns(match: Column) -> dict[str, Column]:
        verdict = coalesce(match["winner"]["verdict"], lit(default))
        return {
            "host": host,
            "path": path,
            "rule": match["winner"]["rule"],
            "verdict": verdict,
        }

    return join_lookup(pages, best_matches, {"address": address}, build_columns)


def find_candidate_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each ``address`` to the rules indexed by one of its tokens, including each rule's ``regex``."""
    address_tokens = array_distinct(
        regexp_extract_all("address", lit("[A-Za-z0-9]+"), 0)
    )
    tokens = addresses.select(
        "address", explode(array_append(address_tokens, _WILDCARD_TOKEN)).alias("token")
    )

    rules = (
        rules.select(*RULE_COLUMNS)
        .dropna(subset=["pattern", "verdict"])
        .fillna({"priority": 0})
    )
    literals = _literal_tokens(col("pattern"))
    rule_tokens = stage(
        rules.withColumn("token", explode_outer(literals)).fillna(
            {"token": _WILDCARD_TOKEN}
        )
    )
    counts = (
        tokens.join(
            rule_tokens.lookup(rule_tokens.frame.select("token")), "token", "semi"
        )
        .groupBy("token")
        .count()
    )
    rarity = struct(coalesce("count", lit(0)), -length("token"), "token")
    index = (
        rule_tokens.frame.join(counts, "token", "left")
        .groupBy(*RULE_COLUMNS)
        .agg(F.min(rarity).alias("rarest"))
    )
    return tokens.join(
        lookup(
            index.select(
                *RULE_COLUMNS, "rarest.token", _pattern_to_regex(col("pattern"))
            )
        ),
        "token",
    )


def _literal_tokens(pattern: Column) -> Column:
    """Extract the tokens every matching address must contain: those not next to a wildcard or unanchored end."""
    start, end = (
        when(anchored, "").otherwise("*")
        for anchored in (pattern.startswith("||"), pattern.endswith("|"))
    )
    token_regex = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"
    return regexp_extract_all(concat(start, pattern, end), lit(token_regex), 0)


def _pattern_to_regex(pattern: Column) -> Column:
    """Convert a pattern to a regex in which each segment between wildcards is an atomic group.

    Each group takes its earliest match, which leaves the most input for later segments. No backtracking across
    groups is needed, so matching stays linear in the address length regardless of the number of wildcards.
    """
    escaped = regexp_replace(
        regexp_replace(pattern, r"\A\|\||\|\z", ""), r"[\p{Punct}&&[^*^]]", r"\\$0"
    )
    with_separators = replace(escaped, lit("^"), lit(r"(?:\A|[^A-Za-z0-9]|\z)"))
    segments = regexp_replace(with_separators, r"\*+", ")(?>.*?")
    start = when(pattern.startswith("||"), r"(?:[^/?]*?\.)??").otherwise(".*?")
    end = when(pattern.endswith("|"), r"\z").otherwise("")
    return concat(lit(r"(?s)\A(?>"), start, segments, end, lit(")")).alias("regex")
