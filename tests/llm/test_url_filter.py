"""Test the token index against brute-force matching of every rule on every URL. All URLs are synthetic."""

import random
import re
from collections import Counter
from itertools import product

from cartloom.llm.queries import url_verdicts
from cartloom.llm.url_filter import (
    find_candidate_rules,
    apply_url_rules,
    build_site_rules,
)
from tests.helpers import frame, collect_as_dict
from tests.llm.corpus import (
    PAGES_SCHEMA,
    assert_preserves_input_columns,
    with_conflicting_columns,
    write_corpus,
)

RULES_SCHEMA = "rule string, pattern string, verdict string, priority int"

# Maps each URL to its expected (host, path, site rule, verdict).
CASES = {
    "https://WWW.Example.ORG/es/1?x=/en/#y": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/123": (
        "example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://my-example.org/es/": ("my-example.org", "/es/", "org/", "allow"),
    "http://example.org": ("example.org", "", None, "allow"),
    "http://example.net?a.org/": ("example.net", "", None, "allow"),
    "http://example.net/a.com/de/": ("example.net", "/a.com/de/", None, "allow"),
    "http://shop.example.com:80/de/": ("shop.example.com:80", "/de/", None, "allow"),
    "x?y://com/de/z://org/": ("com", "/de/z://org/", "com/de/", "block"),
    "http://casino.example.com/fr/1": (
        "casino.example.com",
        "/fr/1",
        "com/fr/",
        "allow",
    ),
    "http://big-casino.example.com/en/": (
        "big-casino.example.com",
        "/en/",
        None,
        "block",
    ),
    "http://ÄB.example.com/occasinos\n": (
        "Äb.example.com",
        "/occasinos\n",
        None,
        "allow",
    ),
    "http://a.com/de/"
    + "x/" * 50_000: ("a.com", "/de/" + "x/" * 50_000, "com/de/", "block"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def matches_pattern(pattern, address):
    wildcards = {"*": ".*", "^": r"(?:[^A-Za-z0-9]|\A|\Z)"}
    body = "".join(
        wildcards.get(char) or re.escape(char)
        for char in pattern.removeprefix("||").removesuffix("|")
    )
    regex = (
        r"\A(?:[^/?]*\.)?" * pattern.startswith("||")
        + body
        + r"\Z" * pattern.endswith("|")
    )
    return re.search(regex, address) is not None


def test_default_rules_handle_edge_case_urls(spark, tmp_path):
    verdicts_df = url_verdicts(
        spark,
        write_corpus(tmp_path, pages=[(n, url, None) for n, url in enumerate(CASES)]),
    )
    assert collect_as_dict(
        verdicts_df, "page_id", "host", "path", "rule", "verdict"
    ) == dict(enumerate(CASES.values()))


def test_random_patterns_with_tied_priorities_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["ab", "abc", "c", "d1", ".", ".", "/", "-", "+"]

    def make_random_pattern():
        body = "".join(rng.choices([*fragments, "*", "^", "^"], k=rng.randint(4, 6)))
        return rng.choice(["", "||"]) + body + rng.choice(["", "", "|"])

    rules = [
        (
            f"{n:03}",
            make_random_pattern(),
            rng.choice(["allow", "block"]),
            rng.randrange(40),
        )
        for n in range(300)
    ]
    addresses = ["".join(rng.choices(fragments, k=8)) for _ in range(400)]
    ranked_rules = sorted(
        rules, key=lambda rule: (-rule[3], rule[2] != "block", rule[0])
    )
    expected = [
        next(
            ((r[0], r[2]) for r in ranked_rules if matches_pattern(r[1], address)),
            (None, "ask"),
        )
        for address in addresses
    ]
    assert len(set(expected)) > 30
    pages = frame(
        spark,
        PAGES_SCHEMA,
        [(n, f"http://{address}", None) for n, address in enumerate(addresses)],
    )
    verdicts_df = apply_url_rules(
        pages, frame(spark, RULES_SCHEMA, rules), default="ask"
    )
    assert collect_as_dict(verdicts_df, "page_id", "rule", "verdict") == dict(
        enumerate(expected)
    )


def test_candidate_rules_are_joined_on_their_rarest_token(spark):
    addresses = frame(
        spark, "address string", [(f"s{n}.example.com/news/{n}",) for n in range(200)]
    )
    rules = frame(
        spark,
        RULES_SCHEMA,
        [(str(n), f"||s{n}.example.com/news/", "block", 0) for n in range(100, 300)],
    )
    candidates = find_candidate_rules(addresses, rules)
    assert collect_as_dict(candidates, "rule", "token") == {
        str(n): f"s{n}" for n in range(100, 200)
    }


def test_handles_duplicate_rows_edge_case_rules_and_conflicting_columns(spark):
    urls = [
        "http://a.test",
        "http://a.test?q",
        "http://b.a.test/x",
        "http://a.test.example/",
        None,
    ] * 2
    pages = with_conflicting_columns(
        frame(spark, PAGES_SCHEMA, [(None, url, None) for url in urls])
    )
    sites = frame(
        spark,
        "host string, path string, verdict string",
        [("A.test", None, "block"), (None, "/", "block")],
    )
    edge_case_rules = frame(
        spark,
        RULES_SCHEMA,
        [("x", None, "block", 9), ("y", "*", None, 9), ("z", "example", "allow", None)]
        * 2,
    )
    verdicts_df = apply_url_rules(pages, build_site_rules(sites).union(edge_case_rules))
    verdict_counts = Counter(verdicts_df.select("rule", "verdict").collect())
    assert verdict_counts == {
        ("a.test", "block"): 6,
        ("z", "allow"): 2,
        (None, "allow"): 2,
    }
    assert_preserves_input_columns(verdicts_df, "rule", "verdict")
    assert apply_url_rules(pages, edge_case_rules.limit(0)).filter(
        "verdict = 'allow'"
    ).count() == len(urls)


def test_all_short_patterns_agree_with_backtracking_regex(spark):
    def generate_strings(alphabet, max_length):
        return [
            "".join(chars)
            for length in range(max_length + 1)
            for chars in product(alphabet, repeat=length)
        ]

    patterns = list(
        map("".join, product(["", "||"], generate_strings("a.*^", 4)[1:], ["", "|"]))
    )
    addresses = generate_strings("a./", 4)
    rules = frame(
        spark, RULES_SCHEMA, [(pattern, pattern, "block", 0) for pattern in patterns]
    )
    matches_df = find_candidate_rules(
        frame(spark, "address string", zip(addresses)), rules
    ).filter("address RLIKE regex")
    expected = {pair for pair in product(patterns, addresses) if matches_pattern(*pair)}
    assert (
        set(map(tuple, matches_df.select("pattern", "address").collect())) == expected
    )


def test_multi_wildcard_pattern_handles_crawler_trap_url(spark):
    trap_url = "http://a.test" + "/page" * 20_000
    pages = frame(
        spark,
        PAGES_SCHEMA,
        [(0, f"{trap_url}/ad/x", None), (1, f"{trap_url}/ad/x.gif", None)],
    )
    rules = frame(
        spark, RULES_SCHEMA, [("banner", "/page/*/page/*/page/*/ad/*.gif|", "block", 0)]
    )
    assert collect_as_dict(apply_url_rules(pages, rules), "page_id", "verdict") == {
        0: "allow",
        1: "block",
    }
