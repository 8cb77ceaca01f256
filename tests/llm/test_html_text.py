"""Tests for main-text extraction on synthetic page layouts, and for min-cut labelling against brute force."""

import html
import re
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartloom.llm.html_blocks import parse_blocks
from cartloom.llm.html_text import DEFAULT_WEIGHTS, extract_main_text, extract_page_text
from cartloom.llm.html_training import train_block_classifier, train_on_markup
from cartloom.llm.min_cut import min_cut_labels
from cartloom.llm.queries import page_texts, read_corpus_table
from tests.helpers import frame, collect_as_dict
from tests.llm.corpus import (
    PAGES_SCHEMA,
    assert_preserves_input_columns,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)


def make_sentence(seed, n_words=40):
    return " ".join(prose(seed, n_words).split())


BLOCKS = ["A title", make_sentence(1), "Short.", make_sentence(2), make_sentence(3)]
PARTS = {
    "title": f"<h1>{BLOCKS[0]}</h1>",
    "first": f"<p>{BLOCKS[1]}</p><p>{BLOCKS[2]}</p>",
    "rest": f"<p>{BLOCKS[3]}</p><p>{BLOCKS[4]}</p>",
    "links": "<ul>"
    + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(6))
    + "</ul>",
    "other": f"<p>{make_sentence(4)}</p>",
    "remarks": "".join(
        f"<div><b>Reader {n}</b><p>{make_sentence(n, 70)}</p></div>"
        for n in range(5, 9)
    ),
}
LAYOUTS = {
    "semantic": "<header><h1>Site</h1>{links}</header><main><article>{title}{first}<aside>{other}</aside>{rest}"
    "<footer>{other}</footer></article><section id=comments>{remarks}</section></main><footer>{other}</footer>",
    "named": "<div class='page with-sidebar'><div id=cookieBanner>{other}</div><div class=post>{title}{first}"
    "<div class=ad-slot>{other}</div>{rest}</div><div class=sidebar>{other}{links}</div></div>",
    "nameless": "<div>{links}</div><div>{other}</div><div>{title}{first}{rest}</div><div>{remarks}</div>"
    "<div>© 2025 Example. All rights reserved.</div>",
    "title_apart": "<div>{links}</div><div>{title}<div>{first}{rest}</div></div><div>{other}</div>",
    "split_body": "<div>{links}</div><div>{title}<div class=x>{first}</div><div>Advertisement</div>"
    "<div class=x>{rest}</div></div><div>{other}</div>",
    "table": "<table><tr><td>{links}<td>{title}{first}{rest}<td>{other}<tr><td>Imprint</table>",
    "own_header": "<article><header>{title}</header><section>{first}</section><section>{rest}</section>"
    "<h2>4 Comments</h2>{remarks}<form>{other}<textarea>x</textarea></form></article>",
    "nested_replies": "<article>{title}{first}{rest}<section><article>{other}</article></section></article>",
    "teasers": "<main><article>{title}{first}{rest}</article><article><h2>More</h2>{remarks}</article></main>",
    "unmarked_replies": "<div>{title}{first}<div><a href=x>Buy it now.</a></div>{rest}<div>{remarks}</div></div>",
    "no_heading": "<div><div>A title</div>{first}{rest}</div><div>{remarks}{remarks}{remarks}</div>",
    "named_header": "<div class=header>{other}</div><div><div class=entry-header>{title}</div>{first}{rest}</div>",
    "modified": "<div class=has-sidebar><div><h2>A title</h2>{first}{rest}</div><div id=side>{other}</div></div>",
    "short_main": "<main><h2>A title</h2>{first}{rest}</main><div>"
    + "{other}" * 12
    + "</div>",
    "open_anchor": "<div><a name=top>{title}{first}{rest}</div>{links}",
    "in_a_form": "<form><nav>{links}</nav><div>{title}{first}{rest}</div></form>",
    "custom_elements": "<x-bar class=menu>{other}</x-bar><x-story>{title}{first}<x-box class=ad>{other}</x-box>{rest}"
    "</x-story>",
    "cut_short": "<article>{title}{first}{rest}<p><a href='/next",
    "bare": "{links}{title}{first}{rest}{links}",
    "hidden": "<head><title>T</title><body><article>{title}<script>a='</p><p>b'</script><style>p{{}}</style>{first}"
    "<div hidden>{other}</div><p style='display: none'>x</p><noscript>{other}</noscript><!-- {other} -->{rest}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_each_layout(layout):
    assert extract_page_text(LAYOUTS[layout].format(**PARTS)).split("\n\n") == BLOCKS


def test_weights_trained_on_one_layout_generalise_to_others(spark, sample_dir):
    weights = train_on_markup(read_corpus_table(spark, sample_dir("0.01"), "pages"))
    assert weights != DEFAULT_WEIGHTS
    extracted = {
        name: extract_page_text(page.format(**PARTS), weights).split("\n\n")
        for name, page in LAYOUTS.items()
    }
    assert extracted == dict.fromkeys(LAYOUTS, BLOCKS)


def test_converts_article_markup_to_text_blocks():
    page = """<article><h1> A&nbsp;&amp;\n B </h1><p>un<b>believ</b>able<br>&#x1F600; &lt;p&gt; <a href=x>see</a> it
        <ul><li>one<li>two</ul><blockquote>Said.</blockquote><table><tr><td>1<td>2</table>end<br><br>more</article>"""
    assert extract_page_text(page).split(
        "\n\n"
    ) == "A & B|unbelievable 😀 <p> see it|one|two|Said.|1|2|end|more".split("|")


MALFORMED_MARKUP = {
    "custom_element": (
        "<p>It costs <x-price>5 euros</x-price> today.",
        ["It costs 5 euros today."],
    ),
    "foreign_elements": (
        "<p><meta itemprop=a>So <o:p></o:p><math><mi>x</mi><mo>=</mo>2</math>.",
        ["So x=2."],
    ),
    "custom_element_in_a_list": (
        "<li>Sent <x-time>now</x-time> by us<li>Next",
        ["Sent now by us", "Next"],
    ),
    "stray_end_tags": (
        "<div>one</p>two</br>three<br/>four</div>",
        ["one", "two three four"],
    ),
    "long_references": (
        f"<p title='&#{'7' * 5000};'>&#{'0' * 5000}65; &#{'1' * 5000};",
        ["A \ufffd"],
    ),
    "odd_comments": ("<p>a<!-->b<!--->c<!-- <p> --!>d<!-- never closed <p>e", ["abcd"]),
    "text_at_the_end": ("<p>1 < 2 &amp", ["1 < 2 &"]),
    "endless_tag": ("<p>Text." + "<a " * 100_000, ["Text."]),
    "endless_comment": ("<p>Text." + "<!--x>" * 100_000, ["Text."]),
    "endless_end_tag": ("<p>Text." + "</" * 100_000, ["Text."]),
}


@pytest.mark.parametrize("case", MALFORMED_MARKUP)
def test_parses_malformed_markup_like_a_browser(case):
    page, expected = MALFORMED_MARKUP[case]
    assert [block.text for block in parse_blocks(page)[0]] == expected


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <x> </x> <br> <li> <svg> <script> <!-- --> <![ <a < > ' &# 9 a.".split()
        )
    )
)
def test_normalises_whitespace_for_arbitrary_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert text == "\n\n".join(
        " ".join(block.split()) for block in text.split("\n\n") if block
    )


def test_smoothing_retains_ambiguous_block_between_content_blocks():
    page = "<div>{title}{first}<p><a href=x>The full report</a></p>{rest}</div>".format(
        **PARTS
    )
    assert "The full report" in extract_page_text(page)
    assert "The full report" not in extract_page_text(page, smoothness=0)


def test_trained_classifier_generalises_to_held_out_pages(spark):
    def make_page_with_sources(seed):
        blocks = [
            "Title",
            make_sentence(seed),
            *(f"Source {seed} {n}" for n in range(2 + seed % 3)),
        ]
        sources = "".join(f"<li><a href=x>{block}</a>" for block in blocks[2:])
        page = f"{PARTS['links']}<div><h1>Title</h1><p>{blocks[1]}<ul>{sources}</ul></div><div>{PARTS['other']}</div>"
        return page, "\n\n".join(blocks)

    pages_df = frame(
        spark,
        "html string, text string",
        [*map(make_page_with_sources, range(40)), (None, ""), ("<p>x", None)],
    )
    weights = train_block_classifier(pages_df, max_blocks=400)
    for page, text in map(make_page_with_sources, range(40, 50)):
        assert extract_page_text(page, weights) == text != extract_page_text(page)
    assert train_block_classifier(pages_df.limit(0)) == DEFAULT_WEIGHTS


def test_training_on_semantic_markup_generalises_to_pages_without_it(spark):
    def make_page(seed, article_tag, aside_tag):
        boilerplate = f"<{aside_tag}><p>Subscribe now</p></{aside_tag}>"
        return f"<div>{PARTS['links']}</div><{article_tag}><h1>Title</h1><p>{make_sentence(seed)}</p>{boilerplate}</{article_tag}>"

    rows = [(n, None, make_page(n, "article", "aside")) for n in range(40)] + [
        (None, None, None),
        (None, None, "<p>x"),
    ] * 2
    pages_df = with_conflicting_columns(frame(spark, PAGES_SCHEMA, rows))
    weights = train_on_markup(pages_df, n_pages=30)
    for seed in range(40, 50):
        non_semantic_page = make_page(seed, "div", "div")
        assert (
            extract_page_text(non_semantic_page, weights)
            == f"Title\n\n{make_sentence(seed)}"
            != extract_page_text(non_semantic_page)
        )
    assert train_on_markup(pages_df.repartition(7), n_pages=30) == pytest.approx(
        weights
    )
    assert (
        train_on_markup(pages_df.filter("page_id IS NULL"))
        == train_on_markup(pages_df.limit(0))
        == DEFAULT_WEIGHTS
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 9)), max_size=14
    ),
)
def test_min_cut_finds_minimum_cost_labelling(scores, edges):
    def compute_cost(labels):
        unary_cost = sum(
            abs(score) for score, label in zip(scores, labels) if (score > 0) != label
        )
        return unary_cost + sum(
            weight for a, b, weight in edges if labels[a] != labels[b]
        ), sum(labels)

    assert tuple(min_cut_labels(scores, edges)) == min(
        product([False, True], repeat=7), key=compute_cost
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    expected = {
        None: "",
        "": "",
        "<nav>{links}</nav>".format(**PARTS): "",
        "No markup at all.": "No markup at all.",
        "</div></p><![odd[ x ]]><p>1 < 2 &unknown; fine.</b>": "1 < 2 &unknown; fine.",
        "<div>" * 20_000 + "Deep down.": "Deep down.",
        "<article>"
        + "<p>One of many." * 20_000: "\n\n".join(["One of many."] * 20_000),
    }
    extracted_df = extract_main_text(
        with_conflicting_columns(
            frame(spark, PAGES_SCHEMA, [(None, None, page) for page in expected] * 2)
        )
    )
    assert Counter(extracted_df.select("html", "text").collect()) == dict.fromkeys(
        expected.items(), 2
    )
    assert_preserves_input_columns(extracted_df)


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return (text := "\n\n".join(filter(None, lines))), len(text)

    expected = {
        page_id: extract_article(page)
        for page_id, page in read_sample_rows(
            sample_dir("0.01"), "pages", "page_id, html"
        )
    }
    assert (
        collect_as_dict(
            page_texts(spark, sample_dir("0.01")), "page_id", "text", "n_chars"
        )
        == expected
    )
