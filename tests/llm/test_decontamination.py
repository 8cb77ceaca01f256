"""Tests for benchmark decontamination using injected benchmark items. All questions and names are fictional."""

import re
from collections import Counter
from unittest.mock import patch

import pytest

from cartloom.llm.decontamination import drop_contaminated, flag_contaminated
from cartloom.llm.queries import benchmark_contamination
from cartloom.settings import BROADCAST_BYTES, configured
from tests.helpers import frame, collect_as_dict
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    assert_preserves_input_columns,
    make_documents_df,
    make_document_rows,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)

TEMPLATE = "{} buys {} {} of flour and gives {} {} to {}. How many {} does {} keep after {} walks home with {}?"
QUESTION = TEMPLATE.format("Tom", 12, "kg", 5, "kg", "Ann", "kg", "Tom", "Ann", "Tom")
PASSAGE = prose("passage", 40) + " Straße."
BENCHMARK_ITEMS = [
    (1, QUESTION),
    *[(2, PASSAGE)] * 2,
    (3, "who painted the blue tram"),
    (4, "yes or no"),
    (5, None),
    (6, ""),
]
PERTURBED_QUESTION = TEMPLATE.format(
    "Maria",
    "1,250.5",
    "pounds",
    "seven",
    "pounds",
    "Li",
    "pounds",
    "Maria",
    "Li",
    "Maria",
)

# Maps each text to the ID of the item it contains and whether the item's slot values were substituted.
CONTAMINATED_TEXTS = {
    QUESTION: (1, False),
    QUESTION.lower(): (1, False),
    f"{prose(1)} {PERTURBED_QUESTION} {prose(2)}": (1, True),
    f"{prose(3)} {PASSAGE.upper()}!! {prose(4)}": (2, False),
    re.sub(r"\W+", " | ", PASSAGE): (2, False),
    " ".join(PASSAGE.split()[10:25]): (2, False),
    PASSAGE.replace(PASSAGE.split()[20], "changed and longer"): (2, False),
    f"{prose(5, 300_000)} {PASSAGE}": (2, False),
    "Guess: “Who painted the blue tram?”": (3, False),
}
CLEAN_TEXTS = [
    TEMPLATE.format(
        "Maria", 3, "cups", 4, "miles", "Li", "hours", "Omar", "Ida", "Zoe"
    ),
    "Tom buys 12 kg of sand and sells 5 kg to Ann. Why does Tom smile when Ann drives off without Tom?",
    " ".join(PASSAGE.split()[10:19]),
    " ".join(reversed(PASSAGE.split())),
    "yes or no, who painted the blue door",
    " ".join(map(str, range(100))),
]


@pytest.mark.parametrize(
    ("filter_bits", "broadcast"), [(2**27, 2**26), (64, 0)], ids=["small", "as_if_huge"]
)
def test_flags_only_contaminated_documents(spark, filter_bits, broadcast):
    docs_df = make_documents_df(
        spark, make_document_rows([*CONTAMINATED_TEXTS, *CLEAN_TEXTS])
    )
    with patch("cartloom.llm.decontamination.MAX_FILTER_BITS", filter_bits):
        with configured(spark, {BROADCAST_BYTES.key: broadcast}):
            rows = (
                flag_contaminated(
                    docs_df, frame(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
                )
                .drop("text")
                .orderBy("doc_id")
                .collect()
            )
    assert [(row.item_id, row.reparameterised) for row in rows] == [
        *CONTAMINATED_TEXTS.values(),
        *[(None, None)] * len(CLEAN_TEXTS),
    ]
    assert [(row.contaminated, row.n_items) for row in rows] == [(True, 1)] * len(
        CONTAMINATED_TEXTS
    ) + [(False, 0)] * len(CLEAN_TEXTS)
    assert (rows[3].matched_tokens, rows[3].first_token, rows[3].last_token) == (
        41,
        120,
        160,
    )


def test_multi_token_values_and_pronouns_match_a_single_slot(spark):
    template = "{0} rides at {1} until {2} meets {3}, who lends {4} {5} apples. Then {0} halves {6} speed of {1}."
    original = template.format("Tom", "12 mph", "he", "Ann Lee", "him", "5", "his")
    perturbed = template.format(
        "Mary Ann", "twenty-five km/h", "she", "Omar", "her", "two hundred", "her"
    )
    inconsistent = perturbed.replace("Then Mary Ann", "Then Mary Jo").replace(
        "of twenty-five", "of twenty-one"
    )
    texts = [
        f"One two three: {perturbed} Ida left.",
        perturbed,
        "How old is Li today?",
        inconsistent,
        "How old is Li, Jo today?",
    ]
    benchmark_df = frame(
        spark, BENCHMARK_SCHEMA, [(1, original), (2, "How old is Jo Ann Smith today?")]
    )
    flagged_df = flag_contaminated(
        make_documents_df(spark, make_document_rows(texts)), benchmark_df
    ).filter("contaminated")
    assert collect_as_dict(
        flagged_df,
        "doc_id",
        "item_id",
        "reparameterised",
        "matched_tokens",
        "first_token",
        "last_token",
    ) == {
        0: (1, True, 23, 3, 31),
        1: (1, True, 23, 0, 28),
        2: (2, True, 7, 0, 4),
    }


def test_detects_short_and_arithmetic_items(spark):
    items = [
        "What is 12 + 7?",
        "What is 128 * 46 - 17?",
        "Who wrote Hamlet?",
        "Photosynthesis",
        "天为什么蓝？",
        "?!",
    ]
    contaminated = {
        "What is 12 + 7?": (0, False),
        "she asked what is 12+7 and left": (0, False),
        "What is twenty-five + two?": (0, True),
        "What is 128 * 46 - 17?": (1, False),
        "what is 128 46 17": (1, False),
        f"{prose(1)} so what is 31 × 5 − 2 then {prose(2)}": (1, True),
        f"{prose(3)} WHO WROTE HAMLET? {prose(4)}": (2, False),
        "Question: Who wrote Hamlet? Nobody knows.": (2, False),
        "Quiz\n- Who wrote Little Women\r\nAnswer below": (2, True),
        "topics\nphotosynthesis\nand more": (3, False),
        "他问。天为什么蓝？不知道。": (4, False),
    }
    clean = [
        "What is 12 - 7?",
        "What is 12?",
        "What is 3 * 4 / 5?",
        "he who wrote Hamlet",
        "on photosynthesis",
        "?!",
    ]
    docs_df = make_documents_df(spark, make_document_rows([*contaminated, *clean]))
    benchmark_df = frame(spark, BENCHMARK_SCHEMA, list(enumerate(items)))
    actual = collect_as_dict(
        flag_contaminated(docs_df, benchmark_df),
        "text",
        "item_id",
        "reparameterised",
        "n_items",
    )
    assert actual == {
        text: (*match, 1) for text, match in contaminated.items()
    } | dict.fromkeys(clean, (None, None, 0))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    contaminated_rows = [
        (None, QUESTION, None, None),
        *[(20, f"{QUESTION} {PASSAGE}", "en", "web")] * 2,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS + contaminated_rows)
    )
    benchmark_df = frame(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    flagged_df = flag_contaminated(docs_df, with_conflicting_columns(benchmark_df))
    matches = (
        flagged_df.filter("contaminated")
        .select("doc_id", "n_items", "item_id")
        .collect()
    )
    assert Counter(matches) == {(None, 1, 1): 1, (20, 2, 2): 2}
    assert_preserves_input_columns(flagged_df)
    clean_df = drop_contaminated(
        docs_df, frame(spark, BENCHMARK_SCHEMA, [(None, QUESTION)])
    )
    assert Counter(row[:4] for row in clean_df.collect()) == Counter(
        EDGE_CASE_DOCUMENTS
    )
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == docs_df.count()


def test_matches_ngram_overlap_on_sample_corpus(spark, sample_dir):
    def extract_ngrams(text):
        tokens = re.findall(r"\w+", text.casefold())
        return {tuple(tokens[start : start + 13]) for start in range(len(tokens) - 12)}

    data_dir = sample_dir("0.01")
    benchmark_ngrams = set().union(
        *(
            extract_ngrams(text)
            for (text,) in read_sample_rows(data_dir, "benchmark", "text")
        )
    )
    expected = {
        doc_id: bool(extract_ngrams(text) & benchmark_ngrams)
        for doc_id, text in read_sample_rows(data_dir, "documents", "doc_id, text")
    }
    assert any(expected.values())
    assert (
        collect_as_dict(
            benchmark_contamination(spark, data_dir), "doc_id", "contaminated"
        )
        == expected
    )
