"""Extract the main text of web pages, removing boilerplate with a minimum cut.

A linear classifier scores each block with its log-odds of being content, which sets the cost of assigning the
opposite label. Edges penalize neighboring blocks with different labels, more so the closer they are in the DOM
tree. The minimum-cost labeling keeps borderline blocks inside an article and drops those surrounded by menus.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame

from cartloom.llm.html_blocks import Block, Element, parse_blocks
from cartloom.llm.html_features import extract_block_features
from cartloom.llm.min_cut import min_cut_labels
from cartloom.llm.texts import map_texts

# Initial log-odds weights for the features from `extract_block_features`. See `html_training` to fit them.
DEFAULT_WEIGHTS = {
    "bias": -1.0,
    "length": 0.5,
    "sentence": 0.5,
    "prose_tag": 0.5,
    "title": 2.0,
    "links": -5.0,
    "bare_link": -4.0,
    "notice": -2.5,
    "label": -8.0,
    "in_core": 2.5,
    "in_article": 2.0,
    "astray": -4.0,
    "in_reply": -9.0,
    "in_furniture": -14.0,
}
DEFAULT_SMOOTHNESS = 1.5
MAX_TREE_DISTANCE = 6
COST_SCALE = 100


def extract_main_text(
    pages: DataFrame,
    weights: Mapping[str, float] = DEFAULT_WEIGHTS,
    smoothness: float = DEFAULT_SMOOTHNESS,
) -> DataFrame:
    """Add a ``text`` column with the content blocks of ``html``, in document order and separated by blank lines.

    Each page is processed independently and in full, without a shuffle, so null ids and duplicate rows pass
    through. The text is empty if the HTML is null, empty or has no content. Blocks whose two labels tie on cost
    are dropped. Malformed markup is parsed on a best-effort basis. An empty input returns no rows.
    """

    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (
                extract_page_text(html, weights, smoothness)
                for html in htmls.to_pylist()
            ),
            htmls.type,
        )

    return pages.withColumn("text", map_texts(extract, "string", "html"))


def extract_page_text(
    html: str,
    weights: Mapping[str, float] = DEFAULT_WEIGHTS,
    smoothness: float = DEFAULT_SMOOTHNESS,
) -> str:
    """Extract the main text of a single page."""
    blocks, elements = parse_blocks(html)
    log_odds = [
        sum(weights[name] * value for name, value in row.items())
        for row in extract_block_features(blocks, elements)
    ]
    edges = [
        (a, b, round(COST_SCALE * smoothness * proximity))
        for a, b, proximity in _neighbor_edges(blocks)
    ]
    labels = min_cut_labels([round(COST_SCALE * score) for score in log_odds], edges)
    return "\n\n".join(
        block.text for block, is_content in zip(blocks, labels) if is_content
    )


def _neighbor_edges(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield weighted edges linking each block to its predecessor and, if not adjacent, to its previous sibling."""
    last_child = {}
    for i, block in enumerate(blocks):
        if i:
            yield i - 1, i, 2 / max(
                2, _tree_distance(blocks[i - 1].element, block.element)
            )
        if last_child.get(block.element.parent, i) < i - 1:
            yield last_child[block.element.parent], i, 0.5
        last_child[block.element.parent] = i


def _tree_distance(a: Element, b: Element) -> int:
    distance = 0
    while a is not b and distance < MAX_TREE_DISTANCE:
        a, b = (a.parent, b) if a.depth >= b.depth else (a, b.parent)
        distance += 1
    return distance
