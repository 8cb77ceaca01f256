"""Train the block classifier for :mod:`cartloom.llm.html_text` with logistic regression on a bounded sample.

Labels come from ground-truth text or, when that is unavailable, from the pages' own markup. In both cases the
weights are regularized toward their defaults, so features absent from the sample keep their default weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from cartloom.llm.boosting import sigmoid
from cartloom.llm.html_blocks import Block, parse_blocks
from cartloom.llm.html_features import BOILERPLATE_TAGS, extract_block_features
from cartloom.llm.html_text import DEFAULT_WEIGHTS
from cartloom.llm.sampling import is_in_sample, sample_by_lowest_hash
from cartloom.llm.texts import coalesce_text
from cartloom.staging import checkpoint

MAX_TRAINING_BLOCKS = 50_000
TRAINING_PAGES = 1_000
LABELING_TAGS = BOILERPLATE_TAGS | {"article", "main"}
TRAINING_STEPS = 500

TrainingExample = tuple[Block, dict[str, float], bool]


def train_block_classifier(
    pages: DataFrame, *, max_blocks: int = MAX_TRAINING_BLOCKS, l2: float = 0.1
) -> dict[str, float]:
    """Fit weights on at most ``max_blocks`` blocks from pages with a ground-truth ``text``.

    A block is labeled as content if it matches a block of that text. ``l2`` is the regularization strength toward
    the default weights, relative to the summed loss. Pages with null text are ignored; duplicate pages each count.
    """
    labeled = pages.filter(col("text").isNotNull()).select(
        coalesce_text("html").alias("html"), "text"
    )
    return _fit_weights(*_sample_blocks(labeled, _label_from_text, max_blocks), l2)


def train_on_markup(
    pages: DataFrame,
    *,
    n_pages: int = TRAINING_PAGES,
    max_blocks: int = MAX_TRAINING_BLOCKS,
    l2: float = 0.01,
) -> dict[str, float]:
    """Fit weights on at most ``max_blocks`` blocks from about ``n_pages`` pages, using their markup as weak labels.

    On pages that mark up their article, the article is content and marked menus, ads and the like are boilerplate.
    Each such page is used twice, with and without these markers, so the classifier learns to recognize the same
    blocks from text and layout features on pages without semantic markup. Pages with such markup are a biased
    sample, so ``l2`` is relative to the mean loss: the regularization does not weaken as the sample grows.

    Pages are sampled deterministically by a hash of ``page_id`` and ``html``, and duplicate rows each count. Null
    and empty pages contribute no blocks. If no page marks up an article, the default weights are returned.
    """
    sampled = pages.filter(
        is_in_sample(xxhash64("page_id", "html"), n_pages / max(pages.count(), 1))
    )
    features, labels = _sample_blocks(
        sampled.select(coalesce_text("html").alias("html")),
        _label_from_markup,
        max_blocks,
    )
    return _fit_weights(features, labels, l2 * max(len(labels), 1))


def _label_from_text(html: str, text: str) -> list[TrainingExample]:
    (blocks, elements), content = parse_blocks(html), set(text.split("\n\n"))
    return [
        (block, row, block.text in content)
        for block, row in zip(blocks, extract_block_features(blocks, elements))
    ]


def _label_from_markup(html: str) -> list[TrainingExample]:
    blocks, elements = parse_blocks(html)
    original_rows = list(extract_block_features(blocks, elements))
    if not any(row["in_article"] for row in original_rows):
        return []
    for element in elements:
        element.tag, element.names = (
            "div" if element.tag in LABELING_TAGS else element.tag
        ), frozenset()
    return [
        (block, features, not row["in_furniture"])
        for block, row, stripped_row in zip(
            blocks, original_rows, extract_block_features(blocks, elements)
        )
        # Articles often contain unmarked comments, buttons and ads, so skip similar blocks to avoid label noise.
        if row["in_furniture"]
        or (
            row["in_article"]
            and not (row["in_reply"] or row["bare_link"] or row["label"])
        )
        for features in (row, stripped_row)
    ]


def _sample_blocks(
    pages: DataFrame, label_fn: Callable[..., list[TrainingExample]], max_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``label_fn`` to each row's values and return the features and labels of a sample of the examples."""

    def generate_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for page in (row for batch in batches for row in zip(*batch.columns)):
            if examples := label_fn(*(value.as_py() for value in page)):
                blocks, rows, labels = zip(*examples)
                features = [
                    [float(row[name]) for name in DEFAULT_WEIGHTS] for row in rows
                ]
                yield pa.record_batch(
                    {
                        "text": [block.text for block in blocks],
                        "features": features,
                        "label": labels,
                    }
                )

    labeled = pages.mapInArrow(
        generate_examples, "text string, features array<double>, label boolean"
    )
    hashed = checkpoint(
        labeled.select(xxhash64("*").alias("draw"), "features", "label")
    )
    sample = sample_by_lowest_hash(hashed, max_blocks).toArrow()
    return (
        pc.list_flatten(sample["features"])
        .to_numpy()
        .reshape(-1, len(DEFAULT_WEIGHTS)),
        sample["label"].to_numpy(),
    )


def _fit_weights(
    features: np.ndarray, labels: np.ndarray, l2: float
) -> dict[str, float]:
    weights = prior = np.array([*DEFAULT_WEIGHTS.values()])
    # Use an upper bound on the Hessian (Böhning and Lindsay, 1988) so that steps cannot overshoot.
    inv_hessian = np.linalg.inv(
        features.T @ features / 4 + l2 * np.eye(len(DEFAULT_WEIGHTS))
    )
    for _ in range(TRAINING_STEPS):
        weights = weights - inv_hessian @ (
            features.T @ (sigmoid(features @ weights) - labels) + l2 * (weights - prior)
        )
    return dict(zip(DEFAULT_WEIGHTS, weights.tolist()))
