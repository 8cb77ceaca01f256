"""Text and layout features for classifying HTML blocks as content or boilerplate."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

from cartloom.llm.html_blocks import HEADING_TAGS, Block, Element

MAX_BYLINE_WORDS = 8

# Tags and class, id or role keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus
    foot footer gdpr header legal login masthead menu modal nav navbar navigation newsletter notice pager pagination
    paywall popup promo recommended related replies reply respond search share sharing side sidebar signup social
    sponsor sponsored subscribe toolbar topbar trending widget""".split()
)
# Keywords that identify an article's own header, and modifiers that only describe the layout (e.g. "has-sidebar").
ARTICLE_NAMES = frozenset("article content entry post story".split())
MODIFIER_WORDS = frozenset("has no with without".split())
PROSE_TAGS = HEADING_TAGS | {"blockquote", "p", "pre"}

_NOTICE_RE = re.compile(
    r"©|all rights reserved|cookies|privacy policy|terms of|subscribe|sign (up|in)|log ?in",
    re.I,
)
_BOILERPLATE_LABEL_RE = re.compile(
    r"(advertisements?|sponsored( content)?|skip to (main )?content|share( this\b.{0,12})?)\W*",
    re.I,
)
_TRAILING_SECTION_RE = re.compile(
    r"(\d+ )?((reader |user )?comments?|responses|replies|leave a (comment|reply)|you (may|might) also like"
    r"|related( articles| posts| stories| links)?|kommentare|commentaires|comentarios)[\W\d]*",
    re.I,
)


def extract_block_features(
    blocks: list[Block], elements: list[Element]
) -> Iterator[dict[str, float]]:
    """Yield features for each block, describing its text and its position relative to the article and boilerplate."""
    in_boilerplate = _flag_boilerplate(blocks, elements)
    in_comment = _with_descendants(_find_unmarked_comments(blocks, elements), elements)
    candidates = [
        block
        for block, flagged in zip(blocks, in_boilerplate)
        if not flagged and block.element not in in_comment
    ]
    article, main_content = _find_article_and_main_content(candidates, elements)
    in_article = _with_descendants(article, elements)
    in_content = _with_descendants(main_content, elements)
    content_indices = [
        i
        for i, block in enumerate(blocks)
        if block.element in in_article or block.element in in_content
    ]
    start = content_indices[0] if content_indices else 0
    title_indices = [
        i
        for i, block in enumerate(blocks[: start + 1])
        if block.element.tag == "h1" and not in_boilerplate[i]
    ]
    has_own_title = any(blocks[i].element.tag == "h1" for i in content_indices)
    intro_indices = range(
        title_indices[-1] if title_indices and not has_own_title else start, start
    )
    for i, block in enumerate(blocks):
        n_words = block.text.count(" ") + 1
        element = block.element
        outside_content = (
            element not in in_article
            and element not in in_content
            and i not in intro_indices
        )
        yield {
            "bias": 1,
            "length": math.log(1 + min(n_words, 60)),
            "sentence": _is_sentence(block),
            "prose_tag": element.tag in PROSE_TAGS,
            "title": element.tag == "h1" and not outside_content,
            "links": block.link_share,
            "bare_link": block.link_share > 0.8 and element.tag not in PROSE_TAGS,
            "notice": n_words < 40 and bool(_NOTICE_RE.search(block.text)),
            "label": bool(_BOILERPLATE_LABEL_RE.fullmatch(block.text)),
            "in_core": element in in_content,
            "in_article": element in in_article,
            "astray": outside_content,
            "in_reply": element in in_comment,
            "in_furniture": in_boilerplate[i],
        }


def _is_sentence(block: Block) -> bool:
    return block.text.rstrip("\"'”’)").endswith((".", "!", "?", "。"))


def _find_unmarked_comments(
    blocks: list[Block], elements: list[Element]
) -> set[Element]:
    """Find unmarked user comments: same-tag siblings after the first paragraph, each with a byline and short prose."""
    block_counts = _sum_subtrees(Counter(block.element for block in blocks), elements)
    starts = {}
    for i, block in enumerate(blocks):
        element = block.element
        while element and element not in starts:
            starts[element], element = i, element.parent
    first_paragraph = next(
        (
            i
            for i, block in enumerate(blocks)
            if block.element.tag == "p" and _is_sentence(block)
        ),
        0,
    )
    threads = defaultdict(list)
    for element, start in starts.items():
        if (
            element.tag in ("article", "div", "li", "section")
            and 2 <= block_counts[element] <= 5
            and start > first_paragraph
        ):
            byline, *body = blocks[start : start + block_counts[element]]
            is_byline = byline.text.count(
                " "
            ) < MAX_BYLINE_WORDS and byline.element.tag not in ("h1", "h2", "h3")
            if is_byline and not _is_sentence(byline) and any(map(_is_sentence, body)):
                threads[element.parent, element.tag].append(element)
    return {
        element for thread in threads.values() if len(thread) > 1 for element in thread
    }


def _with_descendants(roots: set[Element], elements: list[Element]) -> set[Element]:
    """Return ``roots`` and all their descendants."""
    result = set(roots)
    result.update(element for element in elements if element.parent in result)
    return result


def _sum_subtrees(values: Counter, elements: list[Element]) -> Counter:
    """Sum ``values`` over each element's subtree."""
    totals = Counter(values)
    for element in reversed(elements):
        totals[element.parent] += totals[element]
    return totals


def _count_prose_chars(blocks: list[Block]) -> Counter:
    """Count the non-link characters directly contained in each element."""
    chars = Counter()
    for block in blocks:
        chars[block.element] += len(block.text) * (1 - block.link_share)
    return chars


def _flag_boilerplate(blocks: list[Block], elements: list[Element]) -> list[bool]:
    """Flag the blocks marked as boilerplate by a tag, an attribute keyword or a heading such as "Comments".

    Markers are ignored on the article's wrappers, such as ``class="with-sidebar"``, and on its own header.
    A small article nested in another is treated as a comment or teaser.
    """
    prose_chars = _sum_subtrees(_count_prose_chars(blocks), elements)
    landmarks = _sum_subtrees(
        Counter(element for element in elements if element.tag in ("h1", "main")),
        elements,
    )
    paragraphs = _sum_subtrees(
        Counter(block.element for block in blocks if block.element.tag == "p"), elements
    )
    in_article, in_main = (
        _with_descendants({e for e in elements if e.tag == tag}, elements)
        for tag in ("article", "main")
    )

    def is_boilerplate(element: Element) -> bool:
        has_most_prose = 2 * prose_chars[element] > prose_chars[elements[0]]
        if (
            element.tag == "article"
            and element.parent in in_article
            and not (landmarks[element] or has_most_prose)
        ):
            return True
        names = (
            frozenset()
            if element.names & MODIFIER_WORDS and has_most_prose
            else element.names
        )
        markers = (names & BOILERPLATE_NAMES) | ({element.tag} & BOILERPLATE_TAGS)
        is_article_header = markers == {"header"} and (
            element in in_article or element in in_main or names & ARTICLE_NAMES
        )
        if not markers or is_article_header or element.tag in ("html", "body", "main"):
            return False
        return not (landmarks[element] and paragraphs[element] > 1 and has_most_prose)

    flagged = set(filter(is_boilerplate, elements))
    trailing_headings = {}
    trailing_parents = set()
    for block in blocks:
        if block.element.tag in HEADING_TAGS - {
            "h1"
        } and _TRAILING_SECTION_RE.fullmatch(block.text):
            trailing_headings.setdefault(block.element.parent, block.element)
    for element in elements:
        if trailing_headings.get(element.parent) is element:
            trailing_parents.add(element.parent)
        if element.parent in trailing_parents or element.parent in flagged:
            flagged.add(element)
    return [block.element in flagged for block in blocks]


def _find_article_and_main_content(
    blocks: list[Block], elements: list[Element]
) -> tuple[set[Element], set[Element]]:
    """Return the main article element, if marked up, and the top-ranked prose container with its similar siblings."""
    block_counts = _sum_subtrees(Counter(block.element for block in blocks), elements)
    h1_counts = _sum_subtrees(
        Counter(block.element for block in blocks if block.element.tag == "h1"),
        elements,
    )
    containers, articles = {}, {None: None}
    for element in elements:
        containers[element] = (
            containers[element.parent]
            if element.parent and block_counts[element] == 1
            else element
        )
        is_article = element.tag == "article" or {"article", "body"} <= element.names
        articles[element] = articles[element.parent] or (
            element if is_article else None
        )

    scores = Counter()
    for element, chars in _count_prose_chars(blocks).items():
        container = containers[element]
        scores[container] += chars
        if container.parent and container.parent.tag not in ("", "html", "body"):
            scores[container.parent] += chars / 3
    if not +scores:
        return set(), set()

    in_main = _with_descendants(
        {element for element in elements if element.tag == "main"}, elements
    )

    def rank_key(element: Element) -> tuple[bool, bool, float]:
        boost = 3 if h1_counts[element] or articles[element] else 1
        return (
            bool(articles[element] and h1_counts[articles[element]]),
            element in in_main,
            boost * scores[element],
        )

    best = max(scores, key=rank_key)
    signature = (best.parent, best.tag, best.names)
    siblings = {
        element
        for element in elements
        if (element.parent, element.tag, element.names) == signature
    }
    return {articles[best]} - {None}, (
        siblings if best.tag == "section" or articles[best.parent] else {best}
    )
