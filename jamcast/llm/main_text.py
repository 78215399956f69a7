"""Extract the main text of web pages using two-pass, rule-based block classification.

The first pass classifies each block in isolation. Long blocks with the stop word density of prose are
good; blocks that are mostly links, or marked up as boilerplate such as menus or ads, are bad. The
second pass labels the remaining short and borderline blocks from the nearest good or bad block on
either side. If the markup identifies an article, its boundaries count as good neighbours.

Pages are processed within their partitions, without a shuffle. See Pomikálek, "Removing boilerplate and duplicate
content from web corpora", 2011.
"""

import math
import re
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from jamcast.llm.page_blocks import Block, Element, parse_blocks
from jamcast.llm.texts import make_row_udf, to_utf8
from jamcast.parallel import pickle_module_by_value

pickle_module_by_value(__name__)

# The most common function words in English, German, French and Spanish, in that order.
STOP_WORDS = frozenset(
    """the of and to a in is that it for was on with as by at be this from are or an but not have has had they we you
    he she his her their its which were will would
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es werden aus er hat dass sie
    de la le et les en un du une que est pour qui dans par plus pas au sur ne se ce il sont
    el y los del las por con no una su para al lo como más pero""".split()
)

# Tags, and tokens in a class, id or role attribute, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright dialog disclaimer footer header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe
    toolbar widget""".split()
)
_NAMING_ATTRIBUTE_PATTERN = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
# Modifier classes such as "has-sidebar" or "tag-social" describe the content and do not indicate boilerplate.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Titles that open a boilerplate section, in the same languages as the stop words.
_BOILERPLATE_TITLE_PATTERN = re.compile(
    r"[\W\d]*(?:(?:reader )?comments?|leave a (?:comment|reply)|kommentare|commentaires|comentarios"
    r"|related(?: \w+)?|advertisement|sponsored|anzeige|publicité|publicidad)[\W\d]*",
    re.IGNORECASE,
)
_PROSE_TAGS = frozenset("blockquote dd dt h1 h2 h3 h4 h5 h6 li p pre".split())

GOOD = "good"
BAD = "bad"
NEAR_GOOD = "near good"
SHORT = "short"


@dataclass(frozen=True)
class BlockThresholds:
    """Thresholds for first-pass block classification. Lengths are in characters."""

    short_length: int = 70
    long_length: int = 160
    low_stop_words: float = 0.06
    high_stop_words: float = 0.14
    max_link_density: float = 0.5
    stop_words: frozenset[str] = STOP_WORDS

    def classify(self, block: Block) -> str:
        """Return a block's context-free label. Blocks without stop words, such as table rows, count as ``SHORT``."""
        if block.link_density > self.max_link_density:
            return BAD
        if len(block.text) < self.short_length:
            return SHORT
        words = block.text.lower().split()
        stop_word_density = sum(
            [word.strip(string.punctuation) in self.stop_words for word in words]
        ) / len(words)
        if (
            stop_word_density >= self.high_stop_words
            and len(block.text) >= self.long_length
        ):
            return GOOD
        return NEAR_GOOD if stop_word_density >= self.low_stop_words else SHORT


def _extract_attribute_tokens(element: Element) -> set[str]:
    values = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(_NAMING_ATTRIBUTE_PATTERN.findall(element.attributes))
    )
    return {token.lower() for token in _NAME_TOKEN_PATTERN.findall(values)}


def _include_descendants(
    elements: list[Element], roots: Iterable[Element]
) -> set[Element]:
    """Return ``roots`` and all their descendants."""
    selected = set(roots)
    for element in elements:
        if element.parent in selected:
            selected.add(element)
    return selected


def _count_non_link_chars(elements: list[Element], blocks: Iterable[Block]) -> Counter:
    """Count the non-link characters of ``blocks`` within each element's subtree."""
    char_counts = Counter()
    for block in blocks:
        char_counts[block.element] += 1 + len(block.text) * (1 - block.link_density)
    for element in reversed(elements):
        if element in char_counts:
            char_counts[element.parent] += char_counts[element]
    return char_counts


def _find_section_started_by(block: Block) -> Element | None:
    """Return the parent of the block-level element if ``block`` is its first block and it is not the whole page."""
    section = block.element.block.parent
    return (
        section
        if section
        and block.shared_depth < section.depth
        and section.tag not in ("html", "body")
        else None
    )


def _find_boilerplate_elements(
    elements: list[Element], blocks: list[Block], h1_chars: Counter
) -> set[Element]:
    """Return the elements marked up as boilerplate, ignoring forms and attribute matches that wrap the content."""
    char_counts = _count_non_link_chars(elements, blocks)
    title_matches = {
        _find_section_started_by(block)
        for block in blocks
        if _BOILERPLATE_TITLE_PATTERN.fullmatch(block.text)
    }

    def is_boilerplate(element: Element) -> bool:
        if element.tag in _BOILERPLATE_TAGS or (
            element in title_matches and h1_chars and not h1_chars[element]
        ):
            return True
        if element.tag == "form" or (
            element.attributes
            and not _BOILERPLATE_WORDS.isdisjoint(_extract_attribute_tokens(element))
        ):
            wraps_content = h1_chars[element] and char_counts[element] > max(
                char_counts[None] / 2, h1_chars[element]
            )
            return not wraps_content and element.tag not in ("html", "body", "main")
        return False

    return _include_descendants(elements, filter(is_boilerplate, elements))


def _is_section_continuation(element: Element, section: Element) -> bool:
    """Return whether ``element`` is ``section`` itself or a sibling with identical markup."""
    is_matching_sibling = (element.parent, element.tag, element.attributes) == (
        section.parent,
        section.tag,
        section.attributes,
    )
    return element is section or (
        is_matching_sibling and (section.tag == "section" or bool(section.attributes))
    )


def _find_article_elements(
    elements: list[Element], blocks: list[Block], h1_chars: Counter
) -> set[Element]:
    """Return the article's elements, or an empty set if the markup does not identify an article.

    The article is an ``article`` or ``main`` element containing the headline or most of the text. The
    fallback is a section that starts with the headline and has multiple paragraphs or most of the text.
    """
    char_counts = _count_non_link_chars(elements, blocks)
    n_paragraphs = Counter(
        block.element.block.parent for block in blocks if block.element.block.tag == "p"
    )
    articles = [
        element
        for element in elements
        if element.tag == "article" and char_counts[element]
    ]
    mains = [
        element
        for element in elements
        if element.tag == "main" and char_counts[element]
    ]
    for roots in (articles, mains):
        if (
            any(h1_chars[element] for element in roots)
            or sum(map(char_counts.get, roots)) > char_counts[None] / 2
        ):
            return _include_descendants(elements, roots)
    for section in (
        _find_section_started_by(block)
        for block in blocks
        if block.element.block.tag == "h1"
    ):
        if section and (
            char_counts[section] > char_counts[None] / 2 or n_paragraphs[section] > 1
        ):
            return _include_descendants(
                elements,
                (
                    element
                    for element in elements
                    if _is_section_continuation(element, section)
                ),
            )
    return set()


def _iter_previous_labels(
    labels: list[str], depths: list[float]
) -> Iterator[tuple[str | None, float]]:
    """For each block, yield the label of the previous good or bad block and their lowest common ancestor's depth."""
    previous_label, shared_depth = None, math.inf
    for label, depth in zip(labels, depths):
        shared_depth = min(shared_depth, depth)
        yield previous_label, shared_depth
        if label in (GOOD, BAD):
            previous_label, shared_depth = label, math.inf


def _classify_by_context(
    blocks: list[Block], labels: list[str], in_article: bool
) -> Iterator[bool]:
    """Run the second pass, yielding whether to keep each block.

    In an article, a block between a good and a bad neighbour is kept. Elsewhere it follows the neighbour
    that is closer in the DOM tree; on a tie, the block is kept if it looks like prose.
    """
    depths = [block.shared_depth for block in blocks[1:]]
    preceding = _iter_previous_labels(labels, [math.inf, *depths])
    following = list(_iter_previous_labels(labels[::-1], [math.inf, *depths[::-1]]))[
        ::-1
    ]
    for block, label, *neighbours in zip(blocks, labels, preceding, following):
        good_depths = [
            depth for neighbour_label, depth in neighbours if neighbour_label == GOOD
        ]
        bad_depths = [
            depth for neighbour_label, depth in neighbours if neighbour_label == BAD
        ]
        if label in (GOOD, BAD):
            yield label == GOOD
        elif in_article:
            yield len(
                bad_depths
            ) < 2 or label == NEAR_GOOD or block.element.block.tag in _PROSE_TAGS
        elif len(good_depths) != 1:
            yield bool(good_depths)
        elif bad_depths and bad_depths != good_depths:
            yield good_depths > bad_depths
        else:
            yield label == NEAR_GOOD or block.element.block.tag in _PROSE_TAGS


def extract_main_text(
    page: str, thresholds: BlockThresholds = BlockThresholds()
) -> str:
    """Return a page's main text blocks in document order, separated by blank lines."""
    blocks, elements = parse_blocks(page)
    h1_chars = _count_non_link_chars(
        elements, (block for block in blocks if block.element.block.tag == "h1")
    )
    boilerplate = _find_boilerplate_elements(elements, blocks, h1_chars)
    article = _find_article_elements(
        elements,
        [block for block in blocks if block.element not in boilerplate],
        h1_chars,
    )
    if article:
        blocks = [block for block in blocks if block.element in article]

    def classify_block(block: Block) -> str:
        if article and block.element.block.tag == "h1":
            return GOOD
        is_copyright_notice = not article and "©" in block.text
        return (
            BAD
            if is_copyright_notice or block.element in boilerplate
            else thresholds.classify(block)
        )

    labels = [classify_block(block) for block in blocks]
    candidate_indices = [i for i, label in enumerate(labels) if label != BAD]
    if candidate_indices and GOOD not in labels:
        # For short pages, or languages without listed stop words, fall back to marking the longest candidate as good.
        labels[max(candidate_indices, key=lambda i: len(blocks[i].text))] = GOOD
    return "\n\n".join(
        block.text
        for block, keep in zip(
            blocks, _classify_by_context(blocks, labels, bool(article))
        )
        if keep
    )


def with_main_text(
    pages: DataFrame,
    thresholds: BlockThresholds = BlockThresholds(),
    *,
    html: str = "html",
    output: str = "text"
) -> DataFrame:
    """Add ``output``: each page's text without menus, headers, footers, sidebars, notices, ads and comments.

    HTML entities are decoded and whitespace within a block is collapsed. Null or empty pages, and pages
    without main text, produce an empty string. Each row is processed in full and independently.
    """
    main_text_udf = make_row_udf(
        lambda page: extract_main_text(page.decode("utf-8-sig", "replace"), thresholds),
        "STRING",
    )
    return pages.withColumn(output, main_text_udf(to_utf8(html)))
