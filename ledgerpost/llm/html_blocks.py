"""Split a web page into text blocks and extract the shallow text features of Kohlschuetter et al. (WSDM 2010)."""

import re
from collections import Counter
from dataclasses import dataclass
from heapq import nlargest
from html.parser import HTMLParser
from math import inf
from typing import NamedTuple, Self

import numpy as np

FEATURES = (
    "words",
    "link_density",
    "words_before",
    "link_density_before",
    "words_after",
    "link_density_after",
    "heading_level",
    "is_paragraph",
    "in_core",
    "blocks_from_core",
    "in_marked_main",
    "is_furniture",
    "page_names_furniture",
)

# HTML tag categories.
_HEADINGS = {f"h{level}": level for level in range(1, 7)}
_PARAGRAPH_TAGS = {
    "blockquote",
    "caption",
    "dd",
    "dt",
    "figcaption",
    "li",
    "p",
    "pre",
    "td",
    "th",
    *_HEADINGS,
}
_BLOCK_TAGS = _PARAGRAPH_TAGS | set(
    "address article aside body center details dialog div dl fieldset figure footer form header hgroup hr html "
    "legend main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Tags, roles and class name tokens that indicate boilerplate. Layouts also use some of them on whole-page
# wrappers, so only the section names still apply to an article nested inside the element.
_BOILERPLATE_WRAPPER_NAMES = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs byline consent contentinfo "
    "cookie cookies copyright dialog disclaimer foot footer form gdpr header legal login masthead menu menubar meta "
    "modal nav navbar navigation newsletter notice pager pagination popup promo search share sharing side sidebar "
    "signup social sponsor sponsored subscribe tags toolbar topbar widget".split()
)
_BOILERPLATE_SECTION_NAMES = set(
    "aside comment commentlist comments complementary discussion recommended related replies reply responses "
    "teaser".split()
)
_MAIN_CONTENT_MARKERS = {"main": 1, "article": 2, "articleBody": 2}

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Characters per word, used to estimate word counts in writing systems without spaces.
_MAX_WORD_LENGTH = 12

_MIN_WRAPPED_WORDS = 30
_NESTED_WORD_WEIGHT = 0.45

# Placeholder for a <br> tag. It is treated as ordinary whitespace.
_BREAK = "\u2028"


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element and the state its text inherits. ``named_by`` is the element or ancestor marking it as boilerplate."""

    tag: str = ""
    outer_block: Self | None = None
    hidden: bool = False
    linked: bool = False
    main_mark: int = 0
    first_block: int = 0
    last_block: float = inf
    named_by: Self | None = None
    enclosed: bool = False

    @property
    def block(self) -> Self:
        return (
            self
            if self.tag in _BLOCK_TAGS or not self.outer_block
            else self.outer_block
        )


class Block(NamedTuple):
    """The text between two block-level tags, and the element that contains most of it."""

    text: str
    words: int
    link_density: float
    element: _Element
    has_breaks: bool

    @property
    def tag(self) -> str:
        return self.element.block.tag

    @property
    def container(self) -> _Element:
        """The parent block element, or the block's own element if it is a non-paragraph with line breaks."""
        element = self.element.block
        return (
            element
            if self.has_breaks and element.tag not in _PARAGRAPH_TAGS
            else element.outer_block or element
        )


def split_blocks(html: str | None) -> list[Block]:
    """Return a page's visible text blocks in order, with character references decoded and whitespace collapsed."""
    splitter = _Splitter()
    splitter.feed(html or "")
    splitter.close()
    return splitter.blocks


def extract_block_features(
    blocks: list[Block],
    use_main_markers: bool = True,
    use_boilerplate_markers: bool = True,
) -> np.ndarray:
    """Return one row of ``FEATURES`` per block, optionally ignoring the page's main content or boilerplate markers."""
    padded_stats = [
        (0, 0.0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0.0),
    ]
    wrapper = _find_misnamed_wrapper(blocks)
    boilerplate_mask = [
        use_boilerplate_markers and block.element.named_by not in (None, wrapper)
        for block in blocks
    ]
    candidates = [
        block
        for block, is_boilerplate in zip(blocks, boilerplate_mask)
        if not is_boilerplate
    ]
    marker_level = _get_main_content_marker(candidates) if use_main_markers else 0
    has_boilerplate = any(boilerplate_mask)
    first, last = _find_main_content_range(candidates)
    main_blocks = [
        block
        for index, block in enumerate(blocks)
        if first <= index <= last and not boilerplate_mask[index]
    ]
    paragraph_tags = _PARAGRAPH_TAGS | {
        block.tag for block in nlargest(1, main_blocks, _count_unlinked_words)
    }
    rows = [
        (
            *padded_stats[index + 1],
            *padded_stats[index],
            *padded_stats[index + 2],
            _HEADINGS.get(block.tag, 0),
            block.tag in paragraph_tags,
            first <= index <= last,
            min(index - first, 0) + max(index - last, 0),
            marker_level and (1 if block.element.main_mark >= marker_level else -1),
            boilerplate_mask[index],
            has_boilerplate,
        )
        for index, block in enumerate(blocks)
    ]
    return np.array(rows, float).reshape(-1, len(FEATURES))


def _count_unlinked_words(block: Block) -> float:
    return block.words * (1 - block.link_density)


def _is_headline(block: Block) -> bool:
    return block.tag == "h1" and not block.link_density


def _find_misnamed_wrapper(blocks: list[Block]) -> _Element | None:
    """Find an element with a boilerplate-like name (e.g. ``with-sidebar``) that contains a headline and most of the text."""
    word_counts = Counter()
    for block in blocks:
        word_counts[block.element.named_by] += _count_unlinked_words(block)
    word_threshold = max(word_counts.total() / 2, _MIN_WRAPPED_WORDS)
    headline_wrappers = (
        block.element.named_by for block in blocks if _is_headline(block)
    )
    return next(
        (
            element
            for element in headline_wrappers
            if word_counts[element] > word_threshold
        ),
        None,
    )


def _find_main_content_range(blocks: list[Block]) -> tuple[int, float]:
    """Return the first and last block index of the element with the most unlinked words in its paragraphs.

    Paragraphs nested one level deeper get a reduced weight. If an element contains or directly follows
    the headline, its score is doubled and its range includes the headline.
    """
    scores = Counter()
    for block in blocks:
        scores[block.container] += _count_unlinked_words(block)
        if parent := block.container.outer_block:
            scores[parent] += _NESTED_WORD_WEIGHT * _count_unlinked_words(block)
    headline_index = next(
        (block.element.block.first_block for block in blocks if _is_headline(block)),
        -inf,
    )

    def has_headline(element: _Element) -> bool:
        return element.first_block - 1 <= headline_index <= element.last_block

    main_element = max(
        scores,
        key=lambda element: scores[element] * (1 + has_headline(element)),
        default=_Element(),
    )
    return (
        min(headline_index, main_element.first_block)
        if has_headline(main_element)
        else main_element.first_block
    ), main_element.last_block


def _get_main_content_marker(blocks: list[Block]) -> int:
    """Return the highest main content marker level that covers a headline or over 10% of the unlinked words."""
    word_threshold = sum(map(_count_unlinked_words, blocks)) / 10
    for marker_level in (2, 1):
        marked_blocks = [
            block for block in blocks if block.element.main_mark >= marker_level
        ]
        if sum(map(_count_unlinked_words, marked_blocks)) > word_threshold or any(
            map(_is_headline, marked_blocks)
        ):
            return marker_level
    return 0


class _Splitter(HTMLParser):
    """Splits HTML at block-level tags. As in a browser, unmatched end tags are ignored and missing ones implied."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._open_tags = Counter()
        self._pieces: list[tuple[str, _Element]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if tag in _IMPLICITLY_CLOSED_BY.get(
                enclosing_tag := self._open[-1].block.tag, ()
            ):
                self.handle_endtag(enclosing_tag)
        if tag == "br":
            self.handle_data(_BREAK)
        elif tag not in _VOID_TAGS:
            self._open.append(
                self._opened(tag, {name: value or "" for name, value in attrs})
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._open_tags[tag]:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_block()
            closed = self._open.pop()
            closed.last_block = len(self.blocks) - 1
            self._open_tags[closed.tag] -= 1
            if closed.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1].hidden:
            self._pieces.append((data, self._open[-1]))

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do; the base class may raise an error."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _opened(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent = self._open[-1]
        names = {tag}
        marker_level = _MAIN_CONTENT_MARKERS.get(tag, 0)
        hidden = parent.hidden or tag in _NON_TEXT_TAGS
        if attributes and tag not in ("html", "body"):
            attribute_text = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role")
            )
            names.update(word.lower() for word in _NAME_WORD.findall(attribute_text))
            marker_level = max(
                marker_level,
                *(
                    _MAIN_CONTENT_MARKERS.get(attributes.get(name), 0)
                    for name in ("role", "itemprop")
                ),
            )
            hidden = (
                hidden
                or "hidden" in attributes
                or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
            )

        linked = parent.linked or (tag == "a" and "href" in attributes)
        element = _Element(
            tag,
            parent.block,
            hidden,
            linked,
            max(marker_level, parent.main_mark),
            len(self.blocks),
        )
        is_article_headline = (
            tag == "h1"
            and parent.main_mark
            and parent.named_by
            and parent.named_by.main_mark
        )
        element.enclosed = parent.enclosed or not names.isdisjoint(
            _BOILERPLATE_SECTION_NAMES
        )
        if names & _BOILERPLATE_SECTION_NAMES or (
            names & _BOILERPLATE_WRAPPER_NAMES and not marker_level
        ):
            element.named_by = element
        elif element.enclosed or not (marker_level or is_article_headline):
            element.named_by = parent.named_by
        return element

    def _end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        raw_text = "".join(fragment for fragment, _ in fragments)
        if words := raw_text.split():
            text = " ".join(words)
            lengths = [len(fragment.strip()) for fragment, _ in fragments]
            link_density = sum(
                length
                for length, (_, element) in zip(lengths, fragments)
                if element.linked
            ) / sum(lengths)
            _, element = fragments[lengths.index(max(lengths))]
            word_count = max(len(words), len(text) // _MAX_WORD_LENGTH)
            self.blocks.append(
                Block(text, word_count, link_density, element, _BREAK in raw_text)
            )
