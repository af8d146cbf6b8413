"""Extract the main text of web pages using the line-block distribution algorithm.

Stripping the markup leaves one line per text block, with blank lines in place of boilerplate and
container boundaries. Text lengths are summed over a sliding window of lines. The article starts
where that sum rises to a threshold and ends where it drops to zero.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import compress, dropwhile

import pyarrow as pa
from pyspark.sql import DataFrame

from renewcast.llm.corpus import sanitize_text
from renewcast.llm.workers import apply_in_batches

# HTML tags grouped by their role in a page.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_PROSE_TAGS = set("p h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = set("article body center div html main section td".split())
_OTHER_BLOCK_TAGS = set(
    "address blockquote caption dd details dl dt fieldset figcaption figure hr li ol pre summary "
    "table th tr ul".split()
)
_BLOCK_TAGS = _BOILERPLATE_TAGS | _PROSE_TAGS | _CONTAINER_TAGS | _OTHER_BLOCK_TAGS
_IMPLICITLY_CLOSED_TAGS = set("dd dt li td th tr".split())

# Keywords in a class, id or role that mark an element as boilerplate or as article content.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar signup social sponsor sponsored subscribe widget".split()
)
_ARTICLE_KEYWORDS = {"article", "entry", "post", "story"}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MARKUP_START_PATTERN = re.compile(r"<[A-Za-z/!?]")
# A character reference beyond the Unicode range. Python refuses to parse very long integers.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_MAX_LINK_DENSITY = 0.7
_ARTICLE_WEIGHT = 8


@dataclass(frozen=True)
class LineBlockConfig:
    """Settings for detecting dense spans of text.

    Line lengths are summed over ``window`` lines. ``surge`` is the threshold, in characters, that a
    sum must reach. If no window on a page reaches it, the page's highest sum is used instead.
    """

    window: int = 3
    surge: int = 80

    def __post_init__(self):
        if self.window < 1 or self.surge < 1:
            raise ValueError("The window and the surge must be positive.")

    def hills(self, lengths: list[int]) -> list[range]:
        """Return the line range of each run of nonzero window sums that reaches the threshold."""
        window_sums = [
            sum(lengths[i : i + self.window]) for i in range(len(lengths) + 1)
        ]
        threshold = min(self.surge, max(window_sums))
        spans, start, reached_threshold = [], 0, False
        for i, total in enumerate(window_sums):
            if total:
                reached_threshold |= total >= threshold
                continue
            if reached_threshold:
                spans.append(range(start, i))
            start, reached_threshold = i + 1, False
        return spans


@dataclass(eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    names: str = ""
    furniture: bool = False
    unseen: bool = False
    in_article: bool = False
    in_main: bool = False
    in_link: bool = False
    block: "_Element | None" = None
    first_line: int = 0
    # Subtree aggregates and the nearest multi-line container; final only after parsing.
    lines: int = 0
    letters: int = 0
    has_heading: bool = False
    has_main: bool = False
    region: "_Element | None" = None


@dataclass
class _Line:
    text: str
    block: _Element
    mostly_links: bool


class _HtmlLineParser(HTMLParser):
    """Parses HTML into lines linked to their block element. Tolerates unclosed and stray tags."""

    def __init__(self):
        super().__init__()
        self.top = _Element("")
        self.top.block = self.top.region = self.top
        self.elements: list[_Element] = [self.top]
        self.lines: list[_Line] = []
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked = 0
        self._after_break = False

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self.end_line()
        block_tag = self.top.block.tag
        if tag in _BLOCK_TAGS and (
            block_tag == "p" or (block_tag == tag and tag in _IMPLICITLY_CLOSED_TAGS)
        ):
            if self.top.block.unseen or not self.top.unseen:
                self.handle_endtag(block_tag)
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        if tag not in _VOID_TAGS:
            self.top = _create_element(tag, dict(attrs), self.top)
            self.top.first_line = len(self.lines)
            self.elements.append(self.top)
            self._open[tag] += 1

    def handle_endtag(self, tag):
        while self._open[tag]:
            closed = self.top
            if closed.tag in _BLOCK_TAGS:
                self.end_line()
            self._open[closed.tag] -= 1
            self.top = closed.parent
            if closed.tag == tag:
                break

    def handle_data(self, data):
        if not self.top.unseen:
            self._parts.append(data)
            self._linked += len(data.strip()) if self.top.in_link else 0
            self._after_break &= data.isspace()

    def parse_marked_section(self, i, report=1):
        # Treat "<![...>" as a comment, as browsers do. The base class may abort parsing on it.
        return self.parse_bogus_comment(i, report)

    def close(self):
        # Drop an unterminated tag or comment, as browsers do. The base class would retry at each
        # later "<", which takes quadratic time.
        if not _MARKUP_START_PATTERN.match(self.rawdata):
            super().close()
        self.end_line()

    def end_line(self):
        if text := " ".join("".join(self._parts).split()):
            block = self.top.block
            self.lines.append(
                _Line(text, block, self._linked > _MAX_LINK_DENSITY * len(text))
            )
            block.lines += 1
            block.letters += len(text)
        self._parts, self._linked = [], 0


def _is_boilerplate(tag: str, name_tokens: set[str], parent: _Element) -> bool:
    if tag in ("html", "body", "main"):
        return False
    markers = (name_tokens & _BOILERPLATE_KEYWORDS) | ({tag} & _BOILERPLATE_TAGS)
    if parent.in_main or name_tokens & _ARTICLE_KEYWORDS:
        markers.discard("header")
    # A nested article is treated as a comment on the outer one.
    return bool(markers) or (tag == "article" and parent.in_article)


def _create_element(
    tag: str, attributes: dict[str, str | None], parent: _Element
) -> _Element:
    # Ignore the id of a heading or paragraph: it describes the topic, not the element's role.
    name_attrs = ("class", "role") if tag in _PROSE_TAGS else ("class", "id", "role")
    names = " ".join(filter(None, map(attributes.get, name_attrs)))
    is_boilerplate = _is_boilerplate(
        tag, set(map(str.lower, _NAME_TOKEN_PATTERN.findall(names))), parent
    )
    hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    )
    element = _Element(
        tag,
        parent,
        names,
        furniture=is_boilerplate,
        unseen=bool(
            parent.unseen
            or tag in _NON_TEXT_TAGS
            or hidden
            or is_boilerplate
            and tag not in _BLOCK_TAGS
        ),
        in_article=parent.in_article or tag == "article",
        in_main=parent.in_main or tag in ("article", "main"),
        in_link=(parent.in_link and tag not in _CONTAINER_TAGS) or "href" in attributes,
        has_heading=tag == "h1",
        has_main=tag == "main",
    )
    element.block = element if tag in _BLOCK_TAGS else parent.block
    return element


def _propagate_element_properties(elements: list[_Element]) -> None:
    """Aggregate subtree statistics bottom-up, then set boilerplate flags and regions top-down."""
    root, *descendants = elements
    for element in reversed(descendants):
        parent = element.parent
        parent.lines += element.lines
        parent.letters += element.letters
        parent.has_heading |= element.has_heading
        parent.has_main |= element.has_main
    for element in descendants:
        parent = element.parent
        # A form or a "with-sidebar" layout that wraps the whole article isn't boilerplate.
        holds_article = element.tag == "article" or 2 * element.letters > root.letters
        wraps_content = element.has_main or (element.has_heading and holds_article)
        element.furniture = parent.furniture or (
            element.furniture and not wraps_content
        )
        is_region = element.tag in _CONTAINER_TAGS and (
            element.lines > 1 or element.tag == "article"
        )
        element.region = (
            element if is_region and not parent.in_article else parent.region
        )


def _parse_lines(html: str, gap: int) -> list[_Line | None]:
    """Parse a page into lines, with one ``None`` for boilerplate and ``gap`` between regions."""
    parser = _HtmlLineParser()
    parser.feed(_OVERSIZED_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    _propagate_element_properties(parser.elements)
    lines, region = [None], None
    for line in parser.lines:
        if line.block.furniture or (
            line.mostly_links and line.block.tag not in _PROSE_TAGS
        ):
            lines += [None] if lines[-1] else []
        else:
            lines += [line] if line.block.region is region else [*[None] * gap, line]
            region = line.block.region
    return lines


def _line_weight(line: _Line | None) -> int:
    """Return the line's length, boosted for text marked up as main content or as the title."""
    if line is None:
        return 0
    is_boosted = line.block.in_main or line.block.tag == "h1"
    return len(line.text) * (_ARTICLE_WEIGHT if is_boosted else 1)


def _is_article_continuation(region: _Element, main_region: _Element) -> bool:
    """Return whether a region is the main region, is nested in it, or is a matching sibling."""
    is_matching_sibling = (region.parent, region.tag, region.names) == (
        main_region.parent,
        main_region.tag,
        main_region.names,
    )
    if is_matching_sibling and (
        main_region.tag == "section"
        or (main_region.names and main_region.tag != "article")
    ):
        return True
    is_nested = (
        0
        <= region.first_line - main_region.first_line
        <= main_region.lines - region.lines
    )
    return region is main_region or (
        is_nested and main_region.tag not in ("", "html", "body")
    )


def _trim_non_prose_edges(article: list[_Line]) -> list[_Line]:
    """Trim leading and trailing single-line divs from an article made up mostly of paragraphs."""
    is_bare_div = [
        line.block.tag == "div" and not line.block.in_article for line in article
    ]
    if 2 * sum(map(_line_weight, compress(article, is_bare_div))) >= sum(
        map(_line_weight, article)
    ):
        return article
    prose_indices = [
        i
        for i, line in enumerate(article)
        if not is_bare_div[i] or line.block.lines > 1
    ]
    return article[prose_indices[0] : prose_indices[-1] + 1]


def _drop_lines_before_title(lines: list[_Line]) -> list[_Line]:
    return list(dropwhile(lambda line: line.block.tag != "h1", lines))


def extract_main_text(html: str, config: LineBlockConfig = LineBlockConfig()) -> str:
    """Extract the article text of a page, including a title that directly precedes it.

    The article consists of the highest-weighted text span and the spans that continue it.
    """
    lines = _parse_lines(html, config.window)
    weights = list(map(_line_weight, lines))
    spans = config.hills(weights)
    if not spans:
        return ""

    def get_text_lines(start: int, stop: int) -> list[_Line]:
        return list(filter(None, lines[start:stop]))

    regions = {
        span: get_text_lines(span.start, span.stop)[0].block.region for span in spans
    }
    main_region = regions[
        max(spans, key=lambda span: sum(weights[span.start : span.stop]))
    ]
    span_indices = [
        i
        for i, span in enumerate(spans)
        if _is_article_continuation(regions[span], main_region)
    ]
    candidates = get_text_lines(
        spans[span_indices[0]].start, spans[span_indices[-1]].stop
    )
    article = _trim_non_prose_edges(
        [
            line
            for line in candidates
            if _is_article_continuation(line.block.region, main_region)
        ]
    )
    if span_indices[0] and not _drop_lines_before_title(article):
        previous_span = spans[span_indices[0] - 1]
        article = (
            _drop_lines_before_title(
                get_text_lines(previous_span.start, previous_span.stop)
            )
            + article
        )
    return "\n\n".join(line.text for line in article)


def with_main_text(
    pages: DataFrame, config: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Add ``text`` by applying :func:`extract_main_text` to each full ``html``, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are separated by an empty line. If two spans have equal weight, the first is the article.

    Rows are processed independently, including duplicates. Null, empty and textless pages yield an
    empty string. An existing ``text`` column is replaced. Empty input returns an empty DataFrame.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html, config) for html in html_batch.to_pylist()],
            pa.string(),
        )

    return pages.withColumn(
        "text", apply_in_batches(extract_batch, "string", sanitize_text("html"))
    )
