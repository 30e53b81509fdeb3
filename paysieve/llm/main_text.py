"""Main text extraction from web pages using the line-block distribution.

Stripping the markup leaves one line per block-level element, with blank lines at container boundaries.
Line lengths are then summed over a sliding window. Body text starts where that sum rises sharply
and ends where it drops to zero. Based on Chen, "General Web Page Content Extraction Based on the
Line Block Distribution Function" (2009).
"""

from __future__ import annotations

import html
from collections import Counter
from collections.abc import Container, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby
from typing import NamedTuple

import regex
from pyspark.sql import DataFrame

from paysieve.llm.tasks import make_text_udf

# HTML tags grouped by their role in text extraction.
_LAYOUT_TAGS = frozenset(
    "article aside body center div footer form header html main nav td".split()
)
_BLOCK_TAGS = _LAYOUT_TAGS | frozenset(
    "address blockquote br caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li "
    "menu ol p pre section summary table tbody tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg video".split()
)
_SIBLING_CLOSED_TAGS = frozenset("a dd dt li p td th tr".split())
_ROOT_TAGS = frozenset("body html main".split())
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}

# Lines with at least this link density are treated as menu items, unless they are article paragraphs.
_MENU_LINK_DENSITY = 0.7
# Maximum length of the author and date line above a user comment.
_SIGNATURE_CHARS = 50
# Maximum number of lines in an article before its body begins.
_OPENING_LINES = 3

# Keywords in a class, id or role that indicate boilerplate, and attributes that hide an element.
_BOILERPLATE_HINT_PATTERN = regex.compile(
    r"""(?ix) \b (?:class|id|role) \s*=\s* (?: "[^"]*? | '[^']*? | [\w-]*? ) (?<![a-z]|(?:category|has|no|tag|with)-)
        (?: ads? | advert\w* | banner | breadcrumbs? | comments? | complementary | consent | contentinfo | cookies?
          | dialog | footer | masthead | menu | modal | nav(?:bar|igation)? | newsletter | notice | pagination | popup
          | promo | related | repl(?:y|ies) | share | side(?:bar)? | social | sponsor\w* | subscribe | widget
        ) (?![a-z])
      | \s hidden (?: \s*= | \s*/?$ | \s+[\w-]+= ) | display \s*:\s* none"""
)
_HEADER_HINT_PATTERN = regex.compile(
    r"""(?i)\b(?:class|id)\s*=\s*["']?(?:(?:main|page|site)[_-]?)?header\b"""
)
_ARTICLE_HINT_PATTERN = regex.compile(
    r"""(?i)\b(?:role\s*=\s*["']?(?:main|article)\b|itemprop\s*=\s*["']?articleBody\b)"""
)
# Comment section headings. The bare keyword could also be a topic, so it only counts at the start of an element.
_COMMENTS_PATTERN = (
    "(?:comentarios?|commentaires?|comments?|kommentare?|replies|responses)"
)
_COMMENTS_HEADING_PATTERN = regex.compile(
    rf"(?i)(?:(?:\d+|readers?['’]?) {_COMMENTS_PATTERN}|{_COMMENTS_PATTERN} ?\(\d+\)|leave a (?:comment|reply)|(?P<bare>{_COMMENTS_PATTERN})):?"
)

_MARKUP_PATTERN = regex.compile(r"""(?isx) <!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|template|iframe)(?![\w-]) .*? (?:</\1\s*>|\Z)
      | <(/?) ([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) (?:>|\Z)
      | <[!?][^>]*+(?:>|\Z)""")
# Numeric references this long are not valid code points and can exceed Python's integer conversion limit.
_OVERLONG_CHAR_REF_PATTERN = regex.compile(r"&#\d{100,};?")


@dataclass
class _Element:
    """An open HTML element and the state inherited by its text."""

    name: str = ""
    is_furniture: bool = False
    in_link: bool = False
    # Content priority: 2 inside an article, 1 inside the page's main region, otherwise 0.
    standing: int = 0
    # Heading level of this element or its enclosing heading, or 0 if there is none.
    heading: int = 0
    # Tag indices of this element and of its nearest container.
    number: int = -1
    container: int = -1
    # Starting line and character offsets. The character offset excludes links but includes boilerplate.
    first_line: int = 0
    first_char: int = 0
    holds_blocks: bool = False
    # Whether a heading has marked the rest of this element as user comments.
    has_ended: bool = False

    @property
    def hides_text(self) -> bool:
        return self.is_furniture or self.has_ended


class _Line(NamedTuple):
    text: str = ""
    standing: int = 0
    container: int = -1
    heading: int = 0
    number: int = -1


class _TextBlock:
    """A run of lines between two zeros of the window sum, with the ``peak`` sum over that run."""

    def __init__(self, lines: Sequence[_Line], peak: int) -> None:
        self.lines, self.peak = lines, peak
        self.text = "\n".join(line.text for line in lines)
        self.containers = {line.container for line in lines}
        self.headline = next((line for line in lines if line.heading == 1), None)

    def opens_article(self, surge: int) -> bool:
        """Check for a headline with body text in the same article or container, which rules out site titles."""
        if not self.headline:
            return False
        article_lines = (
            line
            for line in self.lines
            if line.standing == 2 or line.container == self.headline.container
        )
        return sum(len(line.text) for line in article_lines) >= surge

    def is_section(self, anchor: _TextBlock, scope: range) -> bool:
        """Check whether the block starts within the anchor's scope.

        A block before the anchor must also start with a heading or inside an article or main region.
        """
        first = self.lines[0]
        return first.number in scope and bool(
            first.number > anchor.lines[0].number or first.heading or first.standing
        )

    def is_signed(self) -> bool:
        """Check whether the block starts with a short non-heading line, like the byline of a user comment."""
        return (
            len(self.lines) > 1
            and len(self.lines[0].text) <= _SIGNATURE_CHARS
            and not self.lines[0].heading
        )


def extract_main_text(
    pages: DataFrame, window: int = 3, surge: int = 120, min_share: float = 0.5
) -> DataFrame:
    """Add or replace the ``text`` column with the article extracted from the full page in ``html``.

    Line lengths are summed over ``window`` lines. A text block lies between two zeros of that sum, and
    is dense if the sum reaches ``surge`` characters. The longest block is always kept, along with blocks
    that continue its container after embedded content. If the page marks an article or main region,
    only blocks inside it are candidates, unless the headline is outside it. The lead, a dense block under
    the headline, is also always kept; anything before it and user comments after it are then excluded
    regardless of length.

    A dense block that shares a main region or parent with the lead (or with the longest block, if there
    is no lead) is treated as a section and kept regardless of length. Dense blocks elsewhere must be at
    least ``min_share`` times the length of the longest block.

    Character references are decoded, whitespace within each block-level element is collapsed, and the
    resulting lines are joined with newlines. Malformed markup is parsed on a best-effort basis. Null pages
    and pages without main text produce an empty string. Ties for the longest block go to the first.
    Each input row, including duplicates, produces one output row with its other columns unchanged, so
    empty input gives empty output.
    """
    extract = partial(main_text, window=window, surge=surge, min_share=min_share)
    return pages.withColumn(
        "text", make_text_udf(pages.sparkSession, lambda: extract, "string")("html")
    )


def main_text(
    page: str, window: int = 3, surge: int = 120, min_share: float = 0.5
) -> str:
    """Extract the main text of a single page; see :func:`extract_main_text`."""
    stripped = _StrippedPage(page)
    if wrappers := stripped.wrappers():
        stripped = _StrippedPage(page, wrappers)
    blocks, containers = (
        list(_iter_text_blocks(stripped.spaced_lines(gap=window), window)),
        set(),
    )
    if not blocks:
        return ""
    if lead := next((block for block in blocks if block.opens_article(surge)), None):
        blocks = [lead, *_drop_comment_blocks(lead, blocks[blocks.index(lead) + 1 :])]
        containers |= lead.containers
    longest = max(blocks, key=lambda block: len(block.text))
    containers |= longest.containers
    min_chars = min_share * len(longest.text)
    anchor = lead or longest
    scope = stripped.scope_of(anchor)
    return "\n".join(
        block.text
        for block in blocks
        if block.containers & containers
        or (
            block.peak >= surge
            and (block.is_section(anchor, scope) or len(block.text) >= min_chars)
        )
    )


def _iter_text_blocks(lines: Sequence[_Line], window: int) -> Iterator[_TextBlock]:
    prefix_sums = [0, *accumulate(len(line.text) for line in lines)]
    window_sums = [
        prefix_sums[end] - prefix_sums[max(0, end - window)]
        for end in range(1, len(prefix_sums))
    ]
    for is_text, run in groupby(zip(window_sums, lines), key=lambda pair: pair[0] > 0):
        if is_text:
            block_sums, block_lines = zip(
                *((window_sum, line) for window_sum, line in run if line.text)
            )
            yield _TextBlock(block_lines, max(block_sums))


def _drop_comment_blocks(
    lead: _TextBlock, blocks: list[_TextBlock]
) -> list[_TextBlock]:
    """Drop comments after the lead: articles without a headline, or multiple blocks with bylines in other containers."""
    if lead.headline.standing == 2:
        return [block for block in blocks if block.headline]
    content_blocks = [
        block
        for block in blocks
        if block.containers & lead.containers or not block.is_signed()
    ]
    return content_blocks if len(blocks) - len(content_blocks) > 1 else blocks


class _StrippedPage:
    """A page's text lines with boilerplate removed. Tags indexed in ``wrappers`` are never treated as boilerplate."""

    def __init__(self, page: str, wrappers: Container[int] = ()) -> None:
        self._lines: list[_Line] = []
        # Indices of lines that follow a container boundary outside an article.
        self._edges: set[int] = set()
        # Tag index and line range of each article or main region (True) and each element outside them, innermost first.
        self._spans: list[tuple[int, range, bool]] = []
        self._stack = [_Element()]
        self._depths = Counter()
        # Fragments of the current line, as (text, in_link) pairs.
        self._pieces: list[tuple[str, bool]] = []
        self._chars, self._last_headline = 0, -1
        # Character count of each boilerplate element that contains a headline, keyed by tag index.
        self._around_headlines: dict[int, int] = {}
        for tag_index, (text, closing, name, attributes) in enumerate(
            _tokenize_html(page)
        ):
            if text:
                self._add_text(text)
            if name in _BLOCK_TAGS and self._pieces:
                self._end_line()
            if closing or (
                name in _SIBLING_CLOSED_TAGS and self._stack[-1].name == name
            ):
                self._close(name)
            if (
                not closing
                and name not in _VOID_TAGS
                and not (name == "svg" and attributes.endswith("/"))
            ):
                self._open(name, attributes, tag_index, tag_index in wrappers)
        while len(self._stack) > 1:
            self._close(self._stack[-1].name)

    def wrappers(self) -> set[int]:
        """Return the indices of tags that look like boilerplate but contain a headline and most of the page's text."""
        return {
            tag_index
            for tag_index, chars in self._around_headlines.items()
            if chars * 2 > self._chars
        }

    def scope_of(self, block: _TextBlock) -> range:
        """Return the line range of the block's article or main region, or else of its containers' non-wrapper parent."""
        first = block.lines[0].number
        last = block.lines[-1].number
        outermost = min(block.containers)
        for tag_index, span, is_content_root in self._spans:
            is_parent = (
                tag_index < outermost and first in span and len(span) > last - first + 1
            )
            if last in span and (is_content_root or is_parent):
                return span
        return range(len(self._lines))

    def spaced_lines(self, gap: int) -> list[_Line]:
        """Return the lines with ``gap`` blanks at each boundary, blanking those of lower priority than the headline."""
        lines = self._lines
        headlines = [index for index, line in enumerate(lines) if line.heading == 1]
        # Keep a headline attached to the text after it, even if they are in different containers.
        boundaries = self._edges.difference(index + 1 for index in headlines)
        min_priority = max(
            (lines[index].standing for index in headlines or range(len(lines))),
            default=0,
        )
        return [
            output_line
            for index, line in enumerate(lines)
            for output_line in [_Line()] * (gap * (index in boundaries))
            + [line if line.standing >= min_priority else _Line()]
        ]

    def _add_text(self, text: str) -> None:
        element = self._stack[-1]
        self._chars += 0 if element.in_link else len(text.strip())
        if not element.hides_text:
            self._pieces.append(
                (
                    html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text)),
                    element.in_link,
                )
            )

    def _end_line(self) -> None:
        fragments, self._pieces, element = self._pieces, [], self._stack[-1]
        text = " ".join("".join(fragment for fragment, _ in fragments).split())
        if _HEADING_LEVELS.get(element.name, 0) > 1 and (
            comments_match := _COMMENTS_HEADING_PATTERN.fullmatch(text)
        ):
            parent = self._stack[-2]
            if not comments_match["bare"] or parent.first_line == len(self._lines):
                parent.has_ended = True
                return
        link_chars = sum(
            sum(map(str.isalnum, fragment))
            for fragment, in_link in fragments
            if in_link
        )
        is_menu = link_chars and link_chars >= _MENU_LINK_DENSITY * sum(
            map(str.isalnum, text)
        )
        if text and (
            element.heading == 1
            or not is_menu
            or (element.standing == 2 and not self._depths["li"])
        ):
            self._lines.append(
                _Line(
                    text,
                    element.standing,
                    element.container,
                    element.heading,
                    len(self._lines),
                )
            )

    def _open(
        self, name: str, attributes: str, tag_index: int, is_wrapper: bool
    ) -> None:
        if name in _BLOCK_TAGS:
            self._close("p")
        if name == "h1":
            self._last_headline = tag_index
        parent = self._stack[-1]
        is_main = name == "main" or bool(_ARTICLE_HINT_PATTERN.search(attributes))
        is_boilerplate = not is_wrapper and (
            (parent.hides_text and not is_main)
            or name in _BOILERPLATE_TAGS
            or (
                not parent.standing
                and (name == "header" or bool(_HEADER_HINT_PATTERN.search(attributes)))
            )
            or bool(
                attributes
                and name not in _ROOT_TAGS
                and _BOILERPLATE_HINT_PATTERN.search(attributes)
            )
            or (
                name == "article"
                and parent.standing == 2
                and not is_main
                and self._follows_running_text()
            )
        )
        parent.holds_blocks |= name in _BLOCK_TAGS and not is_boilerplate
        element = _Element(
            name,
            is_boilerplate,
            in_link=parent.in_link or name == "a",
            standing=max(
                parent.standing, 2 if name == "article" else 1 if is_main else 0
            ),
            heading=_HEADING_LEVELS.get(name, parent.heading),
            number=tag_index,
            container=tag_index if name in _LAYOUT_TAGS else parent.container,
            first_line=len(self._lines),
            first_char=self._chars,
        )
        self._stack.append(element)
        self._depths[name] += 1

    def _follows_running_text(self) -> bool:
        """Check whether the article is past its headline, byline and lead, after which nested articles are comments."""
        recent_lines = self._lines[-_OPENING_LINES - 1 :]
        return len(recent_lines) > _OPENING_LINES and all(
            line.standing == 2 for line in recent_lines
        )

    def _close(self, name: str) -> None:
        while self._depths[name]:
            element = self._stack.pop()
            self._depths[element.name] -= 1
            if element.is_furniture:
                if element.number < self._last_headline:
                    self._around_headlines[element.number] = (
                        self._chars - element.first_char
                    )
            elif (
                element.name in _LAYOUT_TAGS
                and element.holds_blocks
                and self._stack[-1].standing < 2
            ):
                self._edges.update((element.first_line, len(self._lines)))
            is_content_root = element.standing > self._stack[-1].standing
            if is_content_root or (element.holds_blocks and not element.standing):
                self._spans.append(
                    (
                        element.number,
                        range(element.first_line, len(self._lines)),
                        is_content_root,
                    )
                )
            if element.name == name:
                return


def _tokenize_html(page: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield the preceding text, closing slash (if any), name and attributes of each tag."""
    pending, offset = [], 0
    for markup in _MARKUP_PATTERN.finditer(page):
        pending.append(page[offset : markup.start()])
        offset = markup.end()
        _, closing, name, attributes = markup.groups()
        if name:
            yield "".join(pending), closing, name.lower(), attributes
            pending = []
    yield "".join(pending) + page[offset:], "/", "html", ""
