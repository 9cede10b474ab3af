"""Parse an HTML page into a sequence of text blocks, each linked to its enclosing elements."""

import enum
import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that structure prose, as opposed to page layout.
PROSE_TAGS = HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr td th figure figcaption hgroup".split()
)

_BLOCK_TAGS = PROSE_TAGS | set(
    "address article aside center details dialog div fieldset footer form header main menu nav section summary".split()
)
_NON_RENDERED_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Maps a start tag to the open tags it implicitly closes and the scope tags at which the search for them stops.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

# Boilerplate is identified by its tag, or by a keyword in its role, class or id.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_ADVERT_WORDS = frozenset(
    "ad ads advert advertisement advertising promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | set(
    "banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disclaimer "
    "footer masthead menu modal nav navbar navigation newsletter notice pagination popup recommended related "
    "replies reply share sharing sidebar signup social subscribe toolbar topbar widget".split()
)

_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | set("body content main page text".split())

# Final words of boilerplate headings, as in "Reader comments", "Related stories" and "Share this".
_BOILERPLATE_TITLE_SUFFIXES = (
    _BOILERPLATE_WORDS
    | _ARTICLE_WORDS
    | set("articles content links news posts stories this".split())
)

# Modifier names such as `has-sidebar`, `tag-cookies` and `ad-free` do not describe the element's own role.
_MODIFIER_NAME_RE = re.compile(
    r"(?<![^\s_-])(?:(?:has|with|without|no|tag|category)[_-]\S*|[^\s_-]++[_-]++(?:free|enabled|disabled|allowed)\b)"
)
_NAME_PART_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_TAG_START_RE = re.compile("<[A-Za-z/!?]")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

# Python raises on parsing integers with thousands of digits. Eight digits already exceed the maximum code point.
_OVERLONG_CHARREF_RE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class BoilerplateHint(enum.IntEnum):
    """How strongly the markup indicates that an element is boilerplate rather than content."""

    NONE = 0
    # Its attributes also contain a content keyword, or it is a nested article, as comments often are.
    DOUBTFUL = 1
    # It has a boilerplate keyword, or it is a form, which some sites use to wrap the entire page.
    NAMED = 2
    DECLARED = 3
    HIDDEN = 4


@dataclass(eq=False, repr=False)
class Element:
    """A block-level element containing the blocks from index `first` up to, but excluding, `stop`."""

    tag: str
    parent: "Element | None"
    first: int
    stop: int = 0
    # Layout elements share the same few tags, so their class is included in their path.
    name: str | None = None
    marking: BoilerplateHint = BoilerplateHint.NONE
    # The nearest ancestor-or-self that is marked up as an article.
    article: "Element | None" = None
    # Whether the element is inside an article or the page's declared main content.
    in_main: bool = False
    # The words of the id, if the id is the only sign that a section of an article is boilerplate.
    suspect_id: list[str] | None = None

    def __post_init__(self):
        # The nearest ancestor-or-self that may be a layout element.
        self.layout = self if _may_be_layout_tag(self.tag) else self.parent.layout


class Block(NamedTuple):
    """Whitespace-normalized text between block boundaries, with its link density."""

    text: str
    link_share: float
    element: Element


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return a page's visible text blocks and block-level elements, both in document order. Accepts any string."""
    # Drop an unterminated trailing tag, as browsers do. Many of them would make parsing take quadratic time.
    if unterminated_tag := _TAG_START_RE.search(html, html.rfind(">") + 1):
        html = html[: unterminated_tag.start()]
    parser = _BlockParser()
    parser.feed(
        _OVERLONG_CHARREF_RE.sub(r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}"))
    )
    parser.close()
    return parser.blocks, parser.elements


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element("body", None, 0)]
        self._current = self.elements[0]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._link_characters = 0
        self._link_opened_in: Element | None = None
        # While inside hidden content: the tag that hides it, and counts of the tags opened since.
        self._hidden_by = None
        self._hidden_tags = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            self._hidden_by = None
        elif tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self._hidden_by:
                self._end_block()
        elif self._hidden_by:
            self._hidden_tags[tag] += 1
        elif tag in _BLOCK_TAGS:
            self._open(tag, dict(attrs))
        elif tag in _NON_RENDERED_TAGS or (
            attrs
            and (_is_hidden(dict(attrs)) or self._is_inline_furniture(dict(attrs)))
        ):
            self._hidden_by, self._hidden_tags = tag, Counter([tag])
        elif tag == "a" and "href" in dict(attrs):
            self._link_opened_in = self._current

    def handle_endtag(self, tag: str) -> None:
        if self._hidden_by and self._hidden_tags[tag]:
            self._hidden_tags[tag] -= 1
            if not self._hidden_tags[self._hidden_by]:
                self._hidden_by = None
        elif self._open_tags[tag]:
            self._hidden_by = None
            while self._close_current() != tag:
                pass
        elif tag == "a":
            self._link_opened_in = None
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._hidden_by:
            self._parts.append(data)
            self._link_characters += len(data.strip()) if self._link_opened_in else 0

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Treat `<![` as the start of a comment, as browsers do. Some versions of the base class reject it."""
        return self.parse_bogus_comment(start)

    def close(self) -> None:
        super().close()
        while self._current:
            self._close_current()

    def _open(self, tag: str, attributes: dict[str, str | None]) -> None:
        self._end_block()
        if self._current.tag == "p" or (
            self._current.tag in HEADING_TAGS and tag in PROSE_TAGS
        ):
            self._close_current()
        if tag in _IMPLIED_END_TAGS:
            self._close_implied(*_IMPLIED_END_TAGS[tag])
        # Ignore a heading's id, which only repeats its text.
        parent = self._current
        words = _extract_attribute_words(
            attributes | {"id": None} if tag in HEADING_TAGS else attributes
        )
        element = Element(
            tag,
            parent,
            len(self.blocks),
            name=attributes.get("class") if _may_be_layout_tag(tag) else None,
        )
        semantic_roles = {tag, attributes.get("role"), attributes.get("itemprop")}
        element.article = (
            element if semantic_roles & {"article", "articleBody"} else parent.article
        )
        element.in_main = (
            parent.in_main or "main" in semantic_roles or bool(element.article)
        )
        element.marking = (
            BoilerplateHint.HIDDEN
            if _is_hidden(attributes)
            else _get_boilerplate_hint(element, words)
        )
        is_flagged_section = (
            tag == "section"
            and element.in_main
            and BoilerplateHint.NONE < element.marking < BoilerplateHint.DECLARED
        )
        if (
            is_flagged_section
            and not _extract_attribute_words(attributes | {"id": None})
            & _BOILERPLATE_WORDS
        ):
            element.suspect_id = _split_lowercase_words(attributes.get("id") or "")
        self._open_tags[tag] += 1
        self.elements.append(element)
        self._current = element

    def _is_inline_furniture(self, attributes: dict[str, str | None]) -> bool:
        """Detect inline boilerplate. Within prose only ads count, since names like `comment` can mark real content."""
        words = _extract_attribute_words(attributes | {"id": None})
        is_in_prose = self._current.tag in PROSE_TAGS
        return (
            bool(words & (_ADVERT_WORDS if is_in_prose else _BOILERPLATE_WORDS))
            and not words & _ARTICLE_WORDS
        )

    def _close_implied(self, tags_to_close: set[str], scope_tags: set[str]) -> None:
        if any(self._open_tags[tag] for tag in tags_to_close):
            element = self._current
            while element.tag not in tags_to_close | scope_tags:
                element = element.parent
            while element.tag in tags_to_close and self._current is not element.parent:
                self._close_current()

    def _close_current(self) -> str:
        self._end_block()
        element, self._current = self._current, self._current.parent
        element.stop = len(self.blocks)
        if element.suspect_id and element.stop > element.first:
            is_content_section = _is_section_heading(
                self.blocks[element.first], element.suspect_id
            )
            element.marking = (
                BoilerplateHint.NONE if is_content_section else element.marking
            )
        self._open_tags[element.tag] -= 1
        if element is self._link_opened_in:
            self._link_opened_in = None
        return element.tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                Block(text, min(self._link_characters / len(text), 1.0), self._current)
            )
        self._parts, self._link_characters = [], 0


def _may_be_layout_tag(tag: str) -> bool:
    """Return whether a tag may be used for layout. Includes `td`, which can hold either data or whole page columns."""
    return tag == "td" or tag not in PROSE_TAGS


def _get_boilerplate_hint(element: Element, words: set[str]) -> BoilerplateHint:
    is_header = element.tag == "header" or "header" in words
    if element.tag in _BOILERPLATE_TAGS or (
        is_header and not (element.in_main or words & _ARTICLE_WORDS)
    ):
        return (
            BoilerplateHint.DECLARED
            if element.tag in _BOILERPLATE_TAGS | {"header"}
            else BoilerplateHint.NAMED
        )
    if element.tag == "form" or words & _BOILERPLATE_WORDS:
        return (
            BoilerplateHint.DOUBTFUL
            if words & _CONTENT_WORDS
            else BoilerplateHint.NAMED
        )
    return (
        BoilerplateHint.DOUBTFUL
        if element.tag == "article" and element.parent.article
        else BoilerplateHint.NONE
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_RE.search(attributes.get("style") or "")
    )


def _is_section_heading(block: Block, id_words: list[str]) -> bool:
    """Return whether a block is a content heading that matches its section's id.

    Site generators derive section ids from headings, so `related-work` is content, not a related-links widget.
    """
    heading_matches_id = (
        block.element.tag in HEADING_TAGS
        and _split_lowercase_words(block.text) == id_words
    )
    return heading_matches_id and id_words[-1] not in _BOILERPLATE_TITLE_SUFFIXES


def _split_lowercase_words(text: str) -> list[str]:
    return [word.lower() for word in _NAME_PART_RE.findall(text)]


def _extract_attribute_words(attributes: dict[str, str | None]) -> set[str]:
    names = " ".join(filter(None, map(attributes.get, ("role", "class", "id"))))
    return (
        {*_split_lowercase_words(_MODIFIER_NAME_RE.sub("", names))} if names else set()
    )
