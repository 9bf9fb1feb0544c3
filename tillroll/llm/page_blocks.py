"""Split an HTML page into leaf text blocks, each with context inherited from its ancestor elements."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Inline HTML elements, which do not start a new block.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr output q rp rt ruby
    s samp small span strike strong sub sup time tt u var wbr""".split()
)
# Void HTML elements, which have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements with no readable content.
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them. Any block closes a <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Elements that can contain a page's main content.
_CONTAINER_TAGS = frozenset("article body center div main section td".split())
# Tags, and words in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot footer gdpr
    login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo recommended
    related replies reply respond responses search share sharing side sidebar signup social sponsor sponsored
    subscribe teaser toolbar topbar widget""".split()
)
# Words in a class or id that indicate main content.
_CONTENT_WORDS = frozenset("article articlebody content entry main post story".split())
# Words indicating that a class describes state or layout (e.g. "has-sidebar") rather than the element itself.
_QUALIFIERS = frozenset("category enabled has is layout no tag with without".split())

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
# Matches comments, raw text elements, declarations and tags. Any of them may be truncated at the end of the page.
_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
    |(?P<raw>script|style|title|textarea|noscript|noframes|noembed|iframe)(?=[\s/>]){_ATTRIBUTE_LIST_PATTERN}
        (?:(?<=/)>|.*?(?:</(?P=raw)\b[^>]*>|\Z))
    |(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTE_LIST_PATTERN})(?:>|\Z)
    |[!?/][^>]*+(?:>|\Z))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE
)
# Eight digits already exceed the Unicode range, and Python refuses to parse integers with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class ElementContext(NamedTuple):
    """Context for the text inside an element, derived from the element and its ancestors.

    Elements are identified by their offset in the page. ``containers`` lists the nearest few, innermost first.
    ``enclosure`` is the nearest form or boilerplate element, or None if its tag alone identifies it as boilerplate.
    """

    tag: str = "body"
    parent_tag: str = "html"
    marks: frozenset[str] = frozenset()
    containers: tuple[int, ...] = (0,)
    enclosure: int | None = None


class Block(NamedTuple):
    text: str
    n_link_chars: int
    place: ElementContext


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return the visible text between block-level tags in page order, with entities decoded and whitespace collapsed."""
    blocks = []
    for fragments in _iter_text_runs(html):
        if text := " ".join("".join(fragment for fragment, _ in fragments).split()):
            n_link_chars = sum(
                len(fragment.strip())
                for fragment, context in fragments
                if "link" in context.marks
            )
            blocks.append(
                Block(
                    text,
                    n_link_chars,
                    max(fragments, key=lambda fragment: len(fragment[0].strip()))[1],
                )
            )
    return blocks


def _iter_text_runs(html: str) -> Iterator[list[tuple[str, ElementContext]]]:
    """Yield the text fragments of each block, tolerating unclosed tags as a browser would."""
    stack = _OpenElementStack()
    fragments = []
    position = 0
    for markup in _MARKUP_PATTERN.finditer(html + "<p>"):
        if markup.start() > position and "unread" not in stack.place.marks:
            fragments.append(
                (_decode_entities(html[position : markup.start()]), stack.place)
            )
        position = markup.end()
        _, closing, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            fragments.append((" ", stack.place))
            continue
        if fragments and tag not in _INLINE_TAGS:
            yield fragments
            fragments = []
        if closing:
            stack.close(tag)
        elif (
            tag not in _VOID_TAGS
            and not attributes.endswith((" /", '"/', "'/"))
            and attributes != "/"
        ):
            stack.open(tag, attributes, position)
    yield fragments


def _decode_entities(text: str) -> str:
    return unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)) if "&" in text else text


class _OpenElementStack:
    """Tracks the open elements from the document root to the current text."""

    def __init__(self):
        self.place = ElementContext()
        self.path: list[tuple[str, ElementContext]] = []
        self.n_open: Counter[str] = Counter()

    def open(self, tag: str, attributes: str, position: int) -> None:
        if tag not in _INLINE_TAGS:
            while self.place.tag == "p" or tag in _IMPLICITLY_CLOSED_BY.get(
                self.place.tag, ()
            ):
                self.close(self.place.tag)
        elif tag == "a":
            self.close("a")
        parent = self.place
        self.path.append((tag, parent))
        self.n_open[tag] += 1
        added, removed = _get_mark_changes(tag, attributes, parent.marks)
        marks = (parent.marks - removed) | added
        enclosure = parent.enclosure
        if "furniture" in added or "form" in added:
            enclosure = (
                None if tag in _BOILERPLATE_TAGS or tag == "header" else position
            )
        if tag in _INLINE_TAGS:
            self.place = ElementContext(
                parent.tag, parent.parent_tag, marks, parent.containers, enclosure
            )
        else:
            containers = (
                (position, *parent.containers[:7])
                if tag in _CONTAINER_TAGS
                else parent.containers
            )
            self.place = ElementContext(tag, parent.tag, marks, containers, enclosure)

    def close(self, tag: str) -> None:
        closed_tag = None
        while self.n_open.get(tag) and closed_tag != tag:
            closed_tag, self.place = self.path.pop()
            self.n_open[closed_tag] -= 1


def _get_mark_changes(
    tag: str, attributes: str, parent_marks: frozenset[str]
) -> tuple[set[str], set[str]]:
    """Return the marks an element adds and the inherited marks it removes."""
    added, removed = set(), set()
    if tag in ("html", "body") or (
        not attributes and tag in ("p", "li", "ul", "div", "b", "span")
    ):
        return added, removed
    words, is_hidden = _parse_attributes(attributes)
    if is_hidden or tag in _SKIPPED_TAGS:
        added.add("unread")
    if tag == "main" or "role:main" in words:
        # Ancestors of the main element are layout wrappers, regardless of their names.
        removed = {"furniture", "form"}
        added.add("main")
    elif (
        tag in _BOILERPLATE_TAGS
        or words & _BOILERPLATE_WORDS
        or (tag == "article" and "article" in parent_marks)
    ):
        # Per the HTML standard, a nested article is a comment on the outer article or other related content.
        added.add("furniture")
    elif tag == "header" or "header" in words:
        is_content_header = parent_marks & {
            "article",
            "main",
            "content",
        } or words & _CONTENT_WORDS - {"main"}
        added.add("header" if is_content_header else "furniture")
    elif tag == "article" or words & _CONTENT_WORDS:
        # Some sites wrap the whole page in a form.
        removed = {"form"}
        added.add("article" if tag == "article" else "content")
    if tag in ("a", "form"):
        added.add("link" if tag == "a" else "form")
    return added, removed


def _parse_attributes(attributes: str) -> tuple[set[str], bool]:
    """Return the words in an element's class, id, role and itemprop, and whether the element is hidden."""
    words, is_hidden = set(), False
    for name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        if name in ("class", "id", "role", "itemprop"):
            for token in value.split():
                parts = [word.lower() for word in _NAME_WORD_PATTERN.findall(token)]
                words.update(
                    [f"{name}:{token}"], parts if _QUALIFIERS.isdisjoint(parts) else ()
                )
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            is_hidden = True
    return words, is_hidden
