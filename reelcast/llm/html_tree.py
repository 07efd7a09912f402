"""A lenient HTML tree builder that infers omitted tags.

It follows the HTML standard wherever that affects text visibility or position. Misnested
formatting elements are not reopened, since they only affect the font.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Elements nested deeper than this become siblings of their parent, matching browser behaviour.
MAX_DEPTH = 200


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = _tag_set("dir menu ol ul")
CELL_TAGS = _tag_set("td th")
ROW_GROUP_TAGS = _tag_set("tbody tfoot thead")
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | _tag_set(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li listing main nav p pre search section summary
    table xmp"""
    )
)
_VOID_TAGS = _tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
_FOREIGN_TAGS = _tag_set("math svg")
_WRAPPER_TAGS = _tag_set("body head html")
_TABLE_TAGS = CELL_TAGS | ROW_GROUP_TAGS | _tag_set("caption colgroup table tr")
_TABLE_SCOPE = _tag_set("table template")
_DEFAULT_SCOPE = (
    CELL_TAGS | _TABLE_SCOPE | _tag_set("applet button caption marquee object")
)
_LIST_ITEM_SCOPE = _DEFAULT_SCOPE | BLOCK_TAGS - _tag_set("address div p")

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": (_tag_set("a"), _DEFAULT_SCOPE | BLOCK_TAGS),
    "li": (_tag_set("li"), _LIST_ITEM_SCOPE),
    "option": (_tag_set("option"), _DEFAULT_SCOPE | _tag_set("select")),
    "optgroup": (_tag_set("optgroup option"), _DEFAULT_SCOPE | _tag_set("select")),
    "tr": (CELL_TAGS | _tag_set("caption colgroup tr"), _TABLE_SCOPE),
    **dict.fromkeys(_tag_set("dd dt"), (_tag_set("dd dt"), _LIST_ITEM_SCOPE)),
    **dict.fromkeys(
        _tag_set("rp rt"), (_tag_set("rp rt"), _DEFAULT_SCOPE | _tag_set("ruby"))
    ),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _DEFAULT_SCOPE | BLOCK_TAGS)),
    **dict.fromkeys(
        CELL_TAGS, (CELL_TAGS | _tag_set("caption colgroup"), _TABLE_SCOPE)
    ),
    **dict.fromkeys(ROW_GROUP_TAGS, (_TABLE_TAGS - _TABLE_SCOPE, _TABLE_SCOPE)),
}

_MARKUP = re.compile(
    r"""<(?: (?P<slash>/?) (?P<tag>[a-z][^\s/>]*)
             (?P<attributes>(?: [^>=]+ | =\s*(?:"[^"]*"?|'[^']*'?)? )*) >?
           | !--(?: -?> | .*?(?:--!?>|\Z) )
           | [!?/][^>]*>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """An HTML element whose children are elements and text nodes."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


@dataclass(frozen=True)
class ParsedPage:
    """A page's body, first title and stylesheets."""

    body: Element
    title: str | None
    styles: list[str]


def parse_page(html: str) -> ParsedPage:
    """Parse HTML into an element tree, tolerating malformed markup."""
    html = (
        html.lstrip("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    stack = _OpenElementStack()
    titles = []
    styles = []
    position = 0
    while markup := _MARKUP.search(html, position):
        stack.add_text(_decode_char_refs(html[position : markup.start()]))
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if not tag or tag in _WRAPPER_TAGS:
            continue
        if markup["slash"]:
            stack.end(tag)
            continue
        is_foreign = tag in _FOREIGN_TAGS or stack.holds(_FOREIGN_TAGS)
        stack.start(tag, _parse_attributes(markup["attributes"]))
        if is_foreign and markup["attributes"].endswith("/") and tag not in _VOID_TAGS:
            stack.end(tag)
        elif tag in _RAW_TEXT_TAGS:
            end = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            content, position = html[position:end], end
            stack.add_text(_decode_char_refs(content) if tag == "textarea" else content)
            if tag == "style":
                styles.append(content)
            elif tag == "title" and not is_foreign:
                titles.append(" ".join(_decode_char_refs(content).split()))
    stack.add_text(_decode_char_refs(html[position:]))
    return ParsedPage(stack.root, next(iter(titles), None), styles)


class _OpenElementStack:
    """The stack of open elements, from the root to the current insertion point."""

    def __init__(self):
        self.root = Element("body")
        self._path = [self.root]
        self._open: Counter[str] = Counter()

    def holds(self, tags: frozenset[str]) -> bool:
        return not tags.isdisjoint(self._open)

    def add_text(self, text: str) -> None:
        if text:
            parent = self._path[-1]
            if len(self._path) > MAX_DEPTH and self._siblings()[-1] is not parent:
                parent = self._path[MAX_DEPTH - 1]
            parent.children.append(text)

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _IMPLIED_END_TAGS:
            while self._close(*_IMPLIED_END_TAGS[tag]):
                pass
        if tag in BLOCK_TAGS:
            self._close(_tag_set("p"), _DEFAULT_SCOPE)
        if tag in CELL_TAGS and self._path[-1].tag in ROW_GROUP_TAGS | {"table"}:
            self.start("tr", {})
        element = Element(tag, attributes)
        self._siblings().append(element)
        if tag not in _VOID_TAGS:
            self._path.append(element)
            self._open[tag] += 1

    def end(self, tag: str) -> None:
        if tag == self._path[-1].tag:
            self._cut(len(self._path) - 1)
            return
        scope = (
            _TABLE_SCOPE
            if tag in _TABLE_TAGS
            else _DEFAULT_SCOPE | LIST_TAGS if tag == "li" else _DEFAULT_SCOPE
        )
        closed = self._close(
            HEADING_TAGS if tag in HEADING_TAGS else _tag_set(tag), scope
        )
        if not closed and tag in ("br", "p"):
            self._siblings().append(Element(tag))

    def _siblings(self) -> list[Element | str]:
        """Return the child list that new elements are appended to."""
        return self._path[min(len(self._path), MAX_DEPTH) - 1].children

    def _close(self, tags: frozenset[str], scope: frozenset[str]) -> bool:
        """Close the innermost matching element and its descendants, stopping at a ``scope`` tag."""
        if self.holds(tags):
            for depth in range(len(self._path) - 1, 0, -1)[:MAX_DEPTH]:
                if self._path[depth].tag in tags:
                    self._cut(depth)
                    return True
                if self._path[depth].tag in scope:
                    break
        return False

    def _cut(self, depth: int) -> None:
        while len(self._path) > depth:
            tag = self._path.pop().tag
            self._open[tag] -= 1
            if not self._open[tag]:
                self._open.pop(tag)


def _parse_attributes(source: str) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE.findall(source))
    return {
        name.lower(): _decode_char_refs(double_quoted or single_quoted or unquoted)
        for name, double_quoted, single_quoted, unquoted in matches
    }


def _decode_char_refs(text: str) -> str:
    """Decode character references, truncating long numbers that could exceed Python's digit limit."""
    return unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text) if "&#" in text else text)
