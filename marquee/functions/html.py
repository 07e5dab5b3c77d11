"""A small HTML element tree for reading stored pages inside Spark tasks.

Built on the standard library's ``html.parser``, which copes with real-world
markup: entities are decoded, ``<script>`` bodies are raw text (a ``</p>``
inside a script is not a tag), and unclosed tags are closed by their parent.
It is slow, so pages whose tags are all written in full (quoted attributes, names in
lower case) are split by one regular expression, which gives the same tree.
Matching rules for the selectors the extractors need:

* an end tag closes everything opened after the nearest open element of that
  name; an end tag with no open element of that name is ignored;
* a one-word class selector matches any token of the ``class`` attribute
  (case-sensitive); a selector of several words must equal the whole attribute
  (tokens joined by single spaces), so an added class means no match;
* an element's text is all descendant text, untrimmed, leaving out comments and
  the bodies of ``script``, ``style`` and ``template``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from html import unescape
from html.parser import HTMLParser

# Elements that never have content (HTML void elements).
VOID_ELEMENTS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
    "source", "track", "wbr", "basefont", "bgsound", "frame", "keygen", "menuitem", "spacer",
})
# Elements whose text does not count as the text of their ancestors.
HIDDEN_TEXT_ELEMENTS = frozenset({"script", "style", "template"})

_SPACE = r"[\t\n\r\f ]"
_ATTRIBUTES = rf"""(?:{_SPACE}++[a-zA-Z_][-a-zA-Z0-9_:.]*+(?:="[^"]*+"|='[^']*+')?+)*+"""
# Elements whose content is not ordinary markup; only simple ones are split here.
_RAW = "script|style|title|textarea|iframe|noembed|noframes|noscript|xmp|plaintext|svg|math"
_BODY = r"(?:[^<]++|<(?!!|/?+(?:script|style)))*+"
# Groups: text; the slash of an end tag, its name, attributes and the slash of an empty tag; a whole script or style.
_TOKEN = (rf"([^<]++)|<(?:(/?+)((?!(?:{_RAW})\b)[a-z][a-z0-9]*+|title(?=>[^<]*+</title>)|(?<=/)title)({_ATTRIBUTES}){_SPACE}*+(/?+)>"
          rf"|(script{_ATTRIBUTES}>{_BODY}</script|style{_ATTRIBUTES}>{_BODY}</style)>"
          r"|!--(?![->])(?:[^-]++|-(?!-))*+-->|!(?:DOCTYPE|doctype)[^<>]*+>)")
_next_tokens = re.compile(_TOKEN).findall
_is_plain = re.compile("(?:" + re.sub(r"\((?!\?)", "(?:", _TOKEN) + ")*+").fullmatch
# Table rows with all end tags, whose cells hold text and single elements: they can be read without a tree.
_SIMPLE = _ATTRIBUTES.replace('[^"]', '[^"<]').replace("[^']", "[^'<]")
_CONTENT = "(?:[^<]++|<(?:" + "|".join(f"{tag}{_SIMPLE}>[^<]*+</{tag}" for tag in ("a", "span", "b", "i", "em", "strong")) + ")>)*+"
_ROW = rf"<tr{_SIMPLE}>[^<]*+(?:<td{_SIMPLE}>{_CONTENT}</td>[^<]*+|<th{_SIMPLE}>{_CONTENT}</th>[^<]*+)*+</tr>"
_BETWEEN = re.sub(r"\((?!\?)", "(?:", _TOKEN).replace(f"(?:{_RAW})", f"(?:{_RAW}|tr)")
_rows_and_gaps = re.compile(f"({_ROW})|((?:{_BETWEEN})++)").findall
_cells = re.compile(f"<td({_SIMPLE})>({_CONTENT})</td>").findall
_first_link = re.compile(f"<a({_SIMPLE})>").search
_attributes = re.compile(r"""([a-zA-Z_][-a-zA-Z0-9_:.]*+)(?:="([^"]*+)"|='([^']*+)')?+""").findall


class Element:
    """``attrs`` can be given as they are written in the page; they are read when asked for."""

    __slots__ = ("tag", "_attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str] | str):
        self.tag = tag
        self._attrs = attrs
        self.children: list[Element | str] = []

    @property
    def attrs(self) -> dict[str, str]:
        if isinstance(self._attrs, str):
            if "&" in self._attrs:
                self._attrs = _parse_any(f"<a{self._attrs}>").children[0].attrs
            else:
                self._attrs = {name.lower(): double or single for name, double, single in _attributes(self._attrs)}
        return self._attrs

    def classes(self) -> list[str]:
        return self.attrs.get("class", "").split()

    def iter(self) -> Iterator[Element]:
        """Descendant elements in document order (not including self)."""
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))

    def find_all(self, tag: str, match: Callable[[Element], bool] | None = None) -> Iterator[Element]:
        return (e for e in self.iter() if e.tag == tag and (match is None or match(e)))

    def find(self, tag: str, match: Callable[[Element], bool] | None = None) -> Element | None:
        return next(self.find_all(tag, match), None)

    def text(self) -> str:
        parts: list[str] = []
        stack: list[Element | str] = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            elif node.tag not in HIDDEN_TEXT_ELEMENTS:
                stack.extend(reversed(node.children))
        return "".join(parts)


def has_class(name: str) -> Callable[[Element], bool]:
    """Selector for a class token (one word) or an exact class attribute (several words)."""
    if " " in name.strip():
        wanted = " ".join(name.split())
        return lambda e: " ".join(e.classes()) == wanted
    return lambda e: name in e.classes()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("[document]", {})
        self.open = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Element(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.open[-1].children.append(node)
        if tag not in VOID_ELEMENTS:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.open[-1].children.append(Element(tag, {k: (v if v is not None else "") for k, v in attrs}))

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def _parse_any(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _parse_plain(html: str) -> Element:
    root = Element("[document]", {})
    if "<" not in html:
        root.children += [unescape(html)] if html else []
        return root
    opened, children = [root], root.children
    for text, ends, tag, attrs, empty, raw in _next_tokens(html):
        if text:
            children.append(unescape(text) if "&" in text else text)
        elif ends:
            for i in range(len(opened) - 1, 0, -1):
                if opened[i].tag == tag:
                    del opened[i:]
                    children = opened[-1].children
                    break
        elif tag:
            node = Element(tag, attrs)
            children.append(node)
            if not empty and tag not in VOID_ELEMENTS:
                opened.append(node)
                children = node.children
        elif raw:
            children += _parse_any(f"<{raw}>").children
    return root


def parse(html: str | None) -> Element:
    """The element tree of a page (an empty document for NULL)."""
    html = html or ""
    return _parse_plain(html) if _is_plain(html) else _parse_any(html)


def _plain_text(content: str) -> str:
    """The text of a cell of a plain row."""
    if "<" in content:
        return _parse_plain(content).text()
    return unescape(content) if "&" in content else content


def _plain_rows(html: str, selectors: list[Callable[[Element], bool]]) -> list[list[str | None]] | None:
    """What is written in the first cell that each selector finds in every row; None if the page has anything
    but plain rows and what can be between them."""
    parts = _rows_and_gaps(html)
    if sum(len(row) + len(gap) for row, gap in parts) < len(html):
        return None
    rows, chosen = [], {}  # cells of a column are mostly written alike, so each way is looked at once
    for row, _ in parts:
        if not row:
            continue
        first: list[str | None] = [None] * len(selectors)
        for attrs, content in _cells(row):
            found = chosen.get(attrs)
            if found is None:
                cell = Element("td", attrs)
                found = chosen[attrs] = [i for i, selector in enumerate(selectors) if selector(cell)]
            for i in found:
                if first[i] is None:
                    first[i] = content
        rows.append(first)
    return rows


def chart_rows(html: str | None, rank_class: str = "mojo-header-column",
               money_class: str = "mojo-field-type-money",
               release_class: str = "mojo-field-type-release") -> list[tuple[int, str | None, str | None, str | None]]:
    """Rows of a daily chart page: every ``tr`` after the page's first one, as
    ``(position, rank text, first money cell text, first release link href)``."""
    selectors = [has_class(name) for name in (rank_class, money_class, release_class)]
    html, out = html or "", []
    rows = _plain_rows(html, selectors)
    if rows is not None:
        for position, (rank, money, release) in enumerate(rows[1:], start=1):
            link = _first_link(release) if release else None
            out.append((position, None if rank is None else _plain_text(rank), None if money is None else _plain_text(money),
                        Element("a", link[1]).attrs.get("href") if link else None))
        return out
    for position, row in enumerate(list(parse(html).find_all("tr"))[1:], start=1):
        cells = list(row.find_all("td"))
        rank, money, release = (next(filter(selector, cells), None) for selector in selectors)
        link = release.find("a") if release is not None else None
        out.append((position,
                    rank.text() if rank is not None else None,
                    money.text() if money is not None else None,
                    link.attrs.get("href") if link is not None else None))
    return out


def release_title_link(html: str | None, box_class: str = "a-box-inner",
                       link_class: str = "a-link-normal") -> str | None:
    """``href`` of the first title link inside the first summary box of a release page."""
    box = parse(html).find("div", has_class(box_class))
    link = box.find("a", has_class(link_class)) if box is not None else None
    return link.attrs.get("href") if link is not None else None


DIRECTOR_CLASS = ("ipc-metadata-list-item__list-content-item "
                  "ipc-metadata-list-item__list-content-item--link")


def title_details(html: str | None, title_class: str = "fDTGTb",
                  director_class: str = DIRECTOR_CLASS) -> tuple[str | None, str | None]:
    """Title (first ``span`` with the title class) and director (first ``a`` whose
    class attribute is exactly the director class) of a title page."""
    root = parse(html)
    title = root.find("span", has_class(title_class))
    director = root.find("a", has_class(director_class))
    return (title.text() if title is not None else None,
            director.text() if director is not None else None)
