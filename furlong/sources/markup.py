"""A small element tree over the standard library's HTML parser.

Pages are parsed inside ``mapInArrow`` tasks, one page at a time; this module
only builds the nested elements and offers the few lookups the page layouts
need (by tag, attribute and class token). It is lenient: unknown end tags are
ignored and void elements never take children.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

CHARSET_IN_META = re.compile(rb"<meta\b[^>]*?charset\s*=\s*[\"']?\s*([A-Za-z0-9_.:\-]+)", re.IGNORECASE)
DIGIT_RUN = re.compile(r"[0-9]+")


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def has_class(self, name: str) -> bool:
        return name in self.classes()

    def text(self) -> str:
        parts: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            elif node.tag not in ("script", "style"):
                stack.extend(reversed(node.children))
        return "".join(parts)

    def iter(self, tag: str | None = None):
        """Descendant elements in document order."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                continue
            if tag is None or node.tag == tag:
                yield node
            stack.extend(reversed(node.children))

    def find(self, tag: str, pred=None) -> "Element | None":
        for el in self.iter(tag):
            if pred is None or pred(el):
                return el
        return None

    def find_all(self, tag: str, pred=None) -> list["Element"]:
        return [el for el in self.iter(tag) if pred is None or pred(el)]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        # Cells, rows and paragraphs whose end tag was left out close implicitly.
        if tag in ("td", "th") and self.cur.tag in ("td", "th"):
            self.cur = self.cur.parent
        elif tag == "tr":
            while self.cur.tag in ("td", "th", "tr"):
                self.cur = self.cur.parent
        elif tag == "p" and self.cur.tag == "p":
            self.cur = self.cur.parent
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(el)
        if tag not in VOID:
            self.cur = el

    def handle_startendtag(self, tag, attrs):
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(el)

    def handle_endtag(self, tag):
        node = self.cur
        while node is not self.root and node.tag != tag:
            node = node.parent
        if node is not self.root:
            self.cur = node.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse_html(text: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(text)
    builder.close()
    return builder.root


def declared_charset(content: bytes) -> str | None:
    """The charset named by the first ``<meta>`` tag that declares one, if any."""
    m = CHARSET_IN_META.search(content)
    return m.group(1).decode("ascii", "replace") if m else None


def first_digit_run(text: str | None) -> str | None:
    if not text:
        return None
    m = DIGIT_RUN.search(text)
    return m.group(0) if m else None


def squash(text: str) -> str:
    """Header text with all white space removed, so '着 順' and '着順' are one name."""
    return re.sub(r"\s+", "", text)
