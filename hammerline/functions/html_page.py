"""One pass over a listing page's HTML into the struct of fields the rules need.

This is the only Python stage of the jobs: Spark has no lenient HTML parser
(``xpath`` rejects ordinary HTML). The page is parsed with the standard
library's ``html.parser`` into a small element tree (void elements, stray end
tags and entities handled the way common lenient parsers do), and the fields
are read from that tree. Every business rule on the fields is a Spark
expression elsewhere; this module only locates elements and their text.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

PAGE_STRUCT = StructType(
    [
        StructField("json_ld", ArrayType(StringType()), True),
        StructField(
            "groups",
            ArrayType(
                StructType(
                    [StructField("label", StringType(), True), StructField("value", StringType(), True)]
                )
            ),
            True,
        ),
        StructField("details", ArrayType(StringType()), True),
        StructField("country", StringType(), True),
        StructField("result_text", StringType(), True),
        StructField("winning_bid_row", StringType(), True),
        StructField("has_date", BooleanType(), True),
        StructField("end_timestamp", StringType(), True),
        StructField("meta_title", StringType(), True),
    ]
)

_ARROW_TYPE = pa.struct(
    [
        ("json_ld", pa.list_(pa.string())),
        ("groups", pa.list_(pa.struct([("label", pa.string()), ("value", pa.string())]))),
        ("details", pa.list_(pa.string())),
        ("country", pa.string()),
        ("result_text", pa.string()),
        ("winning_bid_row", pa.string()),
        ("has_date", pa.bool_()),
        ("end_timestamp", pa.string()),
        ("meta_title", pa.string()),
    ]
)

# Elements that never have content (HTML void elements).
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr "
    "basefont bgsound command frame image isindex keygen menuitem nextid spacer".split()
)
# Text inside these is not page text.
_RAW_TEXT = frozenset({"script", "style"})

_TEXT, _HIDDEN, _COMMENT = 0, 1, 2


class _Node:
    __slots__ = ("tag", "attrs", "children", "parent", "classes")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent
        self.classes = frozenset(attrs.get("class", "").split()) if "class" in attrs else frozenset()


class _Str:
    __slots__ = ("kind", "value", "parent")

    def __init__(self, kind, value, parent):
        self.kind = kind
        self.value = value
        self.parent = parent


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("[document]", {}, None)
        self.stack = [self.root]
        self.closed_void = []

    def _attrs(self, attrs):
        out = {}
        for k, v in attrs:
            out[k] = "" if v is None else v
        return out

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, self._attrs(attrs), self.stack[-1])
        self.stack[-1].children.append(node)
        if tag in _VOID:
            self.closed_void.append(tag)
        else:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = _Node(tag, self._attrs(attrs), self.stack[-1])
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        if tag in self.closed_void:
            self.closed_void.remove(tag)
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def _add_string(self, kind, data):
        parent = self.stack[-1]
        last = parent.children[-1] if parent.children else None
        if isinstance(last, _Str) and last.kind == kind and kind != _COMMENT:
            last.value += data
        else:
            parent.children.append(_Str(kind, data, parent))

    def handle_data(self, data):
        kind = _HIDDEN if self.stack[-1].tag in _RAW_TEXT else _TEXT
        self._add_string(kind, data)

    def handle_comment(self, data):
        self._add_string(_COMMENT, data)


_UNTERMINATED = re.compile(r"<[A-Za-z][^>]*\Z")


def _parse(html: str) -> _Node:
    # A start tag cut off by the end of the document still yields its attributes.
    if _UNTERMINATED.search(html):
        html = html + ">"
    b = _TreeBuilder()
    b.feed(html)
    b.close()
    return b.root


def _iter_nodes(node):
    stack = [iter(node.children)]
    while stack:
        for child in stack[-1]:
            yield child
            if isinstance(child, _Node):
                stack.append(iter(child.children))
                break
        else:
            stack.pop()


def _unlink(root) -> None:
    """Let go of a tree: while elements and their parents hold each other, so does the page's text."""
    for n in _iter_nodes(root):
        n.parent = None


def _text(node) -> str:
    """Descendant text nodes, each stripped, empties dropped, joined by one space."""
    parts = []
    for n in _iter_nodes(node):
        if isinstance(n, _Str) and n.kind == _TEXT:
            s = n.value.strip()
            if s:
                parts.append(s)
    return " ".join(parts)


def _sole_string(node):
    """The node's only string, following single-child elements; else None."""
    while isinstance(node, _Node):
        if len(node.children) != 1:
            return None
        node = node.children[0]
    return node.value if isinstance(node, _Str) else None


def _ancestor(node, tag, cls):
    p = node.parent
    while p is not None:
        if p.tag == tag and cls in p.classes:
            return p
        p = p.parent
    return None


def parse_page(html):
    """Parse one page into the field dict of :data:`PAGE_STRUCT` (None for None)."""
    if html is None:
        return None
    root = _parse(html)
    json_ld, labels, details_header = [], [], None
    country = result = bid_row = end_ts = meta_title = None
    has_date = False
    country_seen = result_seen = bid_seen = date_seen = meta_seen = False
    for n in _iter_nodes(root):
        if isinstance(n, _Str):
            if not bid_seen and n.kind == _TEXT and "Winning Bid" in n.value:
                bid_seen = True
                p = n.parent
                while p is not None and p.tag != "tr":
                    p = p.parent
                bid_row = _text(p) if p is not None else None
            continue
        tag, cls = n.tag, n.classes
        if tag == "script" and n.attrs.get("type") == "application/ld+json":
            s = _sole_string(n)
            json_ld.append(s if s is not None else "")
        elif tag == "strong":
            if "group-title-label" in cls:
                labels.append(n)
            if details_header is None:
                s = _sole_string(n)
                if s is not None and "Listing Details" in s:
                    details_header = n
        elif tag == "span":
            if not country_seen and "show-country-name" in cls:
                country_seen = True
                country = _text(n) or None
            if not date_seen and "date-localize" in cls and (
                "date" in cls or ("info-value" in cls and "noborder-tiny" in cls)
            ):
                date_seen = True
                has_date = True
                end_ts = n.attrs.get("data-timestamp")
        elif tag == "meta" and not meta_seen and n.attrs.get("name") == "parsely-title":
            meta_seen = True
            meta_title = n.attrs.get("content")
        if not result_seen and "listing-available-info" in cls:
            result_seen = True
            result = _text(n)

    groups = []
    for label in labels:
        group = _ancestor(label, "button", "group-title") or _ancestor(label, "a", "group-link")
        if group is None:
            continue
        label_text = _text(label)
        full = _text(group)
        value = (full[len(label_text):] if full.startswith(label_text) else full).strip()
        if value:
            groups.append({"label": label_text, "value": value})

    details = None
    if details_header is not None:
        container = _ancestor(details_header, "div", "item")
        ul = None
        if container is not None:
            ul = next((x for x in _iter_nodes(container) if isinstance(x, _Node) and x.tag == "ul"), None)
        if ul is not None:
            items = [_text(x) for x in _iter_nodes(ul) if isinstance(x, _Node) and x.tag == "li"]
            details = items or None

    _unlink(root)
    return {
        "json_ld": json_ld,
        "groups": groups,
        "details": details,
        "country": country,
        "result_text": result,
        "winning_bid_row": bid_row,
        "has_date": has_date,
        "end_timestamp": end_ts,
        "meta_title": meta_title,
    }


# Pages that are held as Python objects at a time, which take several times the room of Arrow's.
_PAGES_AT_ONCE = 50


@F.arrow_udf(PAGE_STRUCT)
def _page_fields_arrow(html: pa.Array) -> pa.Array:
    parts = (html.slice(start, _PAGES_AT_ONCE).to_pylist() for start in range(0, len(html), _PAGES_AT_ONCE))
    parsed = [pa.array([parse_page(h) for h in part], type=_ARROW_TYPE) for part in parts]
    return pa.concat_arrays(parsed) if parsed else pa.array([], type=_ARROW_TYPE)


def page_fields_column(html: Column) -> Column:
    """The page struct of an HTML column (one Arrow-batched Python call per batch)."""
    # Marked so that a filter on the result stays above it and does not parse again.
    return _page_fields_arrow.asNondeterministic()(html)
