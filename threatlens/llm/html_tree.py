"""A lenient HTML parser that builds a tree of block elements and their text nodes."""

import re
from collections.abc import Iterator
from html import unescape
from itertools import groupby

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre search section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORMATTING_TAGS = frozenset("b em font i span strong u".split())
_IMPLIED_TAGS = frozenset("html head body".split())
_RAW_TEXT_TAGS_PATTERN = "script|style|title|textarea|noscript|iframe|noframes|noembed"

# Maps a start tag to the elements it implicitly closes and the containers that limit its scope.
_CELLS, _TABLE = ("td", "th"), ("table",)
_IMPLICIT_CLOSE_RULES = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (_CELLS, _TABLE),
    "th": (_CELLS, _TABLE),
    "tr": (("tr",), _TABLE),
    "a": (("a",), _TABLE),
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_TOKEN_PATTERN = re.compile(
    r"((?:[^<]++|<(?![a-zA-Z!?/]))++)"
    rf"|<(?i:({_RAW_TEXT_TAGS_PATTERN})(?=[\s/>])(?:[^<]++|<(?!/\2[\s/>]))*+)[^>]*+>?"
    rf"|<(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?"
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<[^>]*+>?",
    re.DOTALL,
)


class Node:
    """An element or, if the tag is ``""``, a text node or an anonymous block of inline content.

    ``tags`` counts descendant elements. ``is_box`` is true if the node is or contains a block.
    """

    def __init__(self, tag: str, attributes: str, parent: "Node | None"):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.children: list[Node] = []
        self.is_box = tag in _BLOCK_TAGS or parent is None
        self.is_block = self.is_box or tag in ("br", "hr")
        self.in_link = parent is not None and (parent.in_link or tag == "a")
        self.text = ""
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.factor = 1.0

    def adopt(self, children: list["Node"]) -> "Node":
        self.children = children
        for child in children:
            child.parent = self
            self.chars += child.chars
            self.link_chars += child.link_chars
            self.tags += child.tags + bool(child.tag)
            self.link_tags += child.link_tags + (child.tag == "a")
        return self


def parse(html: str) -> list[Node]:
    """Return all nodes in document order, body first, with character and tag counts populated.

    Comments, scripts, styles and the title are dropped. Unclosed paragraphs, list items and cells
    are closed as in a browser, and unmatched end tags are ignored. Parsing is not recursive.
    """
    elements = [Node("body", "", None)]
    stack = _OpenElementStack(elements[0])
    for text, _, is_end_tag, tag, attributes in _TOKEN_PATTERN.findall(html):
        if text:
            node = stack.add("", "")
            node.text = unescape(text)
            node.chars = len(node.text.strip())
            node.link_chars = node.chars * node.in_link
        elif (tag := tag.lower()) and tag not in _IMPLIED_TAGS:
            if is_end_tag and tag != "br":
                stack.close(tag)
            else:
                elements.append(stack.open(tag, attributes))
    for element in reversed(elements):
        has_box_children = any(child.is_box for child in element.children)
        element.is_box |= has_box_children
        element.adopt(
            list(_wrap_inline_children(element))
            if has_box_children
            else element.children
        )

    nodes, pending = [], elements[:1]
    while pending:
        nodes.append(pending.pop())
        pending += reversed(nodes[-1].children)
    return nodes


def path_to_body(node: Node | None) -> list[Node]:
    """Return the node followed by its ancestors, up to the body."""
    path = []
    while node is not None:
        path.append(node)
        node = node.parent
    return path


def _wrap_inline_children(element: Node) -> Iterator[Node]:
    """Wrap inline content between blocks in anonymous blocks, as a browser does."""
    for is_box, group in groupby(element.children, lambda child: child.is_box):
        group = list(group)
        if is_box:
            yield from group
        elif any(child.chars for child in group):
            wrapper = Node("", "", element).adopt(group)
            wrapper.is_box = wrapper.is_block = True
            yield wrapper
        else:
            yield from (child for child in group if child.tag)


class _OpenElementStack:
    """The stack of open elements, indexed by tag to avoid linear scans."""

    def __init__(self, body: Node):
        self._stack = [body]
        self._depths: dict[str, list[int]] = {}
        self._block_depths = [0]

    def add(self, tag: str, attributes: str) -> Node:
        node = Node(tag, attributes, self._stack[-1])
        node.parent.children.append(node)
        return node

    def open(self, tag: str, attributes: str) -> Node:
        if tag in _BLOCK_TAGS or tag == "hr":
            self._close_at(self._depth("p"))
        if tag in _IMPLICIT_CLOSE_RULES:
            close_depth, scope_depth = (
                max(map(self._depth, tags)) for tags in _IMPLICIT_CLOSE_RULES[tag]
            )
            self._close_at(close_depth if close_depth > scope_depth else 0)
        node = self.add(tag, attributes)
        is_self_closing = attributes.endswith("/") and not node.is_block and tag != "a"
        if tag not in _VOID_TAGS and not is_self_closing:
            self._depths.setdefault(tag, []).append(len(self._stack))
            if node.is_block:
                self._block_depths.append(len(self._stack))
            self._stack.append(node)
        return node

    def close(self, tag: str) -> None:
        """Close an element and its descendants, unless a formatting tag would close a block."""
        depth = self._depth(tag)
        if depth > self._block_depths[-1] or tag not in _FORMATTING_TAGS:
            self._close_at(depth)

    def _depth(self, tag: str) -> int:
        depths = self._depths.get(tag)
        return depths[-1] if depths else 0

    def _close_at(self, depth: int) -> None:
        while 0 < depth < len(self._stack):
            node = self._stack.pop()
            self._depths[node.tag].pop()
            if node.is_block:
                self._block_depths.pop()
