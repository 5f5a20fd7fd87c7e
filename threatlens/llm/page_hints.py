"""Markup heuristics that weight the density sums of a page's elements.

Text density cannot distinguish an article from a long notice or user comment, but class names and
ids often can. These are only hints: they lower a score, and enough text outweighs them. Only hidden
elements and those that the HTML standard excludes from the main content get a factor of 0.
"""

import re

from threatlens.llm.html_tree import HEADING_TAGS, Node, path_to_body

BOILERPLATE_FACTOR = 1 / 16
ARTICLE_BONUS = 2

# Elements and ARIA roles that are defined as something other than main content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object search select svg template "
    "video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search "
    "toolbar".split()
)

# Keywords matched against classes and ids. The ambiguous ones are also used for article sections.
_COMMENT_WORDS = frozenset("comment commentlist comments replies reply".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb "
    "breadcrumbs consent cookie cookies copyright dialog footer gdpr masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo sidebar signup sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
_AMBIGUOUS_WORDS = frozenset("discussion related share social".split())
_CONTENT_WORDS = frozenset("article content entry hentry main post story".split())
# A name containing one of these describes a topic or page state rather than the element's purpose.
_QUALIFIERS = frozenset(
    "category enabled free has layout no tag topic with without".split()
)

_MIN_PROSE_CHARS = 100

_NAMING_ATTRIBUTE_PATTERN = re.compile(
    r"""(?:^|[\s"'])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I
)
_WORD = re.compile(r"[A-Z]?[a-z]+[0-9]*+(?![a-z])|[A-Z]++(?![a-z])|[a-z0-9]+")
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden|aria-hidden=.?true", re.I
)


def apply_hints(nodes: list[Node]) -> Node | None:
    """Set the ``factor`` of each node and return the page's headline, if any."""
    body = nodes[0]
    nonempty_nodes = [node for node in nodes[1:] if node.chars]
    main = next(
        (
            node
            for node in nonempty_nodes
            if node.tag == "main" and not _is_hidden(node)
        ),
        None,
    )
    h1_nodes = [node for node in nonempty_nodes if node.tag == "h1"]
    landmarks = [
        *path_to_body(main),
        *path_to_body(max(h1_nodes, key=_parent_non_link_chars, default=None)),
    ]
    wrappers = {node for node in landmarks if 2 * node.chars > body.chars}

    in_article = set()
    in_code = set()
    weights = {body: 1.0}
    for node in nonempty_nodes:
        if node.tag in ("article", "main") or node.parent in in_article:
            in_article.add(node)
        if node.tag in ("pre", "code") or node.parent in in_code:
            in_code.add(node)
        if node.tag and node not in wrappers:
            node.factor = _markup_factor(
                node, body, node in in_article, node in in_code
            )
        weights[node] = weights[node.parent] * node.factor

    def rank_heading(heading: Node) -> tuple:
        return weights[heading], heading.tag == "h1", _parent_non_link_chars(heading)

    headings = (
        node for node in nonempty_nodes if node.tag in ("h1", "h2") and weights[node]
    )
    headline = max(headings, key=rank_heading, default=None)
    _penalize_unrelated_nodes(nonempty_nodes, headline)
    for path_node in path_to_body(main)[:-1]:
        for node in path_node.parent.children:
            node.factor *= 1 if node is path_node else BOILERPLATE_FACTOR
    return headline


def _parent_non_link_chars(heading: Node) -> int:
    return heading.parent.chars - heading.parent.link_chars


def _markup_factor(node: Node, body: Node, in_article: bool, in_code: bool) -> float:
    if (
        node.tag in _BOILERPLATE_TAGS
        or node.tag == "header"
        and not in_article
        or _is_hidden(node)
    ):
        return 0
    if node.tag == "form" and node.chars < 0.9 * body.chars:
        return BOILERPLATE_FACTOR
    if in_code or not node.attributes:
        return 1

    words, has_content_name = set(), False
    for attribute, names in _NAMING_ATTRIBUTE_PATTERN.findall(node.attributes):
        for name in names.strip("\"'").split():
            if attribute.lower() == "role" and name.lower() in _BOILERPLATE_ROLES:
                return 0
            tokens = {word.lower().rstrip("0123456789") for word in _WORD.findall(name)}
            is_anchor = (
                attribute.lower() == "id" and {node.tag, node.parent.tag} & HEADING_TAGS
            )
            has_content_name |= name.lower() in _CONTENT_WORDS
            if not is_anchor and tokens.isdisjoint(_QUALIFIERS):
                words |= tokens

    if words & _COMMENT_WORDS or words & _AMBIGUOUS_WORDS and _is_comment_thread(node):
        return _thread_factor(node)
    is_prose = node.chars >= _MIN_PROSE_CHARS and 4 * node.link_chars < node.chars
    is_site_header = (
        "header" in words and not in_article and words.isdisjoint(_CONTENT_WORDS)
    )
    is_boilerplate = words & _BOILERPLATE_WORDS and not (
        has_content_name and node.tag == "article"
    )
    is_content_section = is_prose or node.tag == "section" and not node.link_chars
    is_aside = words & _AMBIGUOUS_WORDS and not is_content_section
    return BOILERPLATE_FACTOR if is_boilerplate or is_site_header or is_aside else 1


def _is_hidden(node: Node) -> bool:
    if not node.attributes:
        return False
    tokens = _QUOTED.sub("", node.attributes).replace("=", " ").lower().split()
    return "hidden" in tokens or bool(_HIDDEN_PATTERN.search(node.attributes))


def _penalize_unrelated_nodes(nodes: list[Node], headline: Node | None) -> None:
    """Down-weight unlabeled comments and teasers outside the content that contains the headline.

    This covers comment threads and, if the main article is complete, other sections and articles.
    """
    path = path_to_body(headline)
    prose_ancestors = (
        node for node in path if node.chars - headline.chars >= _MIN_PROSE_CHARS
    )
    content_root = next((node for node in path if node.tag == "article"), None) or next(
        prose_ancestors, None
    )
    if content_root is None:
        return
    content_nodes = {content_root}
    for node in nodes:
        if node.parent in content_nodes:
            content_nodes.add(node)
    is_article = content_root.tag == "article"
    is_complete = is_article and sum(node.tag == "p" for node in content_nodes) > 2
    content_root.factor *= ARTICLE_BONUS if is_article else 1
    for node in set(nodes).difference(content_nodes, path):
        if (
            _is_comment_thread(node)
            or is_complete
            and node.tag in ("article", "section")
        ):
            node.factor = min(node.factor, _thread_factor(node))


def _is_comment_thread(node: Node) -> bool:
    """Return whether a node mostly consists of containers that start with an author or timestamp."""

    def is_post(child: Node) -> bool:
        parts = [part for part in child.children if part.chars]
        if child.tag not in ("div", "li", "article") or len(parts) < 2:
            return False
        begins_with_prose = parts[0].tag in HEADING_TAGS | {"p"} or parts[0].text
        return not begins_with_prose and parts[0].chars < _MIN_PROSE_CHARS

    posts = list(filter(is_post, node.children)) if node.tags >= 4 else []
    return len(posts) >= 2 and sum(post.chars for post in posts) > 0.75 * node.chars


def _thread_factor(node: Node) -> float:
    """Divide the boilerplate factor by the tag count, since a thread can be arbitrarily long."""
    return BOILERPLATE_FACTOR / max(node.tags, 1)
