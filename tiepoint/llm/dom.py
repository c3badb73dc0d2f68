"""Parse HTML into a tree of block elements, with each span of visible text as a leaf node."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Content hints derived from an element's markup: no hint, main content by tag or role, likely content by class name
# or id, and boilerplate.
PLAIN, LANDMARK, NAMED_CONTENT, FURNITURE = range(4)

# Standard HTML elements, grouped by how they render text.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SUBHEADING_TAGS = HEADING_TAGS - {"h1"}
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr "
    "ul".split()
)
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Open elements that a start tag implicitly closes, in addition to paragraphs and headings.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, roles and class or id tokens that commonly indicate boilerplate or content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog discussion footer header login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply search share sharing "
    "side sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
CONTENT_WORDS = frozenset("article content entry main post story".split())
# Common subheadings of comment and related-article sections, in English, German, French and Spanish.
BOILERPLATE_HEADINGS = frozenset(
    "comment, comments, reader comments, leave a comment, leave a reply, related articles, related posts, "
    "kommentar, kommentare, leserkommentare, ähnliche artikel, "
    "commentaire, commentaires, laisser un commentaire, articles similaires, "
    "comentario, comentarios, deja un comentario, artículos relacionados".split(", ")
)

# Matches the count in "3 comments" or "Comments (3)", or a trailing colon.
HEADING_COUNT_PATTERN = re.compile(r"^\d+ | ?\(\d+\)$| ?:$")
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifiers such as "has-sidebar" describe the surrounding layout, not the element itself.
LAYOUT_MODIFIER_PATTERN = re.compile(r"\b(has|no|with|without)[-_]\S+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python raises an error when parsing an integer with thousands of digits. No valid code point is that long.
OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


class Node(NamedTuple):
    """An element or a ``text`` leaf. ``linked`` counts the characters inside links. Parents precede children."""

    parent: int
    depth: int
    tag: str
    hint: int = PLAIN
    text: str = ""
    linked: int = 0


def parse(html: str | None) -> list[Node]:
    """Parse HTML into nodes in document order under one root, repairing malformed markup roughly as browsers do."""
    builder = _TreeBuilder()
    builder.feed(OVERSIZED_CHARREF_PATTERN.sub("�", html or ""))
    builder.close()
    builder.end_text()
    return _remove_wrappers(_mark_boilerplate_sections(builder.nodes))


def _mark_boilerplate_sections(nodes: list[Node]) -> list[Node]:
    """Mark sections under subheadings such as "3 comments" as boilerplate.

    A section spans the subheading and its siblings up to the next heading of the same or higher level.
    """
    boilerplate_heading_indices = {
        node.parent
        for node in nodes
        if node.tag in SUBHEADING_TAGS
        and HEADING_COUNT_PATTERN.sub("", node.text.lower()) in BOILERPLATE_HEADINGS
    }
    if not boilerplate_heading_indices:
        return nodes
    marked_nodes, section_tag_by_parent = [], {}
    for index, node in enumerate(nodes):
        if node.tag in HEADING_TAGS and node.tag <= section_tag_by_parent.get(
            node.parent, ""
        ):
            del section_tag_by_parent[node.parent]
        if index in boilerplate_heading_indices:
            section_tag_by_parent.setdefault(node.parent, node.tag)
        marked_nodes.append(
            node._replace(hint=FURNITURE)
            if node.parent in section_tag_by_parent
            else node
        )
    return marked_nodes


def _remove_wrappers(nodes: list[Node]) -> list[Node]:
    """Remove ``PLAIN`` elements that are empty or wrap a single element, since their number carries no signal."""
    child_counts = Counter(node.parent for node in nodes)
    text_parents = {node.parent for node in nodes if node.text}
    retained_nodes, index_map = nodes[:1], [0]
    for index, node in enumerate(nodes[1:], 1):
        parent = index_map[node.parent]
        if (
            node.text
            or node.hint != PLAIN
            or index in text_parents
            or child_counts[index] > 1
        ):
            retained_nodes.append(
                Node(parent, retained_nodes[parent].depth + 1, *node[2:])
            )
            parent = len(retained_nodes) - 1
        index_map.append(parent)
    return retained_nodes


class _OpenElement(NamedTuple):
    tag: str
    block: int
    in_link: bool
    unseen: bool


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node(-1, 0, "")]
        self.open = [_OpenElement("", 0, False, False)]
        self.open_tags = Counter()
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag == "br":
            self.handle_data(" ")
        is_block = tag in BLOCK_TAGS and not any(
            self.open_tags[name] for name in ("button", "noscript", "template", "svg")
        )
        if is_block:
            self.end_text()
            while (
                (open_tag := self.nodes[self.open[-1].block].tag) == "p"
                or open_tag in HEADING_TAGS
                or open_tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                self.handle_endtag(open_tag)
        if tag in VOID:
            return
        attribute_map = {name: value or "" for name, value in attributes}
        _, block_index, in_link, parent_hidden = self.open[-1]
        if is_block:
            self.nodes.append(
                Node(
                    block_index,
                    self.nodes[block_index].depth + 1,
                    tag,
                    _get_content_hint(tag, attribute_map),
                )
            )
            block_index = len(self.nodes) - 1
        is_hidden = (
            tag in NON_TEXT_TAGS
            or "hidden" in attribute_map
            or (
                "style" in attribute_map
                and HIDDEN_STYLE_PATTERN.search(attribute_map["style"])
            )
        )
        self.open.append(
            _OpenElement(
                tag,
                block_index,
                in_link or (tag == "a" and "href" in attribute_map),
                parent_hidden or bool(is_hidden),
            )
        )
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS and not self.open[-1].unseen:
            self.end_text()
        closed_tag = None
        while self.open_tags[tag] and closed_tag != tag:
            if self.open[-1].block != self.open[-2].block:
                if tag not in BLOCK_TAGS and tag not in NON_TEXT_TAGS:
                    return
                self.end_text()
            closed_tag = self.open.pop().tag
            self.open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self.open[-1].unseen:
            self.text.append(data)
            self.linked += len(data.strip()) * self.open[-1].in_link

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        return self.parse_bogus_comment(start, report)

    def end_text(self) -> None:
        """Flush the text buffered since the last block boundary into a leaf node."""
        if text := " ".join("".join(self.text).split()):
            block_index = self.open[-1].block
            parent = self.nodes[block_index]
            self.nodes.append(
                Node(
                    block_index,
                    parent.depth + 1,
                    parent.tag,
                    PLAIN,
                    text,
                    min(self.linked, len(text)),
                )
            )
        self.text, self.linked = [], 0


def _get_content_hint(tag: str, attributes: dict[str, str]) -> int:
    attribute_text = " ".join(
        attributes[name] for name in ("class", "id", "role") if name in attributes
    )
    tokens = {
        token.lower()
        for token in NAME_TOKEN_PATTERN.findall(
            LAYOUT_MODIFIER_PATTERN.sub("", attribute_text)
        )
    }
    if tag in BOILERPLATE_TAGS or tokens & BOILERPLATE_WORDS:
        return FURNITURE
    if tag in ("article", "main") or attributes.get("role") in ("article", "main"):
        return LANDMARK
    return NAMED_CONTENT if tokens & CONTENT_WORDS else PLAIN
