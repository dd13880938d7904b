"""Parse HTML pages into block trees and align them with simple tree matching (Yang, 1991)."""

import re
from collections import defaultdict, deque
from collections.abc import Iterator
from html import unescape

# Elements that the HTML standard defines as inline, void (no end tag), or not rendered as text.
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd mark nobr picture q "
    "ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS_PATTERN = (
    "script|style|title|textarea|noscript|template|iframe|svg|select"
)
# Optional end tags. Maps a start tag to (tags it implicitly closes, containers limiting the scope).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu", "table")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr", "td", "th"), ("table",)),
}
# Consecutive siblings with the same label reuse the last node once these limits are reached, so a
# long article or table has the same tree structure as a short one.
_RUN_LENGTHS = {"p": 1, "li": 1, "tr": 6, "td": 6}
_LONGEST_RUN = 24
# Deeper elements are flattened into their ancestor at this depth.
_MAX_DEPTH = 100

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_PATTERN = re.compile(
    rf"<(?:({_SKIPPED_TAGS_PATTERN})(?=[\s/>]){_ATTRIBUTE_LIST_PATTERN}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>?"
    r"|!--.*?(?:-->|\Z)|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Inline elements with these names are excluded from the text of the enclosing block.
_AD_OR_HIDDEN_NAME_PATTERN = re.compile(
    r"\b(?:ads?|advert\w*|sponsor\w*|promo|hidden)\b"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Node:
    """A block element. Its `label` is the tag followed by its class, id and role, minus digits."""

    __slots__ = ("tag", "label", "parent", "children")

    def __init__(self, label: str, parent: "Node | None" = None):
        self.tag = label.partition(" ")[0]
        self.label = label
        self.parent, self.children = parent, []
        if parent:
            parent.children.append(self)

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack += reversed(node.children)


# A text block: (node, text, number of characters inside links).
Block = tuple[Node, str, int]


class Page:
    """A parsed page with a `root` node and text `blocks` in document order.

    The parser tolerates missing and unmatched end tags, decodes character references and collapses
    whitespace.
    """

    def __init__(self, html: str):
        self.root, self.blocks = Node("page"), []
        self._open = [self.root]
        self._pieces = []
        self._n_linked = 0
        self._in_link, self._muted = False, []
        parts = _MARKUP_PATTERN.split(html)
        self._pieces.append(parts[0])
        for closing, tag, attributes, text in zip(
            *(parts[group::5] for group in (2, 3, 4, 5))
        ):
            if tag:
                tag = tag.lower()
                if tag in _INLINE_TAGS:
                    self._inline(tag, attributes, closing)
                elif closing:
                    self._close(tag)
                else:
                    self._start(tag, attributes)
            if text and not self._muted:
                self._pieces.append(text)
                self._n_linked += len(text) * self._in_link
        self._end_block()

    def _inline(self, tag: str, attributes: str, closing: str) -> None:
        if tag == "a":
            self._in_link = not closing and "href" in attributes.lower()
        if closing:
            if tag in self._muted:
                self._muted.pop()
        elif self._muted:
            self._muted += [tag] * (tag in self._muted)
        elif (
            tag not in _VOID_TAGS
            and attributes
            and _AD_OR_HIDDEN_NAME_PATTERN.search(_build_node_label(tag, attributes))
        ):
            self._muted.append(tag)

    def _end_block(self) -> None:
        self._muted.clear()
        if self._pieces:
            if text := " ".join("".join(map(unescape, self._pieces)).split()):
                self.blocks.append(
                    (self._open[-1], text, min(self._n_linked, len(text)))
                )
            self._pieces, self._n_linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        self._end_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if self._open[-1].tag == "p":
            self._open.pop()
        if tag in _IMPLIED_END_TAGS:
            self._end_within(*_IMPLIED_END_TAGS[tag])
        if len(self._open) < _MAX_DEPTH:
            parent = self._open[-1]
            label = _build_node_label(tag, attributes) if attributes else tag
            max_run = _RUN_LENGTHS.get(tag, _LONGEST_RUN)
            run = [node for node in parent.children[-max_run:] if node.label == label]
            self._open.append(run[-1] if len(run) == max_run else Node(label, parent))

    def _end_within(
        self, tags_to_close: tuple[str, ...], containers: tuple[str, ...]
    ) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in containers:
                return
            if self._open[depth].tag in tags_to_close:
                del self._open[depth:]

    def _close(self, tag: str) -> None:
        self._end_block()
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                del self._open[depth:]
                return


def _build_node_label(tag: str, attributes: str) -> str:
    parsed = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(parsed.get(name, "") for name in ("class", "id", "role")).split()
    is_hidden = "hidden" in parsed or parsed.get("aria-hidden") == "true"
    if is_hidden or _HIDDEN_STYLE_PATTERN.search(parsed.get("style", "")):
        names.append("hidden")
    return " ".join(
        [
            tag,
            *filter(
                None, ("-".join(_NAME_TOKEN_PATTERN.findall(n)).lower() for n in names)
            ),
        ]
    )


def match_trees(left: Node, right: Node) -> list[tuple[Node, Node]]:
    """Return a maximum matching of same-label nodes that preserves ancestry and sibling order."""
    left_children = left.children
    right_children = right.children
    pairs = [(left, right)]
    # A common prefix of leaves is always part of some maximum matching.
    prefix_len = 0
    for a, b in zip(left_children, right_children):
        if a.label != b.label or a.children or b.children:
            break
        prefix_len += 1
    pairs += zip(left_children[:prefix_len], right_children)
    left_children = left_children[prefix_len:]
    right_children = right_children[prefix_len:]

    # best[j] is (size, linked list of subtree matchings) for the first j right children.
    best = [(0, None)] * (len(right_children) + 1)
    for a in left_children if right_children else ():
        diagonal = best[0]
        for j, b in enumerate(right_children, 1):
            above = best[j]
            choice = above if above[0] >= best[j - 1][0] else best[j - 1]
            if (
                a.label == b.label
                and diagonal[0] + len(subtree_pairs := match_trees(a, b)) > choice[0]
            ):
                choice = (
                    diagonal[0] + len(subtree_pairs),
                    (subtree_pairs, diagonal[1]),
                )
            diagonal, best[j] = above, choice
    backpointer = best[-1][1]
    while backpointer:
        subtree_pairs, backpointer = backpointer
        pairs += subtree_pairs
    return pairs


def merge_into_skeleton(
    skeleton: Node, tree: Node, max_nodes: int, max_width: int
) -> dict[Node, Node]:
    """Merge a tree into the skeleton in place and return a mapping from its nodes to their slots.

    The skeleton grows breadth-first up to `max_nodes` nodes. Slots sharing a label path have at
    most `max_width` children in total, which bounds the steps per node when aligning a page.
    When a limit is reached, nodes in the middle of a list are left unmapped, because the page
    template comes before and after them.
    """
    node_to_slot = dict(match_trees(tree, skeleton))
    capacity = max_nodes - sum(1 for _ in skeleton.walk())
    queue = deque([([skeleton], [tree])])
    while queue:
        slots, nodes = queue.popleft()
        unmatched = [
            child for child in _collect_children(nodes) if child not in node_to_slot
        ]
        n_added = min(
            len(unmatched), capacity, max_width - len(_collect_children(slots))
        )
        added = {
            *unmatched[: n_added - n_added // 2],
            *unmatched[len(unmatched) - n_added // 2 :],
        }
        capacity -= n_added
        for node in nodes:
            _insert_child_slots(node, added, node_to_slot)

        children_by_label = defaultdict(list)
        for child in filter(node_to_slot.get, _collect_children(nodes)):
            children_by_label[child.label].append(child)
        for label, children in children_by_label.items():
            queue.append(
                (
                    [slot for slot in _collect_children(slots) if slot.label == label],
                    children,
                )
            )
    return node_to_slot


def _collect_children(nodes: list[Node]) -> list[Node]:
    return [child for node in nodes for child in node.children]


def _insert_child_slots(
    node: Node, added: set[Node], node_to_slot: dict[Node, Node]
) -> None:
    """Insert a slot for each child in `added`, after the slot of its previous mapped sibling."""
    siblings = node_to_slot[node].children
    position = 0
    for child in node.children:
        if child in added:
            node_to_slot[child] = Node(child.label, node_to_slot[node])
            siblings.insert(position, siblings.pop())
        if child in node_to_slot:
            position = siblings.index(node_to_slot[child], position) + 1
