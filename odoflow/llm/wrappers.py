"""Wrapper induction: learn a layout's shared DOM skeleton, constant text and variable regions."""

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import xxhash

from odoflow.llm.dom import Block, Node, Page, match_trees, merge_into_skeleton

# Cap the skeleton's size and width to bound the cost of tree alignment. Constants are identified
# by label path, so they are still detected in nodes that have no slot.
MAX_SLOTS, MAX_WIDTH = 2000, 128
_NO_SLOT = -1

# Tags, and keywords in class, id and role attributes, that conventionally indicate boilerplate.
_BOILERPLATE_TAGS = {
    "nav",
    "header",
    "aside",
    "footer",
    "form",
    "button",
    "dialog",
    "menu",
}
_BOILERPLATE_NAME_PATTERN = re.compile(
    r" (?!(?:has|with|no|tag|category)-)(?:[a-z]+-)*"
    r"(?:ad|advert|advertisement|advertising|sponsor|sponsored|promo|banner|cookie|consent|gdpr"
    r"|notice|alert|popup|modal|dialog|newsletter|subscribe|signup|share|sharing|social|related"
    r"|recommended|comment|reply|replie|discussion|sidebar|aside|widget|complementary|menu|nav"
    r"|navbar|navigation|breadcrumb|pagination|header|masthead|topbar|footer|contentinfo|hidden"
    r"|disqus|respond|kommentare|commentaire|comentario|werbung|publicidad)s?\b"
)
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(\d+ |readers?'? )?(comments?|replies|responses|related (articles|links|posts|stories)"
    r"|advertisement|sponsored( links)?|leave a (comment|reply))[ :(\d)]*",
    re.IGNORECASE,
)
_ARTICLE_PATTERN = re.compile(r"(^| )article( |$)")
_MAIN_PATTERN = re.compile(r"(^| )main( |$)")
# Tags that occur within body text and are never an article's container on their own.
_PROSE_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption".split()
)
# Weight multiplier for content that contains the headline or is marked up as the article.
_MARK_WEIGHT = 4


def text_key(text: str, path: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(errors="replace"), path) >> 1


def layout_key(page: Page) -> int:
    """Hash the page's layout structure, ignoring its article content."""
    nodes, hashes = list(page.root.walk()), {}
    content_roots = [node.parent for node in nodes if node.tag == "h1"]
    content_roots += [node for node in nodes if node.tag in ("article", "main")]
    ancestors = {
        ancestor
        for node in content_roots
        for ancestor in _iter_self_and_ancestors(node.parent)
    }
    for node in reversed(nodes):
        has_paragraphs = any(child.tag == "p" for child in node.children)
        if (
            node.tag == "article"
            or has_paragraphs
            and node.parent
            and node not in ancestors
        ):
            child_hashes = None
        else:
            child_hashes = [
                *dict.fromkeys(
                    hashes[n] for n in node.children if n.tag not in _PROSE_TAGS
                )
            ]
        hashes[node] = text_key(f"{node.label} {child_hashes}")
    return hashes[page.root]


class Outline:
    """A page's structure without its text. Blocks are (node, text key, non-link character count).

    The key hashes the text and its label path. Boilerplate blocks have a character count of zero.
    """

    def __init__(self, encoded: str):
        nodes, blocks = json.loads(encoded)
        nodes = _build_tree(nodes)
        self.root = nodes[0]
        self.blocks = [(nodes[i], key, n_chars) for i, key, n_chars in blocks]

    @staticmethod
    def encode(page: Page) -> str:
        paths = _hash_label_paths(page.root)
        boilerplate = _find_boilerplate_nodes(page)
        node_ids = {node: i for i, node in enumerate(paths)}
        nodes = [(node.label, node_ids.get(node.parent)) for node in node_ids]
        blocks = [
            (
                node_ids[node],
                text_key(text, paths[node]),
                0 if node in boilerplate else len(text) - n,
            )
            for node, text, n in page.blocks
        ]
        return json.dumps([nodes, blocks], separators=(",", ":"))


def induce_skeleton(pages: list[Page] | list[Outline]) -> list[dict]:
    """Merge sample pages' trees into slots: `label`, `parent` and `texts` (recurring text keys)."""
    skeleton = Node("page")
    page_counts = defaultdict(Counter)
    alignments = [
        merge_into_skeleton(skeleton, page.root, MAX_SLOTS, MAX_WIDTH) for page in pages
    ]
    for page, node_to_slot in zip(pages, map(_merge_paragraph_slots, alignments)):
        for slot, key in {
            (node_to_slot.get(node), text) for node, text, _ in page.blocks
        }:
            page_counts[slot][key] += 1
    slot_ids = {slot: i for i, slot in enumerate(skeleton.walk())}
    return [
        {
            "label": slot.label,
            "parent": slot_ids.get(slot.parent),
            "texts": sorted(
                key for key, n_pages in page_counts[slot].items() if n_pages > 1
            ),
        }
        for slot in slot_ids
    ]


class Template(NamedTuple):
    """Text keys of a layout's `constants` and of the constants `shared` with other layouts.

    `layout_prose` and `host_prose` are the mean character counts per page, excluding those
    constants, for the layout and the host respectively.
    """

    constants: Sequence[int] = ()
    shared: Sequence[int] = ()
    layout_prose: float = 0
    host_prose: float = 0


class Wrapper:
    """A content extractor built from a layout's skeleton.

    Optionally uses each slot's mean variable text length (`prose`) and the layout's `Template`.
    """

    def __init__(
        self,
        slots: list[dict] | None,
        profile: list[dict] | None = None,
        template: dict | None = None,
    ):
        nodes = _build_tree([(slot["label"], slot["parent"]) for slot in slots or ()])
        self.root = nodes[0] if nodes else None
        self.numbers = {node: i for i, node in enumerate(nodes)}
        self.prose = {entry["slot"]: entry["prose"] for entry in profile or ()}
        constants, shared, layout_prose, host_prose = Template(**template or {})
        self.templates = [(set(constants), layout_prose), (set(shared), host_prose)]

    def slots_of(self, page: Page | Outline) -> dict[Node, int]:
        node_to_slot = (
            _merge_paragraph_slots(dict(match_trees(page.root, self.root)))
            if self.root
            else {}
        )
        return {node: self.numbers[slot] for node, slot in node_to_slot.items()}

    def observe(self, page: Outline) -> Counter:
        """Count a page's characters by slot, label path and text key."""
        slots = self.slots_of(page)
        paths = _hash_label_paths(page.root)
        char_counts = Counter()
        for node, key, n_chars in page.blocks:
            char_counts[slots.get(node, _NO_SLOT), paths[node], key] += n_chars
        return char_counts

    def main_text(self, page: Page) -> str:
        """Extract non-template text from the region where the layout's pages have the most text."""
        slots = self.slots_of(page)
        paths = _hash_label_paths(page.root)
        boilerplate = _find_boilerplate_nodes(page)
        blocks = [block for block in page.blocks if block[0] not in boilerplate]
        keys = [text_key(text, paths[node]) for node, text, _ in blocks]
        # If the layout only repeats one article, still remove the text shared with other layouts.
        for constants, mean_prose_chars in self.templates:
            variable_blocks = [
                block for block, key in zip(blocks, keys) if key not in constants
            ]
            if not _is_duplicated_article(blocks, variable_blocks, mean_prose_chars):
                blocks = variable_blocks
                break

        prose_chars, link_chars = Counter(), Counter()
        for node, text, n_link_chars in blocks:
            prose_chars[node] += len(text) - n_link_chars
            link_chars[node] += n_link_chars
        nodes_per_slot = Counter(map(slots.get, prose_chars))
        mean_chars = {
            slot: self.prose[slot] / n
            for slot, n in nodes_per_slot.items()
            if slot in self.prose
        }
        weights = {
            node: n + mean_chars.get(slots.get(node), n)
            for node, n in prose_chars.items()
        }
        region = _find_content_region(
            weights, _find_paragraph_divs(Counter(node for node, _, _ in blocks))
        )
        return " ".join(
            text
            for node, text, _ in blocks
            if node in region
            and not _is_menu(node, prose_chars[node], link_chars[node])
        )


def _is_duplicated_article(
    blocks: list[Block], variable_blocks: list[Block], mean_prose_chars: float
) -> bool:
    """Check whether the constant text is an article duplicated across URLs, not a template."""
    is_mostly_constant = 8 * mean_prose_chars < _count_non_link_chars(
        blocks
    ) - _count_non_link_chars(variable_blocks)
    return is_mostly_constant or 3 * _count_non_link_chars(
        _filter_article_blocks(variable_blocks)
    ) < _count_non_link_chars(_filter_article_blocks(blocks))


def _build_tree(node_specs: Sequence[tuple[str, int | None]]) -> list[Node]:
    """Build nodes from (label, parent index) pairs, with the root first."""
    nodes = []
    for label, parent_index in node_specs:
        nodes.append(Node(label, nodes[parent_index] if nodes else None))
    return nodes


def _hash_label_paths(root: Node) -> dict[Node, int]:
    """Hash the label path from the root to each node, in document order."""
    paths = {}
    for node in root.walk():
        paths[node] = text_key(node.label, paths.get(node.parent, 0))
    return paths


def _merge_paragraph_slots(places: dict[Node, Node]) -> dict[Node, Node]:
    """Map sibling paragraphs with the same label to one slot, as positions vary by article."""
    merged = dict(places)
    for node, slot in places.items():
        first_slots = {
            child.label: child for child in reversed(slot.children) if child.tag == "p"
        }
        merged |= {
            child: first_slots[child.label]
            for child in node.children
            if child.label in first_slots
        }
    return merged


def _find_closest_ancestor(node: Node, pattern: re.Pattern) -> Node | None:
    return next(
        (
            ancestor
            for ancestor in _iter_self_and_ancestors(node)
            if pattern.search(ancestor.label)
        ),
        None,
    )


def _filter_article_blocks(blocks: list[Block]) -> list[Block]:
    article_nodes = {
        node
        for node in {node for node, _, _ in blocks}
        if _find_closest_ancestor(node, _ARTICLE_PATTERN)
    }
    return [block for block in blocks if block[0] in article_nodes]


def _count_non_link_chars(blocks: list[Block]) -> int:
    return sum(len(text) - n_link_chars for _, text, n_link_chars in blocks)


def _iter_self_and_ancestors(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent


def _find_boilerplate_nodes(page: Page) -> set[Node]:
    """Return nodes marked up as menus, ads or other boilerplate, along with their descendants.

    Markers on the article's ancestors, such as `layout-sidebar`, only describe the layout and are
    ignored.
    """
    nodes = list(page.root.walk())
    boilerplate = {
        node
        for node in nodes
        if node.tag in _BOILERPLATE_TAGS
        or " " in node.label
        and _BOILERPLATE_NAME_PATTERN.search(node.label)
    }
    for node, text, _ in page.blocks:
        starts_section = (
            node.parent and node.parent.parent and node.parent.children[0] is node
        )
        if (
            starts_section
            and node.tag in ("h2", "h3", "h4")
            and _BOILERPLATE_HEADING_PATTERN.fullmatch(text)
        ):
            boilerplate.add(node.parent)
    headlines = [node for node in nodes if node.tag == "h1"]
    landmarks = chain(
        (node for node in headlines if _find_closest_ancestor(node, _ARTICLE_PATTERN)),
        (node for node in nodes if node.tag == "main"),
        _filter_layout_wrapped_nodes(
            [node for node in nodes if node.tag in ("h1", "article")],
            nodes,
            boilerplate,
        ),
    )
    landmark = next(landmarks, None)
    boilerplate -= set(_iter_self_and_ancestors(landmark))
    for node in nodes:
        if node.parent in boilerplate:
            boilerplate.add(node)
    return boilerplate


def _filter_layout_wrapped_nodes(
    candidates: list[Node], nodes: list[Node], boilerplate: set[Node]
) -> Iterator[Node]:
    """Yield candidates whose only boilerplate ancestor is really a layout container.

    A layout container holds all paragraphs that are not inside another boilerplate node.
    """
    paragraph_markers = [
        boilerplate.intersection(_iter_self_and_ancestors(node))
        for node in nodes
        if node.tag == "p"
    ]
    if all(paragraph_markers):
        containers = {
            marker
            for markers in paragraph_markers
            if len(markers) == 1
            for marker in markers
        }
        for node in candidates:
            markers = boilerplate.intersection(_iter_self_and_ancestors(node))
            if len(markers) == 1 and markers <= containers:
                yield node


def _find_paragraph_divs(block_counts: Counter) -> set[Node]:
    """Find `div`s used as paragraphs: those with one block and a similar or `h1` sibling."""
    subtree_counts = Counter()
    for node, n in block_counts.items():
        for ancestor in _iter_self_and_ancestors(node):
            subtree_counts[ancestor] += n
    divs = [node for node, n in subtree_counts.items() if n == 1 and node.tag == "div"]
    divs = [node for node in divs if node.parent.parent]
    sibling_counts = Counter((node.parent, node.label) for node in divs)
    headline_parents = {node.parent for node in block_counts if node.tag == "h1"}
    return {
        node
        for node in divs
        if sibling_counts[node.parent, node.label] > 1
        or node.parent in headline_parents
    }


def _find_content_region(
    weights: dict[Node, float], paragraph_divs: set[Node]
) -> set[Node]:
    """Find the article's nodes, starting from the container with the highest paragraph weight."""
    scores, headline_containers = Counter(), set()
    for node, weight in weights.items():
        container = next(
            n
            for n in _iter_self_and_ancestors(node)
            if n.tag not in _PROSE_TAGS and n not in paragraph_divs
        )
        scores[container] += weight
        if node.tag == "h1":
            headline_containers.add(container)
    for container in headline_containers:
        scores[container] *= _MARK_WEIGHT
    if not scores:
        return set()

    # Prefer the page's `article` and `main` landmarks, unless they only wrap a list of teasers.
    best = max(scores, key=scores.get)
    for pattern in (_ARTICLE_PATTERN, _MAIN_PATTERN):
        landmarks = {
            container: landmark
            for container in scores
            if (landmark := _find_closest_ancestor(container, pattern))
        }
        if not landmarks:
            continue
        candidate = max(landmarks, key=scores.get)
        nodes = set(landmarks[candidate].walk())
        is_unique = len(set(landmarks.values())) == 1
        if (
            is_unique
            or nodes & headline_containers
            or _MARK_WEIGHT * scores[candidate] >= scores[best]
        ):
            if (
                pattern is _ARTICLE_PATTERN
                or landmarks[candidate] in headline_containers
            ):
                return nodes
            best = candidate

    # An element with sibling paragraphs is only part of the article, so expand to its parent.
    while (parent := best.parent) and parent.parent:
        if not any(node.tag == "p" and node in weights for node in parent.children):
            break
        best = parent
    sections = [best]
    if best.parent and (
        best.label not in ("div", "td") or best.parent in headline_containers
    ):
        sections = [node for node in best.parent.children if node.label == best.label]
    nodes = {node for section in sections for node in section.walk()}
    headlines = [node for node in weights if node.tag == "h1"]
    return nodes if nodes.intersection(headlines) else nodes.union(headlines[-1:])


def _is_menu(node: Node, n_prose_chars: int, n_link_chars: int) -> bool:
    return node.tag in ("li", "div") and n_link_chars > 2 * n_prose_chars
