"""Vectorized DOM node features, computed over a batch of pages with nodes in document order."""

import re
from collections.abc import Sequence
from itertools import chain

import numpy as np

from ludorec.llm.html.dom import Node, Role

# Keywords and symbols typical of short boilerplate text in English, German, French and Spanish.
BOILERPLATE_PATTERN = re.compile(
    r"©|\||advert|anzeige|comment|cookie|kommentar|log in|newsletter|privacy|publici[dt]|related"
    r"|reply|rights reserved|share|sign up|sponsor|subscribe|werbung"
)
MAX_BOILERPLATE_LENGTH = 250
PROSE_CHARACTERS = 80
# When several elements contain a title, an article wrapper must exceed this share of the page text.
WRAPPER_SHARE = 0.25

Feature = tuple[np.ndarray, int]


class DomTrees:
    """DOM trees of several pages as flat arrays. The subtree of node ``i`` is ``[i, end[i])``."""

    def __init__(self, pages: Sequence[list[Node]]):
        parents, roles, self.texts, link_ratios, labels = zip(
            *chain.from_iterable(pages)
        )
        sizes = np.array(list(map(len, pages)))
        self.roots = np.cumsum(sizes) - sizes
        self.root = np.repeat(self.roots, sizes)
        self.parent = self.root + parents
        self.roles = np.array(roles)
        self.annotated_main = np.array(labels)
        self.chars = np.array(list(map(len, self.texts)))
        self.link_chars = np.rint(self.chars * link_ratios).astype(int)
        self.index = np.arange(len(self.parent))
        ends = (self.index + 1).tolist()
        parent_indices = self.parent.tolist()
        for node in reversed(range(len(ends))):
            ends[parent_indices[node]] = max(ends[parent_indices[node]], ends[node])
        self.end = np.array(ends)

    def within(self, values: Sequence[int]) -> np.ndarray:
        """Sum integer values over each node's subtree."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def before(self, values: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sum of integer values within each page."""
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[self.root]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self matching ``mask``, or else the root."""
        ancestors = np.where(mask, self.index, self.parent)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors

    def depth(self) -> np.ndarray:
        """Return the number of ancestors of each node."""
        return self.index - np.cumsum(np.bincount(self.end))[:-1]

    def has(self, roles: Role) -> np.ndarray:
        """Return a mask of the nodes that have any of the given roles."""
        return self.roles & int(roles) > 0


def node_features(trees: DomTrees) -> tuple[np.ndarray, list[int]]:
    """Return a feature row per node and each feature's direction (1 for main text, -1 against)."""
    columns, directions = zip(*_build_features(trees))
    return np.array(columns, np.float32).T, list(directions)


def _build_features(trees: DomTrees) -> list[Feature]:
    parent = trees.parent
    root = trees.root
    is_text = trees.chars > 0
    node_plain_chars = trees.chars - trees.link_chars
    is_title = trees.has(Role.TITLE)
    chars, plain_chars, n_blocks = map(
        trees.within, (trees.chars, node_plain_chars, is_text)
    )
    link_density = 1 - _ratio(plain_chars, chars)
    page_share = _ratio(plain_chars, plain_chars[root])
    has_title = trees.within(is_title) > 0
    n_children = np.bincount(parent, minlength=len(parent))
    n_punctuated = trees.within(
        [text.endswith((".", "!", "?", "。")) for text in trees.texts]
    )
    boilerplate_share = _ratio(
        trees.within(list(map(_is_boilerplate, trees.texts))), n_blocks
    )
    n_prose = trees.within(node_plain_chars >= PROSE_CHARACTERS)
    paragraph_chars = trees.within(node_plain_chars * trees.has(Role.PARAGRAPH)[parent])
    element = np.where(is_text, parent, trees.index)

    # Skip pure wrappers: use the nearest ancestor that also has other text, and the next one up.
    is_branching = np.bincount(parent, n_blocks > 0, len(parent)) > 1
    container = trees.nearest(is_branching)[parent]
    direct_chars = np.bincount(container, node_plain_chars, len(parent))
    # Find the smallest subtrees that contain both a title and prose.
    has_titled_prose = has_title & (n_prose > 0) & (n_blocks > 1)
    titled_ancestor = trees.nearest(
        has_titled_prose & (trees.within(has_titled_prose) == 1)
    )

    features = [
        (is_text, 0),
        (trees.depth(), 0),
        (n_blocks, 0),
        (plain_chars, 1),
        (page_share, 1),
        (link_density, -1),
        (_ratio(chars, trees.end - trees.index), 1),
        (_ratio(n_punctuated, n_blocks), 0),
        (boilerplate_share, -1),
        (has_title, 1),
        (trees.before(is_title) > 0, 0),
        (has_title[root], 0),
        ((titled_ancestor != root) * (1 - link_density[titled_ancestor]), 1),
        (_ratio(trees.before(node_plain_chars), plain_chars[root]), 0),
        (n_children[parent], 0),
        (_ratio(plain_chars, plain_chars[container]), 0),
        *(
            (trees.has(role)[element], 0)
            for role in (Role.PARAGRAPH, Role.HEADING, Role.ITEM)
        ),
        (is_title[element], 1),
    ]
    for ancestor in (container, container[container]):
        features += [
            (page_share[ancestor], 0),
            (link_density[ancestor], -1),
            (has_title[ancestor], 0),
            (_ratio(direct_chars, plain_chars[root])[ancestor], 0),
            (_ratio(paragraph_chars, plain_chars)[ancestor], 0),
            (_ratio(n_prose, n_blocks)[ancestor], 0),
            (boilerplate_share[ancestor], -1),
        ]
    return features + _ancestor_features(trees, page_share, has_title)


def _ancestor_features(
    trees: DomTrees, page_share: np.ndarray, has_title: np.ndarray
) -> list[Feature]:
    """Build ancestor role features. An element enclosing the title is a wrapper regardless of role."""
    root, features = trees.root, []
    n_titles = trees.within(trees.has(Role.TITLE))
    is_wrapper = has_title & (
        (n_titles == n_titles[root]) | (page_share > WRAPPER_SHARE)
    )
    for role, direction in ((Role.CLUTTER, -1), (Role.FORM, -1), (Role.HEADER, -1)):
        ancestor = trees.nearest(trees.has(role) & ~is_wrapper)
        features += [
            (ancestor != root, direction),
            (1 - page_share[ancestor], direction),
        ]
    features.append((trees.nearest(trees.has(Role.HEADER)) != root, -1))
    # On sites that mark up their boilerplate, the absence of such markup is a stronger signal.
    features.append((trees.within(trees.has(Role.CLUTTER) & ~is_wrapper)[root] > 0, 0))
    for role in (Role.ARTICLE, Role.CONTENT):
        ancestor = trees.nearest(trees.has(role))
        outside_subtree = (trees.within(trees.has(role))[root] > 0) & (
            trees.within(trees.has(role)) == 0
        )
        features += [
            (page_share[ancestor] * (ancestor != root), 1),
            (has_title[ancestor] & (ancestor != root), 1),
            (outside_subtree & (ancestor == root), -1),
        ]
    return features


def _is_boilerplate(text: str) -> bool:
    return 0 < len(text) <= MAX_BOILERPLATE_LENGTH and bool(
        BOILERPLATE_PATTERN.search(text.lower())
    )


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
