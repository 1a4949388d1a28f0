"""DOM node features for main text extraction: subtree, attribute tokens, position, ancestors and siblings."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from tidecast.llm.dom import ATTRIBUTE_TOKENS, parse_page
from tidecast.llm.texts import sizes_to_bounds, bounds_to_text_indices

# HTML elements grouped by their typical semantic role.
TAG_GROUPS = {
    "paragraph": "blockquote p pre",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "dd dl dt li ol ul",
    "table": "caption figcaption figure table tbody td tfoot th thead tr",
    "article": "article main",
    "aside": "aside dialog footer menu nav",
    "header": "header",
    "form": "form",
}

_TAG_TO_GROUP = {
    tag: i for i, tags in enumerate(TAG_GROUPS.values()) for tag in tags.split()
}


class Forest:
    """DOM nodes of a batch of pages as parallel arrays in document order. ``end`` is each subtree's exclusive end."""

    def __init__(self, pages: Iterable[str]) -> None:
        trees = [parse_page(html) for html in pages]
        self.bounds = sizes_to_bounds(np.array([len(tree) for tree in trees]))
        parent, depth, tags, tokens, self.texts, link_chars, is_main = zip(
            *(node for tree in trees for node in tree)
        )
        self.own = np.arange(self.bounds[-1])
        self.root = self.bounds[bounds_to_text_indices(self.bounds)]
        self.parent = self.root + parent
        self.depth, self.tokens, self.link_chars, self.is_main = map(
            np.array, (depth, tokens, link_chars, is_main)
        )
        self.group = np.array([_TAG_TO_GROUP.get(tag, -1) for tag in tags])
        self.chars = np.array([len(text) for text in self.texts])
        last_child = self.own.copy()
        np.maximum.at(last_child, self.parent, self.own)
        self.end = _resolve_pointers(last_child) + 1

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = sizes_to_bounds(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor in ``mask``, including the node itself, or its root if there is none."""
        return _resolve_pointers(np.where(mask, self.own, self.parent))

    def among_siblings(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its siblings."""
        return np.bincount(self.parent, values * (self.depth > 0), len(self.own))[
            self.parent
        ]


def node_features(forest: Forest) -> dict[str, np.ndarray]:
    """Compute numeric node features, keyed by name. Text blocks use their parent element's sibling statistics."""
    root, is_text = forest.root, forest.chars > 0
    has_tag = {name: forest.group == i for i, name in enumerate(TAG_GROUPS)}
    masks = {
        f"{name}_token": forest.tokens >> i & 1 > 0
        for i, name in enumerate(ATTRIBUTE_TOKENS)
    }
    masks |= {
        f"{name}_tag": has_tag[name] & ~is_text
        for name in ("article", "aside", "header", "form")
    }
    chars = forest.below(forest.chars)
    link_chars = forest.below(forest.link_chars)
    page_share = chars / chars[root].clip(1)
    n_titles = forest.below(has_tag["title"] & is_text)
    char_offsets = sizes_to_bounds(forest.chars)

    features = {f"is_{name}": flags for name, flags in has_tag.items()} | {
        "is_text": is_text,
        "depth": forest.depth,
        "place": (char_offsets[:-1] - char_offsets[root]) / chars[root].clip(1),
        "chars": chars,
        "page_share": page_share,
        "link_density": link_chars / chars.clip(1),
        "text_density": chars / (forest.end - forest.own),
        "holds_title": n_titles > 0,
    }
    for name, mask in masks.items():
        features[f"under_{name}"] = forest.nearest(mask) != root

    # Wrappers can also have boilerplate tokens (e.g. "with-sidebar"), but contain the title and a content element.
    is_content = masks["article_tag"] | masks["content_token"]
    is_wrapper = (forest.below(is_content) > is_content) & (
        (n_titles > 0) | (page_share > 0.7)
    )
    is_boilerplate = masks["aside_tag"] | masks["comment_token"] | masks["insert_token"]
    is_boilerplate &= ~(is_wrapper & (n_titles > 0))
    is_boilerplate |= (masks["frame_token"] | masks["form_tag"]) & ~is_wrapper
    nearest_boilerplate = forest.nearest(is_boilerplate)
    outside_boilerplate = nearest_boilerplate == root
    n_articles = forest.below(masks["article_tag"] & outside_boilerplate)
    n_content_nodes = forest.below(is_content & outside_boilerplate)
    prose_chars = forest.below((forest.chars - forest.link_chars) * outside_boilerplate)
    features |= {
        "is_clear": outside_boilerplate,
        "furniture_share": page_share[nearest_boilerplate],
        "furniture_holds_title": ~outside_boilerplate
        & (n_titles[nearest_boilerplate] > 0),
        "beside_article": (n_articles[root] > 0)
        & (n_articles == 0)
        & ~features["under_article_tag"],
        "beside_content": (n_content_nodes[root] > 0)
        & (n_content_nodes == 0)
        & (forest.nearest(is_content) == root),
        "holds_content": n_content_nodes > 0,
        "prose_share": prose_chars / prose_chars[root].clip(1),
    }

    element = np.where(is_text, forest.parent, forest.own)
    n_siblings = forest.among_siblings(chars > 0).clip(1)
    sibling_features = {
        "n_siblings": n_siblings,
        "sibling_chars": chars[forest.parent] / n_siblings,
        "sibling_paragraphs": forest.among_siblings(has_tag["paragraph"]) / n_siblings,
        "sibling_link_density": features["link_density"][forest.parent],
        "sibling_prose_share": features["prose_share"][forest.parent],
        "sibling_titles": forest.among_siblings(has_tag["title"]),
        "share_of_parent": chars / chars[forest.parent].clip(1),
    }
    return features | {
        name: values[element] for name, values in sibling_features.items()
    }


def _resolve_pointers(pointers: np.ndarray) -> np.ndarray:
    """Resolve each pointer chain to its final index using pointer jumping."""
    while ((next_pointers := pointers[pointers]) != pointers).any():
        pointers = next_pointers
    return pointers
