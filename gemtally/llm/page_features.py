"""Per-node features for the main-content extraction model: markup, position in the DOM, and subtree text."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from gemtally.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from gemtally.llm.dom import HEADING_TAGS, TEXT, Node
from gemtally.llm.page_cues import cues_of
from gemtally.llm.tree_model import Forest, group_nodes_by_depth

_PROSE_TAGS = HEADING_TAGS | {TEXT, "p", "blockquote", "pre"}
# Measured in characters of text.
_TITLE_WEIGHT = 500
_SENTENCE_ENDS = tuple('.!?…。"”»')


def extract_page_features(pages: Sequence[list[Node]]) -> Forest:
    """Return the node features of the parsed pages as a single forest, preserving node order."""
    page_offsets = lengths_to_offsets([len(page) for page in pages])
    nodes = [node for page in pages for node in page]
    page_indices = offsets_to_row_indices(page_offsets)
    root = page_offsets[page_indices]
    local_parent = np.array([node.parent for node in nodes], np.int64)
    parent = np.where(local_parent < 0, -1, local_parent + root)
    levels = group_nodes_by_depth(parent)[1:]

    def sum_subtrees(values: np.ndarray, mask: np.ndarray | None = None) -> np.ndarray:
        """Sum ``values`` over each node's subtree, pruning descendants where ``mask`` is false."""
        sums = values.astype(np.float64)
        for level in reversed(levels):
            np.add.at(
                sums,
                parent[level],
                sums[level] if mask is None else sums[level] * mask[level],
            )
        return sums

    def has_ancestor(flags: np.ndarray) -> np.ndarray:
        """Return whether each node has a flagged ancestor."""
        found = np.zeros(len(nodes), bool)
        for level in levels:
            found[level] = found[parent[level]] | flags[parent[level]]
        return found

    def has_tag(*tags: str) -> np.ndarray:
        return np.array([tag in tags for tag, _ in markup_to_id], bool)[markup_ids]

    markup_to_id: dict[tuple[str, str], int] = {}
    markup_ids = np.array(
        [
            markup_to_id.setdefault((node.tag, node.names), len(markup_to_id))
            for node in nodes
        ]
    )
    cues = np.array([cues_of(*markup) for markup in markup_to_id])[markup_ids]
    is_frame, is_comments, is_header, is_content = (cues & (parent >= 0)[:, None]).T
    # An article or main element that contains a title is never site frame, regardless of its other cues.
    is_frame = is_frame & ~(
        has_tag("article", "main") & (sum_subtrees(has_tag("h1")) > 0)
    )
    is_text = has_tag(TEXT)
    is_prose = has_tag(*_PROSE_TAGS)
    is_article = has_tag("article")
    is_boilerplate = is_frame | is_comments
    node_chars, node_link_chars = (
        np.array([(len(node.text), node.link_chars) for node in nodes], np.float64)
        .reshape(-1, 2)
        .T
    )
    subtree_chars = sum_subtrees(node_chars)
    subtree_link_chars = sum_subtrees(node_link_chars)
    text_share = subtree_chars / np.maximum(subtree_chars[root], 1)
    link_density = subtree_link_chars / np.maximum(subtree_chars, 1)

    # A page's anchor is its most likely article container. It only feeds the features; the model makes the decision.
    is_title = (
        has_tag("h1")
        & (subtree_chars > 0)
        & ~has_ancestor(is_header & ~has_ancestor(is_content))
    )
    has_title = sum_subtrees(is_title, ~is_boilerplate) > 0
    non_link_chars = node_chars - node_link_chars
    content_chars = sum_subtrees(
        non_link_chars, ~is_boilerplate & (~is_header | has_title)
    )
    text_score = np.where(
        is_content,
        content_chars * (2 + 2 * is_article),
        sum_subtrees(non_link_chars, is_prose & ~is_boilerplate),
    )
    anchor_score = (
        (text_score + _TITLE_WEIGHT * has_title * is_content)
        * (1 + 3 * has_title)
        * ~(is_boilerplate | is_header | is_prose)
    )
    # A page-level wrapper may be named after its sidebar, but unlike a sidebar it contains the title or most text.
    is_wrapper = (
        has_tag("div", "form", "main", "section")
        & ~is_comments
        & ((sum_subtrees(is_title) > 0) | (text_share > 0.5))
    )
    anchor_score *= ~has_ancestor((is_boilerplate | is_header) & ~is_wrapper)
    is_anchor = np.zeros(len(nodes), bool)
    is_anchor[
        np.lexsort((anchor_score + 0.001 * (parent < 0), page_indices))[
            page_offsets[1:] - 1
        ]
    ] = True

    def anchor_has(flags: np.ndarray) -> np.ndarray:
        return sum_subtrees(is_anchor & flags)[root] > 0

    contains_anchor = sum_subtrees(is_anchor) > 0
    is_excluded = is_boilerplate & ~contains_anchor
    is_eligible = ~is_excluded & ~has_ancestor(is_excluded)
    inside_anchor = has_ancestor(is_anchor) & is_eligible
    outside_anchor = ~has_ancestor(is_anchor) & ~contains_anchor & is_eligible
    beside_anchor = outside_anchor & ~has_ancestor(outside_anchor)
    markup_features = [
        1,
        is_header,
        is_content,
        is_text,
        is_prose,
        has_title,
        link_density * ~is_prose,
        text_share,
    ]
    structure_features = [
        region * value
        for region in (inside_anchor, beside_anchor)
        for value in markup_features
    ]
    structure_features += [
        is_excluded & is_frame,
        is_excluded & is_comments,
        ~is_eligible,
        subtree_chars == 0,
    ]
    structure_features += [
        (parent < 0) * value
        for value in (
            1,
            anchor_has(content_chars > 0),
            anchor_has(has_ancestor(is_boilerplate) & ~has_title),
        )
    ]
    structure_features += [
        (parent >= 0) * value
        for value in (
            contains_anchor,
            is_eligible & (subtree_chars == subtree_chars[parent]),
        )
    ]
    structure_features += [
        inside_anchor * ~is_header * value
        for value in (
            anchor_has(is_article),
            (link_density < 0.2) & (subtree_chars > 0),
        )
    ]
    structure_features += [
        beside_anchor & has_title & anchor_has(~has_title),
        beside_anchor & anchor_has(is_content),
    ]
    structure_features += [
        outside_anchor * ~beside_anchor * value
        for value in (1, is_prose, has_title, link_density)
    ]
    is_sentence = np.array([node.text.endswith(_SENTENCE_ENDS) for node in nodes], bool)
    # Weight each block by its share of the page text, so thousands of small ones cannot outweigh their ancestors' markup.
    text_features = [
        is_text * is_eligible * text_share * value
        for value in (1, link_density, is_sentence, np.log1p(node_chars) / 5)
    ]
    return Forest(
        parent,
        np.column_stack(structure_features).astype(np.float32),
        np.column_stack(text_features).astype(np.float32),
    )
