"""Main text extraction from web pages, using a graphical model over each page's DOM tree.

Each node has a binary label indicating whether it is, or contains, a block of the article. The model in ``tree_model``
is trained on a bounded sample of labelled pages, and a block is kept if its marginal probability reaches a threshold.
Whole pages are parsed and featurized in batches on the executors and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gemtally.functions.sql import with_pushdown_barrier, create_local_df
from gemtally.llm.arrays import (
    from_binary,
    to_list_array,
    lengths_to_offsets,
    to_binary,
)
from gemtally.llm.dom import TEXT, Node, parse_page
from gemtally.llm.frames import collect_sample, apply_text_udf, materialize
from gemtally.llm.page_cues import cues_of
from gemtally.llm.page_features import extract_page_features
from gemtally.llm.starter_pages import generate_starter_pages
from gemtally.llm.tree_model import Forest, TreeModel, fit_tree_model

MAX_LABELLED_PAGES = 1_000
MAX_FEATURE_BYTES = 32 * 2**20


def generate_seed_labels(spark: SparkSession, count: int = 600) -> DataFrame:
    """Generate the ``html`` and main ``text`` of synthetic pages with common layouts."""
    return create_local_df(
        spark, generate_starter_pages(count), "html STRING, text STRING"
    )


def sample_pages(pages: DataFrame, count: int) -> DataFrame:
    """Return a deterministic sample of at most ``count`` rows with distinct ``html``, downsampling before the shuffle."""
    fraction = 2 * count / max(pages.count(), 1)
    sampled_df = pages.filter(
        F.col("html").isNotNull()
        & (F.pmod(F.xxhash64("html"), F.lit(2**40)) < fraction * 2**40)
    )
    return sampled_df.dropDuplicates(["html"]).orderBy(F.xxhash64("html")).limit(count)


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Return ``html`` and main ``text`` for pages that have a single ``article`` element containing an ``h1``."""
    article_text = _apply_page_udf(
        lambda parsed_pages: pa.array(
            map(_extract_article_text, parsed_pages), pa.string()
        ),
        "string",
    )
    return pages.select("html", article_text.alias("text")).filter("text IS NOT NULL")


def train_extractor(
    labelled_df: DataFrame,
    max_labelled: int = MAX_LABELLED_PAGES,
    max_bytes: int = MAX_FEATURE_BYTES,
    penalty: float = 0.02,
) -> TreeModel:
    """Fit the model on pages with ``html`` and main ``text`` columns, where each line of ``text`` is a block to keep.

    Training uses at most ``max_labelled`` distinct pages and ``max_bytes`` of features. Rows with a null in either
    column are ignored. Raises ``ValueError`` if no rows remain.
    """
    valid_df = labelled_df.selectExpr(
        "string(html) AS html", "string(text) AS text"
    ).dropna()
    sample_df = sample_pages(materialize(valid_df), max_labelled)
    packed_nodes = F.arrow_udf(_build_training_rows, "binary")("html", "text").alias(
        "nodes"
    )
    table = collect_sample(
        materialize(sample_df.select(F.xxhash64("html").alias("draw"), packed_nodes)),
        "length(nodes)",
        max_bytes,
    )
    if not len(table):
        raise ValueError("There is no labelled page to learn from.")
    feature_dims = [
        features.shape[1] for features in extract_page_features([parse_page("")])[1:]
    ]
    rows = from_binary(table["nodes"], np.float32)[0].reshape(-1, 2 + sum(feature_dims))
    labels, parent_offsets = rows[:, :2].T.astype(np.int64)
    parent_idx = np.where(parent_offsets > 0, np.arange(len(rows)) - parent_offsets, -1)
    return fit_tree_model(
        Forest(parent_idx, *np.split(rows[:, 2:], feature_dims[:1], axis=1)),
        labels,
        penalty,
    )


def score_blocks(model: TreeModel) -> Column:
    """Return the text blocks of ``html`` in document order, each with its ``probability`` of being main content."""

    def score_pages(pages: list[list[Node]]) -> pa.Array:
        nodes = [node for page in pages for node in page]
        is_text = np.array([node.tag == TEXT for node in nodes], bool)
        texts = pa.array([node.text for node in nodes if node.tag == TEXT], pa.string())
        scored = pa.StructArray.from_arrays(
            [texts, model.marginals(extract_page_features(pages))[is_text]],
            ["text", "probability"],
        )
        return to_list_array(
            lengths_to_offsets(is_text)[
                lengths_to_offsets([len(page) for page in pages])
            ],
            scored,
        )

    return _apply_page_udf(
        score_pages, "array<struct<text: string, probability: double>>"
    )


def extract_main_text(
    pages: DataFrame,
    model: TreeModel,
    threshold: float = 0.5,
    keep_columns: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return ``keep_columns``, the main ``text`` of ``html`` and its length in code points (``n_chars``) for each row.

    The text has one line per block whose probability is at least ``threshold``. It is empty for null or empty HTML and
    for pages that contain only boilerplate. Pages are parsed in full regardless of length or depth. Duplicate rows and
    nulls in ``keep_columns`` are preserved, empty input gives empty output, and other columns are ignored.
    """
    text_expr = f"array_join(filter(_blocks, block -> block.probability >= {threshold}D).text, '\\n')"
    scored_df = pages.select(*keep_columns, score_blocks(model).alias("_blocks"))
    return scored_df.selectExpr(
        *keep_columns, with_pushdown_barrier(text=text_expr)
    ).selectExpr("*", "bigint(length(text)) AS n_chars")


def _apply_page_udf(
    kernel: Callable[[list[list[Node]]], pa.Array], return_type: str
) -> Column:
    return apply_text_udf(
        lambda batch: kernel([parse_page(html) for html in batch.to_pylist()]),
        return_type,
        "html",
    )


def _build_training_rows(htmls: pa.Array, texts: pa.Array) -> pa.Array:
    """Serialize each node's label, offset to its parent and features into one binary value per page."""
    pages = [parse_page(html) for html in htmls.to_pylist()]
    parent_idx, *features = extract_page_features(pages)
    labels = [
        label
        for page, text in zip(pages, texts.to_pylist())
        for label in label_nodes(page, text)
    ]
    rows = np.column_stack(
        [
            labels,
            np.where(parent_idx < 0, 0, np.arange(len(parent_idx)) - parent_idx),
            *features,
        ]
    )
    return to_binary(
        rows.astype(np.float32).ravel(),
        lengths_to_offsets([len(page) for page in pages]) * rows.shape[1],
    )


def label_nodes(page: list[Node], main_text: str) -> list[int]:
    """Return 1 for text blocks that align with lines of ``main_text`` and for their ancestors, and 0 for other nodes."""
    block_indices = [idx for idx, node in enumerate(page) if node.tag == TEXT]
    labels = [0] * len(page)
    alignment = SequenceMatcher(
        None,
        [page[idx].text for idx in block_indices],
        main_text.split("\n"),
        autojunk=False,
    )
    for start, _, size in alignment.get_matching_blocks():
        for idx in block_indices[start : start + size]:
            while idx >= 0 and not labels[idx]:
                labels[idx], idx = 1, page[idx].parent
    return labels


def _extract_article_text(page: list[Node]) -> str | None:
    content_mask: list[bool] = []
    for node in page:
        in_article = node.tag == "article" or (
            node.parent >= 0 and content_mask[node.parent]
        )
        content_mask.append(in_article and not cues_of(node.tag, node.names).marks_off)
    content_nodes = [node for node, is_content in zip(page, content_mask) if is_content]
    if sum(node.tag == "article" for node in page) != 1 or all(
        node.tag != "h1" for node in content_nodes
    ):
        return None
    return "\n".join(node.text for node in content_nodes if node.tag == TEXT)
