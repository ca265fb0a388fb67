"""Benchmark decontamination with an FM-index per training shard.

Each task splits its documents into shards of about 2 MB and builds a word-level index for each shard. Every benchmark
window (word n-gram) is looked up by backward search, its occurrences are located, and overlapping or adjacent matches
are merged into spans. Matching compares the words themselves, not hashes, and the corpus is never shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters. Only ASCII letters are case-folded.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemtally.functions.sql import let, quoted, total
from gemtally.llm.arrays import (
    distinct,
    group_into_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    find_row_indices,
)
from gemtally.llm.fm_index import FmIndex
from gemtally.llm.frames import apply_text_udf, materialize, replace_text
from gemtally.llm.text import ALPHANUMERIC, WordSpans, split_words

WINDOW_WORDS = 10
BENCHMARK_BLOCK_BYTES = 4 * 2**20

_SPAN_FIELDS = ("start_word", "end_word", "start_byte", "end_byte")
_SPAN_SCHEMA = f"struct<{', '.join(f'{name}: long' for name in _SPAN_FIELDS)}>"
_MATCH_SCHEMA = (
    f"struct<n_words: long, spans: array<{_SPAN_SCHEMA}>, item_ids: array<string>>"
)
_MATCHED_WORD_COUNT_EXPR = (
    "aggregate(found.spans, 0L, (sum, span) -> sum + span.end_word - span.start_word)"
)
# Reserved symbols: 0 terminates a shard and pads short windows; 1 terminates a document.
_END_OF_DOCUMENT, _FIRST_WORD = 1, 2


class BenchmarkWindows(NamedTuple):
    """Distinct benchmark windows as rows of ``vocabulary`` indices padded with -1, and the items containing them."""

    vocabulary: pa.Array
    phrases: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, the merged ``spans`` and the matched ``item_ids`` for each document.

    A window is ``window`` consecutive words of a ``benchmark`` item (``item_id``, ``text``), or all words of a shorter
    item. ``n_hit`` counts the words covered by a matching window. Spans use zero-based, end-exclusive word and UTF-8
    byte offsets. ``item_ids`` are distinct and sorted as strings; an item with a null id matches but is not listed.

    Null and empty texts have no words, and an empty benchmark matches nothing. A text larger than the shard size gets
    its own shard. Duplicate rows and null ids are preserved, empty input gives empty output, and other columns are
    ignored. The benchmark is measured and broadcast in blocks of about ``block_bytes``; each task holds two blocks in
    memory at a time. Documents are read and indexed once, regardless of the number of blocks.
    """
    matches_df = _search_benchmark(
        docs.select("doc_id", "text"), benchmark, window, block_bytes
    )
    return matches_df.selectExpr(
        "doc_id",
        "found.n_words",
        f"{_MATCHED_WORD_COUNT_EXPR} AS n_hit",
        "found.spans",
        "found.item_ids",
    )


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
    placeholder: str = "…",
) -> DataFrame:
    """Replace each span of ``text`` reported by ``find_contamination`` with ``placeholder``.

    The default placeholder counts as a word, so the text on either side of a removed span cannot form a new match.
    Documents in which every word matches are dropped. ``n_chars`` is updated if present; null texts and all other
    columns are unchanged.
    """
    matches_df = _search_benchmark(
        docs.select(F.struct("*").alias("row"), "text"), benchmark, window, block_bytes
    )
    starts_expr = "concat(array(0L), found.spans.end_byte)"
    ends_expr = "concat(found.spans.start_byte, array(bigint(length(bytes))))"
    segments_expr = f"zip_with({starts_expr}, {ends_expr}, (low, high) -> string(substring(bytes, int(low + 1), int(high - low))))"
    redacted_expr = let(
        "bytes", "binary(text)", f"array_join({segments_expr}, {quoted(placeholder)})"
    )
    retained_df = matches_df.filter(
        f"found.n_words = 0 OR {_MATCHED_WORD_COUNT_EXPR} < found.n_words"
    )
    return replace_text(
        retained_df, f"if(size(found.spans) = 0, text, {redacted_expr})"
    )


def _search_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Add a ``found`` struct column to ``docs`` with the matches from all benchmark blocks."""
    items_df = benchmark.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    ).distinct()
    total_bytes = items_df.selectExpr(
        total("octet_length(concat_ws(' ', item_id, text))")
    ).first()[0]
    num_blocks = max(1, math.ceil(total_bytes / block_bytes))

    def broadcast_block(block_id: int) -> Broadcast:
        block_items = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        ).toArrow()
        return docs.sparkSession.sparkContext.broadcast(
            tuple(build_benchmark_windows(block_items, window))
        )

    items_df = materialize(items_df) if num_blocks > 1 else items_df
    first_block, *remaining_blocks = map(broadcast_block, range(num_blocks))

    def iter_blocks() -> Iterator[BenchmarkWindows]:
        # ``Broadcast.value`` would cache every block in worker memory, so load the rest from the executor's disk.
        yield BenchmarkWindows(*first_block.value)
        for block in remaining_blocks:
            yield BenchmarkWindows(*block.load_from_path(block._path))

    return docs.withColumn(
        "found",
        apply_text_udf(lambda shard: search_shard(shard, iter_blocks()), _MATCH_SCHEMA),
    )


def build_benchmark_windows(items: pa.Table, window: int) -> BenchmarkWindows:
    """Build the deduplicated windows for one block of benchmark items."""
    words = split_words(items["text"].combine_chunks(), ALPHANUMERIC)
    encoded = words.to_arrow().dictionary_encode()
    lengths = np.diff(words.offsets)
    windows_per_item = np.maximum(lengths - window + 1, lengths > 0)
    item_idx = offsets_to_row_indices(lengths_to_offsets(windows_per_item))
    positions = concat_ranges(words.offsets[:-1], windows_per_item)[
        :, None
    ] + np.arange(window)
    positions[positions >= words.offsets[item_idx + 1, None]] = -1
    padded_ids = np.append(encoded.indices.to_numpy(), -1).astype(np.int32)
    phrases, phrase_idx, counts = np.unique(
        padded_ids[positions], axis=0, return_inverse=True, return_counts=True
    )
    items_by_phrase = item_idx[np.argsort(phrase_idx, kind="stable")]
    return BenchmarkWindows(
        encoded.dictionary,
        phrases,
        lengths_to_offsets(counts),
        items_by_phrase,
        items["item_id"].combine_chunks(),
    )


def search_shard(texts: pa.Array, blocks: Iterable[BenchmarkWindows]) -> pa.StructArray:
    """Index a shard once, search it for every block, and return each text's word count, spans and matched item ids."""
    words = split_words(texts, ALPHANUMERIC)
    encoded = words.to_arrow().dictionary_encode()
    index = FmIndex(
        np.insert(
            encoded.indices.to_numpy() + _FIRST_WORD,
            words.offsets[1:],
            _END_OF_DOCUMENT,
        )
    )

    max_match_lengths = np.zeros(len(words.starts), np.int64)
    matched_items = []
    for windows in blocks:
        symbols = (
            pc.add(pc.index_in(windows.vocabulary, encoded.dictionary), _FIRST_WORD)
            .fill_null(-1)
            .to_numpy()
        )
        phrases = np.append(symbols, 0).astype(np.int32)[windows.phrases]
        in_vocab_idx = np.flatnonzero((phrases >= 0).all(axis=1))
        first_rows, counts = index.search(phrases[in_vocab_idx])
        positions = index.locate(concat_ranges(first_rows, counts))
        phrase_idx = np.repeat(in_vocab_idx, counts)
        text_idx = find_row_indices(
            positions, words.offsets + np.arange(len(words.offsets))
        )
        np.maximum.at(
            max_match_lengths,
            positions - text_idx,
            (windows.phrases[phrase_idx] >= 0).sum(axis=1),
        )
        matched_items.append(_get_matched_items(windows, text_idx, phrase_idx))

    starts = np.flatnonzero(max_match_lengths)
    spans = _merge_spans(
        words,
        find_row_indices(starts, words.offsets),
        starts,
        starts + max_match_lengths[starts],
    )
    columns = [
        np.diff(words.offsets),
        spans,
        _group_item_ids(pa.concat_tables(matched_items), len(texts)),
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "spans", "item_ids"])


def _merge_spans(
    words: WordSpans, text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Merge overlapping or adjacent matches within each text. Matches must be sorted by start position."""
    running_max_end = np.maximum.accumulate(ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > running_max_end[:-1]) | (
        text_idx[1:] != text_idx[:-1]
    )
    text_idx, starts, ends = (
        text_idx[is_span_start],
        starts[is_span_start],
        running_max_end[np.roll(is_span_start, -1)],
    )
    word_bounds = [bound - words.offsets[text_idx] for bound in (starts, ends)]
    byte_bounds = [
        bound - words.text_offsets[text_idx]
        for bound in (words.starts[starts], words.ends[ends - 1])
    ]
    return group_into_lists(
        text_idx,
        pa.StructArray.from_arrays([*word_bounds, *byte_bounds], _SPAN_FIELDS),
        len(words.offsets) - 1,
    )


def _get_matched_items(
    windows: BenchmarkWindows, text_idx: np.ndarray, phrase_idx: np.ndarray
) -> pa.Table:
    text_idx, phrase_idx = np.divmod(
        distinct(text_idx * len(windows.phrases) + phrase_idx), len(windows.phrases)
    )
    counts = np.diff(windows.item_offsets)[phrase_idx]
    item_idx = windows.items[concat_ranges(windows.item_offsets[phrase_idx], counts)]
    return pa.table(
        {
            "text": np.repeat(text_idx, counts),
            "item_id": windows.item_ids.take(item_idx),
        }
    ).drop_null()


def _group_item_ids(matches: pa.Table, text_count: int) -> pa.ListArray:
    deduplicated = matches.group_by(matches.column_names, use_threads=False).aggregate(
        []
    )
    deduplicated = deduplicated.sort_by(
        [("text", "ascending"), ("item_id", "ascending")]
    )
    return group_into_lists(
        deduplicated["text"].to_numpy(),
        deduplicated["item_id"].combine_chunks(),
        text_count,
    )
