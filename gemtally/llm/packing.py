"""Pack tokenized documents into fixed-length sequences by solving a cutting-stock problem.

Only the histogram of chunk lengths is collected to the driver. The resulting packing patterns are broadcast as rank
ranges, so a chunk's length and its rank within that length determine its sequence and offset. Texts are tokenized
once, and token ids are shuffled once, with salting to avoid skew on common lengths.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemtally.functions.sql import aliased_exprs, over
from gemtally.llm.arrays import lengths_to_offsets, offsets_to_row_indices, to_binary
from gemtally.llm.cutting_stock import LENGTH_CLASSES, Pattern, plan_patterns
from gemtally.llm.frames import get_shuffle_partitions, materialize
from gemtally.llm.text import iter_text_slices
from gemtally.llm.tokens import TextEncoder

_TOKENIZE_BYTES = 4 * 2**20
_GROUPS_PER_TASK = 16


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into chunks of at most ``capacity`` tokens.

    Each chunk has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``doc_tokens``, and
    ``token_ids`` as little-endian uint32 values. Only documents longer than ``capacity`` are split, at multiples of
    ``capacity``. Null or empty text yields just ``end_id``. Rows are chunked independently, including duplicates and
    rows with null ids. Other columns are ignored. The ``tokenizers`` file is read on the driver and broadcast.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = TextEncoder(
                tokenizer_broadcast.value["definition"]
            )
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], _TOKENIZE_BYTES):
                token_ids, offsets = tokenizer_broadcast.value["encoder"].encode(
                    batch["text"][row_slice]
                )
                yield _build_chunk_batch(
                    batch["doc_id"][row_slice],
                    np.insert(token_ids, offsets[1:], end_id),
                    np.diff(offsets) + 1,
                    capacity,
                )

    texts = docs.select("doc_id", F.col("text").cast("string"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        chunk_batches,
        f"doc_id {id_type}, start LONG, length LONG, doc_tokens LONG, token_ids BINARY",
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, length_classes: int = LENGTH_CLASSES
) -> DataFrame:
    """Assign each chunk from ``chunk_documents`` a zero-based ``sequence_id`` and an ``offset`` in that sequence.

    Chunks within a sequence are contiguous. Chunks of equal length are ranked by a hash of their id and start, so the
    result does not depend on how the input is split into files. Empty input returns no rows.
    """
    spark = chunks.sparkSession
    chunks = materialize(chunks)
    histogram = dict(chunks.groupBy("length").count().collect())
    rank_ranges = _places(spark, plan_patterns(histogram, capacity, length_classes))
    joined = _rank_within_length(chunks, histogram).join(
        F.broadcast(rank_ranges), "length"
    )
    position_cols = aliased_exprs(
        sequence_id="first_sequence + (rank - first_rank) DIV per_sequence",
        offset="first_offset + (rank - first_rank) % per_sequence * length",
    )
    return joined.filter("rank >= first_rank AND rank < end_rank").select(
        *chunks.columns, *position_cols
    )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Run ``chunk_documents`` followed by ``pack_chunks``."""
    return pack_chunks(
        chunk_documents(docs, tokenizer_file, capacity, end_id), capacity
    )


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``token_ids`` padded to ``capacity``, and ``piece_lengths``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    concatenated = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(concatenated, 4 * capacity, F.lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        padded.alias("token_ids"),
        F.col("pieces.length").alias("piece_lengths"),
    )


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_tokens: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunk_offsets = lengths_to_offsets(-(-doc_tokens // capacity))
    doc_indices = offsets_to_row_indices(chunk_offsets)
    start = (np.arange(len(doc_indices)) - chunk_offsets[doc_indices]) * capacity
    length = np.minimum(doc_tokens[doc_indices] - start, capacity)
    columns = [
        doc_ids.take(doc_indices),
        start,
        length,
        doc_tokens[doc_indices],
        to_binary(token_ids, lengths_to_offsets(length)),
    ]
    return pa.record_batch(
        columns, ["doc_id", "start", "length", "doc_tokens", "token_ids"]
    )


def _rank_within_length(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add each chunk's zero-based ``rank`` among chunks of the same length.

    Each length is salted in proportion to its share of chunks or tokens, whichever is larger. Regardless of corpus
    size, the group count is at most the number of distinct lengths plus ``2 * _GROUPS_PER_TASK`` per shuffle partition.
    """
    target_groups = _GROUPS_PER_TASK * get_shuffle_partitions(chunks)
    total_chunks = sum(histogram.values())
    total_tokens = sum(length * count for length, count in histogram.items())
    salt_counts = [
        (
            length,
            math.ceil(
                target_groups * count * max(1 / total_chunks, length / total_tokens)
            ),
        )
        for length, count in histogram.items()
    ]
    with_salt_counts = chunks.join(
        F.broadcast(
            _create_long_df(chunks.sparkSession, salt_counts, ["length", "salts"])
        ),
        "length",
    )
    salted = with_salt_counts.selectExpr(
        "*", "pmod(xxhash64(doc_id, start), salts) AS salt"
    )
    group_offset_sql = f"sum(count) {over(['length'], ['salt'])} - count AS earlier"
    group_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .selectExpr("length", "salt", group_offset_sql)
    )
    group_window = over(
        ["length", "salt"],
        ["xxhash64(doc_id, start)", "doc_tokens", "crc32(token_ids)"],
    )
    numbered = salted.selectExpr("*", f"row_number() {group_window} - 1 AS in_group")
    return numbered.join(F.broadcast(group_offsets), ["length", "salt"]).selectExpr(
        "*", "earlier + in_group AS rank"
    )


def _places(spark: SparkSession, patterns: Sequence[Pattern]) -> DataFrame:
    """Build a lookup table of the chunk rank range assigned to each length in each pattern."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for counts_by_length, num_sequences in patterns:
        offset = 0
        for length, per_sequence in counts_by_length.items():
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + per_sequence * num_sequences,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += per_sequence * num_sequences
            offset += per_sequence * length
        first_sequence += num_sequences
    return _create_long_df(
        spark,
        rows,
        [
            "length",
            "first_rank",
            "end_rank",
            "per_sequence",
            "first_sequence",
            "first_offset",
        ],
    )


def _create_long_df(
    spark: SparkSession, rows: Sequence[tuple[int, ...]], column_names: Sequence[str]
) -> DataFrame:
    return spark.createDataFrame(
        pa.table(
            list(np.array(rows, np.int64).reshape(-1, len(column_names)).T),
            column_names,
        )
    )
