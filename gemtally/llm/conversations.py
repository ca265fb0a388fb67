"""Repair conversation structure with minimum-cost edits, using dynamic programming over a compressed grammar.

Turns are grouped into slices of bounded size; most conversations fit in one. SQL classifies each turn's fault and
encodes a slice as one symbol per turn. Only the symbols are passed to ``turn_edits``, where all slices in a batch share
one grammar, and SQL then applies the edits. Long conversations are ordered with a distributed sort. Their slices'
transfer matrices are multiplied in a tree reduction and the minimum-cost path is propagated back down, so the result
is the same as repairing the conversation as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from gemtally.functions.sql import with_pushdown_barrier, let, aliased_exprs, quoted
from gemtally.llm.arrays import iter_batch_slices
from gemtally.llm.frames import with_sort_position, materialize
from gemtally.llm.turn_edits import (
    AFTER_USER,
    END,
    MUST_GO,
    START,
    STATES,
    TransferMatrix,
    product,
    rope_to_string,
    build_transfer_matrices,
)
from gemtally.operators.joins import (
    fits_broadcast,
    anti_join_keys,
    null_safe_join_condition,
)

MAX_SLICE_TURNS = 1_024
MAX_SLICE_BYTES = 4 * 2**20
SYMBOLS_PER_GRAMMAR = 2**18
FAULTS = ("blank", "duplicate", "truncated")

_PATHS_TYPE = pa.list_(
    pa.struct(
        {
            "entry": pa.int32(),
            "exit": pa.int32(),
            "cost": pa.int64(),
            "trace": pa.string(),
        }
    )
)
_WHITESPACE_LITERAL = quoted(" \t\n\v\f\r")
_SLICE_KEYS = ["conv_id", "place"]


def repair_conversations(
    df: DataFrame,
    slice_turns: int = MAX_SLICE_TURNS,
    slice_bytes: int = MAX_SLICE_BYTES,
) -> DataFrame:
    """Repair the conversations in ``df`` and return slices for ``build_repair_report`` and ``get_repaired_turns``.

    ``df`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A null role or text is
    treated as a single space, and null IDs form one conversation. Turns are ordered by ``turn``, nulls first, with ties
    broken by role and text.

    A turn's fault is the first that applies: blank, duplicate (same role and text as an earlier turn, which includes
    repeated rows), or truncated (does not end in ``.``, ``!`` or ``?``). Keeping a turn costs 0, changing its role to
    user or assistant 2, deleting it 3 and inserting an empty turn 2. Blank and duplicate turns must be deleted, and
    retaining a truncated turn costs 1 extra. Roles are compared by their first letter.

    Empty input produces no slices. A slice holds at most ``slice_turns`` turns and ``slice_bytes`` of text, or a single
    oversized turn; neither limit affects the results.
    """
    if slice_turns < 2:
        raise ValueError("A slice must be able to hold two turns.")
    string_exprs = [
        f"coalesce(string({name}), ' ') AS {name}" for name in ("role", "text")
    ]
    turns = df.selectExpr("conv_id", "bigint(turn) AS turn", *string_exprs)
    turns_per_slice = f"greatest(least({slice_bytes} DIV (max(octet_length(text)) + 1), {slice_turns}), 1)"
    sizes = turns.groupBy("conv_id").agg(
        *aliased_exprs(turns="count(*)", per_slice=turns_per_slice)
    )
    long_convs = materialize(sizes.where("turns > per_slice").drop("turns"))
    if long_convs.isEmpty():
        return _apply_edits(_build_single_slices(turns))
    can_broadcast = fits_broadcast(long_convs)
    short_conv_turns = anti_join_keys(
        turns, long_convs.select("conv_id"), broadcast=can_broadcast
    )
    long_conv_turns = _join_on_keys(
        turns, F.broadcast(long_convs) if can_broadcast else long_convs, ["conv_id"]
    )
    return _apply_edits(
        _build_single_slices(short_conv_turns).unionByName(
            _split_long_conversations(long_conv_turns, slice_turns)
        )
    )


def get_repaired_turns(slices: DataFrame) -> DataFrame:
    """Return the repaired turns: ``conv_id``, the sort key ``position``, ``turn``, ``role``, ``text`` and ``edit``.

    ``edit`` is K for a kept turn, R for a reassigned role, and I for an inserted turn, whose ``turn`` is null.
    """
    exploded = slices.selectExpr(*_SLICE_KEYS, "posexplode(repaired) AS (step, row)")
    return exploded.selectExpr("conv_id", "struct(place, step) AS position", "row.*")


def build_repair_report(
    slices: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Build one row per conversation with its fault counts, the ``cost`` and ``audit`` of its edits, and a digest.

    ``gaps`` counts missing turn numbers between the minimum and maximum, and ``illegal`` counts role transitions other
    than system-user, user-assistant and assistant-user. ``audit`` lists the edit codes in order; ties in cost resolve
    to the lexicographically smallest. ``repaired_sha256`` hashes the repaired turns as ``role:text`` lines. Any
    ``conv_id`` in ``conversations`` that has no turns is reported as an empty conversation.
    """
    lines = "array_join(transform(repaired, row -> row.role || ':' || row.text), '\\n') AS lines"
    initials = "transform(turns, turn -> left(turn.role, 1)) AS initials"
    enriched = slices.selectExpr(
        "*", lines, initials, "array_compact(array_distinct(turns.turn)) AS numbers"
    )
    boundary_fields = (
        "place, audit, initials[0] AS opener, element_at(initials, -1) AS closer"
    )
    summaries = enriched.select(
        "conv_id",
        "cost",
        *aliased_exprs(
            **{
                fault: f"size(filter(turns, turn -> turn.fault = '{fault}'))"
                for fault in FAULTS
            },
            illegal=_count_adjacent_pairs("initials", _is_invalid_transition("a", "b")),
            numbers="size(numbers)",
            ends=f"struct({boundary_fields}, array_min(numbers) AS low, array_max(numbers) AS high)",
            digest="IF(is_whole, sha2(lines, 256), NULL)",
        ),
    )
    extra_dfs = [
        _compute_streaming_digests(
            enriched.where("NOT is_whole AND size(repaired) > 0")
        )
    ]
    for extra_df in (
        extra_dfs
        if conversations is None
        else [*extra_dfs, conversations.select("conv_id").distinct()]
    ):
        summaries = summaries.unionByName(extra_df, allowMissingColumns=True)

    sum_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in (*FAULTS, "illegal", "cost", "numbers")
    }
    agg_exprs = aliased_exprs(
        **sum_exprs, ends="sort_array(collect_list(ends))", digest="max(digest)"
    )
    span = "CAST(array_max(ends.high) AS DECIMAL(20)) - array_min(ends.low) + 1"
    gaps = f"try_cast({span} - numbers + {_count_adjacent_pairs('ends', 'a.high = b.low')} AS BIGINT)"
    totals = summaries.groupBy("conv_id").agg(*agg_exprs)
    return totals.selectExpr(
        "conv_id",
        f"IF(numbers = 0, 0, {gaps}) AS gaps",
        *FAULTS,
        f"illegal + {_count_adjacent_pairs('ends', _is_invalid_transition('a.closer', 'b.opener'))} AS illegal",
        "cost",
        "array_join(ends.audit, '') AS audit",
        "coalesce(digest, sha2('', 256)) AS repaired_sha256",
    )


def _build_single_slices(turns: DataFrame) -> DataFrame:
    """Build one slice per conversation, with its minimum-cost path."""
    grouped = turns.groupBy("conv_id").agg(
        *aliased_exprs(turns="sort_array(collect_list(struct(turn, role, text)))")
    )
    dedup_keys = "transform(turns, turn -> struct(turn.text, turn.role))"
    is_first = let(
        "said",
        dedup_keys,
        "transform(said, (each, i) -> array_position(said, each) > i)",
    )
    slices = _with_symbols(
        grouped.selectExpr(
            "*",
            "0L AS place",
            with_pushdown_barrier(is_first=is_first),
            "true AS is_last",
        )
    )
    return slices.select(
        *_SLICE_KEYS,
        "turns",
        _compute_paths_column([START])[0].alias("path"),
        *aliased_exprs(is_whole="true"),
    )


def _split_long_conversations(turns: DataFrame, fan_in: int) -> DataFrame:
    """Split long conversations into slices, each with its part of the minimum-cost path.

    Marker rows tell each slice which positions are the first occurrence of a role and text, and whether it holds the
    conversation's last turn.
    """
    sorted_turns = with_sort_position(turns, ["conv_id", "turn", "role", "text"])
    by_content = sorted_turns.groupBy(
        "conv_id", "per_slice", "role", F.sha2("text", 256)
    )
    first_markers = by_content.agg(
        *aliased_exprs(position="min(position)", mark="'first'")
    )
    last_markers = sorted_turns.groupBy("conv_id", "per_slice").agg(
        *aliased_exprs(position="max(position)", mark="'last'")
    )
    with_markers = sorted_turns.unionByName(
        first_markers.select(*last_markers.columns).union(last_markers),
        allowMissingColumns=True,
    )
    grouped = with_markers.groupBy(
        "conv_id", *aliased_exprs(place="position DIV per_slice")
    ).agg(
        *aliased_exprs(
            turns="sort_array(collect_list(IF(mark IS NULL, struct(position, turn, role, text), NULL)))",
            firsts="collect_list(IF(mark = 'first', position, NULL))",
            is_last="bool_or(mark <=> 'last')",
        )
    )
    is_first = with_pushdown_barrier(
        is_first="transform(turns, turn -> array_contains(firsts, turn.position))"
    )
    slices = materialize(_with_symbols(grouped.selectExpr("*", is_first)))
    paths = _select_min_cost_paths(
        slices.select(*_SLICE_KEYS, _compute_paths_column(STATES).alias("paths")),
        fan_in,
    )
    return _join_on_keys(slices.drop("symbols"), paths, _SLICE_KEYS).selectExpr(
        "*", "false AS is_whole"
    )


def _select_min_cost_paths(segments: DataFrame, fan_in: int) -> DataFrame:
    """From each segment's candidate ``paths``, select the ``path`` used by the conversation's minimum-cost repair.

    Adjacent segments are recursively multiplied into parent segments, whose traces record the child paths they use.
    """
    segments = materialize(segments)
    if segments.groupBy("conv_id").count().where("count > 1").isEmpty():
        return segments.selectExpr(
            *_SLICE_KEYS, f"filter(paths, path -> path.entry = {START})[0] AS path"
        )

    @F.arrow_udf(from_arrow_type(_PATHS_TYPE))
    def multiply_matrices(groups: pa.Array) -> pa.Array:
        return pa.array(
            [
                _matrix_to_paths(reduce(product, map(_paths_to_matrix, group)), STATES)
                for group in groups.to_pylist()
            ],
            _PATHS_TYPE,
        )

    indexed_paths = "transform(paths, (p, i) -> struct(p.entry, p.exit, p.cost, concat(place, ':', i, ' ') AS trace))"
    groups = segments.groupBy(
        "conv_id", *aliased_exprs(wider=f"place DIV {fan_in}")
    ).agg(
        *aliased_exprs(
            members=f"sort_array(collect_list(struct(place, {indexed_paths} AS paths)))"
        )
    )
    parents = groups.select(
        "conv_id",
        *aliased_exprs(place="wider"),
        multiply_matrices("members.paths").alias("paths"),
    )
    trace_entries = _select_min_cost_paths(parents, fan_in).selectExpr(
        "conv_id", "explode(str_to_map(trim(path.trace), ' ', ':'))"
    )
    choices = trace_entries.selectExpr(
        "conv_id", "bigint(key) AS place", "int(value) AS choice"
    )
    return _join_on_keys(segments, choices, _SLICE_KEYS).selectExpr(
        *_SLICE_KEYS, "paths[choice] AS path"
    )


def _with_symbols(slices: DataFrame) -> DataFrame:
    """Add a ``fault`` field to each element of ``turns`` and encode each slice as a ``symbols`` string."""
    cases = "WHEN ending = '' THEN 'blank' WHEN NOT is_first[i] THEN 'duplicate'"
    cases += " WHEN ending NOT IN ('.', '!', '?') THEN 'truncated'"
    fault = let(
        "ending",
        f"right(trim(TRAILING {_WHITESPACE_LITERAL} FROM turn.text), 1)",
        f"CASE {cases} END",
    )
    classified_turns = f"transform(turns, (turn, i) -> struct(turn.turn, turn.role, turn.text, {fault} AS fault))"
    role_code = "IF(left(turn.role, 1) IN ('s', 'u', 'a'), left(turn.role, 1), 'o')"
    symbol = f"IF(turn.fault IS NULL, {role_code}, IF(turn.fault = 'truncated', upper({role_code}), '{MUST_GO}'))"
    symbols = f"array_join(transform(turns, turn -> {symbol}), '') || IF(is_last, '{END}', '') AS symbols"
    return slices.selectExpr(
        *_SLICE_KEYS, "is_last", with_pushdown_barrier(turns=classified_turns)
    ).selectExpr(*_SLICE_KEYS, "turns", symbols)


def _compute_paths_column(entry_states: Iterable[int]) -> Column:
    def compute_paths(symbols: pa.Array) -> pa.Array:
        encoded = symbols.dictionary_encode()
        sequences = encoded.dictionary.to_pylist()
        paths = []
        for batch_slice in iter_batch_slices(
            np.array([len(seq) for seq in sequences]), SYMBOLS_PER_GRAMMAR
        ):
            matrices = build_transfer_matrices(sequences[batch_slice])
            paths += [
                _matrix_to_paths(matrices[seq], entry_states)
                for seq in sequences[batch_slice]
            ]
        return pa.array(paths, _PATHS_TYPE).take(encoded.indices)

    return F.arrow_udf(compute_paths, from_arrow_type(_PATHS_TYPE))("symbols")


def _matrix_to_paths(
    matrix: TransferMatrix, entry_states: Iterable[int]
) -> list[tuple]:
    return [
        (entry_state, exit_state, cost, rope_to_string(rope))
        for entry_state in entry_states
        for exit_state, cost, rope in matrix[entry_state]
    ]


def _paths_to_matrix(listed: list[dict]) -> TransferMatrix:
    return [
        [
            (path["exit"], path["cost"], path["trace"])
            for path in listed
            if path["entry"] == state
        ]
        for state in STATES
    ]


def _apply_edits(slices: DataFrame) -> DataFrame:
    """Apply the edits in each slice's path. New roles are derived from position, since user and assistant alternate."""
    steps = "regexp_extract_all(path.trace, 'I*[KRD]|I+', 0)"
    empty_turn = "struct(bigint(NULL) AS turn, '' AS role, '' AS text, 'I' AS edit)"
    inserted_turns = f"array_repeat({empty_turn}, regexp_count(step, 'I'))"
    original_turn = "array(struct(turns[i].turn AS turn, turns[i].role AS role, turns[i].text AS text, right(step, 1) AS edit))"
    rows = f"flatten(transform({steps}, (step, i) -> IF(step RLIKE '[KR]', concat({inserted_turns}, {original_turn}), {inserted_turns})))"
    user_is_second = f"int(path.entry = {AFTER_USER} OR (rows[0].edit = 'K' AND rows[0].role LIKE 's%'))"
    role = f"IF(row.edit = 'K', row.role, IF(i % 2 = {user_is_second}, 'user', 'assistant'))"
    repaired = let(
        "rows",
        rows,
        f"transform(rows, (row, i) -> struct(row.turn, {role} AS role, row.text, row.edit))",
    )
    return slices.select(
        *_SLICE_KEYS,
        "is_whole",
        "turns",
        *aliased_exprs(cost="path.cost", audit="path.trace", repaired=repaired),
    )


def _compute_streaming_digests(slices: DataFrame) -> DataFrame:
    """Hash each long conversation's ``lines`` batch by batch in a single task, since SHA-256 cannot be parallelized."""
    schema = slices.selectExpr("conv_id", "lines AS digest").schema
    arrow_schema = to_arrow_schema(schema)

    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, conv_rows in groupby(rows, itemgetter("conv_id")):
            digest = hashlib.sha256(next(conv_rows)["lines"].encode())
            for row in conv_rows:
                digest.update(f"\n{row['lines']}".encode())
            yield pa.record_batch(
                [[conv_id], [digest.hexdigest()]], schema=arrow_schema
            )

    sorted_slices = (
        slices.select(*_SLICE_KEYS, "lines")
        .repartition("conv_id")
        .sortWithinPartitions(*_SLICE_KEYS)
    )
    return sorted_slices.mapInArrow(hash_partition, schema)


def _join_on_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    joined = left.alias("ours").join(
        right.alias("theirs"), null_safe_join_condition(keys, "ours", "theirs")
    )
    return joined.select(
        "ours.*", *(f"theirs.{name}" for name in right.columns if name not in keys)
    )


def _is_invalid_transition(from_role: str, to_role: str) -> str:
    return f"{from_role} || '-' || {to_role} NOT IN ('s-u', 'u-a', 'a-u')"


def _count_adjacent_pairs(array_expr: str, condition: str) -> str:
    """Return SQL that counts the pairs of adjacent array elements ``(a, b)`` satisfying ``condition``."""
    return f"size(filter({array_expr}, (b, i) -> i > 0 AND {let('a', f'{array_expr}[i - 1]', condition)}))"
