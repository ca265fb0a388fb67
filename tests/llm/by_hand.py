"""Pure-Python reference implementations of conversation repair and Merkle proofs, not intended to scale."""

import hashlib
import heapq
import re
from itertools import groupby, pairwise

_SOUND = re.compile("(s?(ua)+)?")
_MAY_BECOME_SOUND = re.compile("s?(ua)*u?")


def sha256(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def nulls_first(value):
    return (
        (False, 0)
        if value is None
        else (True, value.encode() if isinstance(value, str) else value)
    )


def find_min_cost_repair(turns):
    """Return the cost, audit string and repaired turns for (role, text, fault) turns, using best-first search."""
    queue, seen = [(0, "", 0, ())], set()
    while True:
        cost, audit, position, repaired = heapq.heappop(queue)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (position, role_initials) in seen or not _MAY_BECOME_SOUND.fullmatch(
            role_initials
        ):
            continue
        seen.add((position, role_initials))
        if position == len(turns) and _SOUND.fullmatch(role_initials):
            return cost, audit, list(repaired)
        transitions = [
            (2, "I", position, [(role, "")]) for role in ("user", "assistant")
        ]
        for role, text, fault in turns[position : position + 1]:
            transitions.append((3, "D", position + 1, []))
            if fault not in ("blank", "duplicate"):
                for edit_cost, edit, new_role in (
                    (0, "K", role),
                    (2, "R", "user"),
                    (2, "R", "assistant"),
                ):
                    transitions.append(
                        (
                            edit_cost + (fault == "truncated"),
                            edit,
                            position + 1,
                            [(new_role, text)],
                        )
                    )
        for edit_cost, edit, next_position, new_turns in transitions:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit,
                    next_position,
                    (*repaired, *new_turns),
                ),
            )


def reference_repair(rows):
    """Return the repair report and repaired turns for one conversation's (turn, role, text) rows."""
    rows = [
        (turn, *(" " if value is None else value for value in fields))
        for turn, *fields in rows
    ]
    rows.sort(key=lambda row: tuple(map(nulls_first, row)))
    turns = []
    for _, role, text in rows:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        is_duplicate = any(previous[:2] == (role, text) for previous in turns)
        checks = {
            "blank": not last_char,
            "duplicate": is_duplicate,
            "truncated": last_char not in ".!?",
            None: True,
        }
        turns.append((role, text, next(fault for fault in checks if checks[fault])))
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    fault_counts = [
        sum(turn[2] == fault for turn in turns)
        for fault in ("blank", "duplicate", "truncated")
    ]
    illegal_transitions = sum(
        first[0][:1] + second[0][:1] not in ("su", "ua", "au")
        for first, second in pairwise(turns)
    )
    cost, audit, repaired = find_min_cost_repair(turns)
    return (
        gaps,
        *fault_counts,
        illegal_transitions,
        cost,
        audit,
        sha256("\n".join(map(":".join, repaired))),
    ), repaired


def compute_leaf_hash(*values):
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def compute_merkle_proofs(documents):
    """Return (row, leaf hash, subroot, root, proof) for each (id, source, language, length, text) row."""

    def build_tree(level):
        positions, proofs = list(range(len(level))), [[] for _ in level]
        while len(level) > 1:
            groups = [level[start : start + 16] for start in range(0, len(level), 16)]
            for proof, pos in zip(proofs, positions):
                siblings = groups[pos // 16]
                proof.append(
                    {
                        "before": "".join(siblings[: pos % 16]),
                        "after": "".join(siblings[pos % 16 + 1 :]),
                    }
                )
            level, positions = [sha256(*siblings) for siblings in groups], [
                pos // 16 for pos in positions
            ]
        return level[0], proofs

    sorted_rows = sorted(
        documents,
        key=lambda row: (
            nulls_first(row[1]),
            nulls_first(row[0]),
            compute_leaf_hash(*row),
        ),
    )
    source_groups = [list(rows) for _, rows in groupby(sorted_rows, lambda row: row[1])]
    subtrees = [
        build_tree([compute_leaf_hash(*row) for row in rows]) for rows in source_groups
    ]
    root, subroot_proofs = build_tree([subroot for subroot, _ in subtrees])
    return [
        (row, compute_leaf_hash(*row), subroot, root, proof + subroot_proof)
        for rows, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for row, proof in zip(rows, proofs)
    ]
