"""Candidate patterns, labelling rules and classifier features for secret detection.

Rules and features are SQL expressions over the candidate ``value``, its surrounding text (``before`` and ``after``),
and the document's source ``path``.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from itertools import groupby

from gemtally.functions.sql import quoted

CONTEXT_CHARS = 48

# A candidate is any of: a private key block, a signed JWT, a quoted value in an assignment, a password in a URL,
# an unquoted password, or a long run of characters commonly used in keys.
CANDIDATE = "|".join(
    [
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s\\]*+(?:-----END [A-Z ]*PRIVATE KEY-----)?",
        r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+",
        r"""(?<=["'])(?<=[:=] ?.)[^\s"']{8,}+(?=["'])""",
        r"(?<=:)(?<=://[^\s:/@]{1,64}:)[^\s@/]{6,}+(?=@)",
        r"""(?<=[:=] |[:=])(?<=(?i:password|passwd|pwd) ?[:=] ?)[^\s"']{8,}+""",
        r"[\w+-][\w+/-]{15,}+={0,2}",
    ]
)
# Candidates never start mid-word. Checking that first avoids trying the alternatives at most positions.
CANDIDATE = rf"(?<![A-Za-z0-9])(?:{CANDIDATE})"

# Provider-documented formats: access key ids; repository, chat, payment and API tokens; private keys; and JWTs.
_ISSUED_TOKEN_PATTERN = (
    r"^(?:(?:AKIA|ASIA)[A-Z0-9]{16}$|gh[opsur]_\w{36}|github_pat_\w{22}|glpat-[\w-]{20}|xox[abprs]-[\w-]{10}"
    r"|[rs]k_live_\w{16}|sk-[\w-]{32}|AIza[\w-]{35}|-----BEGIN[^-]*-----\s*\S{40}|eyJ[\w-]+\.[\w-]+\.)"
)
_ASSIGNMENT_PATTERN = r"""["']?\s*(?::=|=>|[:=])"""
_SECRET_NAME_PATTERN = r"(?:secret|token|passw(?:or)?d|pwd|credentials?|auth|bearer|(?:api|access|private|secret)[ _-]?key)"
_DIGEST_NAME_PATTERN = r"\b(?:sha-?\d*(?:sum)?|md5(?:sum)?|checksum|digest|hash|commit|revision|etag|integrity|uuid|id)"
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|change_?me|redacted|your[_-]|x{6}|\*{4}|^[<$%{]"

_FOLLOWS_SECRET_NAME = "before RLIKE " + quoted(rf"(?i){_SECRET_NAME_PATTERN}\W*$")
_FOLLOWS_DIGEST_NAME = "before RLIKE " + quoted(rf"(?i){_DIGEST_NAME_PATTERN}\W*$")
_IS_ASSIGNED = "before RLIKE " + quoted(rf"{_ASSIGNMENT_PATTERN}\W*$")
_IS_PLACEHOLDER = f"value RLIKE {quoted(_PLACEHOLDER_PATTERN)}"
_DISTINCT_CHARS = "size(array_distinct(split(value, '')))"

# High-precision rules as (name, is_secret, condition), in order of precedence.
LABELLING_RULES = (
    ("placeholder", False, _IS_PLACEHOLDER),
    ("issued_format", True, f"value RLIKE {quoted(_ISSUED_TOKEN_PATTERN)}"),
    (
        "assigned_to_secret",
        True,
        f"{_FOLLOWS_SECRET_NAME} AND value RLIKE '[A-Za-z]' AND regexp_count(value, '[0-9]+') > 1 AND {_DISTINCT_CHARS} > 7",
    ),
    (
        "named_digest",
        False,
        f"{_FOLLOWS_DIGEST_NAME} AND value RLIKE '^[0-9A-Fa-f-]+$'",
    ),
    ("number", False, f"NOT {_FOLLOWS_SECRET_NAME} AND value RLIKE '^[0-9+/_-]+$'"),
    (
        "words",
        False,
        f"NOT {_FOLLOWS_SECRET_NAME} AND value RLIKE '^(?:[A-Z]?[a-z/_-]+|[A-Z/_-]+)$'",
    ),
)


def build_feature_expressions(dictionary: Iterable[str]) -> dict[str, str]:
    """Return the SQL for each numeric feature by name. ``dictionary`` holds lowercase natural-language words."""
    char_class_pattern = "[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"
    non_dictionary_sql = f"regexp_replace(lower(value), {quoted(_build_trie_regex(sorted(set(dictionary))))}, '')"

    def char_ratio_sql(characters: str) -> str:
        return f"1 - length(translate(value, '{characters}', '')) / length(value)"

    def path_matches_sql(pattern: str) -> str:
        return f"coalesce(path, '') RLIKE {quoted('(?i)' + pattern)}"

    feature_exprs = {
        "length": "length(value)",
        "class_transitions": f"(regexp_count(value, '{char_class_pattern}') - 1) / length(value)",
        "letter_digit_transitions": "regexp_count(value, '[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])') / length(value)",
        "distinct_characters": _DISTINCT_CHARS,
        "digit_share": char_ratio_sql(string.digits),
        "hex_share": char_ratio_sql(string.hexdigits),
        "dictionary_coverage": f"1 - length({non_dictionary_sql}) / length(value)",
        "placeholder_words": _IS_PLACEHOLDER,
        "issued_prefix": f"value RLIKE {quoted(_ISSUED_TOKEN_PATTERN)}",
        "path_of_examples": path_matches_sql(
            r"test|fixture|example|sample|\bdocs?\b|\.md$|\.lock$|\.sum$"
        ),
        "path_of_settings": path_matches_sql(
            r"\.env|config|settings|credential|secret|\.pem$|\.ya?ml$|\.properties$"
        ),
        "secret_name_before": _FOLLOWS_SECRET_NAME,
        "digest_name_before": _FOLLOWS_DIGEST_NAME,
        "assignment_before": _IS_ASSIGNED,
        "url_user_before": "before RLIKE " + quoted(r"://[^\s:/@]+:$"),
        "example_nearby": "concat(before, ' ', after) RLIKE "
        + quoted(r"(?i)(?<![.@])\b(?:example|dummy|fake)\b"),
    }
    return {name: f"double({expr})" for name, expr in feature_exprs.items()}


def _build_trie_regex(words: list[str]) -> str:
    """Build a longest-match regex from sorted ``words``, nested by common prefix so that few branches are tried."""
    branches = [
        re.escape(first_char) + _build_trie_regex([word[1:] for word in group])
        for first_char, group in groupby(filter(None, words), lambda word: word[0])
    ]
    return f"(?:{'|'.join(branches)}){'?' * ('' in words)}" if branches else ""
