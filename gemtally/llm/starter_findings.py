"""Synthetic labelled findings of every kind and both classes, so the forest learns secrets that are rare in its corpus.

The values are randomly generated here; none is a real credential.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from gemtally.functions.sql import quoted
from gemtally.llm.secret_features import CONTEXT_CHARS

_FILLER_WORDS = (
    "the and for with from this that see about page news article user guide index report data file image world "
    "international development information release notes config server client value light dark example"
).split()
_SAMPLE_PATHS = ("", "", "web", "deploy/.env", "app/settings.py", "docs/setup.md")
_MIXED = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"


def generate_starter_findings(
    spark: SparkSession, rows_per_kind: int = 40
) -> DataFrame:
    """Generate ``rows_per_kind`` findings of each kind, with the columns that ``train_secret_model`` expects."""
    rng, rows = random.Random(0), []
    for kind, is_secret, prefix, value, suffix in (
        finding
        for _ in range(rows_per_kind)
        for finding in _generate_finding_per_kind(rng)
    ):
        before, after = (
            " ".join(rng.choices(_FILLER_WORDS, k=rng.randrange(9))) for _ in range(2)
        )
        fields = (
            value,
            f"{before} {prefix}"[-CONTEXT_CHARS:],
            f"{suffix} {after}"[:CONTEXT_CHARS],
            rng.choice(_SAMPLE_PATHS),
        )
        rows.append(
            f"({', '.join(map(quoted, fields))}, 'made-up {kind}', {is_secret})"
        )
    return spark.sql(f"VALUES {', '.join(rows)}").toDF(
        "value", "before", "after", "path", "kind", "is_secret"
    )


def _generate_finding_per_kind(
    rng: random.Random,
) -> Iterator[tuple[str, bool, str, str, str]]:
    """Yield one ``(kind, is_secret, prefix, value, suffix)`` tuple for each kind of finding."""

    def rand_str(min_len: int, max_len: int = 0, alphabet: str = _MIXED) -> str:
        return "".join(
            rng.choices(alphabet, k=rng.randint(min_len, max_len or min_len))
        )

    def rand_words(separator: str, min_words: int = 4) -> str:
        return separator.join(
            rng.choices(_FILLER_WORDS, k=rng.randint(min_words, min_words + 2))
        )

    choice = rng.choice
    key_name = rng.choice(["token", "API_KEY", "client_secret", "password", "auth"])
    password = choice(
        [
            rand_str(8, 24),
            rand_str(8, 20, _MIXED + "!#&*"),
            rand_words("", 2) + rand_str(1, 4, string.digits),
        ]
    )
    api_token = choice(
        [
            "ghp_" + rand_str(36),
            "xoxb-" + rand_str(24, 48),
            "sk_live_" + rand_str(24),
            "AIza" + rand_str(35),
        ]
    )
    pem_body = "\n".join(
        rand_str(64, alphabet=_MIXED + "+/") for _ in range(rng.randint(1, 6))
    )
    yield "key id", True, choice(["", "id = ", "key "]), "AKIA" + rand_str(
        16, alphabet=_MIXED[26 : choice([52, 62])]
    ), ""
    yield "issued token", True, choice(["", f"{key_name}: "]), api_token, ""
    yield "web token", True, choice(
        ["", "Bearer "]
    ), f"eyJ{rand_str(16, 40)}.{rand_str(16, 90)}.{rand_str(16, 43)}", ""
    yield "private key", True, "", f"-----BEGIN PRIVATE KEY-----\n{pem_body}\n-----END PRIVATE KEY-----", ""
    yield "assigned token", True, choice(
        [f'{key_name} = "', f"{key_name}=", "Bearer "]
    ), rand_str(20, 64, choice([_MIXED, _HEX])), ""
    yield "password", True, choice(['password = "', "pwd: ", "PASSWORD="]), password, ""
    yield "URL password", True, f"{choice(['https', 'postgres', 'ftp'])}://{choice(_FILLER_WORDS)}:", password, "@host/db"

    placeholder = choice(
        [
            "your_token_goes_here",
            "${DB_PASSWORD}",
            "x" * 20,
            "<password>",
            f"AKIA{'Q' * 9}EXAMPLE",
        ]
    )
    digest = rand_str(choice([32, 40, 64]), alphabet=_HEX)
    year = rng.randrange(1990, 2030)
    long_word = choice(
        [rand_words(""), rand_words("_"), rand_words(" ").title().replace(" ", "")]
    )
    setting = choice(
        [rand_words("-", 2), f"{year}-01-01", f"v{year}.10.2", "0.0.0.0:80"]
    )
    yield "placeholder", False, choice(
        [f'{key_name} = "', "https://user:", ""]
    ), placeholder, ""
    yield "digest", False, choice(
        ["sha256: ", "commit ", 'checksum = "', ""]
    ), digest, ""
    yield "identifier", False, choice(["id: ", ""]), "-".join(
        rand_str(length, alphabet=_HEX) for length in (8, 4, 4, 4, 12)
    ), ""
    yield "address", False, "https://site.", f"{choice(['com', 'org'])}/{rand_words('/', 1)}/{year}/{rand_words('-', 1)}", ""
    yield "long word", False, choice(["", "", f"{key_name} "]), long_word, ""
    yield "foreign word", False, "", rand_str(16, 30, string.ascii_lowercase) + choice(
        ["", str(year), "_2", "-b"]
    ), ""
    yield "setting", False, f'{choice(_FILLER_WORDS)} = "', setting, '"'
    yield "number", False, "", choice(["+", ""]) + rand_str(
        16, 24, string.digits + "-"
    ), ""
