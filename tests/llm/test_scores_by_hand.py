"""Test the toxicity, quality and secret classifiers against row-by-row Python reference implementations.

All texts and credentials are synthetic.
"""

import math
import random
import re
import string
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
import xxhash

from gemtally.llm import quality, secret_scan, toxicity
from gemtally.llm.secret_features import CANDIDATE, build_feature_expressions
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, prose, table

_UINT64_MASK = 2**64 - 1


def mix(value):
    """Apply the SplitMix64 finalizer."""
    value &= _UINT64_MASK
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        value = (value ^ value >> shift) * factor & _UINT64_MASK
    return value ^ value >> 31


def number(data):
    return int.from_bytes(data, "little")


def word_hash(word):
    if len(word) > 32:
        return xxhash.xxh3_64_intdigest(word)
    value = mix(number(word[:8]) + len(word) * 0x9E3779B97F4A7C15)
    for start in range(8, len(word), 8):
        value = mix(value ^ number(word[start : start + 8]))
    return value


def logistic(log_odds):
    return 1 / (1 + math.exp(-log_odds))


def make_labels_df(spark, rows, *label_cols):
    return table(
        spark, rows, doc_id=pa.int64(), **dict.fromkeys(label_cols, pa.bool_())
    )


def chain_probabilities(chain, text):
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    prefix_hashes = [
        mix(number(word[:size]))
        for word in words
        for size in (4, 6)
        if len(word) >= size
    ]
    bucket_counts = Counter(
        feature_hash >> 42 for feature_hash in [*map(word_hash, words), *prefix_hashes]
    )
    active_buckets = {
        *bucket_counts,
        *(
            2**22 - 1 - bucket
            for bucket, count in bucket_counts.items()
            if count > 1 and 200 * count >= len(words)
        ),
    }
    probabilities = []
    for classifier in chain.values():
        text_score = sum(
            weight
            for bucket, weight in zip(classifier.cells, classifier.cell_weights)
            if bucket in active_buckets
        )
        probabilities.append(
            logistic(
                text_score
                + sum(map(math.prod, zip(probabilities, classifier.earlier_weights)))
                + classifier.bias
            )
        )
    return probabilities


def test_toxicity_scores_match_reference(spark):
    rows = [
        (n, prose(n) + " Nitwitted oaf, oaf!" * (n % 4 == 0) + " wallop" * (n % 5 == 0))
        for n in range(300)
    ]
    labels = [(n, n % 4 == 0, n % 5 == 0, n % 4 == 0 or n % 5 == 0) for n in range(200)]
    rows, categories = [*rows, *enumerate(EDGE_CASE_TEXTS, 1_000)], (
        "insult",
        "threat",
        "toxic",
    )
    chain = toxicity.train_chain(
        make_documents_df(spark, rows),
        make_labels_df(spark, labels, *categories),
        categories,
    )
    actual = {
        doc_id: scores
        for doc_id, _, *scores in collect_rows(
            toxicity.score_toxicity(make_documents_df(spark, rows), chain)
        )
    }
    assert actual == {
        doc_id: pytest.approx(chain_probabilities(chain, text), abs=1e-5)
        for doc_id, text in rows
    }


def quality_probabilities(model, text, source):
    def log_odds(view, hashes, total):
        weights, bias = model.views[view]
        counts = Counter(feature_hash >> 48 for feature_hash in hashes).items()
        return bias + sum(
            float(weights[bucket]) * float(np.float16(math.sqrt(count / total)))
            for bucket, count in counts
        )

    def hash_field(name, value):
        seed = xxhash.xxh64_intdigest(name.encode(), 42)
        return seed if value is None else xxhash.xxh64_intdigest(value.encode(), seed)

    data = (text or "").encode()
    words = data.split()
    num_lines = data.count(b"\n") + 1
    repeat_features = [0 for first, second in pairwise(words) if first == second]
    content_hashes = [
        *map(word_hash, words),
        *(mix(~number(word[-2:])) for word in words),
        *repeat_features,
    ]
    layout_stats = [
        len(data) + 1,
        num_lines,
        (len(words) + 1) / num_lines,
        ((len(data) + 1) / (len(words) + 1)) ** 4,
    ]
    log_bins = [
        math.floor(resolution * math.log2(stat))
        for resolution in (1, 3)
        for stat in layout_stats
    ]
    layout_features = [
        log_bin + (index << 32) for index, log_bin in enumerate(log_bins, 1)
    ]
    metadata_hashes = map(
        mix, [hash_field("source", source), hash_field("lang", None), *layout_features]
    )
    view_logits = [
        log_odds("content", content_hashes, len(words)),
        log_odds("metadata", metadata_hashes, 1),
    ]
    return [
        logistic(logit)
        for logit in (
            np.dot(view_logits, model.view_weights) + model.bias,
            *view_logits,
        )
    ]


def test_quality_scores_match_reference_without_calibration_leakage(spark, monkeypatch):
    def make_page(n):
        return (
            (prose(n), "library") if n % 3 else (f"buy win now now {n}\n" * 9, "farm")
        )

    def fit_view_with_leakage_check(view, training, held_out):
        assert not set(training["draw"].to_pylist()) & set(held_out["draw"].to_pylist())
        return original_fit_view(view, training, held_out)

    original_fit_view = quality._fit_view
    monkeypatch.setattr(quality, "_fit_view", fit_view_with_leakage_check)
    # Every labelled page has an unlabelled duplicate with a different id.
    rows = [
        *((n, *make_page(n % 300)) for n in range(600)),
        *((n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS, 1_000)),
    ]
    views = quality.build_page_views(make_documents_df(spark, rows))
    labels = [(n, n % 3 > 0) for n in range(200)]
    model = quality.co_train(
        views, make_labels_df(spark, labels, "quality"), rounds=1, confidence=0.8
    )
    assert all(model.pseudo_labels.values())
    actual = {
        doc_id: scores
        for doc_id, *scores in collect_rows(
            quality.score_quality(views, model).drop("keep")
        )
    }
    assert actual == {
        doc_id: pytest.approx(quality_probabilities(model, *row), abs=1e-4)
        for doc_id, *row in rows
    }


def test_secret_scores_match_reference_for_handwritten_forest(spark):
    def reference_score(value, before, path):
        char_class_runs = groupby(
            value, lambda char: (char.islower(), char.isupper(), char.isdigit())
        )
        votes = [
            len(value) > 20,
            (len(list(char_class_runs)) - 1) / len(value) > 0.33,
            len(re.sub("vault|value", "", value.lower())) / len(value) > 0.49,
            "test" not in path,
            re.search(r"token\W*$", before) is not None,
        ]
        return sum(vote << index for index, vote in enumerate(votes)) / 32

    dictionary = ["value", "vault"]
    rng = random.Random(1)
    feature_refs = {
        name: f"x[{index}]"
        for index, name in enumerate(build_feature_expressions(dictionary))
    }
    stumps = [
        "{length} > 20",
        "{class_transitions} > 0.33",
        "{dictionary_coverage} < 0.51",
    ]
    stumps += ["{path_of_examples} = 0", "{secret_name_before} = 1"]
    forest_sql = " + ".join(
        f"if({stump.format(**feature_refs)}, {2**index / 32}D, 0D)"
        for index, stump in enumerate(stumps)
    )

    def random_assignment():
        fragments = rng.choice(
            [string.ascii_letters + string.digits, ["vault", "Value", "_", "7", "x"]]
        )
        return f'{rng.choice(["token", "é colour"])} = "{"".join(rng.choices(fragments, k=rng.randint(4, 30)))}"'

    rows = [
        (
            n,
            "\n".join(random_assignment() for _ in range(n % 4)),
            rng.choice(["tests/a.py", "app/b.py"]),
        )
        for n in range(200)
    ]
    expected = [
        (
            doc_id,
            match.start(),
            len(match[0]),
            reference_score(match[0], text[: match.start()], path),
        )
        for doc_id, text, path in rows
        for match in regex.finditer(CANDIDATE, text, regex.ASCII)
    ]
    findings_df = secret_scan.scan_secrets(
        make_documents_df(spark, rows), secret_scan.SecretModel(dictionary, forest_sql)
    )
    assert len({row[-1] for row in expected}) > 16
    assert_same_rows(findings_df.select("doc_id", "start", "length", "score"), expected)
