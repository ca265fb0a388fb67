"""Detect and redact credentials: a high-recall regex finds candidates, and a random forest filters false positives.

The forest is trained with Spark ML on a bounded sample of labelled findings, then compiled to a SQL expression.
Scanning uses only SQL and covers the full text. Findings can be labelled manually or bootstrapped with strict rules.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gemtally.functions.sql import (
    ROWS_BEFORE_CURRENT,
    with_pushdown_barrier,
    let,
    aliased_exprs,
    over,
    quoted,
)
from gemtally.llm.frames import replace_text
from gemtally.llm.secret_features import (
    CANDIDATE,
    CONTEXT_CHARS,
    LABELLING_RULES,
    build_feature_expressions,
)
from gemtally.operators.joins import broadcast_if_small

FINDINGS_PER_KIND = 1_000

_CANDIDATE_VALUES_SQL = f"regexp_extract_all(text, {quoted(CANDIDATE)}, 0)"
_CANDIDATE_GAPS_SQL = f"split(text, {quoted(CANDIDATE)})"
_BEFORE = f"right(gaps[i], {CONTEXT_CHARS})"
_AFTER = f"left(gaps[i + 1], {CONTEXT_CHARS})"
_FINDING_COLUMNS = ("value", "before", "after", "path")


class SecretModel(NamedTuple):
    """The dictionary used to compute features, and the forest as a SQL expression over the feature array ``x``."""

    dictionary: Sequence[str]
    forest: str

    def score(self) -> str:
        """Return a SQL expression for the probability that a candidate is a secret."""
        return let(
            "x",
            f"array({', '.join(build_feature_expressions(self.dictionary).values())})",
            self.forest,
        )


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return each candidate in ``text`` with ``doc_id``, ``start``, ``value``, ``before``, ``after`` and ``path``.

    ``start`` is a zero-based character offset. ``path_col`` names the document's source column, which may be null or
    missing; the id may also be null. Texts are never truncated. Null or empty texts and empty input yield no
    candidates. Rows are deduplicated by id, path and text. Other columns are ignored.
    """
    texts = docs.select(
        "doc_id", _get_path_column(docs, path_col), F.col("text").cast("string")
    )
    matched = texts.selectExpr(
        "*", with_pushdown_barrier(values=_CANDIDATE_VALUES_SQL)
    ).filter("size(values) > 0")
    fields = f"i AS place, value AS value, {_BEFORE} AS before, {_AFTER} AS after, length(gaps[i]) AS gap"
    candidates_sql = let(
        "gaps",
        _CANDIDATE_GAPS_SQL,
        f"transform(values, (value, i) -> struct({fields}))",
    )
    with_candidates = matched.selectExpr(
        "doc_id",
        "path",
        with_pushdown_barrier(text_hash="xxhash64(text)", candidates=candidates_sql),
    )
    doc_key_cols = ["doc_id", "path", "text_hash"]
    deduplicated = with_candidates.selectExpr(
        *doc_key_cols, "inline(candidates)"
    ).distinct()
    start_sql = f"gap + coalesce(sum(gap + length(value)) {over(doc_key_cols, ['place'], ROWS_BEFORE_CURRENT)}, 0) AS start"
    return deduplicated.selectExpr("doc_id", start_sql, *_FINDING_COLUMNS)


def label_by_rules(candidates: DataFrame) -> DataFrame:
    """Return the candidates that match one of ``LABELLING_RULES``, adding ``is_secret`` and the rule name as ``kind``."""
    cases = " ".join(
        f"WHEN {condition} THEN struct('{name}' AS kind, {is_secret} AS is_secret)"
        for name, is_secret, condition in LABELLING_RULES
    )
    labelled = candidates.selectExpr(
        "*", with_pushdown_barrier(label=f"CASE {cases} END")
    )
    return labelled.filter("label IS NOT NULL").select(*candidates.columns, "label.*")


def train_secret_model(
    findings: DataFrame,
    *,
    max_per_kind: int = FINDINGS_PER_KIND,
    num_trees: int = 32,
    max_depth: int = 8,
) -> SecretModel:
    """Train on findings with ``value``, ``before``, ``after``, ``path``, ``is_secret`` and optionally ``kind``.

    At most ``max_per_kind`` distinct findings are sampled per label and kind. Both labels are weighted equally, as are
    the kinds within each label, to correct for class imbalance. The dictionary is built from the words surrounding the
    sampled findings. Findings with no value or label are ignored. Raises ``ValueError`` unless both labels are present.
    """
    kind_sql = (
        "concat_ws(' ', is_secret, kind)"
        if "kind" in findings.columns
        else "string(is_secret)"
    )
    string_exprs = [
        f"coalesce(string({name}), '') AS {name}" for name in _FINDING_COLUMNS
    ]
    normalized = findings.selectExpr(
        *string_exprs, "boolean(is_secret) AS is_secret", f"{kind_sql} AS kind"
    )
    valid_findings = normalized.filter(
        "value != '' AND is_secret IS NOT NULL"
    ).distinct()
    with _cache_temporarily(
        valid_findings.selectExpr(
            "*", f"abs(xxhash64({', '.join(_FINDING_COLUMNS)}) / pow(2, 63)) AS draw"
        )
    ) as hashed:
        kind_counts = broadcast_if_small(hashed.groupBy("kind").count())
        downsampled = hashed.join(kind_counts, "kind").filter(
            f"draw * count <= {2 * max_per_kind}"
        )
        # Use a single sorted partition so the forest is deterministic regardless of input partitioning.
        ranked = downsampled.repartition(1).selectExpr(
            "*", f"row_number() {over(['kind'], ['draw'])} AS place"
        )
        with _cache_temporarily(ranked.filter(f"place <= {max_per_kind}")) as sample:
            return _fit_random_forest(sample, num_trees, max_depth)


def _fit_random_forest(
    sample: DataFrame, num_trees: int, max_depth: int
) -> SecretModel:
    kinds_per_label = dict(
        sample.groupBy("is_secret").agg(F.count_distinct("kind")).collect()
    )
    if len(kinds_per_label) < 2:
        raise ValueError(
            "Training needs findings of both kinds: secrets and false positives."
        )
    dictionary = _build_dictionary(sample)
    feature_exprs = build_feature_expressions(dictionary)
    weight_sql = f"1000D / IF(is_secret, {kinds_per_label[True]}, {kinds_per_label[False]}) / count(*) {over(['kind'])}"
    examples = sample.select(
        *aliased_exprs(**feature_exprs, label="double(is_secret)", weight=weight_sql)
    )
    vectors = VectorAssembler(
        inputCols=list(feature_exprs), outputCol="features"
    ).transform(examples)
    # With 0/1 labels, regression splits are equivalent to Gini impurity splits, and leaf values are probabilities.
    regressor = RandomForestRegressor(
        numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="sqrt", seed=0
    )
    return SecretModel(
        dictionary, forest_to_sql(regressor.setWeightCol("weight").fit(vectors))
    )


@contextmanager
def _cache_temporarily(findings: DataFrame) -> Iterator[DataFrame]:
    """Cache findings for the duration of the block. They contain secrets, so avoid writing them to shared storage."""
    try:
        yield findings.cache()
    finally:
        findings.unpersist()


def forest_to_sql(forest: RandomForestRegressionModel) -> str:
    """Compile the forest to SQL that averages its trees, each as nested conditionals on the feature array ``x``."""

    def subtree_to_sql(nodes: Iterator[re.Match]) -> str:
        feature_index, threshold, leaf_value = next(nodes).groups()
        return (
            f"{leaf_value}D"
            if leaf_value
            else f"if(x[{feature_index}] <= {threshold}D, {subtree_to_sql(nodes)}, {subtree_to_sql(nodes)})"
        )

    preorder_nodes = re.finditer(
        r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", forest.toDebugString
    )
    return f"({' + '.join(subtree_to_sql(preorder_nodes) for _ in range(forest.getNumTrees))}) / {forest.getNumTrees}"


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    threshold: float = 0.5,
    path_col: str = "source",
) -> DataFrame:
    """Score each candidate from ``find_candidates``, flagging it as a secret if it scores at least ``threshold``.

    Returns ``doc_id``, ``start``, ``length``, ``value_sha256``, ``score`` and ``is_secret``. The report never contains
    plaintext secrets.
    """
    scored = find_candidates(docs, path_col).selectExpr(
        "*", with_pushdown_barrier(score=model.score())
    )
    report_cols = aliased_exprs(
        length="bigint(length(value))", value_sha256="sha2(value, 256)"
    )
    return scored.select(
        "doc_id",
        "start",
        *report_cols,
        "score",
        (F.col("score") >= threshold).alias("is_secret"),
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    threshold: float = 0.5,
    path_col: str = "source",
    replacement: str = "[REDACTED]",
) -> DataFrame:
    """Replace every secret that ``scan_secrets`` would find in ``text`` with ``replacement``.

    ``n_chars`` is recomputed if present. All rows, null texts and other columns are preserved, and there is no shuffle.
    """
    score_sql = let("before", _BEFORE, let("after", _AFTER, model.score()))
    redacted_value_sql = (
        f"if({score_sql} >= {threshold}D, {quoted(replacement)}, value)"
    )
    segments_sql = (
        f"transform(values, (value, i) -> concat({redacted_value_sql}, gaps[i + 1]))"
    )
    redacted_text_sql = let(
        "gaps", _CANDIDATE_GAPS_SQL, f"concat(gaps[0], array_join({segments_sql}, ''))"
    )
    rows = docs.select(
        F.struct("*").alias("row"), _get_path_column(docs, path_col), "text"
    )
    return replace_text(
        rows,
        let(
            "values",
            _CANDIDATE_VALUES_SQL,
            f"if(size(values) > 0, {redacted_text_sql}, text)",
        ),
    )


def _build_dictionary(findings: DataFrame) -> list[str]:
    words = findings.selectExpr(
        "explode(regexp_extract_all(lower(before || ' ' || after), '[a-z]{3,}', 0)) AS word"
    )
    return sorted(word for (word,) in words.distinct().collect())


def _get_path_column(docs: DataFrame, path_col: str) -> Column:
    return (
        (F.col(path_col) if path_col in docs.columns else F.lit(None))
        .cast("string")
        .alias("path")
    )
