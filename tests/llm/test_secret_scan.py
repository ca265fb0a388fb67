"""Test secret candidate extraction, the random forest classifier and redaction.

All credentials are synthetic values generated for these tests and are not valid anywhere.
"""

import hashlib
import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor

from gemtally.llm import jobs
from gemtally.llm.secret_features import build_feature_expressions
from gemtally.llm.secret_scan import (
    find_candidates,
    forest_to_sql,
    label_by_rules,
    redact_secrets,
    scan_secrets,
    train_secret_model,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    LONG_TEXT,
    make_documents_df,
    make_edge_case_rows,
    prose,
    table,
)


def random_string(seed, length=32, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def finding(seed):
    """Generate a finding, labelled secret only if a random value is assigned to a credential name outside tests."""
    rng = random.Random(seed)
    is_random, has_credential_name, is_production = (
        rng.random() < 0.7 for _ in range(3)
    )
    words = "_".join(rng.choices(["the", "and", "value", "from", "vault"], k=6))
    value = random_string(seed, rng.randrange(24, 48)) if is_random else words
    name = rng.choice(
        ["token", "api_key", "password"]
        if has_credential_name
        else ["checksum", "commit", "colour"]
    )
    path = "deploy/.env" if is_production else "tests/fixtures.py"
    before = f'the value from the vault and {name} = "'
    after = f'" {prose(seed, 5)}'
    return (
        value,
        before,
        after,
        path,
        is_random and has_credential_name and is_production,
    )


def make_findings_df(spark, rows):
    return table(
        spark,
        rows,
        **dict.fromkeys(("value", "before", "after", "path"), pa.string()),
        is_secret=pa.bool_(),
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, None, None, None, True),
        ("unreviewed", "", "", "", None),
        ("", "", "", "", True),
    ]
    return train_secret_model(
        make_findings_df(spark, [*map(finding, range(800)), finding(0), *invalid_rows])
    )


def test_finds_all_candidate_formats_at_correct_offsets(spark):
    private_key = f"-----BEGIN RSA PRIVATE KEY-----\n{random_string(1, 64)}\n{random_string(2, 20)}==\n-----END RSA PRIVATE KEY-----"
    cases = [
        ("😀 ", private_key, "issued_format"),
        (
            " then ",
            f"eyJ{random_string(3, 12)}.{random_string(4, 12)}.{random_string(5, 12)}",
            "issued_format",
        ),
        (", ", "AKIA" + random_string(6, 16, string.ascii_uppercase), "issued_format"),
        ('\nSecret: "', "p4$$w0rd!?x", "assigned_to_secret"),
        ('" db://me:', "hunter22", None),
        ("@host PASSWORD = ", "a1b2!c3d4", "assigned_to_secret"),
        (" token=", "your_token_goes_here", "placeholder"),
        (" sha1: ", random_string(7, 40, "0123456789abcdef"), "named_digest"),
        (" é ", "Incomprehensibilities", "words"),
        (" ", "1234567890123456", "number"),
    ]
    text = "".join(prefix + value for prefix, value, _ in cases)
    candidates_df = find_candidates(
        make_documents_df(
            spark, [(None, text), (None, text), (2, "short words"), (3, None), (4, "")]
        )
    )
    assert_same_rows(
        candidates_df.select("start", "value"),
        [(text.index(value), value) for _, value, _ in cases],
    )
    assert_same_rows(
        label_by_rules(candidates_df).select("value", "kind"),
        [case[1:] for case in cases if case[2]],
    )


def test_features_match_manual_calculation(spark):
    feature_exprs = build_feature_expressions(["pass", "password", "word", "pat"])
    finding_df = make_findings_df(
        spark, [("PassWord_42pat", 'my token = "', '"', None, None)]
    )
    (actual,) = (
        dict(zip(feature_exprs, values))
        for values in collect_rows(finding_df.selectExpr(*feature_exprs.values()))
    )
    expected = {
        "length": 14,
        "class_transitions": 6 / 14,
        "dictionary_coverage": 11 / 14,
        "digit_share": 2 / 14,
    }
    expected |= {
        "secret_name_before": 1,
        "assignment_before": 1,
        "digest_name_before": 0,
        "path_of_examples": 0,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_forest_sql_matches_spark_ml_predictions(spark):
    training_df = spark.range(300).selectExpr(
        "rand(1) / 1e6 AS a", "randn(2) AS b", "double(a * 1e6 + b > rand(3)) AS label"
    )
    features_df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        training_df
    )
    forest = RandomForestRegressor(numTrees=4, maxDepth=4, seed=1).fit(features_df)
    predictions_df = forest.transform(features_df).selectExpr(
        "array(a, b) AS x", "prediction"
    )
    assert_same_rows(
        predictions_df.selectExpr("x", forest_to_sql(forest)), predictions_df
    )


def test_classifies_held_out_findings_accurately(spark, model):
    held_out = dict(enumerate(map(finding, range(1000, 1300))))
    rows = [
        (n, before + value + after, path)
        for n, (value, before, after, path, _) in held_out.items()
    ]
    predictions = dict(
        collect_rows(
            scan_secrets(make_documents_df(spark, rows), model).select(
                "doc_id", "is_secret"
            )
        )
    )
    assert sum(predictions[n] == row[-1] for n, row in held_out.items()) >= 0.98 * len(
        held_out
    )


def test_redaction_replaces_only_secrets(spark, model):
    def make_rows_with_secret(secret):
        line = (
            f'é token = "{secret}" commit = "{random_string(2)}" password = "{secret}"'
        )
        return [
            (1, line, "deploy/.env"),
            (1, line, "deploy/.env"),
            (None, f"{LONG_TEXT} {line}", "deploy/.env"),
        ]

    docs_df = make_documents_df(
        spark, [*make_rows_with_secret(random_string(1)), *make_edge_case_rows()]
    )
    redacted_df = redact_secrets(docs_df, model)
    assert redacted_df.columns == docs_df.columns
    assert_same_rows(
        redacted_df,
        make_documents_df(
            spark, [*make_rows_with_secret("[REDACTED]"), *make_edge_case_rows()]
        ),
    )


def test_empty_tables_and_single_class_labels(spark, model):
    assert collect_rows(scan_secrets(make_documents_df(spark, []), model)) == []
    for rows in ([], [(random_string(2), None, None, None, True)]):
        with pytest.raises(ValueError, match="both kinds"):
            train_secret_model(make_findings_df(spark, rows))


def test_model_trained_on_clean_corpus_redacts_isolated_secrets_of_each_format(spark):
    clean_texts = [
        "see https://site.example/some/rather/long/path and https://news.test/2021/05/owls-at-night-17.html",
        f'commit {random_string(1, 40, "0123456789abcdef")} sets colour = "dark-green" for internationalization',
        *map(prose, range(20)),
    ]
    private_key = f"-----BEGIN RSA PRIVATE KEY-----\n{random_string(2, 64)}\n{random_string(3, 20)}==\n-----END RSA PRIVATE KEY-----"
    secrets_by_template = {
        f"{prose(1, 9)} {{}} {prose(2, 9)}": "AKIA"
        + random_string(4, 16, string.ascii_uppercase + "234567"),
        "Here it is: {}": private_key,
        "connect to mysql://admin:{}@db.test/shop": "hunter22",
        "or amqp://svc:{}@queue.test": random_string(5, 14),
        "export it: {}": "ghp_" + random_string(6, 36),
    }

    def make_df_without_source(texts):
        return make_documents_df(spark, enumerate(texts)).drop("source")

    model = jobs.secret_model(make_df_without_source(clean_texts))
    redacted_df = redact_secrets(
        make_df_without_source(
            [
                *clean_texts,
                *(
                    template.format(value)
                    for template, value in secrets_by_template.items()
                ),
            ]
        ),
        model,
    )
    assert_same_rows(
        redacted_df,
        make_df_without_source(
            [
                *clean_texts,
                *(template.format("[REDACTED]") for template in secrets_by_template),
            ]
        ),
    )


def test_job_reports_assigned_tokens_without_python_udfs(spark, sample_data):
    data_dir = sample_data("0.01")
    expected = [
        (
            doc_id,
            match.start(1),
            len(match[1]),
            hashlib.sha256(match[1].encode()).hexdigest(),
        )
        for doc_id, text in collect_rows(
            pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
        )
        for match in re.finditer(r'(?i)token = "(\w+)"', text)
    ]
    findings_df = jobs.secret_findings(spark, data_dir)
    assert expected
    assert_same_rows(
        findings_df.where("is_secret").drop("score", "is_secret"), expected
    )
    assert not re.search(
        "Python|Arrow|Pandas|UDF",
        findings_df._jdf.queryExecution().executedPlan().toString(),
    )
