"""Test that each pipeline stage changes only the rows it targets. The insults and the secret token are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gemtally.llm.frames import materialize
from gemtally.sources.scratch import get_checkpoint_folder
from tests.comparing import assert_same_rows, collect_rows, list_table_files
from tests.llm.corpora import LONG_TEXT, make_documents_df, prose, table

BENCHMARK_ITEM = prose("exam question", 20)
SECRET_TOKEN = "0a1b2c3d4e5f6789" * 2

CLEAN = {n: prose(n, 100) for n in range(200)} | {
    200: None,
    201: "",
    202: LONG_TEXT,
    None: prose("no id"),
}
CLEAN |= {300 + n: f"{prose(-n)} un{'very' * n}characteristic" for n in range(1, 9)}
TOXIC = {1000 + n: f"{prose(1000 + n)} idiot scum" for n in range(40)}
DUPLICATES = {2000: CLEAN[0], 2001: CLEAN[1] + " one more"}
CONTAMINATED = {3000: f"{prose(3000)} 1 {BENCHMARK_ITEM} 2", 3001: BENCHMARK_ITEM}
SECRETS = {
    4000 + n: f'{prose(4000 + n)} token = "{SECRET_TOKEN[n:]}"' for n in range(4)
}
ROWS = [*(CLEAN | TOXIC | DUPLICATES | CONTAMINATED | SECRETS).items(), (2, CLEAN[2])]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    labels = [*((n, 0) for n in range(150)), *((1000 + n, 1) for n in range(30))]
    make_documents_df(spark, ROWS).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, doc_id=pa.int64(), toxic=pa.int32()).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(
        spark, [(1, BENCHMARK_ITEM)], item_id=pa.int64(), text=pa.string()
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return data_dir


def test_each_stage_is_applied_and_reflected_in_packed_output(spark, corpus):
    decontaminated = {3000: f"{prose(3000)} 1 … 2"}
    redacted = {n: f'{prose(n)} token = "[REDACTED]"' for n in SECRETS}
    expected = [
        [row for row in ROWS if row[0] not in TOXIC],
        (CLEAN | CONTAMINATED | SECRETS).items(),
        (CLEAN | decontaminated | SECRETS).items(),
        (CLEAN | decontaminated | redacted).items(),
    ]
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    docs_df = make_documents_df(spark, ROWS)
    for (_, stage), rows in zip(filter_stages, expected, strict=True):
        filtered_df = materialize(stage(spark, docs_df, corpus))
        assert filtered_df.dtypes == docs_df.dtypes
        assert_same_rows(filtered_df, make_documents_df(spark, rows))
        docs_df = filtered_df

    existing_files = list_table_files(
        get_checkpoint_folder(spark).removeprefix("file:")
    )
    packed_df = corpus_pipeline.run(spark, corpus)
    new_files = (
        list_table_files(get_checkpoint_folder(spark).removeprefix("file:"))
        - existing_files
    )
    assert new_files and not any(
        "text" in pq.read_schema(path).names for path in new_files
    )
    assert_same_rows(packed_df, pack_stage(spark, docs_df, corpus))
    assert_same_rows(
        packed_df.filter("start = 0").select("doc_id"), docs_df.select("doc_id")
    )


@pytest.mark.parametrize(
    "stage", dict(corpus_pipeline.STAGES).values(), ids=dict(corpus_pipeline.STAGES)
)
def test_stage_returns_no_rows_for_empty_input(spark, corpus, stage):
    assert collect_rows(stage(spark, make_documents_df(spark, []), corpus)) == []
