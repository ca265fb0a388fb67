"""Tests for the CLI, the shared checkpoint directory and concurrent job execution."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from gemtally.cli import JOBS, build_parser, main
from gemtally.concurrency import run_concurrently
from gemtally.model import PURCHASES
from gemtally.sources.scratch import resolve_output_folder, get_checkpoint_folder
from tests.games import make_event


def test_every_job_has_a_subcommand_with_its_defaults():
    parser = build_parser()
    args_by_job = {name: parser.parse_args([name, "folder"]) for name in JOBS}
    assert args_by_job["ingest_topics_to_bronze"].interval_seconds == 10
    assert args_by_job["stream_silver_upsert"].interval_seconds == 300
    assert args_by_job["refresh_continuously"].gold_interval_seconds == 600


def test_command_prints_its_result(spark, folder, capsys):
    folder.deliver(make_event(PURCHASES, "e", "p", "2025-01-01"))
    main(["live_feed", folder.path, "--kinds", "gem_purchases", "--length", "1"])
    assert "Bought 100 gems for $0.99" in capsys.readouterr().out


def test_streaming_command_saves_its_result(spark, folder, output_dir, tmp_path):
    folder.deliver(
        *(make_event(PURCHASES, f"e{n}", "p", "2025-01-01") for n in range(5))
    )
    alerts_path = str(tmp_path / "alerts")
    main(
        [
            "stream_purchase_bursts",
            folder.path,
            "--output-dir",
            output_dir,
            "--save-to",
            alerts_path,
        ]
    )
    assert pq.read_table(alerts_path)["purchase_count"].to_pylist() == [5, 5]


def make_fake_cluster_session(conf):
    """Return a stub SparkSession for a YARN cluster. The addresses used with it are fictitious."""
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_default_output_dirs_are_unique_and_under_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs://head/shared/"})
    first_dir = resolve_output_folder(session, None)
    second_dir = resolve_output_folder(session, None)
    assert first_dir != second_dir and first_dir.startswith(
        "hdfs://head/shared/gemtally-"
    )


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_fake_cluster_session({}))


def test_task_failure_skips_only_downstream_tasks(spark):
    completed = []

    def run_task(name):
        if name == "input":
            raise OSError("made-up crash")
        completed.append(name)

    with pytest.raises(OSError):
        run_concurrently(
            spark,
            run_task,
            ["input", "reader", "other"],
            after=lambda name: ["input"] * (name == "reader"),
        )
    assert completed == ["other"]
