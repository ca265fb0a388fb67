"""Build packed training sequences from a raw corpus: ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from gemtally.llm import stages
from gemtally.session import build_session

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.drop_near_duplicates),
    ("decontamination", stages.cut_benchmark_passages),
    ("secrets", stages.redact_secrets),
    ("packing", stages.pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``data_dir`` and return the segments of the packed sequences."""
    return stages.run_stages(spark, [stage for _, stage in STAGES], data_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output_dir)
