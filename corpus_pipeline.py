"""Five-stage pipeline that turns raw documents into packed training sequences."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from quejario.llm import stages
from quejario.session import build_session
from quejario.storage.scratch import stage

STAGES = [
    ("toxicity", stages.remove_toxic),
    ("line_dedup", stages.remove_repeated_lines),
    ("jaccard_join", stages.remove_near_duplicates),
    ("decontamination", stages.remove_contaminated),
    ("best_fit_packing", stages.pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final output.

    Each stage's output is written as Parquet to the shared directory and read back by the next
    stage, so losing an executor never recomputes an earlier stage.
    """
    docs = stages.read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the layout of the sequences")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
