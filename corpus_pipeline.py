"""From a corpus folder to packed training sequences: ``spark-submit corpus_pipeline.py CORPUS OUTPUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vitrine.llm import stages
from vitrine.llm.packing import assemble_sequences
from vitrine.llm.progress import StageCheckpoints
from vitrine.session import build_session

STAGES = [
    ("quality_rules", stages.quality_rules),
    ("simhash_near_dedup", stages.near_dedup),
    ("substring_dedup", stages.substring_dedup),
    ("benchmark_decontamination", stages.decontamination),
    ("best_fit_packing", stages.packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter, deduplicate and decontaminate ``documents``, then return the packed token pieces."""
    return stages.run_stages(spark, sf_dir, STAGES)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the stages on a corpus folder and write one row per sequence."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    parser.add_argument(
        "--progress",
        help="folder that keeps each stage's result, from which a stopped run resumes",
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    checkpoints = StageCheckpoints(spark, args.progress) if args.progress else None
    assemble_sequences(
        stages.run_stages(spark, args.corpus, STAGES, checkpoints)
    ).write.parquet(args.output)
    if checkpoints:
        checkpoints.summary().show(truncate=False)


if __name__ == "__main__":
    main()
