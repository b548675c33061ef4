"""Build a deduplicated, decontaminated training mix from raw documents.

spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from lotwash.llm import stages
from lotwash.llm.jobs import DOCUMENTS
from lotwash.session import build_session
from lotwash.sources.tables import read_table
from lotwash.workspace import new_scratch_path

PIPELINE_STAGES = [
    ("language_id", stages.keep_known_languages),
    ("line_dedup", stages.remove_repeated_lines),
    ("jaccard_join", stages.remove_near_duplicates),
    ("decontamination", stages.remove_benchmark_leaks),
    ("source_mix", stages.mix_sources),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and return the training mix.

    Each stage writes a new Parquet table named after the stage, which the next stage reads as its
    input. Tables go to ``output_dir``, or to the shared scratch directory by default.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, data_dir, DOCUMENTS)
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def main() -> None:
    """Parse the command-line arguments and run the pipeline."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the result of every stage")
    args = parser.parse_args()
    mix_df = run(build_session(), args.data_dir, args.output_dir)
    print(
        f"{mix_df.count()} documents are in {args.output_dir}/{PIPELINE_STAGES[-1][0]}"
    )


if __name__ == "__main__":
    main()
