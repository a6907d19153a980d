"""Build a training mix from a raw corpus, removing toxic text, boilerplate, near duplicates and benchmark passages.

Each stage takes the Spark session, the output of the previous stage, and the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns, including any extra ones,
and modify only ``text`` and ``n_chars``. Texts are processed without truncation, and empty input yields empty output.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logweir.llm.boilerplate import remove_boilerplate
from logweir.llm.decontamination import decontaminate
from logweir.llm.frames import apply_preserving_columns
from logweir.llm.queries import score_toxicity_from_flags, read_table, plan_standard_mix
from logweir.llm.similarity import drop_near_duplicates
from logweir.scratch import materialize_as_table
from logweir.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a severity model trained on the labelled subset.

    Null or empty text is scored like non-abusive text, and duplicate rows get the same result. If no documents are
    labelled, all are kept.
    """
    labels = read_table(spark, sf_dir, "labels")
    return apply_preserving_columns(
        docs, lambda df: score_toxicity_from_flags(df, labels).filter(~col("toxic"))
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents that contain only such lines.

    Documents that were already null or blank are kept. Null sources and duplicate rows do not increase a line's
    source count.
    """
    should_keep = (col("n_removed_lines") == 0) | col("text").rlike(r"\S")
    return apply_preserving_columns(
        docs, lambda df: remove_boilerplate(df).filter(should_keep)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster.

    Rows tied for the lowest id are all kept, and null ids sort last. Null or blank texts are kept without clustering.
    """
    return apply_preserving_columns(docs, drop_near_duplicates)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents, and strip benchmark passages from those with only minor overlap.

    Null or empty text counts as clean, and duplicate rows get the same result. If the benchmark is empty, all
    documents are kept.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return apply_preserving_columns(docs, lambda df: decontaminate(df, benchmark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the text of the standard mix, sharded in training order.

    A null source is treated as its own source, null or blank texts are excluded, and duplicate rows count once.
    """
    return plan_standard_mix(docs).texts()


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Write the training mix to a new directory, partitioned by shard."""
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args()
    mix = run(build_session("logweir-corpus"), args.data_dir)
    sorted_mix = mix.repartition("shard").sortWithinPartitions(
        "shard", "position", "offset"
    )
    sorted_mix.write.partitionBy("shard").parquet(args.output_dir)


if __name__ == "__main__":
    main()
