"""Jobs that run each corpus operator on a directory of ``documents``, ``benchmark`` and ``labels`` Parquet tables."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from logweir.llm.boilerplate import remove_boilerplate
from logweir.llm.decontamination import find_contamination
from logweir.llm.kneser_ney import train_kneser_ney
from logweir.llm.language_id import identify_language, learn_profiles
from logweir.llm.masked_lm import score_pseudo_likelihood, train_masked_model
from logweir.llm.mixing import MixPlan, measure_sources, plan_mix
from logweir.llm.quality import evaluate_quality
from logweir.llm.repeats import find_repeats
from logweir.llm.similarity import group_near_duplicates
from logweir.llm.spans import with_remaining_bytes
from logweir.llm.toxicity import (
    fit_severity_model,
    collect_training_examples,
    grade_binary_labels,
    score_toxicity,
)

# Standard mix settings: source weights, assigned in name order, and mix size as a multiple of the corpus size.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SIZE = 1.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark, in matched words and matched benchmark items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, perplexity under a model trained on the corpus, and filter decision."""
    docs = read_table(spark, data_dir, "documents")
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    decision_cols = (
        "base_failed",
        "kept",
        "perplexity",
        "min_perplexity",
        "max_perplexity",
    )
    return evaluate_quality(docs, train_kneser_ney(docs)).select(
        "doc_id", *metric_cols, *decision_cols
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of duplicated 400-byte substrings, including the first, and report per-document stats.

    Duplicated passages of more than 50 words are retained if they are shorter than 400 bytes. ``n_repeated_words``
    counts the words in all duplicated passages of more than 50 words, whether or not they were removed.
    ``has_repeats`` flags documents with either a byte-level or a word-level duplicate.
    """
    repeats = find_repeats(
        read_table(spark, data_dir, "documents"), keep_first=False, min_words=51
    )
    n_bytes = zeroifnull(octet_length("text")).cast("long")
    n_words = aggregate(
        "word_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return with_remaining_bytes(repeats, "repeat_spans", "kept").select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("repeat_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        n_words.alias("n_repeated_words"),
        (size("repeat_spans") + size("word_spans") > 0).alias("has_repeats"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on a 75% split, with the rest held out."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", coalesce(held_out, lit(False))
    )
    profiles = learn_profiles(docs.filter(~col("held_out")))
    return identify_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix using ``SOURCE_WEIGHTS``, with the null source sorted last and at most two epochs per source."""
    corpus = measure_sources(docs)
    sources = sorted(corpus.source_sizes, key=lambda source: (source is None, source))
    return plan_mix(
        corpus,
        dict(zip(sources, cycle(SOURCE_WEIGHTS))),
        MIX_SIZE * sum(corpus.source_sizes.values()),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, with its source's size and target."""
    return plan_standard_mix(read_table(spark, data_dir, "documents")).usage()


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    grouped = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return grouped.select("doc_id", "n_shingles", "component_id", "component_size")


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in at least four sources and at least four distinct texts."""
    cleaned = remove_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed_lines", "text")


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked language model trained on the full corpus."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_pseudo_likelihood(docs, train_masked_model(docs))
    return scored.select(
        "doc_id", "n_tokens", "pseudo_log_likelihood", "pseudo_perplexity"
    )


def score_toxicity_from_flags(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score ``docs`` for toxicity with a model trained on grades derived from the ``toxic`` flags in ``labels``."""
    return score_toxicity(
        docs,
        fit_severity_model(
            grade_binary_labels(collect_training_examples(docs, labels, "toxic"))
        ),
    )


def toxicity_severities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity (0 to 3) and whether it is rejected as toxic."""
    scored = score_toxicity_from_flags(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return scored.select("doc_id", "toxic", "p_toxic", "expected_severity", "grade")
