"""Queries that run each operator with its production settings on a directory of corpus tables.

The tables are ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html), ``benchmark``
(item_id, text) and ``labels`` (doc_id, quality), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdover.llm import personal_data, secret_scan
from holdover.llm.decontamination import find_contamination
from holdover.llm.html_extraction import extract_main_text
from holdover.llm.language_id import identify_language, train_language_model
from holdover.llm.mixing import MixPlan, MixConfig, cyclic_weights
from holdover.llm.near_duplicates import Similarity, find_near_duplicates
from holdover.llm.personal_data_examples import generate_synthetic_examples
from holdover.llm.quality_classifier import score_quality, train_quality_model
from holdover.llm.quality_rules import apply_quality_rules
from holdover.llm.sampling import is_held_out
from holdover.llm.span_tagger import train_tagger
from holdover.llm.spans import summary
from holdover.sources.tables import repartition_small_file

SOURCE_WEIGHTS = (5, 2, 1)
# Dropping a good document costs more than keeping a poor one, so the threshold is below 0.5.
QUALITY_THRESHOLD = 0.3


def read_parquet_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_text_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table whose rows are expensive to process, repartitioning small inputs to use all cores."""
    return repartition_small_file(
        read_parquet_table(spark, data_dir, name),
        f"{data_dir.rstrip('/')}/{name}.parquet",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect email addresses, IP addresses, card numbers and phone numbers in each document."""
    tagger = train_tagger(
        generate_synthetic_examples(read_parquet_table(spark, data_dir, "documents")),
        personal_data.KINDS,
    )
    spans_df = personal_data.find_personal_data(
        read_text_table(spark, data_dir), tagger
    )
    return spans_df.select("doc_id", *summary(personal_data.RULES))


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and the results of the document-level and source-level quality checks."""
    quality_df = apply_quality_rules(
        read_text_table(spark, data_dir), host=F.col("source")
    )
    is_short_or_repetitive = F.arrays_overlap(
        "failed_rules", F.lit(["short", "repetitive"])
    )
    return quality_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        is_short_or_repetitive.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        *("host", "host_failure_rate", "host_rejected"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = extract_main_text(read_text_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    overlap_df = find_contamination(
        read_text_table(spark, data_dir),
        read_parquet_table(spark, data_dir, "benchmark"),
    )
    passages = F.transform(
        "passages", lambda passage: F.concat_ws(":", passage.start, passage.end)
    )
    return overlap_df.select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.array_join(passages, ",").alias("passages"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 20% of documents marked ``held_out`` are excluded from training."""
    model = train_language_model(
        read_parquet_table(spark, data_dir, "documents").filter(~is_held_out("doc_id"))
    )
    predictions_df = identify_language(read_text_table(spark, data_dir), model)
    return predictions_df.select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        "lang_pred",
        "score",
        "rejected",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect passwords, access keys, private keys and tokens in each document."""
    return secret_scan.find_secrets(read_text_table(spark, data_dir)).select(
        "doc_id", *summary(secret_scan.RULES)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mix, and its assigned shards."""
    usage_df = MixPlan(
        read_text_table(spark, data_dir), MixConfig(cyclic_weights(SOURCE_WEIGHTS))
    ).usage()
    return usage_df.withColumn("shards", F.array_join("shards", ","))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    return find_near_duplicates(
        read_text_table(spark, data_dir), Similarity(shingle_words=4)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Labels for the 20% marked ``held_out`` are excluded from training."""
    docs = read_text_table(spark, data_dir)
    labels = read_parquet_table(spark, data_dir, "labels").filter(
        ~is_held_out("doc_id")
    )
    size_bucket = [F.floor(F.log2(F.zeroifnull(F.octet_length("text")) + 1))]
    scored_df = score_quality(
        docs, train_quality_model(docs, labels, metadata=size_bucket), size_bucket
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
