"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes the
full output of the previous stage. All but the last preserve the input columns exactly, including extra columns whose
names collide with an operator's output. Every stage reads the full text and returns empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdover.llm.decontamination import find_contamination
from holdover.llm.language_id import identify_language, train_language_model
from holdover.llm.mixing import MixPlan, MixConfig, cyclic_weights
from holdover.llm.near_duplicates import drop_near_duplicates
from holdover.llm.queries import SOURCE_WEIGHTS, read_parquet_table, read_text_table
from holdover.llm.sampling import is_held_out
from holdover.llm.secret_scan import redact_secrets
from holdover.storage import scratch_folder, scratch_scope


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, including those whose text is null, empty or has no letters.

    The model is trained on the documents' own ``lang`` labels; documents with a null ``lang`` are still classified.
    If there are no training labels, only texts without letters are dropped. Duplicate rows get the same result.
    """
    model = train_language_model(docs.filter(~is_held_out("doc_id")))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return _unpack_documents(
        identify_language(_pack_documents(docs), model).filter(~F.col("rejected"))
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% similarity of five-word shingles, keeping the lowest id in each cluster.

    Texts without words and rows with a null id are always kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept. Duplicate rows get the same result.
    """
    contamination = find_contamination(
        _pack_documents(docs), read_parquet_table(spark, sf_dir, "benchmark")
    )
    return _unpack_documents(contamination.filter(F.col("n_hit") == 0))


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials with placeholders. All rows are kept, including duplicates; null text stays null."""
    return _recompute_n_chars(redact_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight and assign the documents to shuffled shards.

    Adds ``epoch``, ``taken``, ``shard`` and ``position``, overwriting any existing columns with those names. Texts
    without words are dropped, null is treated as its own source, and duplicate rows count as separate documents.
    """
    return _recompute_n_chars(
        MixPlan(docs, MixConfig(cyclic_weights(SOURCE_WEIGHTS))).documents()
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", blank_out_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output stays in the scratch folder until the next is written."""
    docs = read_text_table(spark, sf_dir)
    stage_outputs = scratch_folder(spark)
    for name, stage in STAGES:
        with scratch_scope():
            docs = stage_outputs.create_table(name, stage(spark, docs, sf_dir))
        stage_outputs.remove_created(keep=[name])
    return docs


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the other columns in a struct to avoid name collisions with operator output."""
    return docs.select(
        "text", F.struct("*").withField("text", F.lit("")).alias("document")
    )


def _unpack_documents(packed: DataFrame) -> DataFrame:
    return packed.select(
        F.col("document").withField("text", F.col("text")).alias("document")
    ).select("document.*")


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if present, after the text has changed."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.coalesce(F.length("text"), F.col("n_chars")))
