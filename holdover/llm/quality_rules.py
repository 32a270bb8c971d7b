"""Document-level quality rules, and host-level filtering based on document failure rates."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdover.llm.texts import annotate
from holdover.operators.joins import join_key_summary
from holdover.storage import materialise

METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
_SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the document quality rules and for host rejection.

    Attributes:
        repeat_percent: Maximum percentage of words covered by a word trigram that occurs more than once.
        symbol_percent: Maximum number of ``#*$%&|<>`` characters per 100 words.
        duplicate_line_percent: Maximum percentage of non-blank lines that duplicate an earlier line.
        host_failure_rate: A host is rejected if its smoothed document failure rate exceeds this value.
    """

    min_words: int = 50
    repeat_percent: int = 50
    symbol_percent: int = 10
    duplicate_line_percent: int = 50
    host_failure_rate: float = 0.5

    def failed_rules(self) -> Column:
        """Return an array column of failed rule names, computed from the ``METRICS`` columns."""
        n_words = F.col("n_words")
        failure_conditions = {
            "short": n_words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words") > self.repeat_percent * n_words,
            "symbols": 100 * F.col("n_symbols") > self.symbol_percent * n_words,
            "duplicate_lines": 100 * F.col("n_dup_lines")
            > self.duplicate_line_percent * F.col("n_lines"),
        }
        return F.array_compact(
            F.array(
                *[
                    F.when(condition, name)
                    for name, condition in failure_conditions.items()
                ]
            )
        )


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on a host's failure rate, given by its ``mean`` and ``strength`` (a pseudo-count of documents)."""

    mean: float
    strength: float

    @classmethod
    def fitted(cls, host_counts: DataFrame) -> BetaPrior:
        """Fit a beta-binomial distribution to per-host ``n_docs`` and ``n_failed`` by the method of moments.

        Higher overdispersion across hosts gives a weaker prior. Strength is clamped to between 1 and 1,000 documents.
        """
        n_docs = F.col("n_docs").cast("double")
        n_failed = F.col("n_failed").cast("double")
        sums = [
            F.sum(value)
            for value in (
                n_docs,
                n_failed,
                n_docs * n_docs,
                n_failed * n_failed / n_docs,
            )
        ]
        n_hosts, total_docs, total_failed, sum_sq_docs, weighted_sq_rates = (
            host_counts.agg(F.count("*"), *sums).first()
        )
        if not n_hosts:
            return cls(0.0, 1.0)
        mean = total_failed / total_docs
        max_excess_variation = (
            mean * (1 - mean) * (total_docs - sum_sq_docs / total_docs - (n_hosts - 1))
        )
        if max_excess_variation <= 0:
            return cls(mean, 1000.0)
        excess_variation = (
            weighted_sq_rates - total_docs * mean**2 - mean * (1 - mean) * (n_hosts - 1)
        )
        correlation = min(max(excess_variation / max_excess_variation, 1 / 1001), 1 / 2)
        return cls(mean, 1 / correlation - 1)

    def shrunk(self, n_failed: Column, n_docs: Column) -> Column:
        return (n_failed + self.mean * self.strength) / (n_docs + self.strength)


def extract_domain(url: Column | str) -> Column:
    """Return the lowercased URL host without a leading ``www.``, or null if the URL has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def add_text_metrics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the ``METRICS`` columns for each full text. Words are split on ASCII whitespace and lines on line feeds."""
    return annotate(
        docs,
        _compute_metrics_batch,
        ", ".join(f"{name} long" for name in METRICS),
        text,
    )


def evaluate_hosts(
    metrics_df: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Compute ``n_docs``, ``n_failed``, the smoothed ``host_failure_rate`` and ``host_rejected`` per ``host``.

    Rates are shrunk toward the prior so that a host with two bad pages is not treated like one with two thousand.
    """
    agg_exprs = F.count("*").alias("n_docs"), F.count_if(
        F.size(thresholds.failed_rules()) > 0
    ).alias("n_failed")
    host_counts = materialise(
        metrics_df.filter(F.col("host").isNotNull()).groupBy("host").agg(*agg_exprs)
    )
    rate = BetaPrior.fitted(host_counts).shrunk(F.col("n_failed"), F.col("n_docs"))
    return host_counts.withColumns(
        {
            "host_failure_rate": rate,
            "host_rejected": rate > thresholds.host_failure_rate,
        }
    )


def apply_quality_rules(
    docs: DataFrame,
    host: Column,
    thresholds: QualityThresholds = QualityThresholds(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Apply document-level and host-level quality checks. The text column is read once and never shuffled.

    Null and empty texts have no words and fail the ``short`` rule. Long texts are not truncated. Documents with a
    null host are evaluated on their text only. Duplicate rows are all counted, a rate equal to its threshold passes,
    and empty input gives an empty result. Other columns are ignored, regardless of their names.

    Returns:
        One row per row of ``docs``: ``key``, ``host``, the ``METRICS`` columns, ``failed_rules``,
        ``host_failure_rate``, ``host_rejected`` and ``kept`` (true if no rule fails and the host is not rejected).
    """
    projected_df = docs.select(
        F.col(key).alias("id"), host.alias("host"), F.col(text).alias("text")
    )
    metrics_df = materialise(add_text_metrics(projected_df).drop("text"))
    is_rejected = F.coalesce("host_rejected", F.lit(False))
    return join_key_summary(
        metrics_df, evaluate_hosts(metrics_df, thresholds), "host", "left"
    ).select(
        F.col("id").alias(key),
        "host",
        *METRICS,
        thresholds.failed_rules().alias("failed_rules"),
        "host_failure_rate",
        is_rejected.alias("host_rejected"),
        ((F.size(thresholds.failed_rules()) == 0) & ~is_rejected).alias("kept"),
    )


def _compute_metrics_batch(texts: pa.Array) -> dict[str, tuple[int, ...]]:
    return dict(
        zip(
            METRICS,
            zip(*map(_compute_text_metrics, texts.cast(pa.large_binary()).to_pylist())),
        )
    )


def _compute_text_metrics(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_chars = len(b"".join(words).decode())
    n_symbols = len(text) - len(text.translate(None, _SYMBOLS))
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    is_repeated = (
        np.fromiter(map(counts.__getitem__, trigrams), np.int64, len(trigrams)) > 1
    )
    return np.count_nonzero(np.convolve(is_repeated, [1, 1, 1]))
