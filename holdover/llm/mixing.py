"""Mix sources to target weights, writing shards that each approximate a random sample of the full mix.

Each source's documents are concatenated in random order, and this word stream is repeated or truncated to match
the source's target exactly. The stream is split into blocks. ``quota_tree`` decides how many blocks of each source
go to each shard; the shard draws that many from a permutation of the source's blocks and shuffles its documents.
Planning uses DataFrame operations on ids and sizes only; the texts are not shuffled until the final step.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from holdover.llm.quota_tree import split_quotas
from holdover.llm.sampling import hash_uniform
from holdover.operators.ordered import before
from holdover.storage import materialise

# Sources come from configuration, so there are few. This many rows are safe to broadcast or sort in one task.
MAX_SOURCES = 65_536

_MIN_SHARDS = 512
_SHARD_WORDS = 1 << 25
_BUCKETS_PER_PARTITION = 8
# Multiplying by a prime permutes the integers modulo any smaller number.
_PERMUTATION_PRIME = 2**61 - 1


def weights_by_name(
    weights: Mapping[str | None, float], otherwise: float = 0.0
) -> Column:
    """Return a column that looks up each source's weight by name. The key None matches the null source."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return F.coalesce(*cases, F.lit(float(otherwise)))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign the weights round-robin to the sources, sorted by code point with the null source last."""
    return F.get(
        F.array(*[F.lit(float(weight)) for weight in weights]),
        F.col("source_number") % len(weights),
    )


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    Attributes:
        weight: Expression for a source's weight, over ``source``, its rank ``source_number`` and its word count
            ``source_size``. Sources with a null or non-positive weight are excluded.
        volume: Size of the mix, as a multiple of the total word count.
        max_epochs: Cap on a source's contribution, as a multiple of its word count. The excess is redistributed
            to the other sources by weight; if all reach the cap, the mix is smaller than requested.
        block_words: Words per block, the unit of shard assignment. A document belongs to the block it starts in.
        n_shards: Defaults to 512, or more if needed to limit shards to 2^25 words. Capped at the number of blocks.
    """

    weight: Column
    volume: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    n_shards: int | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.volume < 0
            or min(
                self.max_epochs,
                self.block_words,
                1 if self.n_shards is None else self.n_shards,
            )
            < 1
        ):
            raise ValueError(
                "the volume must be at least 0, and epochs, block size and shards at least 1"
            )


class MixPlan:
    """A deterministic mixing plan. It depends only on the rows and the config, not on partitioning or the cluster.

    A document's size is its word count, split on ASCII whitespace; null and empty texts have size 0 and are
    never sampled. Null is treated as a regular source. Documents of any length are included in full, except that
    the last one of each source is truncated to meet the target. Duplicate rows count as separate documents, and
    empty input produces an empty mix. Other columns do not affect the plan, regardless of their names.

    Attributes:
        sources: One row per source, with ``source_size`` and ``target`` in words.

    Raises:
        ValueError: There are more than ``MAX_SOURCES`` sources.
    """

    def __init__(
        self,
        docs: DataFrame,
        config: MixConfig,
        key: str = "doc_id",
        source: str = "source",
        text: str = "text",
    ) -> None:
        self._docs = docs
        self._recipe = config
        self._key = key
        self._text = text
        self._n_partitions = int(
            docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._fingerprint = F.xxhash64(key, source, F.isnull(source), text)
        size = F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")
        projection = {
            "key": F.col(key),
            "fingerprint": self._fingerprint,
            "source": F.col(source),
            "size": size,
        }
        self._sized = materialise(
            docs.select(*[expr.alias(name) for name, expr in projection.items()])
        )

        totals = self._sized.groupBy("source").agg(
            F.count("*").alias("n_docs"), F.sum("size").alias("source_size")
        )
        self.sources = materialise(
            _allocate_targets(totals.limit(MAX_SOURCES + 1), config)
        )
        sums = [F.coalesce(F.sum(name), F.lit(0)) for name in ("n_docs", "quota")]
        n_sources, self._n_docs, self._n_blocks = self.sources.agg(
            F.count("*"), *sums
        ).first()
        if n_sources > MAX_SOURCES:
            raise ValueError(
                f"there are more than {MAX_SOURCES} sources; group them before mixing"
            )
        default_n_shards = max(
            _MIN_SHARDS, math.ceil(self._n_blocks * config.block_words / _SHARD_WORDS)
        )
        self.n_shards = max(1, min(config.n_shards or default_n_shards, self._n_blocks))

    def placements(self) -> DataFrame:
        """Return one row per sampled copy of a document, with its ``epoch``, ``shard`` and word count ``taken``.

        An unsampled document gets a single row with a null shard and 0 words.
        """
        # Force a sort-merge join: the blocks are exploded from one row, so Spark would underestimate and broadcast them.
        return self._copies().join(
            self._blocks().hint("merge"), ["source_number", "block"], "left"
        )

    def usage(self) -> DataFrame:
        """Return each document's ``size``, its source's size and ``target``, the words ``taken`` and its ``shards``."""
        group_cols = (
            "source_number",
            "rank",
            "key",
            "source",
            "size",
            "source_size",
            "target",
        )
        aggs = F.sum("taken").alias("taken"), F.sort_array(
            F.collect_list("shard")
        ).alias("shards")
        totals = (
            self.placements()
            .groupBy(*group_cols)
            .agg(*aggs)
            .withColumnRenamed("key", self._key)
        )
        return totals.select(
            self._key, "size", "source_size", "target", "taken", "source", "shards"
        )

    def documents(self) -> DataFrame:
        """Return the mixed documents, with each shard in a single partition and sorted by ``position``.

        Adds ``epoch``, ``taken``, ``shard`` and ``position``, replacing input columns of the same name and
        preserving the rest. A truncated text ends at its last included word.
        """
        added_cols = "epoch", "taken", "shard", "position"
        join_key = F.struct(
            F.col(self._key).alias("key"), self._fingerprint.alias("fingerprint")
        ).alias("identity")
        docs = self._docs.drop(*added_cols).select(
            join_key, F.struct("*").alias("document")
        )
        if not self._sized.groupBy("fingerprint").count().filter("count > 1").isEmpty():
            docs = docs.dropDuplicates(["identity"])
        plan = (
            self.placements()
            .filter("taken > 0")
            .withColumn("identity", F.struct("key", "fingerprint"))
        )

        text = F.col("document")[self._text]
        prefix = F.regexp_substr(text, F.format_string(r"\A(?:\s*+\S++){%d}+", "taken"))
        output_text = F.when(F.col("taken") < F.col("size"), prefix).otherwise(text)
        output_doc = F.col("document").withField(f"`{self._text}`", output_text)
        sort_key = hash_uniform(
            F.lit(self._recipe.seed), "source_number", "rank", "epoch"
        ).alias("order")
        sharded = docs.join(plan, "identity").select(
            output_doc.alias("document"), "epoch", "taken", "shard", sort_key
        )
        position = F.row_number().over(Window.partitionBy("shard").orderBy("order")) - 1
        return sharded.select(
            "document.*", "epoch", "taken", "shard", position.alias("position")
        )

    def _copies(self) -> DataFrame:
        """Explode documents into one row per epoch, with the starting block and the words that fit in the target."""
        size = F.col("size")
        stream_length = F.col("tape_length")
        source_size = F.col("source_size")
        n_copies = F.when(
            size > 0, F.ceil((stream_length - F.col("offset")) / source_size)
        )
        epochs = F.when(n_copies > 0, F.sequence(F.lit(0), n_copies - 1))
        copies = self._laid_out().withColumn("epoch", F.explode_outer(epochs))
        start = F.col("epoch") * source_size + F.col("offset")
        # Give unsampled documents distinct dummy block ids to avoid skewing them into one task.
        block = F.coalesce(
            F.floor(start / self._recipe.block_words), -1 - F.col("rank")
        )
        return copies.withColumns(
            {
                "taken": F.least(size, F.coalesce(stream_length - start, F.lit(0))),
                "block": block,
            }
        )

    def _laid_out(self) -> DataFrame:
        """Compute each document's ``rank`` and word ``offset`` in a random ordering of its source.

        The ordering is split into buckets of roughly equal document count, with more buckets for larger sources.
        Running sums are computed within buckets and over bucket totals, spreading a large source across many tasks.
        """
        doc_fraction = F.col("n_docs") / max(self._n_docs, 1)
        n_buckets = F.ceil(doc_fraction * _BUCKETS_PER_PARTITION * self._n_partitions)
        sort_key = hash_uniform(F.lit(self._recipe.seed), "fingerprint")
        sources = F.broadcast(self.sources.withColumnRenamed("source", "name"))
        docs = self._sized.join(sources, F.col("source").eqNullSafe(F.col("name")))
        docs = docs.withColumns(
            {"draw": sort_key, "bucket": F.floor(sort_key * n_buckets)}
        )

        bucket_keys = "source_number", "bucket"
        source_window = Window.partitionBy("source_number").orderBy("bucket")
        bucket_window = Window.partitionBy(*bucket_keys).orderBy(
            "draw", "fingerprint", "key"
        )
        increments = {"rank": F.lit(1), "offset": F.col("size")}
        totals = docs.groupBy(*bucket_keys).agg(
            *[F.sum(expr).alias(name) for name, expr in increments.items()]
        )
        starts = totals.withColumns(
            {
                name: _exclusive_running_sum(F.col(name), source_window)
                for name in increments
            }
        )
        offsets = {
            name: F.col(name) + _exclusive_running_sum(expr, bucket_window)
            for name, expr in increments.items()
        }
        return docs.join(F.broadcast(starts), list(bucket_keys)).withColumns(offsets)

    def _blocks(self) -> DataFrame:
        """Assign each ``block`` of each source to a ``shard``."""
        quotas = self.sources.select("source_number", "quota")
        ranges = split_quotas(quotas, self._n_blocks, self.n_shards, self._recipe.seed)
        draws = ranges.withColumn(
            "draw", F.explode(F.expr("sequence(first_draw, first_draw + n_blocks - 1)"))
        )
        shift = F.xxhash64(F.lit(self._recipe.seed), "source_number")
        block = F.pmod(
            F.col("draw").cast("decimal(18,0)") * _PERMUTATION_PRIME + shift, "quota"
        ).cast("long")
        return draws.join(F.broadcast(quotas), "source_number").select(
            "source_number", block.alias("block"), "shard"
        )


def _allocate_targets(totals: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the volume across sources by weighted water-filling, capping each source at its capacity.

    Sources saturate in order of capacity per unit weight. Assuming that exactly the sources before a given one
    are saturated gives a lower bound on the fill level. One of these bounds is exact, so the maximum is used.
    """
    numbered = totals.withColumn(
        "source_number",
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1,
    )
    weighted = numbered.withColumn(
        "weight", F.greatest(config.weight.cast("double"), F.lit(0.0))
    )
    weight = F.col("weight")
    capacity = F.when(weight > 0, F.col("source_size") * config.max_epochs).otherwise(0)
    fill_window = Window.orderBy(F.try_divide(capacity, weight), "source_number")
    global_window = Window.partitionBy()
    remaining = config.volume * F.sum("source_size").over(
        global_window
    ) - _exclusive_running_sum(capacity, fill_window)
    unsaturated_weight = F.sum(weight).over(global_window) - _exclusive_running_sum(
        weight, fill_window
    )
    with_level = weighted.withColumn(
        "level", F.try_divide(remaining, unsaturated_weight)
    )
    target = F.least(
        capacity.cast("double"), weight * F.max("level").over(global_window)
    )
    stream_length = F.round("target").cast("long")
    quotas = {
        "tape_length": stream_length,
        "quota": F.ceil(stream_length / config.block_words),
    }
    return with_level.withColumn("target", target).withColumns(quotas).drop("level")


def _exclusive_running_sum(value: Column, window: WindowSpec) -> Column:
    return F.coalesce(F.sum(value).over(before(window)), F.lit(0))
