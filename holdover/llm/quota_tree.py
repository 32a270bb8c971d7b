"""Allocate exact block quotas to shards as a uniform random permutation would, using only block counts.

Each tree node holds a shard range and a block count per source. The left child samples its share of those blocks
without replacement (a multivariate hypergeometric draw), and the right child gets the remainder. Each draw is
determined by the seed and the node, so tasks are safe to retry. Implemented entirely in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Number of tree levels a task expands before the new nodes are repartitioned across the cluster.
_LEVELS_PER_STAGE = 5


def split_quotas(
    quotas: DataFrame, n_blocks: int, n_shards: int, seed: int
) -> DataFrame:
    """Assign each ``shard`` a range of ``n_blocks`` draws per ``source_number``, starting at ``first_draw``.

    A source's ranges are disjoint and cover its quota exactly. Shard sizes differ by at most one block.

    Args:
        quotas: ``source_number`` and ``quota``. Each node can hold every source, so the row count must be bounded.
        n_blocks: The sum of the quotas.
    """
    allocations = "sort_array(collect_list(struct(source_number, 0L AS first_draw, quota AS n_blocks))) AS holdings"
    nodes = quotas.filter("quota > 0").selectExpr(
        "0L AS low", f"{n_shards}L AS high", allocations
    )
    n_levels = (n_shards - 1).bit_length()
    n_cores = quotas.sparkSession.sparkContext.defaultParallelism
    next_level = f"flatten(transform(nodes, node -> {_split_node_sql(*divmod(n_blocks, n_shards), seed)}))"
    for level in range(0, n_levels, _LEVELS_PER_STAGE):
        if level:
            nodes = nodes.repartition(min(2**level, n_cores), "low")
        levels = f"sequence({level + 1}, {min(level + _LEVELS_PER_STAGE, n_levels)})"
        subtree = f"aggregate({levels}, array(struct(low, high, holdings)), (nodes, level) -> {next_level})"
        nodes = nodes.selectExpr(f"inline({subtree})")
    return nodes.selectExpr("low AS shard", "inline(holdings)")


def hypergeometric(population: str, successes: str, draws: str, key: str) -> str:
    """Build SQL that samples the number of successes in ``draws`` draws without replacement.

    Uses single-pass weighted reservoir sampling over the outcomes, deriving each weight from the previous one.
    Outcomes more than ``10 * stddev + 10`` from the mean are skipped because their probability is negligible
    at double precision. ``key`` is a comma-separated list of SQL expressions that seed the draw.
    """
    mean = f"({draws} / {population} * {successes})"
    margin = f"(10 + 10 * sqrt({mean} * (1 - {successes} / {population}) * (1 - {draws} / {population})))"
    lower_bound = (
        f"greatest(0L, {draws} + {successes} - {population}, floor({mean} - {margin}))"
    )
    upper_bound = f"least({draws}, {successes}, ceil({mean} + {margin}))"
    ratio = f"({successes} - k + 1) / k * ({draws} - k + 1) / ({population} - {successes} - {draws} + k)"
    weight = f"if(sweep.total = 0, 1D, sweep.weight * {ratio})"
    is_chosen = f"shiftrightunsigned(xxhash64({key}, k), 11) / {2**53}D * (sweep.total + {weight}) < {weight}"
    choice = f"if({is_chosen}, k, sweep.choice)"
    return f"""aggregate(
        sequence({lower_bound}, {upper_bound}),
        struct(0D AS weight, 0D AS total, 0L AS choice),
        (sweep, k) -> struct({weight} AS weight, sweep.total + {weight} AS total, {choice} AS choice),
        sweep -> sweep.choice)"""


def _split_node_sql(blocks_per_shard: int, remainder: int, seed: int) -> str:
    """Build SQL that bisects ``node`` unless it is a leaf. The first ``remainder`` shards get one extra block."""
    low = "node.low"
    middle = "(node.low + node.high) DIV 2"
    high = "node.high"

    def capacity_sql(end: str) -> str:
        return f"({end} - {low}) * {blocks_per_shard} + least({end}, {remainder}) - least({low}, {remainder})"

    def child_node_sql(start: str, end: str, first_draw: str, n_blocks: str) -> str:
        allocation = f"struct(held.source_number AS source_number, {first_draw} AS first_draw, {n_blocks} AS n_blocks)"
        allocations = f"filter(zip_with(node.holdings, drawn, (held, n) -> {allocation}), held -> held.n_blocks > 0)"
        return f"struct({start} AS low, {end} AS high, {allocations} AS holdings)"

    # Sample the left child's count for each source in turn, given its remaining capacity and the remaining blocks.
    draw = hypergeometric(
        "urn.blocks",
        "held.n_blocks",
        "urn.room",
        f"{seed}L, {low}, {high}, held.source_number",
    )
    next_state = "struct(urn.blocks - held.n_blocks AS blocks, urn.room - n AS room, array_append(urn.drawn, n) AS drawn)"
    left_counts = f"""aggregate(
        node.holdings,
        struct({capacity_sql(high)} AS blocks, {capacity_sql(middle)} AS room, cast(array() AS array<long>) AS drawn),
        (urn, held) -> {_let("n", draw, next_state)},
        urn -> urn.drawn)"""
    left = child_node_sql(low, middle, "held.first_draw", "n")
    right = child_node_sql(middle, high, "held.first_draw + n", "held.n_blocks - n")
    return _let(
        "drawn",
        left_counts,
        f"filter(array({left}, {right}), half -> half.low < half.high)",
    )


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``name`` to ``value`` within ``body``, so ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
