"""Temperature sampling: allocate a token budget across sources and sample each source's share.

A source that makes up a fraction ``p`` of the corpus is weighted proportionally to
``p ** exponent``. An exponent of 1 preserves the original distribution, and 0 weights all sources
equally. Lowering it increases both the entropy of the weights and the oversampling of the smallest
source, so a target for either can be met by binary search.

Each source's documents are hashed into blocks. Every epoch visits the blocks in a new permutation
until the source's budget is exhausted. The permutation is hash-based, so the source's last visit
alone determines whether a row is sampled. Only built-in Spark expressions are used.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from changeflow.operators.skew import join_many_to_one
from changeflow.runtime.scratch import materialize, materialize_with_stats

MIN_BLOCKS = 1024
# The smallest sources, up to this combined weight, may be exhausted before reaching their share.
NEGLIGIBLE_WEIGHT = 0.03

# A single Spark job evaluates every candidate exponent for this many binary search steps.
_STEPS_PER_JOB = 7
_SEARCH_JOBS = 3
_ROUNDING_TOLERANCE = 1e-9
_VISIT_KEY = ("source", "epoch", "block")


@dataclass(frozen=True)
class MixTarget:
    """Target entropy and size limits for a mixture.

    ``entropy`` is the entropy of the weights, normalized by that of uniform weights. The weights
    are flattened until they reach it, or until a source would exceed ``max_epochs`` epochs.
    Without a ``token_budget``, the entropy target is always met and the mixture is as large as the
    epoch limit allows, up to the corpus size. Sources with negligible weight are capped at that
    limit without shrinking the others. The budget is capped at ``max_epochs`` times the corpus.
    """

    entropy: float = 0.99
    max_epochs: float = 4.0
    token_budget: int | None = None

    def __post_init__(self):
        if (
            not 0 <= self.entropy <= 1
            or self.max_epochs <= 0
            or (self.token_budget or 0) < 0
        ):
            raise ValueError(
                "entropy must be from 0 to 1, and the other limits positive"
            )


@dataclass(frozen=True)
class _TemperatureStats:
    """Weight statistics for one exponent. ``stretch`` is the max weight-to-corpus-share ratio."""

    exponent: float
    total: float
    entropy: float
    stretch: float


def word_count(text_col: str = "text") -> Column:
    """Count the words in a column, splitting on ASCII whitespace."""
    return size(array_remove(split(text_col, r"\s"), ""))


def mix_sources(
    documents: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    blocks: int | None = None,
    seed: int = 0,
    with_progress: bool = True,
) -> DataFrame:
    """Return the mixture, with one row per document for each epoch in which it is sampled.

    Adds ``n_tokens`` (word count by default), the source's ``weight``, ``epoch``, ``block`` and
    ``progress``, replacing any existing columns with those names. ``progress`` is the fraction of
    the source's budget consumed before the row; when sorted by it, any contiguous range of the
    mixture has the target weights. Each source falls short of its budget by less than one document.
    Computing ``progress`` shuffles the whole mixture; with ``with_progress`` disabled, only one
    block per source is shuffled.

    A null source is treated like any other source. Rows without tokens, such as null texts, are
    dropped. Duplicate rows and rows with a null id count as separate documents. By default, the
    number of ``blocks`` per source scales with the square root of the document count, so both a
    single block and the list of blocks fit in one task.
    """
    blocks = blocks or max(MIN_BLOCKS, math.isqrt(documents.count()))
    token_count = (word_count() if tokens is None else tokens).cast("bigint")
    rows = documents.select(
        struct("*").alias("row"),
        col("doc_id"),
        # Wrap the source in an array, which is never null, to make the join key null-safe.
        array("source").alias("source"),
        pmod(xxhash64(lit(seed), "doc_id"), lit(blocks)).alias("block"),
        greatest(token_count, lit(0)).alias("n_tokens"),
    )
    block_sizes = rows.groupBy("source", "block").agg(F.sum("n_tokens").alias("size"))
    block_sizes = materialize(block_sizes.where("size > 0"))
    budgets = compute_source_budgets(
        block_sizes.groupBy("source").agg(F.sum("size").alias("tokens")), target
    )
    visits = materialize(_schedule_block_visits(block_sizes, budgets, seed))

    sampled = _sample_rows(rows, visits, seed)
    added_cols = ["n_tokens", "weight", "epoch", "block"]
    if with_progress:
        offsets = materialize_with_stats(visits.select(*_VISIT_KEY, "start"))
        progress = (col("start") + _cumulative_visit_tokens() - col("n_tokens")) / col(
            "budget"
        )
        sampled = join_many_to_one(sampled, offsets, _VISIT_KEY, "inner").withColumn(
            "progress", progress
        )
        added_cols.append("progress")
    input_cols = [
        col("row")[name].alias(name) for name in documents.drop(*added_cols).columns
    ]
    return sampled.select(*input_cols, *added_cols)


def compute_source_budgets(
    sources: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``budget`` to rows of ``source`` and positive ``tokens``."""
    sources = materialize(sources)
    total_tokens = sources.agg(F.sum("tokens")).first()[0]
    stats = (
        _search_exponent(sources, total_tokens, target)
        if total_tokens
        else _TemperatureStats(1.0, 1.0, 1.0, 1.0)
    )
    total_tokens = total_tokens or 1
    requested_budget = (
        total_tokens if target.token_budget is None else target.token_budget
    )
    weight = F.pow(col("tokens") / total_tokens, stats.exponent) / stats.total
    budget = min(
        requested_budget, target.max_epochs * _single_epoch_budget(sources, weight)
    )
    max_source_tokens = floor(col("tokens") * target.max_epochs)
    return sources.withColumns(
        {
            "exponent": lit(stats.exponent),
            "weight": weight,
            "budget": least(F.round(weight * budget).cast("bigint"), max_source_tokens),
        }
    )


def _single_epoch_budget(sources: DataFrame, weight: Column) -> float:
    """Return the total budget at which the smallest non-negligible source completes one epoch."""
    # Bucket sources by log size so that at most a thousand rows are collected.
    size_buckets = sources.groupBy(floor(16 * log2("tokens")))
    bucket_stats = size_buckets.agg(F.sum(weight), F.min(col("tokens") / weight))
    cumulative_weight = 0.0
    for _, bucket_weight, budget in sorted(bucket_stats.collect()):
        cumulative_weight += bucket_weight
        if cumulative_weight > NEGLIGIBLE_WEIGHT:
            return budget
    return 0.0


def _search_exponent(
    sources: DataFrame, total_tokens: int, target: MixTarget
) -> _TemperatureStats:
    """Find the highest exponent meeting the entropy target, or the lowest within the epoch limit."""

    def exceeds_max_epochs(stats: _TemperatureStats) -> bool:
        epochs = stats.stretch * (target.token_budget or 0) / total_tokens
        return epochs > target.max_epochs + _ROUNDING_TOLERANCE

    def is_low_enough(stats: _TemperatureStats) -> bool:
        return (
            stats.entropy >= target.entropy - _ROUNDING_TOLERANCE
            or exceeds_max_epochs(stats)
        )

    min_exponent = 0.0
    max_exponent = 1.0
    num_steps = 2**_STEPS_PER_JOB
    for _ in range(_SEARCH_JOBS):
        grid = _evaluate_exponents(
            sources,
            total_tokens,
            min_exponent,
            (max_exponent - min_exponent) / num_steps,
            num_steps,
        )
        low, high = 0, num_steps
        if is_low_enough(grid[high]):
            return grid[high]
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if is_low_enough(grid[middle]) else (low, middle)
        min_exponent = grid[low].exponent
        max_exponent = grid[high].exponent
    return grid[high] if exceeds_max_epochs(grid[low]) else grid[low]


def _evaluate_exponents(
    sources: DataFrame,
    total_tokens: int,
    min_exponent: float,
    step: float,
    num_steps: int,
) -> list[_TemperatureStats]:
    """Compute stats for evenly spaced exponents. Aggregates in Spark to handle any source count."""
    share = col("tokens") / total_tokens
    exponent = col("exponent")
    grid = transform(
        sequence(lit(0), lit(num_steps)), lambda i: min_exponent + i * step
    )
    raw_weight = F.pow(share, exponent)
    total = F.sum(raw_weight)
    entropy = log(total) - F.sum(raw_weight * exponent * log(share)) / total
    stats = (
        sources.withColumn("exponent", explode(grid))
        .groupBy("exponent")
        .agg(
            total,
            coalesce(try_divide(entropy, log(count("*"))), lit(1.0)),
            F.max(raw_weight / share) / total,
        )
    )
    return [_TemperatureStats(*row) for row in sorted(stats.collect())]


def _schedule_block_visits(
    block_sizes: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """List the block visits per epoch, with the source's tokens consumed so far as ``start``."""
    active_sources = materialize_with_stats(
        budgets.where("budget > 0").select("source", "tokens", "weight", "budget")
    )
    epochs = sequence(lit(0), (ceil(col("budget") / col("tokens")) - 1).cast("int"))
    blocks = join_many_to_one(block_sizes, active_sources, ["source"], "inner")
    blocks = blocks.withColumn("epoch", explode(epochs))
    # Each window partition is bounded by the block count, regardless of the source's size.
    window = Window.partitionBy("source", "epoch").orderBy(_visit_sort_key(seed))
    start = col("epoch") * col("tokens") + F.sum("size").over(window) - col("size")
    return blocks.withColumn("start", start).where("start < budget")


def _sample_rows(rows: DataFrame, visits: DataFrame, seed: int) -> DataFrame:
    """Return the rows of every visit, truncating each source's last visit to fit its budget."""
    last_visits = visits.groupBy("source", "weight", "budget").agg(
        F.max(_visit_sort_key(seed)).alias("last"),
        F.min(col("budget") - col("start")).alias("room"),
    )
    joined = join_many_to_one(
        rows, materialize_with_stats(last_visits), ["source"], "inner"
    )
    epoch_rows = joined.withColumn("epoch", explode(sequence(lit(0), "last.epoch")))
    full_visit_rows = epoch_rows.where(_visit_sort_key(seed) < col("last"))
    last_visit_rows = joined.where("block = last.block").withColumn(
        "epoch", col("last.epoch")
    )
    within_budget = (
        last_visit_rows.withColumn("spent", _cumulative_visit_tokens())
        .where("spent <= room")
        .drop("spent")
    )
    return full_visit_rows.unionByName(within_budget).where("n_tokens > 0")


def _visit_sort_key(seed: int) -> Column:
    """Return the sort key for a source's block visits."""
    shuffle_key = xxhash64(lit(seed), "source", "epoch", "block")
    return struct("epoch", shuffle_key.alias("shuffled"), "block")


def _cumulative_visit_tokens() -> Column:
    """Return the running token total within a visit, including the current row."""
    window = Window.partitionBy(*_VISIT_KEY).orderBy(xxhash64("doc_id"), "n_tokens")
    return F.sum("n_tokens").over(window.rowsBetween(Window.unboundedPreceding, 0))
