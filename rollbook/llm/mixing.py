"""Mix sources to target weights using a low-discrepancy schedule.

The mix is a sequence of slots, each holding one fixed-size block of words. A golden-ratio sequence
assigns sources to slots, so any contiguous range of the mix is close to the target weights. A
source's n-th slot is filled with its n-th shuffled block.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.columns import text_or_empty, word_count
from rollbook.llm.frames import skew_join, with_exclusive_prefix_sum
from rollbook.sources.scratch import Materialiser, materialize, workspace

# The number of sources is capped because the source table is collected and broadcast.
MAX_SOURCES = 100_000
# Number of bins for the cumulative weights. Binning turns the range lookup into an equi-join.
WEIGHT_CELLS = 4096

Source = str | None
Weights = Mapping[Source, float]


@dataclass(frozen=True)
class MixPlan:
    """Document metadata and schedule for a mix. `row` is a surrogate key to distinguish duplicates."""

    # row, doc_id, content (a hash of id, source and text), source, size, source_size, target
    documents: DataFrame
    # Maps word ranges to slots: slot, slot_offset, row, doc_id, epoch, first_word, n_words
    schedule: DataFrame

    def taken(self) -> DataFrame:
        """Return `documents` with `taken`, each row's scheduled word count including repeats."""
        word_counts = self.schedule.groupBy("row").agg(F.sum("n_words").alias("taken"))
        return self.documents.join(word_counts, "row", "left").fillna(0, "taken")


def allocate_source_budgets(
    sizes: Mapping[Source, int], weights: Weights, budget: Fraction, max_epochs: int
) -> dict[Source, Fraction]:
    """Allocate `budget` by weight, redistributing any excess over `max_epochs` * source size."""
    exact_weights = {source: Fraction(weights.get(source, 0)) for source in sizes}
    if any(weight < 0 for weight in exact_weights.values()):
        raise ValueError("weights must not be negative")
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(exact_weights.values())
    for source in sorted(
        filter(exact_weights.get, sizes),
        key=lambda name: sizes[name] / exact_weights[name],
    ):
        share = budget * exact_weights[source] / remaining_weight
        targets[source] = min(share, Fraction(max_epochs * sizes[source]))
        budget -= targets[source]
        remaining_weight -= exact_weights[source]
    return targets


def golden_step(count: int) -> int:
    """Return a step that is coprime to `count` and close to count / golden ratio.

    Its multiples modulo `count` form a discrete golden-ratio sequence that visits each value once,
    so each source gets its exact slot count. Among nearby steps, the one with the smallest sum of
    continued fraction coefficients gives the most even distribution.
    """

    def partial_quotient_sum(step: int) -> float:
        dividend, divisor, total = count, step, 0
        while divisor:
            dividend, divisor, total = (
                divisor,
                dividend % divisor,
                total + dividend // divisor,
            )
        return total if dividend == 1 else math.inf

    ideal_step = round(count * (math.sqrt(5) - 1) / 2)
    candidates = range(max(ideal_step - 64, 1), ideal_step + 65)
    return min(
        candidates,
        key=lambda step: (partial_quotient_sum(step), abs(step - ideal_step)),
    )


def _multiply_mod(value: Column, step: Column, count: Column) -> Column:
    return (value.cast("decimal(19)") * step.cast("decimal(18)") % count).cast("long")


def _div(value: Column, divisor: Column | int) -> Column:
    return F.call_function("div", value, F.lit(divisor))


def _rank_slots(
    sources: DataFrame, slot_count: int, checkpoint: Materialiser
) -> DataFrame:
    """Assign each `slot` a `stream` (source) and a `rank` within that stream."""
    step = golden_step(slot_count)
    bin_width = slot_count // WEIGHT_CELLS + 1
    point = _multiply_mod(F.col("id"), F.lit(step), F.lit(max(slot_count, 1)))
    slots = sources.sparkSession.range(slot_count).select(
        F.col("id").alias("slot"),
        point.alias("point"),
        _div(point, bin_width).alias("cell"),
    )
    low = F.col("first_point")
    high = F.col("first_point") + F.col("blocks") - 1
    bins = F.explode(F.sequence(_div(low, bin_width), _div(high, bin_width)))
    intervals = sources.where(F.col("blocks") > 0).withColumn("cell", bins)
    matched = slots.join(F.broadcast(intervals), "cell").where(
        F.col("point").between(low, high)
    )
    assignments = matched.select("slot", "stream")
    return with_exclusive_prefix_sum(
        assignments, "rank", F.lit(1), "stream", ["slot"], checkpoint
    )


def _split_into_ranked_blocks(
    df: DataFrame, block_words: int, seed: int, checkpoint: Materialiser
) -> DataFrame:
    """Shuffle each source's documents per epoch and split them into blocks with permuted ranks."""
    epochs = F.sequence(F.lit(0), _div(F.col("quota") - 1, F.col("source_size")))
    document_epochs = (
        df.where((F.col("size") > 0) & (F.col("quota") > 0))
        .withColumn("epoch", F.explode(epochs))
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "content"))
        .select(
            "stream",
            "epoch",
            "draw",
            "row",
            "doc_id",
            "size",
            "quota",
            "blocks",
            "block_step",
        )
    )
    sort_keys = ["epoch", "draw", "row"]
    with_offsets = with_exclusive_prefix_sum(
        document_epochs, "start", F.col("size"), "stream", sort_keys, checkpoint
    )
    start = F.col("start")
    block_start = F.col("block") * block_words
    end = F.least(start + F.col("size"), "quota")
    segment_start = F.greatest(start, block_start)
    blocks = F.explode(F.sequence(_div(start, block_words), _div(end - 1, block_words)))
    return (
        with_offsets.where(start < F.col("quota"))
        .withColumn("block", blocks)
        .select(
            "stream",
            _multiply_mod(F.col("block"), F.col("block_step"), F.col("blocks")).alias(
                "rank"
            ),
            (segment_start - block_start).alias("slot_offset"),
            "row",
            "doc_id",
            "epoch",
            (segment_start - start).alias("first_word"),
            (F.least(end, block_start + block_words) - segment_start).alias("n_words"),
        )
    )


def _source_table(
    sizes: Mapping[Source, int], targets: Mapping[Source, Fraction], block_words: int
) -> pa.Table:
    """Build a table of each source's `stream` id, word `quota` and range of golden-ratio points."""
    quotas = [round(target) for target in targets.values()]
    block_counts = [-(-quota // block_words) for quota in quotas]
    int_columns = {
        "stream": range(len(sizes)),
        "source_size": sizes.values(),
        "quota": quotas,
        "blocks": block_counts,
        "block_step": map(golden_step, block_counts),
        "first_point": list(accumulate(block_counts, initial=0))[:-1],
    }
    return pa.table(
        {
            "name": pa.array(list(sizes), pa.string()),
            "target": pa.array(map(float, targets.values()), pa.float64()),
            **{
                name: pa.array(values, pa.int64())
                for name, values in int_columns.items()
            },
        }
    )


def _content_hash() -> Column:
    return F.xxhash64("doc_id", F.col("source").isNull(), "source", text_or_empty())


def plan_mix(
    documents: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `share` times the corpus word count, weighted by `source`.

    `weights` may be a callable that takes the sources sorted by name. Each source contributes its
    target rounded to a whole word, so it may have one partial block. A document is read at most
    `max_epochs` times, and is only repeated if every document in its source is read at least once.
    Null is treated as a regular source. Sources without a weight and null or empty texts contribute
    nothing. Duplicate rows are treated as separate documents, and other columns are ignored. Empty
    input gives an empty mix. The result is deterministic for the same rows and seed, regardless of
    partitioning. The text column is scanned once and never shuffled.
    """
    metadata = materialize(
        documents.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            _content_hash().alias("content"),
            "source",
            word_count(text_or_empty()).alias("size"),
        )
    )
    totals = (
        metadata.groupBy("source")
        .agg(F.sum("size"))
        .orderBy(F.asc_nulls_last("source"))
    )
    sizes = dict(totals.limit(MAX_SOURCES + 1).collect())
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"there are more than {MAX_SOURCES} sources")
    weights = weights(list(sizes)) if callable(weights) else weights
    targets = allocate_source_budgets(
        sizes, weights, Fraction(share) * sum(sizes.values()), max_epochs
    )
    source_table = _source_table(sizes, targets, block_words)
    sources = documents.sparkSession.createDataFrame(source_table)
    enriched = metadata.join(
        F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))
    )
    with workspace() as checkpoint:
        slots = _rank_slots(
            sources, sum(source_table["blocks"].to_pylist()), checkpoint
        )
        segments = _split_into_ranked_blocks(enriched, block_words, seed, checkpoint)
        schedule = materialize(
            slots.join(segments, ["stream", "rank"]).drop("stream", "rank")
        )
    return MixPlan(
        enriched.select(*metadata.columns, "source_size", "target"), schedule
    )


def apply_mix(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each row of `documents`, unchanged, as many times as the plan reads it.

    A source's last document is included if at least half of it is read. Rows with the same id,
    source and text split their read count evenly, with the same rounding.
    """
    reads = F.round(F.sum("taken") / F.sum("size")).cast("int").alias("reads")
    read_counts = (
        plan.taken().where(F.col("size") > 0).groupBy("content", "doc_id").agg(reads)
    )
    read_counts = materialize(read_counts.where(F.col("reads") > 0))
    keyed_rows = documents.select(
        F.struct("*").alias("row"), _content_hash().alias("content")
    )
    matched = skew_join(keyed_rows, read_counts, "content").where(
        "doc_id <=> row.doc_id"
    )
    return matched.withColumn("read", F.explode(F.sequence(F.lit(1), "reads"))).select(
        "row.*"
    )
