"""Decontamination against a benchmark suite of any size, processed in size-bounded parts.

Each part has its own index and needs its own corpus scan. With one part, rows are checked map-side.
With several, only the matches are materialized and then joined back to the documents once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.columns import text_or_empty
from rollbook.llm.decontamination import (
    FIT_PASSAGES,
    CorpusProfile,
    Thresholds,
    drop_contaminated,
    index_benchmark,
    detect_leaks,
    profile_corpus,
    total_bytes,
    filter_valid_items,
    with_leaks,
)
from rollbook.operators.joins import lookup_join, union_all
from rollbook.sources.scratch import materialize, workspace

# An index is many times larger than its items, and every Python worker holds a copy.
PART_BYTES = 2 * 2**20


def split_suite(benchmark: DataFrame, part_bytes: int = PART_BYTES) -> list[DataFrame]:
    """Hash-partition the valid items by id into parts of up to roughly `part_bytes`."""
    items = filter_valid_items(benchmark)
    if total_bytes(items) <= part_bytes:
        return [items]
    items = materialize(items.distinct())
    part_count = -(-total_bytes(items) // part_bytes)
    return [
        items.where(F.pmod(F.xxhash64("item_id"), F.lit(part_count)) == i)
        for i in range(part_count)
    ]


def _content_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("content")


def _find_leaks_by_digest(
    documents: DataFrame,
    parts: list[DataFrame],
    profile: CorpusProfile,
    thresholds: Thresholds,
) -> DataFrame:
    """Return `leaks` across all parts for each contaminated text, keyed by `content` digest."""

    def find_part_leaks(part: DataFrame) -> DataFrame:
        leaks = detect_leaks(documents, index_benchmark(part, profile), thresholds)
        matches = documents.select(_content_digest(), F.explode(leaks).alias("leak"))
        return matches.groupBy("content", "leak.item_id").agg(
            F.max("leak").alias("leak")
        )

    with workspace() as materialize_temp:
        matches = union_all(materialize_temp(find_part_leaks(part)) for part in parts)
        sorted_leaks = F.sort_array(F.collect_list("leak")).alias("leaks")
        return materialize(matches.groupBy("content").agg(sorted_leaks))


def with_suite_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: Thresholds = Thresholds(),
    fit_passages: int = FIT_PASSAGES,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add `leaks`: all `benchmark` items found anywhere in `text`, sorted by `item_id`.

    Null and empty texts have no leaks, and identical texts match the same items. An existing
    `leaks` column is replaced; other columns are preserved. An empty benchmark matches nothing, and
    empty input gives empty output. The SVD is fitted on at most `fit_passages` corpus passages;
    counting and searching use the full corpus.
    """
    parts = split_suite(benchmark, part_bytes)
    profile = profile_corpus(documents, fit_passages)
    if len(parts) == 1:
        return with_leaks(documents, index_benchmark(parts[0], profile), thresholds)
    rows = documents.drop("leaks").select(F.struct("*").alias("row"), _content_digest())
    joined = lookup_join(
        rows,
        _find_leaks_by_digest(documents, parts, profile, thresholds),
        ["content"],
        "left",
    )
    return joined.select("row.*", F.coalesce("leaks", F.array()).alias("leaks"))


def drop_suite_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: Thresholds = Thresholds(),
    fit_passages: int = FIT_PASSAGES,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Drop rows in which `with_suite_leaks` finds a leak, and return the rest unchanged."""
    parts = split_suite(benchmark, part_bytes)
    profile = profile_corpus(documents, fit_passages)
    if len(parts) == 1:
        return drop_contaminated(
            documents, index_benchmark(parts[0], profile), thresholds
        )
    rows = documents.select(F.struct("*").alias("row"), _content_digest())
    contaminated_digests = _find_leaks_by_digest(
        documents, parts, profile, thresholds
    ).select("content")
    return lookup_join(rows, contaminated_digests, ["content"], "left_anti").select(
        "row.*"
    )
