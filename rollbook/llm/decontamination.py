"""Benchmark decontamination: detect verbatim and paraphrased benchmark items in documents.

Each document passage is embedded in a latent semantic space and compared with the items by cosine
similarity. A candidate is confirmed if most of the item's words appear in order within a short
window of the document, if half of them do and the item's answer is also present, or if a long span
of the item appears verbatim.

The recall of the cosine search drops as more items share a space. Each of the three rules therefore
also has an exact candidate generator, so matches do not depend on the SVD rank or the other items.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm import alignment, latent
from rollbook.llm.alignment import SECTION_WORDS, WordPlaces
from rollbook.llm.clues import Clues, expand_ranges
from rollbook.llm.frames import sample_training_excerpts
from rollbook.llm.tasks import map_texts, lengths_to_offsets, padded_rows
from rollbook.llm.words import Words, plain_words
from rollbook.sources.scratch import materialize

# The index is broadcast, so benchmark size is capped. `suites` handles any size by splitting it.
MAX_BENCHMARK_BYTES = 64 * 2**20
# Items shorter than this, even with their answer, are too generic to indicate contamination.
MIN_ITEM_WORDS = 6
# If an item has no answer, this many trailing words are used as its answer.
CLOSING_WORDS = 4

# Number of most frequent corpus terms included in the vocabulary alongside the items' words.
CORPUS_TERMS = 4096
FIT_PASSAGES = 10_000
EXCERPT_CHARACTERS = 220

# Maximum length of a paraphrase relative to the original item.
STRETCH = 1.5
# Context words on each side of a candidate passage that are searched for the rest of the item.
MARGIN_WORDS = 80
# A match starts at most this many words before its answer.
ANSWER_LEAD = int(STRETCH * SECTION_WORDS) + latent.PASSAGE_WORDS

PASSAGES_AT_ONCE = 1024
SECTIONS_AT_ONCE = 4096
CANDIDATES_AT_ONCE = 512

LEAKS = (
    "array<struct<item_id long, cosine double, overlap double, answer_found boolean>>"
)
_ARROW_LEAKS = pa.list_(
    pa.struct(
        {
            "item_id": "int64",
            "cosine": "float64",
            "overlap": "float64",
            "answer_found": "bool",
        }
    )
)


@dataclass(frozen=True)
class Thresholds:
    """Match thresholds. `overlap` is the fraction of item words in the longest common subsequence."""

    cosine: float = 0.5
    overlap: float = 0.7
    overlap_with_answer: float = 0.5
    # Minimum number of matching words, regardless of overlap. Shorter items must match in full.
    words: int = 10
    # A verbatim match of this many words is sufficient on its own.
    quoted_words: int = 13


class CorpusProfile(NamedTuple):
    """Corpus statistics and samples needed to build an index. Reusable across benchmarks."""

    frequencies: np.ndarray
    passage_count: int
    excerpts: DataFrame


@dataclass(frozen=True)
class BenchmarkIndex:
    """Latent semantic index of benchmark items. Long items are split into overlapping sections."""

    vocabulary: latent.Vocabulary
    term_vectors: np.ndarray
    places: WordPlaces
    item_words: Words
    # IDs of the items skipped because they are too short to search for.
    left_out: list[int]
    # The remaining fields have one entry per section.
    vectors: np.ndarray
    item_ids: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    answers: list[bytes]

    _clues: dict[Thresholds, list] = field(default_factory=dict, init=False, repr=False)

    def _fewest(self, share: float | np.ndarray, thresholds: Thresholds) -> np.ndarray:
        return np.maximum(share * self.sizes, np.minimum(thresholds.words, self.sizes))

    def _stretches(self) -> np.ndarray:
        return np.ceil(STRETCH * self.sizes).astype(np.int64)

    def clues(self, thresholds: Thresholds) -> list[tuple[Clues, int]]:
        """Return (prefilter, lookback in words) for verbatim, answer and paraphrase matches."""
        if thresholds not in self._clues:
            sections = self.item_words.hashes, self.starts, self.starts + self.sizes
            prefixes = [
                np.frombuffer(answer, np.uint64)[:CLOSING_WORDS]
                for answer in self.answers
            ]
            offsets = lengths_to_offsets(
                np.array([len(prefix) for prefix in prefixes], np.int64)
            )
            answers = (
                np.frombuffer(b"".join(prefixes), np.uint64),
                offsets[:-1],
                offsets[1:],
            )
            # Short answers can occur anywhere, so their rare-word prefilter uses the lower overlap.
            lower_overlap = min(thresholds.overlap, thresholds.overlap_with_answer)
            overlaps = np.where(
                np.diff(offsets) < CLOSING_WORDS, lower_overlap, thresholds.overlap
            )
            min_matches = self._fewest(overlaps, thresholds).astype(np.int64)
            idf = self.vocabulary.idf[
                self.vocabulary.terms[latent.hash_features(self.item_words)]
            ]
            self._clues[thresholds] = [
                (Clues.runs(*sections, thresholds.quoted_words), 0),
                (Clues.runs(*answers, CLOSING_WORDS), ANSWER_LEAD),
                (Clues.rare_words(*sections, idf, min_matches, self._stretches()), 0),
            ]
        return self._clues[thresholds]

    def _hinted(
        self, words: Words, passages: latent.Passages, thresholds: Thresholds
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (passage, section) batches for passages whose margins reach a prefilter match."""
        for prefilter, lookback in self.clues(thresholds):
            for positions, sections in prefilter.find(words.hashes):
                text_indices = (
                    np.searchsorted(words.bounds, positions, side="right") - 1
                )
                total_lookback = lookback + latent.PASSAGE_WORDS + MARGIN_WORDS
                starts = np.maximum(
                    positions - total_lookback, words.bounds[text_indices]
                )
                ends = np.minimum(
                    positions + MARGIN_WORDS + 1, words.bounds[text_indices + 1]
                )
                hit_idx, passage_idx = expand_ranges(
                    *np.searchsorted(passages.starts, [starts, ends])
                )
                yield passage_idx, sections[hit_idx]

    def exact_candidates(
        self,
        words: Words,
        passages: latent.Passages,
        rows: np.ndarray,
        thresholds: Thresholds,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (passage, section, cosine) batches covering every pair that can be confirmed."""
        for passage_idx, sections in self._hinted(words, passages, thresholds):
            pair_keys = np.unique(passage_idx * len(self.sizes) + sections)
            for batch_start in range(0, len(pair_keys), CANDIDATES_AT_ONCE):
                batch = pair_keys[batch_start : batch_start + CANDIDATES_AT_ONCE]
                passage, section = np.divmod(batch, len(self.sizes))
                vectors = latent.normalise_rows(
                    latent.embed(rows[passage], self.term_vectors)
                )
                yield passage, section, np.einsum(
                    "ij,ij->i", vectors, self.vectors[section]
                )

    def candidates(
        self, rows: np.ndarray, min_cosine: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (passage, section, cosine) batches for all pairs scoring at least `min_cosine`."""
        for row_start in range(0, len(rows), PASSAGES_AT_ONCE):
            block = rows[row_start : row_start + PASSAGES_AT_ONCE]
            vectors = latent.normalise_rows(latent.embed(block, self.term_vectors))
            for col_start in range(0, len(self.vectors), SECTIONS_AT_ONCE):
                cosines = (
                    vectors @ self.vectors[col_start : col_start + SECTIONS_AT_ONCE].T
                )
                similar_pairs = np.flatnonzero(cosines >= min_cosine)
                for batch_start in range(0, len(similar_pairs), CANDIDATES_AT_ONCE):
                    batch = similar_pairs[
                        batch_start : batch_start + CANDIDATES_AT_ONCE
                    ]
                    passage, section = np.divmod(batch, cosines.shape[1])
                    yield row_start + passage, col_start + section, cosines[
                        passage, section
                    ]

    def _confirmed(self, words: Words, thresholds: Thresholds) -> Iterator[tuple]:
        """Yield (text index, item ID, overlap, answer found, cosine) per confirmed candidate."""
        passages = latent.split_passages(words.bounds, latent.PASSAGE_WORDS)
        width = latent.PASSAGE_WORDS + 2 * MARGIN_WORDS
        min_matches = self._fewest(
            min(thresholds.overlap, thresholds.overlap_with_answer), thresholds
        )
        rows = self.vocabulary.rows(words, passages)
        max_spans = self._stretches()
        exact_batches = self.exact_candidates(words, passages, rows, thresholds)
        for passage, sections, cosines in chain(
            self.candidates(rows, thresholds.cosine), exact_batches
        ):
            text_indices = passages.owners[passage]
            starts = np.maximum(
                passages.starts[passage] - MARGIN_WORDS, words.bounds[text_indices]
            )
            ends = np.minimum(starts + width, words.bounds[text_indices + 1])
            masks = self.places.look_up(
                sections, padded_rows(words.hashes, starts, ends, width, 0)
            )
            is_verbatim = alignment.has_contiguous_match(masks, thresholds.quoted_words)
            eligible = np.flatnonzero(
                is_verbatim | (alignment.lcs_lengths(masks) >= min_matches[sections])
            )
            window_sizes = max_spans[sections]
            best_windows = alignment.find_best_lcs_windows(
                masks[eligible], window_sizes[eligible]
            )
            for i, lcs_length, offset in zip(eligible, *best_windows):
                section = sections[i]
                answer = self.answers[sections[i]]
                start = starts[i] + offset
                span = (
                    window_sizes[i]
                    + latent.PASSAGE_WORDS
                    + len(answer) // words.hashes.itemsize
                )
                context = words.hashes[
                    start : min(start + span, words.bounds[text_indices[i] + 1])
                ]
                has_answer = answer in context.tobytes()
                overlap = lcs_length / self.sizes[section]
                min_overlap = (
                    thresholds.overlap_with_answer if has_answer else thresholds.overlap
                )
                if is_verbatim[i] or (
                    lcs_length >= min_matches[section] and overlap >= min_overlap
                ):
                    yield text_indices[i], self.item_ids[
                        section
                    ], overlap, has_answer, float(cosines[i])

    def leaks(self, texts: pa.Array, thresholds: Thresholds) -> pa.Array:
        """For each text, return the best match per detected item, sorted by `item_id`."""
        matches = [{} for _ in range(len(texts))]
        for text_idx, item_id, *scores in self._confirmed(
            plain_words(texts), thresholds
        ):
            matches[text_idx][item_id] = max(
                scores, matches[text_idx].get(item_id, scores)
            )
        return pa.array(
            [
                [
                    (item, cosine, overlap, has_answer)
                    for item, (overlap, has_answer, cosine) in best
                ]
                for best in (sorted(text_matches.items()) for text_matches in matches)
            ],
            _ARROW_LEAKS,
        )


def _tokenize_items(items: pa.Table) -> Words:
    """Tokenize each item's text, appending its answer if the text alone is too short."""
    texts, answers = (
        items[name].combine_chunks().cast(pa.large_string())
        for name in ("text", "answer")
    )
    is_short = pa.array(np.diff(plain_words(texts).bounds) < MIN_ITEM_WORDS)
    with_answers = pc.binary_join_element_wise(
        texts, answers, pa.scalar(" ", pa.large_string())
    )
    return plain_words(pc.if_else(is_short, with_answers, texts))


def _encode_answers(items: pa.Table, words: Words) -> list[bytes]:
    answer_words = plain_words(items["answer"].combine_chunks().cast(pa.large_string()))
    pairs = zip(answer_words.per_text(), words.per_text())
    return [
        (answer if len(answer) else text[-CLOSING_WORDS:]).tobytes()
        for answer, text in pairs
    ]


def profile_corpus(
    documents: DataFrame, fit_passages: int = FIT_PASSAGES, seed: int = 0
) -> CorpusProfile:
    """Count terms across all `documents` and sample up to `fit_passages` passages for the SVD."""
    excerpts = materialize(
        sample_training_excerpts(documents, fit_passages, EXCERPT_CHARACTERS, seed)
    )
    return CorpusProfile(*latent.passage_frequencies(documents), excerpts)


def filter_valid_items(benchmark: DataFrame) -> DataFrame:
    """Return item_id, text and answer (empty if missing) for items with a non-null ID and text."""
    answer = (
        F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None)
    )
    return benchmark.dropna(subset=["item_id", "text"]).select(
        F.col("item_id").cast("long"),
        "text",
        F.coalesce(answer, F.lit("")).alias("answer"),
    )


def total_bytes(items: DataFrame) -> int:
    """Return the size in bytes of the items produced by `filter_valid_items`."""
    return (
        items.agg(F.sum(F.octet_length(F.concat("text", "answer")) + 8)).first()[0] or 0
    )


def index_benchmark(
    benchmark: DataFrame,
    corpus: DataFrame | CorpusProfile,
    rank: int = 192,
    seed: int = 0,
) -> BenchmarkIndex:
    """Fit a latent space for `benchmark` (item_id, text, optional answer) and embed its items.

    `corpus` is either the documents or their profile. Term weights use the full corpus. The SVD is
    fitted on all items plus the profile's passages, down-weighted to the items' total weight.
    Items with a null ID or text are ignored, and duplicates count once. Texts under six words have
    their answer appended. Items that are still too short are logged and listed in `left_out`.
    """
    valid_items = filter_valid_items(benchmark)
    if total_bytes(valid_items) > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has more than {MAX_BENCHMARK_BYTES} bytes")
    items = valid_items.toArrow().sort_by(
        [(name, "ascending") for name in valid_items.columns]
    )
    words = _tokenize_items(items)
    item_ids = items["item_id"].to_numpy()
    skipped_ids = np.unique(item_ids[np.diff(words.bounds) < MIN_ITEM_WORDS]).tolist()
    if skipped_ids:
        message = (
            "%d benchmark items are left out: under %d words, even with their answer"
        )
        logging.getLogger(__name__).warning(message, len(skipped_ids), MIN_ITEM_WORDS)
    sections = latent.split_passages(words.bounds, SECTION_WORDS)
    is_long_enough = sections.ends - sections.starts >= MIN_ITEM_WORDS
    sections = latent.Passages(*(column[is_long_enough] for column in sections))

    profile = (
        corpus
        if isinstance(corpus, CorpusProfile)
        else profile_corpus(corpus, seed=seed)
    )
    frequencies, passage_count, excerpts = profile
    top_terms = np.argsort(-frequencies, kind="stable")[:CORPUS_TERMS]
    features = np.union1d(
        latent.hash_features(words), top_terms[frequencies[top_terms] > 0]
    )
    vocabulary = latent.Vocabulary.of(features, frequencies, passage_count)
    weight = min(1.0, max(len(sections.starts), 1) / max(excerpts.count(), 1)) ** 0.5
    texts = excerpts.withColumn("weight", F.lit(weight)).union(
        valid_items.select("text", F.lit(1.0))
    )
    singular_values, components = latent.randomised_svd(
        texts, vocabulary, SECTION_WORDS, rank, seed
    )
    # Scale down components with a singular value above 1: many items share them (e.g. a language).
    term_vectors = vocabulary.idf[:, None] * components / np.maximum(singular_values, 1)
    answers = _encode_answers(items, words)
    return BenchmarkIndex(
        vocabulary,
        term_vectors,
        WordPlaces.of(words.hashes, sections.starts, sections.ends),
        words,
        skipped_ids,
        latent.normalise_rows(
            latent.embed(vocabulary.rows(words, sections), term_vectors)
        ),
        item_ids[sections.owners],
        sections.starts,
        sections.ends - sections.starts,
        [answers[item] for item in sections.owners],
    )


def detect_leaks(
    documents: DataFrame, index: BenchmarkIndex, thresholds: Thresholds
) -> Column:
    """Broadcast the index and return the column expression that `with_leaks` adds."""
    spark = documents.sparkSession
    broadcast_index = spark.sparkContext.broadcast(index)
    return map_texts(
        spark, lambda texts: broadcast_index.value.leaks(texts, thresholds), LEAKS
    )


def with_leaks(
    documents: DataFrame, index: BenchmarkIndex, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add `leaks`: the items found anywhere in `text`, with cosine, overlap and answer_found.

    Matching ignores case, whitespace and punctuation. Null and empty texts have no leaks. Rows are
    searched independently, with no shuffle and no cap on candidates. An existing `leaks` column is
    overwritten; all other columns are preserved.
    """
    return documents.withColumn("leaks", detect_leaks(documents, index, thresholds))


def drop_contaminated(
    documents: DataFrame, index: BenchmarkIndex, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Drop rows in which `with_leaks` finds a benchmark item, leaving the rest unchanged."""
    return documents.where(F.size(detect_leaks(documents, index, thresholds)) == 0)
