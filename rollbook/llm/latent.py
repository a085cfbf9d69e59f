"""Latent semantic analysis (LSA) of TF-IDF passages, using a distributed randomised SVD."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.tasks import padded_rows, prepare_workers, text_slices, tile
from rollbook.llm.words import Words, plain_words

PASSAGE_WORDS = 32

# Feature hashing dimension. It bounds the size of every table here, regardless of corpus size.
NUM_FEATURES = 2**20

# Number of tasks used to fit the SVD, and extra dimensions computed beyond the target rank.
FIT_TASKS = 8
OVERSAMPLING = 16
_TERMS_PER_BLOCK = 512


class Passages(NamedTuple):
    """Sliding word windows with 50% overlap, stored as text indices and start and end offsets."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_passages(bounds: np.ndarray, width: int) -> Passages:
    """Split each text into passages of `width` words, aligning the last to the end of the text."""
    text_indices, starts, _ = tile(bounds, width // 2)
    text_start = bounds[text_indices]
    text_end = bounds[text_indices + 1]
    mask = (starts == text_start) | (starts + width // 2 < text_end)
    starts = np.maximum(np.minimum(starts, text_end - width), text_start)
    return Passages(
        text_indices[mask], starts[mask], np.minimum(starts + width, text_end)[mask]
    )


def hash_features(words: Words) -> np.ndarray:
    return (words.hashes & np.uint64(NUM_FEATURES - 1)).astype(np.int32)


def _distinct_values_per_passage(
    values: np.ndarray, passages: Passages, pad_value: int
) -> np.ndarray:
    """Return one row of distinct values per passage, with `pad_value` in all other positions."""
    width = int((passages.ends - passages.starts).max(initial=1))
    rows = padded_rows(values, passages.starts, passages.ends, width, pad_value)
    rows.sort(axis=1)
    rows[:, 1:][rows[:, 1:] == rows[:, :-1]] = pad_value
    return rows


def passage_frequencies(documents: DataFrame) -> tuple[np.ndarray, int]:
    """Return the number of passages containing each feature, and the total passage count."""
    prepare_workers(documents.sparkSession)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_FEATURES + 1, np.int64)
        for batch in batches:
            for words in map(plain_words, text_slices(batch["text"])):
                passages = split_passages(words.bounds, PASSAGE_WORDS)
                rows = _distinct_values_per_passage(
                    hash_features(words), passages, NUM_FEATURES
                )
                np.add.at(counts, rows[rows != NUM_FEATURES], 1)
                counts[NUM_FEATURES] += len(rows)
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = documents.select("text").mapInArrow(
        count_features, "feature long, n long"
    )
    totals = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(NUM_FEATURES + 1, np.int64)
    counts[totals["feature"].to_numpy()] = totals["n"].to_numpy()
    return counts[:NUM_FEATURES], int(counts[NUM_FEATURES])


@dataclass(frozen=True)
class Vocabulary:
    """Feature-to-term-id mapping and IDF weights. Term 0 is out-of-vocabulary and has weight 0."""

    terms: np.ndarray
    idf: np.ndarray

    @classmethod
    def of(
        cls, features: np.ndarray, frequencies: np.ndarray, num_passages: int
    ) -> "Vocabulary":
        terms = np.zeros(NUM_FEATURES, np.int32)
        terms[features] = np.arange(1, len(features) + 1)
        idf = np.log((1 + num_passages) / (1 + frequencies[features])) + 1
        return cls(terms, np.append(0, idf).astype(np.float32))

    def rows(self, words: Words, passages: Passages) -> np.ndarray:
        """Return each passage's distinct term ids. TF is binary because passages are short."""
        return _distinct_values_per_passage(
            self.terms[hash_features(words)], passages, 0
        )


def embed(rows: np.ndarray, term_vectors: np.ndarray) -> np.ndarray:
    """Embed each row as the sum of its term vectors."""
    embeddings = np.zeros((len(rows), term_vectors.shape[1]), np.float32)
    for terms in rows.T:
        embeddings += term_vectors.take(terms, axis=0)
    return embeddings


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.maximum(norms, 1e-20)[:, None]


def _gram_product(
    texts: DataFrame, vocabulary: Vocabulary, width: int, basis: np.ndarray
) -> np.ndarray:
    """Compute `A.T @ A @ basis`, where A has one row of L2 norm `weight` per passage of `texts`."""
    broadcast = texts.sparkSession.sparkContext.broadcast((vocabulary, basis))

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary, basis = broadcast.value
        idf = vocabulary.idf[:, None]
        product = np.zeros(basis.shape)
        for batch in batches:
            words = plain_words(batch["text"].cast(pa.large_string()))
            passages = split_passages(words.bounds, width)
            rows = vocabulary.rows(words, passages)
            weights = batch["weight"].to_numpy()[passages.owners]
            scales = weights**2 / np.maximum(
                np.square(vocabulary.idf[rows]).sum(axis=1), 1
            )
            for terms, projection in zip(
                rows, embed(rows, idf * basis) * scales[:, None]
            ):
                product[terms] += projection
        block_starts = range(0, len(product), _TERMS_PER_BLOCK)
        blocks = np.split((idf * product).astype(np.float32), block_starts[1:])
        yield pa.record_batch(
            {"first": block_starts, "block": [block.tobytes() for block in blocks]}
        )

    def sum_blocks(partials: pa.Table) -> pa.Table:
        blocks = [
            np.frombuffer(block, np.float32) for block in partials["block"].to_pylist()
        ]
        total = np.sum(blocks, axis=0, dtype=np.float64).astype(np.float32)
        return pa.table({"first": partials["first"][:1], "block": [total.tobytes()]})

    schema = "first long, block binary"
    block_sums = (
        texts.mapInArrow(multiply_partition, schema)
        .groupBy("first")
        .applyInArrow(sum_blocks, schema)
    )
    product = b"".join(block for _, block in sorted(block_sums.collect()))
    broadcast.destroy()
    return np.frombuffer(product, np.float32).reshape(basis.shape)


def randomised_svd(
    texts: DataFrame,
    vocabulary: Vocabulary,
    width: int,
    rank: int,
    seed: int = 0,
    passes: int = 3,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top singular values and right singular vectors (columns) of the TF-IDF passages.

    Uses subspace iteration with Gaussian initialisation (Halko, Martinsson and Tropp, 2011).
    `texts` (text, weight) stays on the executors; each pass collects one term-by-dimension matrix.
    """
    num_terms = len(vocabulary.idf)
    texts = texts.repartition(FIT_TASKS)
    product = np.random.default_rng(seed).normal(
        size=(num_terms, min(rank + OVERSAMPLING, num_terms))
    )
    for _ in range(passes):
        basis = np.linalg.qr(product)[0].astype(np.float32)
        product = _gram_product(texts, vocabulary, width, basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    top_indices = np.argsort(-eigenvalues)[:rank]
    return (
        np.sqrt(np.maximum(eigenvalues[top_indices], 0)),
        basis @ eigenvectors[:, top_indices],
    )
