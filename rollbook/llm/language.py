"""Language identification using a bidirectional GRU over UTF-8 bytes."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm import gru
from rollbook.llm.columns import text_or_empty
from rollbook.llm.frames import excerpt, deterministic_uniform
from rollbook.llm.tasks import (
    map_texts,
    lengths_to_offsets,
    padded_rows,
    tile,
    get_utf8_buffers,
)

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
MAX_LANGUAGES = 500
EXCERPT_CHARACTERS = 400

# Texts are split into consecutive windows, so even a single long text can fill a batch.
WINDOW_BYTES = 128
WINDOWS_PER_BATCH = 1024

# Train on short, variable-length windows so the model also learns to classify short texts.
TRAINING_BYTES = (8, 40)
TRAINING_WINDOWS = 96
LEARNING_RATE = 0.04


def _to_lowercase_bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of the lowercased texts, so predictions are case-insensitive."""
    data, offsets = get_utf8_buffers(pc.utf8_lower(texts))
    return data.astype(np.int16), offsets


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: gru.GruWeights

    def probabilities(self, texts: pa.LargeStringArray) -> np.ndarray:
        """Return each text's language probabilities, averaged over all of its bytes."""
        data, offsets = _to_lowercase_bytes(texts)
        text_indices, starts, ends = tile(offsets, WINDOW_BYTES)
        windows = padded_rows(data, starts, ends, WINDOW_BYTES, gru.PAD)
        totals = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(windows), WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + WINDOWS_PER_BATCH)
            symbols = np.ascontiguousarray(windows[batch].T)
            byte_probs = gru.predict_position_probabilities(self.network, symbols)
            byte_probs *= (symbols != gru.PAD)[:, None]
            np.add.at(totals, text_indices[batch], byte_probs.sum(axis=0).T)
        return np.minimum(totals / np.maximum(np.diff(offsets), 1)[:, None], 1)


def _sample_labelled_excerpts(
    documents: DataFrame, max_per_language: int, seed: int
) -> pa.Table:
    """Sample up to `max_per_language` excerpts of each language, sorted by language."""
    valid_docs = documents.where(
        F.col("lang").isNotNull() & F.col("text").rlike(LETTER_PATTERN)
    )
    counts = valid_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} values")
    if not counts:
        return pa.table({"lang": [], "text": []})
    fractions = F.create_map(
        *[F.lit(x) for lang, count in counts for x in (lang, max_per_language / count)]
    )
    # Downsample before the shuffle so each window partition has about `max_per_language` rows.
    sampled = valid_docs.where(deterministic_uniform(seed) < fractions[F.col("lang")])
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text")))
    truncated = sampled.select("lang", excerpt(EXCERPT_CHARACTERS).alias("text"))
    excerpts = (
        truncated.withColumn("rank", rank)
        .where(F.col("rank") <= max_per_language)
        .toArrow()
    )
    return excerpts.sort_by([("lang", "ascending"), ("rank", "ascending")])


def _training_batches(
    texts: pa.LargeStringArray, language_counts: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows and labels indefinitely, sampling languages uniformly."""
    data, offsets = _to_lowercase_bytes(texts)
    min_bytes, max_bytes = TRAINING_BYTES
    positions = np.arange(max_bytes)[:, None]
    while True:
        labels = rng.integers(len(language_counts), size=TRAINING_WINDOWS)
        text_indices = lengths_to_offsets(language_counts)[labels] + rng.integers(
            language_counts[labels]
        )
        text_lengths = offsets[text_indices + 1] - offsets[text_indices]
        lengths = np.minimum(
            rng.integers(min_bytes, 2 * max_bytes, len(text_indices)), text_lengths
        )
        starts = offsets[text_indices] + rng.integers(text_lengths - lengths + 1)
        windows = data.take(starts + positions, mode="clip")
        yield np.where(positions < lengths, windows, gru.PAD), labels


def train_language_model(
    documents: DataFrame,
    max_per_language: int = 1000,
    hidden_size: int = 8,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict `lang` from `text`, on up to `max_per_language` excerpts of each.

    A `hidden_size` of 8 per direction suits a handful of languages; raise it and `steps` for more.
    Rows with a null language or no letters are ignored. If no rows remain, the model predicts `und`
    for every text. The same rows produce the same model, regardless of partitioning.
    """
    rng = np.random.default_rng(seed)
    excerpts = _sample_labelled_excerpts(documents, max_per_language, seed)
    if not excerpts.num_rows:
        return LanguageModel((UNDETERMINED,), gru.init_weights(1, 1, rng))
    languages, counts = excerpts["lang"].value_counts().flatten()
    network = gru.init_weights(hidden_size, len(languages), rng)
    texts = excerpts["text"].combine_chunks().cast(pa.large_string())
    learning_rates = np.linspace(LEARNING_RATE, 0, steps, endpoint=False).tolist()
    gru.train(network, _training_batches(texts, counts.to_numpy(), rng), learning_rates)
    return LanguageModel(tuple(languages.to_pylist()), network)


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the full `text`, and its probability `score`.

    Texts that are null or have no letters get `und` with score 0. Ties are broken alphabetically.
    Rows are classified independently, without a shuffle. Existing `lang_pred` and `score` columns
    are overwritten; all other columns are preserved.
    """

    def predict_language(texts: pa.Array) -> pa.Array:
        probabilities = model.probabilities(texts)
        names = pa.array(model.languages).take(probabilities.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [names, probabilities.max(axis=1)], ["name", "score"]
        )

    prediction = map_texts(
        documents.sparkSession, predict_language, "name string, score double"
    )
    is_identified = text_or_empty().rlike(LETTER_PATTERN) & (
        prediction["name"] != UNDETERMINED
    )
    return documents.withColumns(
        {
            "lang_pred": F.when(is_identified, prediction["name"]).otherwise(
                UNDETERMINED
            ),
            "score": F.when(is_identified, prediction["score"]).otherwise(0.0),
        }
    )


def keep_languages(
    documents: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows, unchanged, classified as one of `languages` with at least `min_score`.

    Defaults to all of the model's languages. Texts that are null or have no letters are dropped.
    """
    allowed = set(model.languages if languages is None else languages) - {UNDETERMINED}
    predictions = with_language(
        documents.select(F.struct("*").alias("row"), "text"), model
    )
    is_accepted = F.col("lang_pred").isin(sorted(allowed)) & (
        F.col("score") >= min_score
    )
    return predictions.where(is_accepted).select("row.*")
