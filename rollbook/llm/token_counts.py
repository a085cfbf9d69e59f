"""Exact token counts from a tokenizer that is compiled into a counting transducer."""

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.llm.bpe_machine import END, SPECIAL, INITIAL_STATE, BpeStateMachine
from rollbook.llm.tasks import map_texts, lengths_to_offsets
from rollbook.llm.transducer import Transducer
from rollbook.llm.vocabulary import read_tokenizer


class TokenCounter:
    """Counts tokens without materializing them."""

    def __init__(self, tokenizer_json: str):
        machine = BpeStateMachine(tokenizer_json)
        special_tokens = sorted(machine.special_strings, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or SPECIAL)
        self._transducer = Transducer(INITIAL_STATE, machine.step)

    def count(self, texts: list[str]) -> np.ndarray:
        marked_texts = [self._special.sub(SPECIAL, text) + END for text in texts]
        symbols = np.frombuffer(
            "".join(marked_texts).encode("utf-32-le", "surrogatepass"), "<i4"
        )
        return self._transducer.totals(
            symbols, lengths_to_offsets([len(text) for text in marked_texts])
        )


# Cache the counter so each Python worker reuses its compiled transitions across tasks.
_get_token_counter = lru_cache(maxsize=1)(TokenCounter)


def _count_tokens(tokenizer_json: str, texts: pa.Array) -> pa.Array:
    return pa.array(_get_token_counter(tokenizer_json).count(texts.to_pylist()))


def with_token_counts(
    documents: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Add `n_tokens`: the number of byte-level BPE tokens in the full `text`.

    No BOS or EOS token is added, and a special token inside a text counts as one. Null and empty
    texts have 0 tokens. Rows are counted independently, without a shuffle. An existing `n_tokens`
    column is replaced; other columns are preserved. Raises `ValueError` for unsupported tokenizers.
    """
    spark = documents.sparkSession
    tokenizer_json = read_tokenizer(tokenizer_file)
    BpeStateMachine(tokenizer_json)  # Validate the tokenizer before any task starts.
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)
    counts = map_texts(
        spark, lambda texts: _count_tokens(tokenizer_broadcast.value, texts), "long"
    )
    return documents.withColumn("n_tokens", counts)
