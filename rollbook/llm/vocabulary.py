"""Read and validate tokenizer files in the JSON format of the `tokenizers` library."""

import os
from pathlib import Path

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def read_tokenizer(path: str | None = None) -> str:
    """Read a local tokenizer file as text; defaults to `$TOKENIZER_DIR/byte_bpe_50k.json`."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


def is_plain_byte_level(config: dict) -> bool:
    """Return whether this is plain BPE with only the standard byte-level pre-tokenization."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )
