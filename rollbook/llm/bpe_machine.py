"""A byte-level BPE tokenizer expressed as a state machine that reads one character at a time.

It is the product of two state machines. The pre-tokenizer splits text using the byte-level pattern

    's|'t|'re|'ve|'m|'ll|'d| ?letters| ?digits| ?other symbols|whitespace except the last character

and the BPE merger buffers the current pre-token's bytes until no later byte can alter their tokens.
"""

import json
from functools import cache

from tokenizers import pre_tokenizers

from rollbook.llm.vocabulary import is_plain_byte_level

# Sentinels for end of text and a special token. Surrogates never occur in valid text.
END, SPECIAL = "\ud800", "\ud801"

CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
# Each character class is represented by one of its members.
LETTER, DIGIT, SIGN, SPACE = "a", "1", "!", " "
# Marks the end of a pre-token in the pre-tokenizer's output.
PRETOKEN_BOUNDARY = None

# The current run's character class, characters not yet assigned to a pre-token, the merger's
# buffered bytes, and for each of those bytes the last token's length if the pre-token ended there.
State = tuple[str, str, bytes, bytes]
INITIAL_STATE: State = ("", "", b"", b"")


@cache
def _classify_character(character: str) -> str:
    """Classify using the `tokenizers` pattern, whose Unicode version may differ from Python's."""
    pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    for char_class in (LETTER, DIGIT, SIGN):
        if len(pre_tokenizer.pre_tokenize_str(char_class + character)) == 1:
            return char_class
    return SPACE


@cache
def _pretokenize_step(
    run: str, held: str, characters: str
) -> tuple[str, str, tuple[int | None, ...]]:
    """Return the pre-tokenizer's next `run` and `held`, and the bytes and boundaries it emits."""

    def transition(
        output: tuple, run: str = "", held: str = "", remaining: str = characters[1:]
    ):
        run, held, remaining_output = (
            _pretokenize_step(run, held, remaining) if remaining else (run, held, ())
        )
        return run, held, (*output, *remaining_output)

    character = characters[0]
    if character in (END, SPECIAL):
        if held.startswith("'"):
            return transition(
                (*b"'", PRETOKEN_BOUNDARY, *held[1:].encode(), PRETOKEN_BOUNDARY)
            )
        return transition((*held.encode(), PRETOKEN_BOUNDARY))
    char_class = _classify_character(character)
    combined = held + character
    if held.startswith("'"):
        if combined in CONTRACTIONS:
            return transition((*combined.encode(), PRETOKEN_BOUNDARY))
        if any(contraction.startswith(combined) for contraction in CONTRACTIONS):
            return transition((), held=combined)
        return transition((*b"'",), SIGN, remaining=held[1:] + characters)
    if held and char_class == SPACE:
        return transition((*held.encode(),), held=character)
    if held == " ":
        return transition((PRETOKEN_BOUNDARY, *combined.encode()), char_class)
    if held:
        return transition(
            (PRETOKEN_BOUNDARY, *held.encode(), PRETOKEN_BOUNDARY), remaining=characters
        )
    if char_class == run:
        return transition((*character.encode(),), run)
    if char_class == SPACE or character == "'":
        return transition((PRETOKEN_BOUNDARY,), held=character)
    return transition((PRETOKEN_BOUNDARY, *character.encode()), char_class)


def _build_unicode_to_byte_map() -> dict[int, int]:
    """Map vocabulary code points from U+0100 onward to the non-printable bytes they encode."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return dict(enumerate(sorted(set(range(256)) - printable), start=256))


class BpeStateMachine:
    """The transition function for a tokenizer, built from the contents of its JSON file."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        if not is_plain_byte_level(config):
            raise ValueError("only plain byte-level BPE tokenizers can be compiled")
        self.special_strings = [token["content"] for token in config["added_tokens"]]
        # Maps each merged token to its merge rank and the right side of its merge pair.
        self._merges: dict[bytes, tuple[int, bytes]] = {}
        unicode_to_byte = _build_unicode_to_byte_map()
        for rank, merge in enumerate(config["model"]["merges"]):
            parts = merge.split(" ") if isinstance(merge, str) else merge
            left, right = (
                part.translate(unicode_to_byte).encode("latin-1") for part in parts
            )
            parts_exist = all(
                len(part) == 1 or part in self._merges for part in (left, right)
            )
            if left + right in self._merges or not parts_exist:
                raise ValueError(
                    "each token must come from one merge, after those of its parts"
                )
            self._merges[left + right] = rank, right
        self._unfinished = {
            token[:n] for token in self._merges for n in range(1, len(token))
        }

    def _grown(self, prev_token: bytes, token: bytes) -> bytes | None:
        """Return the first merge result for `token` after text ending in `prev_token`, or None.

        Each nested right part of `prev_token` was the text's last token at an earlier merge step.
        `token` merges with such a part if that merge ranks ahead of the one that consumes the part.
        """
        merged_token, rank_limit = None, len(self._merges)
        while True:
            merge = self._merges.get(prev_token + token)
            if merge and merge[0] < rank_limit and merge[1] == token:
                merged_token = prev_token + token
            if len(prev_token) == 1:
                return merged_token
            rank_limit, prev_token = self._merges[prev_token]

    def _last_token_length(self, pending: bytes, lengths: bytes) -> int:
        """Return the last token's length for `pending`, given that of each shorter prefix."""
        token = pending[-1:]
        while start := len(pending) - len(token):
            merged_token = self._grown(
                pending[start - lengths[start - 1] : start], token
            )
            if merged_token is None:
                break
            token = merged_token
        return len(token)

    def _settled(self, pending: bytes, lengths: bytes) -> int:
        """Return the last offset in `pending` that stays a token boundary for any further input."""
        size = len(pending)
        token_prefixes = self._unfinished
        # Bitmask of the offsets where the token containing the next byte could start.
        start_mask = 1 << size
        for start in range(size):
            if pending[start:] in token_prefixes:
                start_mask |= 1 << start
        while start_mask & (start_mask - 1):
            last_start = start_mask.bit_length() - 1
            start_mask = (
                start_mask ^ 1 << last_start | 1 << last_start - lengths[last_start - 1]
            )
        return start_mask.bit_length() - 1

    def step(self, state: State, code_point: int) -> tuple[State, int]:
        """Consume one character and return the next state and the number of tokens finalized."""
        run, held, pending, lengths = state
        character = chr(code_point)
        run, held, output = _pretokenize_step(run, held, character)
        token_count = int(character == SPECIAL)
        for byte in output:
            if byte is PRETOKEN_BOUNDARY:
                end = boundary = len(pending)
            else:
                pending += bytes((byte,))
                lengths += bytes((self._last_token_length(pending, lengths),))
                end = boundary = self._settled(pending, lengths)
            while end:
                token_count = token_count + 1
                end = end - lengths[end - 1]
            pending = pending[boundary:]
            lengths = lengths[boundary:]
        return (run, held, pending, lengths), token_count
