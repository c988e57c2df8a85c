"""Load a byte-level BPE vocabulary from the JSON format of the `tokenizers` library."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

DEFAULT_FILE = "byte_bpe_50k.json"

# The file format maps printable bytes to themselves and all others to code points from 256 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
BYTE_TO_UNICODE = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by ID, merge rules as (left, right, merged) IDs, and added tokens."""

    labels: list[bytes]
    merges: list[tuple[int, int, int]]
    added: dict[bytes, int]

    @classmethod
    def parse(cls, definition: str) -> "Vocabulary":
        """Parse a tokenizer's JSON definition. Raise `ValueError` unless it is plain byte-level BPE."""
        tokenizer = json.loads(definition)
        _require_plain_byte_bpe(tokenizer)
        unicode_to_byte = {ord(char): byte for byte, char in enumerate(BYTE_TO_UNICODE)}
        ids = tokenizer["model"]["vocab"]
        added_tokens = {
            token["content"].encode(): token["id"]
            for token in tokenizer["added_tokens"]
        }

        id_to_bytes = [b""] * (max(*ids.values(), *added_tokens.values()) + 1)
        for token_bytes, token_id in added_tokens.items():
            id_to_bytes[token_id] = token_bytes
        for token_text, token_id in ids.items():
            id_to_bytes[token_id] = id_to_bytes[token_id] or token_text.translate(
                unicode_to_byte
            ).encode("latin-1")
        pairs = (
            m.split(" ") if isinstance(m, str) else m
            for m in tokenizer["model"]["merges"]
        )
        return cls(
            id_to_bytes, [(ids[a], ids[b], ids[a + b]) for a, b in pairs], added_tokens
        )


def read_definition(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, defaulting to `DEFAULT_FILE` in `$TOKENIZER_DIR`.

    Only the machine that submits the job needs the file.
    """
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text(
        "utf-8"
    )


def _require_plain_byte_bpe(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or tokenizer["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in tokenizer["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")
