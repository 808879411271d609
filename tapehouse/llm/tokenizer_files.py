"""Load tokenizer files and split texts into chunks that can be tokenized independently."""

import json
import os
import re
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa

from tapehouse.llm.arrays import to_binary_array, flatten_bytes

# Normalizers and pre-tokenizers of tokenizers that lowercase, use end-of-word markers and drop whitespace.
_WORD_END_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Pre-tokenizer of byte-level tokenizers, which keep the leading space as part of each word.
_BYTE_LEVEL_STEPS = [
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    }
]


@dataclass(frozen=True)
class TokenizerFile:
    """A `tokenizers` (.json) or `sentencepiece` (.model) file, held as bytes so it can be sent to executors."""

    content: bytes
    is_json: bool

    @staticmethod
    def read(path: str | Path) -> "TokenizerFile":
        path = Path(path)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        return TokenizerFile(path.read_bytes(), path.suffix == ".json")

    @staticmethod
    def named(name: str, tokenizer_dir: str | None = None) -> "TokenizerFile":
        """Load the named file from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
        return TokenizerFile.read(
            Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name
        )

    @property
    def steps(self) -> list[dict]:
        """The preprocessing steps applied before the model: normalizers, then pre-tokenizers."""
        return _inspect_tokenizer(self)[0]

    @property
    def has_plain_added_tokens(self) -> bool:
        """Whether all added tokens match the raw text literally and cannot span a chunk boundary."""
        return _inspect_tokenizer(self)[1]

    @property
    def drops_white_space(self) -> bool:
        return self.has_plain_added_tokens and self.steps == _WORD_END_STEPS

    @property
    def splits_at_spaces(self) -> bool:
        return self.has_plain_added_tokens and self.steps in (
            _WORD_END_STEPS,
            _BYTE_LEVEL_STEPS,
        )

    def chunks(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts without changing their tokenization, returning the chunks and each text's chunk offsets.

        Chunks repeat, so tokenizing only the distinct ones saves most of the work. If the tokenizer is not
        known to split on spaces and punctuation, each text is a single chunk.
        """
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.splits_at_spaces:
            is_boundary[1:-2] = _is_word_start(data[:-2], data[1:-1], data[2:])
        # Don't split at a text's last byte, since its lookahead byte belongs to the next text.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
            boundaries, offsets
        )


def _is_word_start(
    prev_byte: np.ndarray, byte: np.ndarray, next_byte: np.ndarray
) -> np.ndarray:
    """Flag positions guaranteed to start a word under both supported pre-tokenizers, using ASCII checks only."""
    follows_visible, precedes_visible = (
        (b > ord(" ")) & (b <= ord("~")) for b in (prev_byte, next_byte)
    )
    follows_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    return (
        ((byte == ord(" ")) & (follows_visible | precedes_visible))
        | ((byte == ord("\n")) & follows_visible)
        | (((byte == ord(".")) | (byte == ord(","))) & follows_letter)
    )


@lru_cache(maxsize=4)
def _inspect_tokenizer(file: TokenizerFile) -> tuple[list[dict], bool]:
    spec = json.loads(file.content) if file.is_json else {}
    stages = [
        (spec.get("normalizer"), "normalizers"),
        (spec.get("pre_tokenizer"), "pretokenizers"),
    ]
    steps = [
        step
        for stage, steps_key in stages
        if stage
        for step in stage.get(steps_key, [stage])
    ]
    options = ("single_word", "lstrip", "rstrip", "normalized")
    has_plain_added_tokens = all(
        not re.search(r"[\s.,]", token["content"])
        and not any(token[option] for option in options)
        for token in spec.get("added_tokens", [])
    )
    return steps, has_plain_added_tokens
