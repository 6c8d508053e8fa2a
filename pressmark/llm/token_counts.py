"""Counts tokens with the vocabulary file of a public tokenizer."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator, Sized
from dataclasses import dataclass, field
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from pressmark.functions.columns import ColumnOrName

# Pre-tokenization regex for byte-level BPE. Rank files do not include it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# SPLIT_PATTERN overflows tiktoken's regex stack on about a million consecutive whitespace characters. The pattern
# below extracts the same piece from a long run: the whole run, minus its last character if text follows. Unlike
# Python, tiktoken does not treat the four ASCII separator characters as whitespace.
WHITESPACE = r"[^\S\x1c-\x1f]"
LONG_WHITESPACE_THRESHOLD = 20_000
LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<!{WHITESPACE})({WHITESPACE}{{{LONG_WHITESPACE_THRESHOLD},}})(?={WHITESPACE}|\Z)"
)

Encoder = Callable[[str], Sized]


def _load_tiktoken_encoder(vocabulary: bytes) -> Encoder:
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.splitlines())
    }

    @cache
    def get_encoder(pattern: str) -> Callable[[str], list[int]]:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    def encode(text: str) -> list[int]:
        first, *rest = (
            LONG_WHITESPACE_PATTERN.split(text)
            if len(text) > LONG_WHITESPACE_THRESHOLD
            else [text]
        )
        tokens = get_encoder(SPLIT_PATTERN)(first)
        for whitespace, segment in zip(rest[::2], rest[1::2]):
            tokens += get_encoder(r"\s+")(whitespace) + get_encoder(SPLIT_PATTERN)(
                segment
            )
        return tokens

    return encode


def _load_huggingface_encoder(vocabulary: bytes) -> Encoder:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: tokenizer.encode(text, add_special_tokens=False)


def _load_sentencepiece_encoder(vocabulary: bytes) -> Encoder:
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=vocabulary).encode


ENCODERS = {
    ".tiktoken": _load_tiktoken_encoder,
    ".json": _load_huggingface_encoder,
    ".model": _load_sentencepiece_encoder,
}


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer vocabulary, serialized with the tasks so that executors do not need a copy of the file."""

    file_name: str
    vocabulary: bytes = field(repr=False)

    @classmethod
    def load(cls, path: str, base_dir: str | None = None) -> Tokenizer:
        """Load a ``.tiktoken``, ``.json`` or ``.model`` file, relative to ``base_dir`` (default: TOKENIZER_DIR)."""
        file_path = Path(base_dir or os.environ.get("TOKENIZER_DIR", ""), path)
        if file_path.suffix not in ENCODERS:
            raise ValueError(f"a tokenizer file ends in one of {', '.join(ENCODERS)}")
        return cls(file_path.name, file_path.read_bytes())

    @property
    def version(self) -> str:
        """The file name plus a content hash, so that any change to the vocabulary produces a new version."""
        return f"{self.file_name}@{hashlib.sha256(self.vocabulary).hexdigest()[:12]}"

    def count(self, text: ColumnOrName) -> Column:
        """Count the tokens in ``text``, returning 0 if it is null or empty. Special tokens are encoded as plain text.

        The count matches the underlying tokenizer exactly, even for very long texts or long runs of whitespace
        or non-whitespace characters.
        """

        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = None
            for texts in batches:
                encode = encode or ENCODERS[Path(self.file_name).suffix](
                    self.vocabulary
                )
                yield pa.array(
                    [len(encode(text.as_py() or "")) for text in texts], pa.int64()
                )

        return arrow_udf(count_tokens, "bigint")(text)
