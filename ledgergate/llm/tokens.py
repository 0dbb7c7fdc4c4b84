"""Public byte-level BPE vocabularies, loaded from `.tiktoken` rank files."""

import os
import re
from base64 import b64decode
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from ledgergate.llm.columns import to_valid_utf8

DEFAULT_VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization regex, applied before BPE merges. The non-capturing group does not affect the
# matches, but lets the regex engine try all alternatives without a lookahead in one step.
SPLIT_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# Unicode whitespace characters, equivalent to \s in the encoder.
WHITESPACE_CHARS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The regex engine overflows on very long whitespace runs, so they are split off first, exactly as
# SPLIT_PATTERN would match them: the whole run, or all but its last character if a word follows.
LONG_WHITESPACE_THRESHOLD = 2**16
LONG_WHITESPACE_PATTERN = re.compile(
    f"((?<![{WHITESPACE_CHARS}])[{WHITESPACE_CHARS}]{{{LONG_WHITESPACE_THRESHOLD},}}(?![^{WHITESPACE_CHARS}]))"
)


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens ordered by token ID. The ID after the last token is the end-of-text token."""

    pieces: tuple[bytes, ...]

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a rank file, defaulting to the multilingual vocabulary in TOKENIZER_DIR.

        The file only needs to exist on the driver.
        """
        if not path and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"give a path, or set TOKENIZER_DIR to the folder of {DEFAULT_VOCABULARY_FILE}"
            )
        rank_file = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE)
        )
        sorted_entries = sorted(
            map(bytes.split, rank_file.read_bytes().splitlines()),
            key=lambda e: int(e[1]),
        )
        return cls(tuple(b64decode(token) for token, _ in sorted_entries))

    @property
    def end_of_text(self) -> int:
        return len(self.pieces)

    @property
    def id_type(self) -> np.dtype:
        """The smallest little-endian integer dtype that fits every token ID."""
        return np.dtype("<u2" if self.end_of_text < 2**16 else "<u4")

    def encoder(self) -> Callable[[str], np.ndarray]:
        """Return a text-to-token-IDs encoder. A literal `<|endoftext|>` is encoded as plain text."""
        ranks = {token: rank for rank, token in enumerate(self.pieces)}
        # With no special tokens defined, the encoder would match an empty one at every character.
        special_tokens = {"<|endoftext|>": self.end_of_text}

        @cache
        def get_encoder(pattern: str) -> Callable[[str], np.ndarray]:
            encoding = tiktoken.Encoding(
                "pieces",
                pat_str=pattern,
                mergeable_ranks=ranks,
                special_tokens=special_tokens,
            )
            return partial(encoding.encode_to_numpy, disallowed_special=())

        def encode(text: str) -> np.ndarray:
            parts = (
                LONG_WHITESPACE_PATTERN.split(text)
                if len(text) >= LONG_WHITESPACE_THRESHOLD
                else [text]
            )
            patterns = cycle((SPLIT_PATTERN, r"\s+"))
            return np.concatenate(
                [get_encoder(pattern)(part) for part, pattern in zip(parts, patterns)]
            )

        return encode


def token_count(text: str | Column, vocabulary: Vocabulary) -> Column:
    """Return the number of tokens in the full text, or 0 if it is null or empty."""

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = vocabulary.encoder()
        for texts in batches:
            yield pa.array([len(encode(text.as_py())) for text in texts], pa.int64())

    return count_tokens(to_valid_utf8(text))
