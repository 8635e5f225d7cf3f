"""Encode text as token IDs using a pretrained tokenizer."""

import os
import string
import struct
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from salesprep.llm.tasks import text_slices

ID_BYTES = 4
CACHED_WORDS = 600_000
MAX_CACHED_WORD_BYTES = 48
PUNCTUATION = string.punctuation.encode()
END_OF_CYRILLIC = 0x0530


def read_vocabulary(
    spark: SparkSession, name: str, directory: str | None = None
) -> bytes:
    """Read a tokenizer file from ``directory`` via Spark, or else from the local TOKENIZER_DIR."""
    if directory is not None:
        return bytes(
            spark.read.load(f"{directory}/{name}", "binaryFile").first()["content"]
        )
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class Encoder:
    """Full-text encoder backed by a ``tokenizers`` tokenizer built from a JSON ``definition``."""

    def __init__(self, definition: bytes) -> None:
        self.definition = definition

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text as little-endian uint32 token IDs, without adding special tokens."""
        return _encode_full_text(self._tokenizer, text)


class WordEncoder(Encoder):
    """Word-level encoder that produces the same IDs as ``Encoder``, many times faster.

    The tokenizer must discard whitespace and split letters from punctuation. This allows IDs
    to be cached per word and alphabetic words to be passed directly to the subword model.
    """

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text as little-endian uint32 token IDs, without adding special tokens."""
        get_ids = self._known.__getitem__
        return b"".join(
            [b"".join(map(get_ids, part.split())) for part in text_slices(text)]
        )

    @cached_property
    def _known(self) -> dict[bytes, bytes]:
        return _WordIdCache(self._tokenizer)


class _WordIdCache(dict):
    """Bounded cache of token IDs by word. Encodes on a miss and stores only short words."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.merge = tokenizer.model.tokenize
        # Pre-tokenize each Latin, Greek or Cyrillic letter that normalizes to a single character.
        self.spellings = {
            letter: tokenizer.pre_tokenizer.pre_tokenize_str(normalized)[0][0]
            for letter in filter(str.isalpha, map(chr, range(END_OF_CYRILLIC)))
            if len(normalized := tokenizer.normalizer.normalize_str(letter)) == 1
        }

    def __missing__(self, word: bytes) -> bytes:
        ids = self._encode(word)
        if len(self) >= CACHED_WORDS:
            # Evict the newest entries, since words seen first tend to be the most frequent.
            for _ in range(CACHED_WORDS // 4):
                self.popitem()
        if len(word) <= MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids

    def _encode(self, word: bytes) -> bytes:
        stripped = word.rstrip(PUNCTUATION)
        letters = list(map(self.spellings.get, stripped.decode(errors="replace")))
        if not letters or None in letters:
            return _encode_full_text(self.tokenizer, word)
        if stripped != word:
            return self[stripped] + self[word[len(stripped) :]]
        return pack_ids([token.id for token in self.merge("".join(letters))])


def _encode_full_text(tokenizer: Tokenizer, text: bytes) -> bytes:
    return pack_ids(
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
    )


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack token IDs as little-endian uint32 values."""
    return struct.pack(f"<{len(ids)}I", *ids)
