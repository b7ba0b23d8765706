"""Tokenize text with a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.texts import get_lengths
from tallyhouse.llm.word_cache import WordCache

DEFAULT_FILE = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# tiktoken's regex engine aborts on a million consecutive whitespace characters, so such runs cannot
# be encoded directly. This is the only case where text is split outside SPLIT_PATTERN boundaries.
_LONG_WHITESPACE_RUN = re.compile(r"(?<!\s)\s{999000}")


class Vocabulary:
    """A BPE vocabulary loaded from a tiktoken rank file, by default in ``TOKENIZER_DIR``.

    The file is read once and broadcast. The end-of-text id is the highest rank plus one. Ids are
    packed as binary, ``width`` bytes each, which halves storage and shuffle size.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        contents = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_bytes()
        entries = map(bytes.split, contents.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.end_of_text = max(ranks.values()) + 1
        self.width = 2 if self.end_of_text < 1 << 16 else 4
        self._ranks = spark.sparkContext.broadcast(ranks)

    def encode(self, text: Column) -> Column:
        """Encode the full text as packed ids plus the end-of-text id, treating null as empty."""
        ranks = self._ranks
        dtype = f"<u{self.width}"
        end_id = self.end_of_text

        @F.arrow_udf("binary")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoding = tiktoken.Encoding(
                "corpus",
                pat_str=SPLIT_PATTERN,
                mergeable_ranks=ranks.value,
                special_tokens={},
            )
            token_lengths = np.zeros(encoding.n_vocab, np.int32)
            token_lengths[list(ranks.value.values())] = get_lengths(ranks.value)
            cache = WordCache(partial(_encode_each, encoding), token_lengths, dtype)
            for texts in batches:
                yield pa.array(cache.packed_ids(texts, end_id), pa.binary())

        return encode(text.cast("string"))

    def unpack(self, packed: Column) -> Column:
        dtype, width = f"<u{self.width}", self.width

        @F.arrow_udf("array<int>")
        def unpack(column: pa.Array) -> pa.Array:
            rows = column.to_pylist()
            offsets = np.cumsum([0, *get_lengths(rows) // width], dtype=np.int32)
            ids = np.frombuffer(b"".join(rows), dtype).astype(np.int32)
            return pa.ListArray.from_arrays(offsets, ids)

        return unpack(packed)


def _encode_each(encoding: tiktoken.Encoding, texts: list[str]) -> list[int]:
    ids = []
    for text in texts:
        while match := _LONG_WHITESPACE_RUN.search(text):
            ids += encoding.encode_ordinary(text[: match.end()])
            text = text[match.end() :]
        ids += encoding.encode_ordinary(text)
    return ids
