"""Tokenize text with a Hugging Face ``tokenizers`` JSON file."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyhouse.llm.texts import iter_decoded_texts, get_lengths
from tallyhouse.llm.word_cache import WordCache, is_one_word

DEFAULT_FILE = "byte_bpe_50k.json"


class TokenizerFile:
    """A tokenizer that is read once, by default from ``TOKENIZER_DIR``, and broadcast.

    It does not add special tokens, truncate or pad. A special token that appears literally in a
    text is encoded as its special id, or as ordinary text if ``specials_as_text`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        specials_as_text: bool = False,
    ):
        tokenizer_json = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_text("utf-8")
        self.last_id = max(Tokenizer.from_str(tokenizer_json).get_vocab().values())
        self._source = spark.sparkContext.broadcast(tokenizer_json)
        self._specials_as_text = specials_as_text

    def encoder(self, dtype: str) -> Callable[[pa.Array, int], Iterator[bytes]]:
        """Build an executor-side function that maps texts and an end id to packed ids per text."""
        # Spark already runs one task per core, so extra threads would oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._source.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._specials_as_text

        def encode(texts: list[str]) -> list[int]:
            options = {"is_pretokenized": True, "add_special_tokens": False}
            return tokenizer.encode_batch_fast([texts], **options)[0].ids

        def encode_uncached(texts: pa.Array, end_id: int) -> Iterator[bytes]:
            return (
                np.array([*encode([t]), end_id], dtype).tobytes()
                for t in iter_decoded_texts(texts)
            )

        if not _is_plain_byte_level_bpe(tokenizer):
            return encode_uncached
        # Byte-level tokens use one character per byte, so string length equals byte length.
        vocabulary = tokenizer.get_vocab()
        token_lengths = np.zeros(self.last_id + 1, np.int64)
        token_lengths[list(vocabulary.values())] = get_lengths(vocabulary)
        return WordCache(encode, token_lengths, dtype).packed_ids


def _is_plain_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Check for plain byte-level BPE, where a word's token ids do not depend on adjacent words."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and None not in map(model.token_to_id, pre_tokenizer.alphabet())
        and all(
            added_token.content.isascii()
            and is_one_word(added_token.content)
            and not (
                added_token.lstrip or added_token.rstrip or added_token.single_word
            )
            for added_token in tokenizer.get_added_tokens_decoder().values()
        )
    )
