"""Score texts by their probability under a byte-level language model of the corpus."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.context_tree import (
    TOP_TREE_DEPTH,
    MAX_DEPTH,
    compute_ngram_probabilities,
)
from tallyhouse.llm.units import (
    UnitSums,
    byte_ngram_tokenizer,
    count_units,
    word_tokenizer,
)
from tallyhouse.scratch import write_and_reload


def score_texts(
    docs: DataFrame,
    held_out: Column | None = None,
    depth: int = 5,
    max_broadcast_ngrams: int = 2_000_000,
    max_broadcast_words: int = 500_000,
) -> DataFrame:
    """Train on all rows that are not ``held_out`` and score the full ``text`` of every row.

    Each text is normalized to its words, with A to Z lowercased, followed by an end-of-text marker.
    In addition to ``doc_id`` and ``held_out``, the result contains:

    - ``score``: the log10 probability of those ``n_bytes`` bytes under context-tree weighting with
      ``depth`` bytes of context, and ``bits_per_byte``, the corresponding code length;
    - ``base_score``: the log10 probability under a unigram baseline with add-0.5 smoothing;
    - ``n_tokens``: the token count, of which ``n_known`` occur among the ``train_tokens``.

    The broadcast limits trade memory for shuffle and do not affect the result. Each input row
    produces one output row, and duplicate rows each count in training. A null or empty text is
    scored as just the end-of-text marker, a null ``held_out`` is treated as false, and other
    columns are ignored. With no training rows, each byte costs 8 bits. Empty input returns an
    empty DataFrame.
    """
    if not TOP_TREE_DEPTH < depth <= MAX_DEPTH:
        raise ValueError(
            f"The depth must be from {TOP_TREE_DEPTH + 1} to {MAX_DEPTH} bytes."
        )
    held_out = F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    docs = docs.select(
        "doc_id", F.col("text").cast("string"), held_out.alias("held_out")
    )

    ngram_counts = write_and_reload(count_units(docs, byte_ngram_tokenizer(depth)))
    ngram_probs = write_and_reload(compute_ngram_probabilities(ngram_counts, depth))
    byte_scorer = UnitSums(
        ngram_probs, byte_ngram_tokenizer(depth), ["log10_p"], max_broadcast_ngrams
    )
    vocabulary, train_tokens = _compute_word_frequencies(docs)
    word_scorer = UnitSums(
        vocabulary, word_tokenizer(), ["base_score", "n_known"], max_broadcast_words
    )

    partial_sums = write_and_reload(
        docs.select(
            "doc_id",
            "held_out",
            byte_scorer.begin(F.col("text")).alias("bytes"),
            word_scorer.begin(F.col("text")).alias("words"),
        ).withColumn("row_id", F.monotonically_increasing_id())
    )
    return (
        partial_sums.join(byte_scorer.finish(partial_sums, "bytes"), "row_id")
        .join(word_scorer.finish(partial_sums, "words"), "row_id")
        .select(
            "doc_id",
            "held_out",
            F.col("words.n_units").alias("n_tokens"),
            F.col("n_known").cast("long"),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            "base_score",
            F.col("log10_p").alias("score"),
            F.col("bytes.n_units").alias("n_bytes"),
            (-math.log2(10) * F.col("log10_p") / F.col("bytes.n_units")).alias(
                "bits_per_byte"
            ),
        )
    )


def _compute_word_frequencies(docs: DataFrame) -> tuple[DataFrame, int]:
    word_counts = write_and_reload(count_units(docs, word_tokenizer()))
    is_known = F.col("n_train") > 0
    n_tokens, vocab_size = word_counts.agg(
        F.zeroifnull(F.sum("n_train")), F.count_if(is_known)
    ).first()
    probability = (F.col("n_train") + 0.5) / (n_tokens + 0.5 * (vocab_size + 1))
    columns = {"base_score": F.log10(probability), "n_known": is_known.cast("double")}
    return word_counts.withColumns(columns), n_tokens
