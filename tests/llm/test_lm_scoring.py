import math
import zlib
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.context_tree import compute_ngram_probabilities
from tallyhouse.llm.definitions import WORD_FREQUENCY_SCORES_SQL
from tallyhouse.llm.lm_scoring import score_texts
from tallyhouse.llm.queries import code_lengths
from tallyhouse.llm.units import byte_ngram_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_table,
    make_documents_df,
    prose,
    with_conflicting_columns,
    write_table,
)
from tests.support import assert_same_rows


def iter_bit_contexts(text, depth):
    """Yield (earlier bits of the byte, preceding bytes in reverse order, bit) for each bit."""
    padded = b"\n" * depth + b" ".join((text or "").encode().lower().split()) + b"\n"
    for offset in range(depth, len(padded)):
        bits = f"{padded[offset]:08b}"
        for n in range(8):
            yield bits[:n], padded[offset - depth : offset][::-1], int(bits[n])


class SequentialContextTree:
    """Reference context tree weighting (CTW) that updates each node's KT estimate bit by bit."""

    def __init__(self):
        self.nodes = defaultdict(lambda: ((0, 0), 0.0, 0.0, 0.0))

    def feed(self, bit_prefix, context, bit, learn):
        """Return the change in the root's weighted log probability caused by this bit."""
        delta = 0.0
        for length in range(len(context), -1, -1):
            counts, log_kt, log_children, old_log_weighted = self.nodes[
                bit_prefix, context[:length]
            ]
            log_kt += math.log((counts[bit] + 0.5) / (sum(counts) + 1))
            log_children += delta
            high = max(log_kt, log_children)
            low = min(log_kt, log_children)
            log_mixture = high + math.log((1 + math.exp(low - high)) / 2)
            new_log_weighted = log_kt if length == len(context) else log_mixture
            delta = new_log_weighted - old_log_weighted
            if learn:
                counts = (counts[0] + 1 - bit, counts[1] + bit)
                self.nodes[bit_prefix, context[:length]] = (
                    counts,
                    log_kt,
                    log_children,
                    new_log_weighted,
                )
        return delta


@pytest.mark.parametrize(("depth", "broadcast"), [(5, 50), (3, 0)])
def test_scores_match_sequential_reference(spark, monkeypatch, depth, broadcast):
    monkeypatch.setattr("tallyhouse.llm.context_tree.GRAMS_PER_SHARD", 200)
    texts = [
        *(prose(seed, 25, ("en", "de")[seed % 2]) for seed in range(16)),
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, "No ID")]
    tree = SequentialContextTree()
    for doc_id, text in rows:
        for step in (
            iter_bit_contexts(text, depth) if doc_id is None or doc_id % 3 else ()
        ):
            tree.feed(*step, learn=True)
    expected = []
    for doc_id, text in rows:
        log_probs = [
            tree.feed(*step, learn=False) for step in iter_bit_contexts(text, depth)
        ]
        bits = -sum(log_probs) / math.log(2)
        expected.append(
            (doc_id, sum(log_probs) / math.log(10), 8 * bits / len(log_probs))
        )
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "held_out", "score", "row_id", "unit", "words"
    )
    scored_df = score_texts(docs, F.col("doc_id") % 3 == 0, depth, broadcast, broadcast)
    assert_same_rows(scored_df.select("doc_id", "score", "bits_per_byte"), expected)


def test_probabilities_over_all_bytes_are_computed_on_executors_and_sum_to_one(
    spark, monkeypatch
):
    monkeypatch.setattr("tallyhouse.llm.context_tree.GRAMS_PER_SHARD", 5_000)
    # Pair every byte value with 200 contexts. Groups of five contexts share their last two bytes.
    context_expr = "id div 256 + 256 * pmod(xxhash64(id div 256 % 40), 65536)"
    ngrams_df = spark.range(200 * 256).selectExpr(
        f"{context_expr} + shiftleft(id % 256, 24) AS unit",
        "id * id % 7 AS n_train",
        "7L AS n_all",
    )
    with monkeypatch.context() as patch:
        for name in ("collect", "toArrow", "toPandas", "toLocalIterator"):
            patch.setattr(type(ngrams_df), name, None)
        probabilities_df = compute_ngram_probabilities(ngrams_df, 3)
    by_context = probabilities_df.groupBy(F.col("unit") % 256**3)
    sums_df = by_context.agg(
        F.sum(F.pow(10, "log10_p")).alias("p"), F.count("*").alias("n")
    )
    assert_same_rows(sums_df.select("n", "p"), [(256, 1.0)] * 200)


def test_long_text_yields_each_ngram_once():
    text = prose(0, 40_000) + "x" * 200_000
    padded = b"\n" * 3 + text.lower().encode() + b"\n"
    chunks = byte_ngram_tokenizer(3).cut([text.encode()], 100_000)
    ngrams = [ngram for *_, chunk_ngrams in chunks for ngram in chunk_ngrams.tolist()]
    assert ngrams == [
        int.from_bytes(padded[i : i + 4], "little") for i in range(len(padded) - 3)
    ]


def test_baseline_matches_reference_sql_and_model_generalizes(
    spark, data_dir, tmp_path
):
    texts = pq.read_table(data_dir / "sf0.001/documents.parquet")["text"].to_pylist()
    texts += [*EDGE_CASE_TEXTS, prose(0, 15_000)]
    is_held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in range(400)]
    # Add a synthetic document by reversing a held-out text.
    reversed_doc_id = is_held_out.index(True, len(texts))
    rows = [*enumerate(texts), (reversed_doc_id, texts[is_held_out.index(True)][::-1])]
    database = write_table(tmp_path, "documents", make_document_table(rows))
    database.register(
        "folds", pa.table({"doc_id": range(400), "held_out": is_held_out})
    )
    scored_by_id = {
        row.doc_id: row for row in code_lengths(spark, str(tmp_path)).collect()
    }
    expected = database.sql(WORD_FREQUENCY_SCORES_SQL).fetchall()
    assert_same_rows([row[:6] for row in scored_by_id.values()], expected)
    held_out_rows = [
        scored_by_id[doc_id] for doc_id in range(200) if is_held_out[doc_id]
    ]
    assert sum(r.bits_per_byte * r.n_bytes for r in held_out_rows) < 2.7 * sum(
        r.n_bytes for r in held_out_rows
    )
    assert scored_by_id[reversed_doc_id].bits_per_byte > 5


def test_untrained_model_scores_eight_bits_per_byte(spark):
    (row,) = score_texts(
        make_documents_df(spark, [(1, "ab c")]), held_out=F.lit(True)
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert row.bits_per_byte == pytest.approx(8)


def test_empty_input_returns_no_scores(spark):
    assert score_texts(make_documents_df(spark, [])).collect() == []
