"""BM25 lexical search that indexes the queries instead of the documents.

There are few queries (*items*) and many documents, so an inverted index of the item terms is
broadcast. Each task streams its documents through the index and keeps a top-k heap per item.
Only the heap entries are shuffled, never document texts or postings.

Scores are integers, so scores and ties do not depend on summation order.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.texts import (
    PASSAGE_LENGTH,
    chunked,
    get_lengths,
    binary_array_from_offsets,
    get_start_offsets,
    iter_utf8_bytes,
)
from tallyhouse.scratch import write_and_reload
from tallyhouse.skew import sum_before, with_running_aggregates

# Terms are runs of ASCII letters, digits and non-ASCII bytes. This table maps all other bytes to
# spaces and lowercases A-Z.
_TERM_TRANSLATION_TABLE = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
).lower()
CHUNK_LENGTH = 1 << 21
# Number of postings and scores that a task processes at a time.
SLICE_CELLS = 1 << 17
# Memory per heap entry in a task, counted towards the size of an item block.
HEAP_ENTRY_BYTES = 16


class Bm25(NamedTuple):
    """Fixed-point BM25, with ``k1`` in tenths and ``b`` in hundredths."""

    k1_tenths: int = 8
    b_hundredths: int = 75

    def length_norms(self, lengths: np.ndarray, corpus: CorpusStatistics) -> np.ndarray:
        """Return length normalisation factors in hundredths. Python ints avoid overflow."""
        b = self.b_hundredths
        scaled_lengths = [
            b * length * corpus.n_docs // corpus.n_terms for length in lengths.tolist()
        ]
        return 100 - b + np.array(scaled_lengths, np.int64)

    def saturation(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return saturated term frequencies in millionths."""
        return 1_000_000_000 * counts // (1000 * counts + self.k1_tenths * norms)


class TermCounts(NamedTuple):
    """Sparse term frequencies ordered by row, plus the total term count of each row."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray


class ItemIndex(NamedTuple):
    """Inverted index of items. The postings of term ``t`` span ``starts[t]:starts[t + 1]``."""

    item_ids: pa.Array
    vocabulary: pa.Array
    starts: np.ndarray
    items: np.ndarray
    repeats: np.ndarray


class CorpusStatistics(NamedTuple):
    """Corpus totals and per-term inverse document frequencies (``weights``, in thousandths)."""

    n_docs: int
    n_terms: int
    weights: np.ndarray


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    block_bytes: int = 8 << 20,
    vocabulary_bytes: int = 8 << 20,
) -> DataFrame:
    """Return each item's top ``k`` documents scoring above 0 as ``item_id, rank, doc_id, score``.

    Both inputs are matched on their full ``text``; other columns are ignored. Ties are broken by
    ascending ``doc_id``. Items are processed in blocks with a measured size of ``block_bytes``,
    exceeded by at most one item. Each block scans the documents once. One additional scan computes
    corpus statistics for each group of blocks whose distinct terms fill ``vocabulary_bytes``.

    Null and empty texts have no terms and never match. ``docs`` is not deduplicated, so duplicate
    rows are ranked separately. Documents with a null id count towards the statistics but are not
    returned. Each distinct row of ``items`` gets its own ranking, even if its id is null or not
    unique. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    texts_df = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    item_blocks_df = _assign_item_blocks(items, k * HEAP_ENTRY_BYTES, block_bytes)
    schema = f"item long, item_id {dict(item_blocks_df.dtypes)['item_id']}, doc_id long, score long"
    ranked_dfs = [
        _merge_top_k(docs.sparkSession.createDataFrame([], schema).limit(0), k)
    ]
    for blocks, vocabulary in _group_blocks_by_vocabulary(
        item_blocks_df, vocabulary_bytes
    ):
        corpus = _compute_corpus_statistics(texts_df, vocabulary)
        for block in blocks:
            index = _index_items(block.toArrow())
            weights = corpus.weights[
                pc.index_in(index.vocabulary, vocabulary).to_numpy()
            ]
            broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
            candidates_df = _compute_partition_top_k(
                texts_df,
                broadcast_index,
                corpus._replace(weights=weights),
                scoring,
                k,
                schema,
            )
            ranked_dfs.append(write_and_reload(_merge_top_k(candidates_df, k)))
            broadcast_index.unpersist()
    return reduce(DataFrame.union, ranked_dfs)


def _assign_item_blocks(
    items: DataFrame, heap_bytes: int, block_bytes: int
) -> DataFrame:
    """Deduplicate items and assign each to a ``block`` by its cumulative byte offset."""
    distinct_df = (
        items.select("item_id", F.col("text").cast("string"))
        .dropna(subset="text")
        .distinct()
    )
    item_bytes = F.octet_length("text").cast("long") + heap_bytes
    hashed_df = distinct_df.withColumn("digest", F.xxhash64("item_id", "text"))
    offsets_df = with_running_aggregates(
        hashed_df, [], ["digest"], before=sum_before(item_bytes)
    )
    item_blocks_df = offsets_df.selectExpr(
        "item_id", "text", f"before div {block_bytes:d} AS block"
    )
    return write_and_reload(item_blocks_df.sortWithinPartitions("block"))


def _group_blocks_by_vocabulary(
    item_blocks_df: DataFrame, vocabulary_bytes: int
) -> Iterator[tuple[list[DataFrame], pa.Array]]:
    """Yield groups of consecutive blocks with their combined vocabulary.

    A vocabulary exceeds ``vocabulary_bytes`` by at most one block's terms.
    """
    block_ids = sorted(
        block_id for (block_id,) in item_blocks_df.select("block").distinct().collect()
    )
    blocks, terms = [], []
    for block_id in block_ids:
        blocks.append(item_blocks_df.filter(F.col("block") == block_id))
        texts = blocks[-1].select("text").toArrow()["text"].combine_chunks()
        terms = [_collect_distinct_terms(texts, *terms)]
        if terms[0].nbytes >= vocabulary_bytes or block_id == block_ids[-1]:
            yield blocks, terms[0]
            blocks, terms = [], []


def _collect_distinct_terms(texts: pa.Array, *existing_terms: pa.Array) -> pa.Array:
    new_terms = [terms for _, terms in _iter_terms(texts)]
    return pa.chunked_array([*existing_terms, *new_terms], pa.large_binary()).unique()


def _index_items(items: pa.Table) -> ItemIndex:
    texts = items["text"].combine_chunks()
    vocabulary = _collect_distinct_terms(texts)
    rows, terms, term_freqs, _ = _count_terms(texts, vocabulary)
    order = np.argsort(terms, kind="stable")
    starts = np.searchsorted(terms[order], np.arange(len(vocabulary) + 1))
    item_ids = items["item_id"].combine_chunks()
    return ItemIndex(item_ids, vocabulary, starts, rows[order], term_freqs[order])


def _compute_corpus_statistics(
    texts_df: DataFrame, vocabulary: pa.Array
) -> CorpusStatistics:
    """Compute IDF weights and corpus totals.

    Each task pre-aggregates one document frequency per vocabulary term, plus two counters for the
    total numbers of documents and terms.
    """
    n_counters = len(vocabulary) + 2
    broadcast_vocab = texts_df.sparkSession.sparkContext.broadcast(vocabulary)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_counters, np.int64)
        for batch in batches:
            term_counts = _count_terms(batch["text"], broadcast_vocab.value)
            totals += np.bincount(term_counts.terms, minlength=n_counters)
            totals[-2:] += (
                np.count_nonzero(term_counts.lengths),
                term_counts.lengths.sum(),
            )
        yield pa.record_batch(
            {"counter": np.flatnonzero(totals), "n": totals[totals != 0]}
        )

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_partition, "counter long, n long"
    )
    merged_counts = (
        partial_counts_df.groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    )
    broadcast_vocab.unpersist()
    totals = np.zeros(n_counters, np.int64)
    totals[merged_counts["counter"].to_numpy()] = merged_counts["n"].to_numpy()
    *doc_freqs, n_docs, n_terms = totals.tolist()
    weights = [
        math.floor(1000 * math.log((2 * n_docs + 2) / (2 * freq + 1)))
        for freq in doc_freqs
    ]
    return CorpusStatistics(n_docs, max(n_terms, 1), np.array(weights, np.int64))


def _compute_partition_top_k(
    texts_df: DataFrame,
    index: Broadcast[ItemIndex],
    corpus: CorpusStatistics,
    scoring: Bm25,
    k: int,
    schema: str,
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids = index.value.item_ids
        heaps = _TopKHeaps(len(item_ids), k)
        for batch in filter(len, batches):
            doc_ids = batch["doc_id"].to_numpy()
            term_counts = _count_terms(batch["text"], index.value.vocabulary)
            for rows, scores in _iter_scores(term_counts, index.value, corpus, scoring):
                heaps.offer(doc_ids[rows], scores)
        items, doc_ids, scores = heaps.entries()
        item_columns = {"item": items, "item_id": item_ids.take(items)}
        yield pa.record_batch(item_columns | {"doc_id": doc_ids, "score": scores})

    return texts_df.dropna().mapInArrow(search_partition, schema)


def _merge_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked_df = candidates_df.withColumn("rank", F.row_number().over(rank_window))
    return ranked_df.filter(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score"
    )


class _TopKHeaps:
    """One min-heap per item, holding the top ``k`` documents seen so far."""

    def __init__(self, n_items: int, k: int):
        self._k = k
        self._heaps: list[list[tuple[int, int]]] = [[] for _ in range(n_items)]
        self._least_useful = np.ones(n_items, np.int64)

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Update the heaps from ``scores``, with one row per document and one column per item."""
        rows, items = np.nonzero(scores >= self._least_useful)
        candidates = zip(
            items.tolist(), scores[rows, items].tolist(), doc_ids[rows].tolist()
        )
        for item, score, doc_id in candidates:
            heap = self._heaps[item]
            (heapq.heappush if len(heap) < self._k else heapq.heappushpop)(
                heap, (score, -doc_id)
            )
            if len(heap) == self._k:
                self._least_useful[item] = heap[0][0]

    def entries(self) -> np.ndarray:
        """Return the item indices, document ids and scores of all heap entries."""
        rows = [
            (item, -neg_doc_id, score)
            for item, heap in enumerate(self._heaps)
            for score, neg_doc_id in heap
        ]
        return np.array(rows, np.int64).reshape(-1, 3).T


def _iter_scores(
    term_counts: TermCounts, index: ItemIndex, corpus: CorpusStatistics, scoring: Bm25
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the document-by-item score matrix, one slice of documents at a time."""
    n_rows = len(term_counts.lengths)
    n_items = len(index.item_ids)
    norms = scoring.length_norms(term_counts.lengths, corpus)[term_counts.rows]
    impacts = corpus.weights[term_counts.terms] * scoring.saturation(
        term_counts.counts, norms
    )
    posting_starts = index.starts[term_counts.terms]
    n_postings = np.diff(index.starts)[term_counts.terms]
    cells_per_row = (
        np.bincount(term_counts.rows, n_postings, n_rows).astype(np.int64) + n_items
    )
    slice_starts = np.flatnonzero(
        np.diff(get_start_offsets(cells_per_row) // SLICE_CELLS, prepend=-1)
    )
    for start, end in zip(slice_starts, [*slice_starts[1:], n_rows]):
        term_slice = slice(*np.searchsorted(term_counts.rows, [start, end]))
        sizes = n_postings[term_slice]
        postings = np.arange(sizes.sum()) + np.repeat(
            posting_starts[term_slice] - get_start_offsets(sizes), sizes
        )
        flat_indices = (
            np.repeat((term_counts.rows[term_slice] - start) * n_items, sizes)
            + index.items[postings]
        )
        scores = np.zeros((end - start) * n_items, np.int64)
        np.add.at(
            scores,
            flat_indices,
            np.repeat(impacts[term_slice], sizes) * index.repeats[postings],
        )
        yield slice(start, end), scores.reshape(-1, n_items)


def _count_terms(texts: pa.Array, vocabulary: pa.Array) -> TermCounts:
    """Count term frequencies per text. Out-of-vocabulary terms only contribute to the lengths."""
    lengths = np.zeros(len(texts), np.int64)
    vocab_size = max(len(vocabulary), 1)
    partial_counts = [np.zeros((2, 0), np.int64)]
    for rows, terms in _iter_terms(texts):
        lengths += np.bincount(rows, minlength=len(texts))
        term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
        partial_counts.append(
            np.unique((rows * vocab_size + term_ids)[term_ids >= 0], return_counts=True)
        )
    # A long text can span several chunks, so merge the partial counts.
    keys, counts = np.concatenate(partial_counts, axis=1)
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    rows, terms = np.divmod(keys[order[group_starts]], vocab_size)
    return TermCounts(
        rows, terms, np.add.reduceat(counts[order], group_starts), lengths
    )


def _iter_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Tokenise the texts and yield row indices and terms, one chunk at a time."""
    row_passages = (
        (row, passage)
        for row, text in enumerate(iter_utf8_bytes(texts))
        for passage in _iter_passages(text)
    )
    for rows, passages in chunked(row_passages, CHUNK_LENGTH):
        data = b" ".join([b"", *passages, b""])
        boundaries = np.flatnonzero(np.diff(np.frombuffer(data, np.uint8) != 0x20))
        starts, ends = boundaries[::2], boundaries[1::2]
        n_terms = np.diff(
            np.searchsorted(starts, np.cumsum(get_lengths(passages) + 1)), prepend=0
        )
        offsets = np.cumsum(np.append(0, ends - starts))
        yield np.repeat(rows, n_terms), binary_array_from_offsets(
            data.translate(None, b" "), offsets
        )


def _iter_passages(text: bytes) -> Iterator[bytes]:
    normalized = text.translate(_TERM_TRANSLATION_TABLE)
    start = 0
    while start < len(normalized):
        end = normalized.find(b" ", start + PASSAGE_LENGTH) + 1 or len(normalized)
        yield normalized[start:end]
        start = end
