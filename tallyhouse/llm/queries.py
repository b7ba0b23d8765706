"""Queries that run each corpus operator on its full input table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.embedding_dedup import group_similar_embeddings
from tallyhouse.llm.html_extraction import extract_main_text
from tallyhouse.llm.language_id import fit_language_model, identify_language
from tallyhouse.llm.lexical_search import rank_documents
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.lm_scoring import score_texts
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.packing import pack_into_batches
from tallyhouse.llm.quality import score_quality
from tallyhouse.llm.simhash import group_by_simhash
from tallyhouse.llm.spelling import group_spellings, extract_word_occurrences
from tallyhouse.llm.tables import read_corpus_table
from tallyhouse.llm.token_store import write_token_store
from tallyhouse.llm.tokenizer_files import TokenizerFile
from tallyhouse.llm.top_k import top_k
from tallyhouse.llm.vectors import is_finite


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read_corpus_table(spark, source_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into length-bucketed training batches."""
    return pack_into_batches(read_corpus_table(spark, source_dir, "documents"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's quality with a weakly supervised model and flag whether to keep it."""
    docs = read_corpus_table(spark, source_dir, "documents")
    return score_quality(docs).select("doc_id", "quality_score", "keep")


def code_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's probability under a language model trained on 80% of the corpus."""
    return score_texts(
        read_corpus_table(spark, source_dir, "documents"), held_out=_in_fold(1, 5)
    )


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(read_corpus_table(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identify each document's language with a model trained on 75% of the corpus."""
    docs = read_corpus_table(spark, source_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    predictions = identify_language(
        docs, fit_language_model(docs.filter(~F.col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group embeddings connected by a cosine similarity of at least 0.9."""
    return group_similar_embeddings(
        read_corpus_table(spark, source_dir, "embeddings"), threshold=0.9
    )


def mixed_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resample and shuffle the corpus at the same size, weighting each source by sqrt(size)."""
    return mix_sources(read_corpus_table(spark, source_dir, "documents"))


def simhash_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents whose three-word-shingle SimHashes are within Hamming distance 3."""
    docs = read_corpus_table(spark, source_dir, "documents")
    return group_by_simhash(docs, shingle_words=3, max_distance=3).drop("group_key")


def top_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the top 10 inner products for every 100th vector, with inputs quantized to 1/1024."""
    vectors = read_corpus_table(spark, source_dir, "embeddings")
    vectors = vectors.filter(is_finite(F.col("embedding"))).withColumn(
        "embedding",
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)),
    )
    return top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each word of 7 or more letters to a much more frequent spelling at edit distance 1."""
    docs = read_corpus_table(spark, source_dir, "documents")
    return group_spellings(extract_word_occurrences(docs, min_length=7), min_length=7)


def stored_tokens(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read back each one's offset and checksum."""
    docs = read_corpus_table(spark, source_dir, "documents")
    store = write_token_store(
        docs, TokenizerFile(spark), end_id=2, output_dir=output_dir
    )
    fetched = store.fetch(store.keys(spark))
    return fetched.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retrieve the top 10 documents for each benchmark item by lexical search."""
    docs = read_corpus_table(spark, source_dir, "documents")
    return rank_documents(docs, read_corpus_table(spark, source_dir, "benchmark"), k=10)
