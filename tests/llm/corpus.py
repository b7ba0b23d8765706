"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "en": "th ing er sh wh ly ea nd ow ight".split(),
    "de": "sch ung keit ei ch ö ß pf tz ü".split(),
}
FUNCTION_WORDS = {
    "en": "the of and to in is that it for with".split(),
    "de": "der die und das ist mit von zu nicht auf".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 34",
    "Ünï cödé \U0001f600 \x00 İ",
    "a\x0bb\x1cc\r\nd",
]


def prose(seed: int, n_words: int = 120, lang: str = "en") -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(FUNCTION_WORDS[lang])
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))

    words = [generate_word() for _ in range(n_words)]
    sentences = (" ".join(words[start : start + 12]) for start in range(0, n_words, 12))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_document_table(rows) -> pa.Table:
    """Build an Arrow table from ``(doc_id, text[, lang[, source]])`` rows."""
    rows = [
        dict(zip(DOCUMENTS.names, row), n_chars=row[1] and len(row[1]) or None)
        for row in rows
    ]
    return pa.Table.from_pylist(rows, DOCUMENTS)


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(make_document_table(rows))


def make_embedding_table(rows, element_type=pa.float32()) -> pa.Table:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(element_type)})
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def embeddings(spark: SparkSession, rows, element_type=pa.float32()) -> DataFrame:
    return spark.createDataFrame(make_embedding_table(rows, element_type))


def write_table(
    source_dir: Path, name: str, table: pa.Table
) -> duckdb.DuckDBPyConnection:
    """Write a table to ``source_dir`` as Parquet and return a DuckDB connection with it registered."""
    pq.write_table(table, source_dir / f"{name}.parquet")
    return duckdb.connect().register(name, table)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in names})


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component using label propagation."""
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
