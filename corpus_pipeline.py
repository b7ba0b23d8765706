"""Five-stage pipeline that turns raw documents into training batches.

Each stage consumes the full output of the previous one. Stage outputs are written to Parquet and
read back, so losing an executor recomputes at most part of one stage.

Every stage processes texts without truncation, accepts nulls in any column, drops extra columns,
and returns an empty DataFrame for empty input. The stage docstrings describe how empty texts, ties
and duplicate rows are handled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import create_session
from tallyhouse.llm.language_id import fit_language_model, identify_language
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.packing import pack_into_batches
from tallyhouse.llm.quality import score_quality
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.tables import COLUMNS, read_corpus_table
from tallyhouse.scratch import new_scratch_path

DOCUMENT = COLUMNS["documents"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier fitted on the input.

    Null and empty texts are dropped. The threshold is inclusive, and duplicate rows are either all
    kept or all dropped.
    """
    return score_quality(docs.select(DOCUMENT)).filter("keep").select(DOCUMENT)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or are unlikely to be in a labelled language.

    ``lang`` is only used for training: a row with a null or wrong label is kept if its text is
    accepted. The threshold is inclusive, and duplicate rows are either all kept or all dropped.
    Raises ``ValueError`` if there are texts but no training labels, since all would be dropped.
    """
    docs = docs.select(DOCUMENT)
    model = fit_language_model(docs)
    if not (model.languages or docs.filter(docs["text"].rlike(r"\p{L}")).isEmpty()):
        raise ValueError("No text has a lang to learn from.")
    return identify_language(docs, model).filter("accepted").select(DOCUMENT)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping a single row with the smallest id per near-duplicate group.

    Null and empty texts count as duplicates of each other.
    """
    return drop_near_duplicates(docs.select(DOCUMENT), shingle_words=3, max_distance=3)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle rows so that each source is weighted by the square root of its size.

    A null source counts as its own source. Null and empty texts are sampled like any others, and
    duplicate rows are sampled the same number of times.
    """
    return mix_sources(docs.select(DOCUMENT)).select(DOCUMENT)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens, including those of duplicate rows, into batches.

    Long texts are split, not truncated. A null or empty text produces only an end token.
    """
    return pack_into_batches(docs)


PIPELINE_STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequences.

    Each stage writes to ``<output_dir>/<stage>``, which must not exist yet. ``output_dir`` defaults
    to a new directory under ``spark.checkpoint.dir``. Extra columns are dropped, and a stage with
    empty input produces empty output.
    """
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training batches."
    )
    parser.add_argument(
        "--source", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder that gets a table per stage"
    )
    options = parser.parse_args()
    run(create_session(), options.source, options.output)
