import codecs
import re
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS,
    make_document_table,
    make_documents_df,
    prose,
    with_conflicting_columns,
    write_table,
)
from tests.llm.test_quality import junk


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    languages = enumerate(["en", "en", "de"] * 50)
    clean = [(i, prose(i, 150, lang), lang, "abc"[i % 7 % 3]) for i, lang in languages]
    clean += [(150, prose(150, 12_000), None, None)]
    low_quality = [
        *((200 + seed, junk(seed), "en", "a") for seed in range(20)),
        (220, None),
        (221, ""),
    ]
    unknown_language = [
        (
            300,
            "Это другой язык, которого здесь никто не знает. Его надо убрать.",
            None,
            "a",
        )
    ]
    # Simulate an unknown Latin-script language by applying ROT13 to the longer English words.
    rot13_text = re.sub(
        r"\w{4,}", lambda match: codecs.encode(match[0], "rot13"), prose(301, 150)
    )
    unknown_language += [(301, rot13_text, None, "a")]
    duplicates = [
        clean[0],
        (400, clean[1][1].upper().capitalize(), "en"),
        (401, clean[-1][1] + " So."),
    ]
    table = make_document_table(clean + low_quality + unknown_language + duplicates)
    write_table(tmp_path, "documents", table.append_column("keep", table["lang"]))

    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    def count_doc_ids(stage: str) -> Counter:
        stage_df = spark.read.parquet(str(tmp_path / "out" / stage))
        assert stage_df.columns == DOCUMENTS.names
        return Counter(row.doc_id for row in stage_df.collect())

    assert count_doc_ids("quality") == Counter(
        row[0] for row in clean + unknown_language + duplicates
    )
    assert count_doc_ids("language") == Counter(row[0] for row in clean + duplicates)
    assert count_doc_ids("near_duplicates") == Counter(row[0] for row in clean)
    assert (
        set(count_doc_ids("mixing")) <= set(count_doc_ids("near_duplicates"))
        and max(count_doc_ids("mixing").values()) > 1
    )
    assert Counter(
        row.doc_id for row in packed_df.filter("token_start = 0").collect()
    ) == count_doc_ids("mixing")


def test_empty_input_returns_no_batches(spark, tmp_path):
    write_table(tmp_path, "documents", make_document_table([]))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


EDGE_CASE_ROWS = [(i, prose(i, 150), "en", "a") for i in range(20)]
EDGE_CASE_ROWS += [EDGE_CASE_ROWS[0], (20, prose(20, 15_000)), (21, None), (22, "")]
EDGE_CASE_IDS = [row[0] for row in EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality", EDGE_CASE_IDS[:-2]),
        ("language", EDGE_CASE_IDS[:-2]),
        ("near_duplicates", range(22)),
        ("mixing", None),
        ("packing", EDGE_CASE_IDS),
    ],
)
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, name, expected
):
    conflicting_columns = [
        "keep",
        "accepted",
        "score",
        "fingerprint",
        "component_id",
        "copy",
        "bucket",
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), *conflicting_columns
    )
    result_df = dict(corpus_pipeline.PIPELINE_STAGES)[name](spark, docs, "")
    if name == "packing":
        result_df = result_df.filter("token_start = 0")
    else:
        assert result_df.columns == DOCUMENTS.names
    id_counts = Counter(row.doc_id for row in result_df.collect())
    assert (
        id_counts == Counter(expected)
        if expected
        else set(id_counts) <= set(EDGE_CASE_IDS) and id_counts[0] % 2 == 0
    )


def test_language_stage_raises_without_labels(spark):
    with pytest.raises(ValueError, match="lang"):
        corpus_pipeline.keep_known_languages(
            spark, make_documents_df(spark, [(1, prose(1))]), ""
        )
