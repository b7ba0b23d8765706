"""Tests for license detection. All copyright holders are fictional."""

import random
import re
import textwrap
from itertools import combinations
from pathlib import Path

import pytest

from tallyhouse.llm.license_notices import RIGHTS_RESERVED
from tallyhouse.llm.licenses import (
    EQUIVALENT_SPELLINGS,
    RESTRICTED_LICENSE_ID,
    LICENSE_TEXTS_DIR,
    load_known_licenses,
    read_license_folder,
    scan_licenses,
)
from tallyhouse.llm.queries import document_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_table,
    make_documents_df,
    prose,
    with_conflicting_columns,
    write_table,
)

MIT = (LICENSE_TEXTS_DIR / "MIT.txt").read_text()
BSD = (LICENSE_TEXTS_DIR / "BSD-3-Clause.txt").read_text()
ZLIB = (LICENSE_TEXTS_DIR / "Zlib.txt").read_text()
RESPELLED_MIT = MIT.upper().replace('"', "“").replace("SUBLICENSE", "SUB-LICENCE")
GPL_NOTICE = "This work is licensed under the GNU General Public License, version 3."
GPL_HEADER = (LICENSE_TEXTS_DIR / "GPL-3.0-or-later_header.txt").read_text()
BSD_2 = (LICENSE_TEXTS_DIR / "BSD-2-Clause.txt").read_text()
WARRANTY_DISCLAIMER = MIT.split("\n\n")[-1]
WHOLE = "document"
PASSAGE = "passage"
LINE = "line"

CASES = [
    (f"Copyright (c) 2021 Ann Example\n\n{MIT}", "MIT", WHOLE),
    (textwrap.fill(RESPELLED_MIT, 12), "MIT", WHOLE),
    (
        textwrap.indent(f"© Example Ltd\n{MIT}", " * ").replace("\n", "\r\n"),
        "MIT",
        WHOLE,
    ),
    (
        ZLIB.replace("acknowledgment", "acknowledgement").replace(" and ", " & "),
        "Zlib",
        WHOLE,
    ),
    (
        BSD.replace("1.", "*").replace("2.", "(b)").replace("holder", "owner"),
        "BSD-3-Clause",
        WHOLE,
    ),
    (f"Copyright 1999 Example. All rights reserved.\n{BSD}", "BSD-3-Clause", WHOLE),
    (f"{prose(1)}\n\n{MIT}\n{prose(2)}", "MIT", PASSAGE),
    (f"{prose(1, 50_000)}\nReleased under the MIT Licence", "MIT", LINE),
    ("Text.\nAll rights reserved.\nLicensed under CC BY-NC 4.0.", "CC-BY-NC-4.0", LINE),
    ("Text.\nLicensed under the Apache License, Version 2.0.", "Apache-2.0", LINE),
    (GPL_NOTICE, "GPL-3.0-only", WHOLE),
    (f"{GPL_HEADER}\nint x;", "GPL-3.0-or-later", PASSAGE),
    (GPL_HEADER.replace("3", "2"), "GPL-2.0-or-later", PASSAGE),
    (GPL_HEADER.replace("GNU", "GNU Affero"), "AGPL-3.0-or-later", PASSAGE),
    ("// SPDX-License-Identifier: GPL-2.0-or-later\nint x;", "GPL-2.0-or-later", LINE),
    ("Text.\n(c) 2020 Example. All Rights Reserved", RIGHTS_RESERVED, LINE),
    (" ".join(MIT.replace("free of charge", "for a fee").split()), None, None),
    (MIT.replace("free of charge", "for a fee"), None, None),
    (
        f"Proprietary. You may not copy or use this. All rights reserved.\n\n{WARRANTY_DISCLAIMER}",
        None,
        None,
    ),
    (f"{MIT}\nCommercial use is forbidden.", RESTRICTED_LICENSE_ID, PASSAGE),
    (
        f"Copyright 2020 Ann. For personal use only.\n{MIT}",
        RESTRICTED_LICENSE_ID,
        PASSAGE,
    ),
    (f"{MIT.rstrip()} Except on Sundays.", None, None),
    (
        f"BSD 2-Clause License\n\nCopyright (c) 2020, Example\n\n{BSD_2}",
        "BSD-2-Clause",
        PASSAGE,
    ),
    (f"Copyright The Example Authors\n{BSD_2}", "BSD-2-Clause", PASSAGE),
    (f"/*\n{textwrap.indent(BSD_2, ' * ')} */\nint x;", "BSD-2-Clause", PASSAGE),
    (f"Notice\n{textwrap.fill(RESPELLED_MIT, 40)}\nEnd", "MIT", PASSAGE),
    ("Copyright 2020 Ann. Released under the MIT License.", "MIT", WHOLE),
    ("It is not released under the MIT License.", None, None),
    ("Licensed under the Apache License, Version 3.0.", None, None),
    ("Copyright 2020 Example", None, None),
    *((text, None, None) for text in EDGE_CASE_TEXTS),
]


def test_matches_equivalent_variants_but_not_altered_wording(spark):
    docs = make_documents_df(
        spark, [(doc_id, text) for doc_id, (text, *_) in enumerate(CASES)]
    )
    scanned_df = scan_licenses(
        with_conflicting_columns(docs, "license", "digest", "scope", "part", "bare")
    )
    actual = sorted(scanned_df.collect())
    assert [(row.license, row.match_scope) for row in actual] == [
        case[1:] for case in CASES
    ]
    assert (
        actual[8].licenses == ["CC-BY-NC-4.0", RIGHTS_RESERVED]
        and actual[-1].licenses == []
    )
    altered_rows = (
        row for row, (text, *_) in zip(actual, CASES) if "for a fee" in (text or "")
    )
    assert [row[-2:] for row in altered_rows] == [([], []), ([], ["MIT"])]
    plan = scanned_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and not any(
        x in plan for x in ("Python", "Arrow", "RDD")
    )


def test_query_matches_brute_force_over_line_ranges(spark, tmp_path):
    def normalize(text: str) -> str:
        text = re.sub(r"(?m)^\W*\d\. |[\W_]", "", text.lower())
        for variant, canonical in EQUIVALENT_SPELLINGS.items():
            text = text.replace(variant, canonical)
        return text

    full_texts = {"MIT": MIT, "BSD-2-Clause": BSD_2, "BSD-3-Clause": BSD, "Zlib": ZLIB}
    license_by_text = {normalize(text): name for name, text in full_texts.items()}

    def brute_force_licenses(text: str) -> list[str]:
        lines = [normalize(line) for line in text.splitlines()]
        passages = (
            "".join(lines[start:end])
            for start, end in combinations(range(len(lines) + 1), 2)
        )
        return sorted(
            {
                license_by_text[passage]
                for passage in passages
                if passage in license_by_text
            }
        )

    rng = random.Random(0)
    fragments = [*full_texts.values(), WARRANTY_DISCLAIMER, prose(1), "", MIT[:-40]]
    texts = [
        rng.choice(["\n", " "]).join(rng.choices(fragments, k=3)) for _ in range(60)
    ]
    write_table(tmp_path, "documents", make_document_table(enumerate(texts)))
    actual = sorted(document_licenses(spark, str(tmp_path)).collect())
    assert [row.licenses for row in actual] == list(map(brute_force_licenses, texts))


def test_each_catalog_entry_matches_only_itself(spark):
    entries_df = load_known_licenses(spark).withColumnRenamed("license", "doc_id")
    assert all(
        row.licenses == [row.doc_id] for row in scan_licenses(entries_df).collect()
    )


def test_handles_custom_catalog_and_duplicate_rows(spark):
    entries = [
        ("B", "Use it freely."),
        ("A", "use it, freely"),
        ("Blank", "..."),
        (None, "x"),
    ]
    catalog_df = spark.createDataFrame(entries, "license string, text string")
    docs = make_documents_df(
        spark, [(1, "USE IT FREELY"), (1, "USE IT FREELY"), (None, "x"), (2, "")]
    )
    assert {
        row.doc_id: row[1:] for row in scan_licenses(docs, catalog_df).collect()
    } == {
        1: ("A", WHOLE, ["A", "B"], []),
        None: (None, None, [], []),
        2: (None, None, [], []),
    }
    assert scan_licenses(docs.limit(0), catalog_df).collect() == []


def test_matches_long_licenses_by_digest(spark):
    license_dir = Path("/usr/share/common-licenses")
    filenames = {
        "Apache-2.0": "Apache-2.0",
        "CC0-1.0": "CC0-1.0",
        "GFDL-1.3-only": "GFDL-1.3",
        "GPL-2.0-only": "GPL-2",
        "GPL-3.0-only": "GPL-3",
        "LGPL-2.1-only": "LGPL-2.1",
        "LGPL-3.0-only": "LGPL-3",
        "MPL-2.0": "MPL-2.0",
    }
    if not all((license_dir / name).exists() for name in filenames.values()):
        pytest.skip("This system keeps no copies of the common licences.")
    texts = [
        (license_dir / name).read_text().upper().replace("\n", "\r\n")
        for name in filenames.values()
    ]
    texts += [
        texts[0].partition("APPENDIX: HOW")[0],
        f"Our terms:\n{texts[4]}\nThanks.",
    ]
    actual = sorted(scan_licenses(make_documents_df(spark, enumerate(texts))).collect())
    expected = [
        *((name, WHOLE) for name in [*filenames, "Apache-2.0"]),
        ("GPL-3.0-only", PASSAGE),
    ]
    assert [(row.license, row.match_scope) for row in actual] == expected


def test_reads_catalog_from_folder(spark, tmp_path):
    entries = [("Own 1.0", "Use it\nfreely."), ("Own-2.0+", "Ask first.")]
    for name, text in entries:
        (tmp_path / f"{name}.txt").write_text(text)
    (tmp_path / "README.md").write_text("No licence.")
    assert sorted(read_license_folder(spark, str(tmp_path)).collect()) == entries
