"""Generate licence notices and headers from common templates and licence name variants."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
)
NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)
NOTICE_ARTICLES = ("", "the", "the terms of the")

# SPDX ids mapped to the licence names used in notices.
UNVERSIONED_LICENSES = {
    "MIT": "MIT License",
    "ISC": "ISC License",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "Zlib": "zlib License",
    "Unlicense": "Unlicense",
    "CC0-1.0": "CC0 1.0 Universal",
}
VERSIONED_LICENSES = {
    "Apache": ("Apache License", ["2.0"]),
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
    "MPL": ("Mozilla Public License", ["2.0"]),
}
CREATIVE_COMMONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}
# File header template for the GNU licences. Only the first paragraph differs between versions.
GNU_HEADER = """\
This {work} is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {number} of the License, or
(at your option) any later version.

This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name}
for more details."""


def _iter_license_names() -> Iterator[tuple[str, set[str]]]:
    for spdx_id, name in UNVERSIONED_LICENSES.items():
        yield spdx_id, {spdx_id, name}
    for short_name, (name, versions) in VERSIONED_LICENSES.items():
        for version in versions:
            version_variants = (version, version.removesuffix(".0"))
            prefixes = (
                f"{name}, version",
                f"{name} v",
                name,
                f"{short_name} v",
                short_name,
            )
            spdx_id = f"{short_name}-{version}" + (
                "-only" if name.startswith("GNU") else ""
            )
            yield spdx_id, {
                f"{prefix} {number}"
                for prefix, number in product(prefixes, version_variants)
            }
    for code in CREATIVE_COMMONS:
        terms = "-".join(CREATIVE_COMMONS_TERMS[term] for term in code.split("-"))
        full_name = f"Creative Commons {terms} 4.0 International License"
        yield f"CC-{code}-4.0", {f"CC {code} 4.0", full_name, f"a {full_name}"}


def generate_notices() -> Iterator[tuple[str, str]]:
    """Yield (SPDX id, notice text) pairs."""
    yield RIGHTS_RESERVED, "All rights reserved."
    for spdx_id, names in _iter_license_names():
        for id_variant in {spdx_id, spdx_id.replace("-only", "-or-later")}:
            yield id_variant, f"SPDX-License-Identifier: {id_variant}"
        for words in product(
            NOTICE_SUBJECTS, NOTICE_VERBS, NOTICE_ARTICLES, sorted(names)
        ):
            yield spdx_id, " ".join(filter(None, words))
    for (short_name, (name, versions)), work_type in product(
        VERSIONED_LICENSES.items(), ("program", "library")
    ):
        for version in versions if name.startswith("GNU") else ():
            header = GNU_HEADER.format(
                work=work_type, name=name, number=version.removesuffix(".0")
            )
            yield f"{short_name}-{version}-or-later", header
