"""Detect licences by hashing their canonical text, using only built-in Spark functions.

Canonicalisation follows the public SPDX matching guidelines: case, punctuation, whitespace, list
markers, copyright lines and equivalent spellings are ignored. Any other change prevents a match.

Only a complete licence or notice counts as a match. To find one embedded in other text, candidate
passages are hashed that start with a known licence's prefix and have roughly its length.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from operator import or_
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.license_notices import RIGHTS_RESERVED, generate_notices
from tallyhouse.scratch import write_and_reload

LICENSE_TEXTS_DIR = Path(__file__).parent / "license_texts"
# This many digests and short ids take under 100 MB per executor.
MAX_BROADCAST_DIGESTS = 500_000
MATCH_SCOPES = ("document", "paragraph", "line", "passage")
DOCUMENT, PARAGRAPH = 0, 1
# In canonical characters: the prefix length a line must share with a licence, the minimum entry
# length for multi-line matching, and the minimum paragraph length for a partial match.
OPENING = 12
SHORTEST_PASSAGE = 120
SHORTEST_HINT = 150
# Prefixes are inlined in the query plan. A catalogue has at most one per licence.
MAX_LICENSE_PREFIXES = 20_000
# Absolute and relative passage length tolerance, for spelling variants and "All rights reserved".
LENGTH_SLACK, LENGTH_SLACK_SHARE = 32, 0.005

RESTRICTED_LICENSE_ID = "LicenseRef-Additional-Restrictions"
# Phrases, with spaces removed, that restrict the rights granted by an accompanying licence.
_RESTRICTION_PATTERN = (
    "commercialuse(?:is)?(?:strictly)?(?:forbidden|prohibited|notallowed|notpermitted)"
    "|(?:noncommercial|personal|research|evaluation)(?:use|purposes)only"
    "|not(?:beused)?forcommercial|nocommercialuse|proprietaryandconfidential"
)
# Cheap substring prefilter: every match of the pattern above contains one of these keywords.
_RESTRICTION_KEYWORDS = ("commercial", "useonly", "purposesonly", "proprietary")

# Precomputed ``compute_license_digests`` output for licences too long to ship as text. Licences
# that end with a "how to apply" appendix are listed both with and without it.
LONG_LICENSES_PATH = LICENSE_TEXTS_DIR / "long_licenses.csv"

# Spelling variants mapped to their canonical form, without spaces. Stems also match longer forms.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_START = r"^[^\p{L}\p{N}©\n]*+"
# A line that merely starts with "copyright", such as a wrapped "copyright notice", is kept as
# licence text. So is any sentence that follows a copyright statement on the same line.
_COPYRIGHT = (
    r"(?:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[\[<{])|©|(?<=\()c\)[ \t]*+\d{4})"
    r".*?(?:(?=all rights reserved|$)|(?<=\p{L}{2}\.)[ \t])"
)
_LIST_MARKER = r"(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=[ \t]+\S)"
_LINE_NOISE = f"(?md){_LINE_START}(?:{_COPYRIGHT}|{_LIST_MARKER})"
_RIGHTS_RESERVED_TEXT = "allrightsreserved"


def load_known_licenses(spark: SparkSession) -> DataFrame:
    """Load the built-in catalogue of full licences, headers and notices as ``license, text`` rows.

    Files in ``license_texts`` are named ``<id>.txt`` or ``<id>_<variant>.txt``.
    """
    files = sorted(LICENSE_TEXTS_DIR.glob("*.txt"))
    texts = [
        (file.stem.partition("_")[0], file.read_text(encoding="utf-8"))
        for file in files
    ]
    ids, texts = (
        F.split(F.lit("\0".join(values)), "\0")
        for values in zip(*texts, *generate_notices())
    )
    entries = F.arrays_zip(ids.alias("license"), texts.alias("text"))
    return spark.range(1, numPartitions=1).select(F.inline(entries))


def read_license_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalogue from a folder of ``<id>.txt`` files, such as the SPDX licence list."""
    files_df = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return files_df.select(
        F.regexp_replace(file_name, r"\.txt$", "").alias("license"),
        F.col("value").alias("text"),
    )


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return all ``licenses``, the primary ``license`` and its ``match_scope`` per ``doc_id``.

    The full ``text`` and each paragraph, line and candidate passage are hashed and joined to the
    digests of ``catalogue``, which defaults to ``load_known_licenses`` plus ``LONG_LICENSES_PATH``.
    A mention inside a sentence does not match. The primary licence is chosen in ``MATCH_SCOPES``
    order, then by name. A standalone "All rights reserved" is primary only if no licence matches,
    and ``RESTRICTED_LICENSE_ID`` takes precedence if other text restricts a matched licence.
    ``partial_licenses`` lists licences matched only by a paragraph, as in a modified copy. Texts
    are not shuffled.

    Null, empty and unmatched documents get no licences and a null ``license``. Rows with the same
    ``doc_id``, including null, are treated as one document. Other columns are ignored, and empty
    input gives empty output.
    """
    spark = docs.sparkSession
    digests_df = (
        _load_built_in_digests(spark)
        if catalogue is None
        else compute_license_digests(catalogue)
    )
    digests_df = write_and_reload(digests_df)
    parts_df = _compute_digests(
        docs.select("doc_id", "text"), "doc_id", _collect_lengths_by_prefix(digests_df)
    )
    digests_df = digests_df.select("digest", "license", "is_entire")
    if digests_df.count() <= MAX_BROADCAST_DIGESTS:
        digests_df = F.broadcast(digests_df)

    def build_match(rank: Column, scope: Column, license_id: Column) -> Column:
        return F.struct(
            rank.alias("rank"), scope.alias("scope"), license_id.alias("license")
        )

    license_id = F.col("license")
    is_entire = F.col("is_entire")
    best_match = F.array_min("matches")
    license_match = build_match(
        (license_id == RIGHTS_RESERVED).cast("int"), F.col("scope"), license_id
    )
    is_restricted = (
        F.col("restricts")
        & (best_match["rank"] == 0)
        & (best_match["scope"] != DOCUMENT)
    )
    restricted_matches = F.array_append(
        "matches",
        build_match(F.lit(-1), best_match["scope"], F.lit(RESTRICTED_LICENSE_ID)),
    )
    return (
        parts_df.join(digests_df, "digest", "left")
        .groupBy("doc_id")
        .agg(
            F.collect_set(F.when(is_entire, license_match)).alias("matches"),
            F.collect_set(F.when(~is_entire, license_id)).alias("hints"),
            F.bool_or("restricts").alias("restricts"),
        )
        .withColumn(
            "matches",
            F.when(is_restricted, restricted_matches).otherwise(F.col("matches")),
        )
        .select(
            "doc_id",
            best_match["license"].alias("license"),
            F.get(F.lit(list(MATCH_SCOPES)), best_match["scope"]).alias("match_scope"),
            F.array_sort(F.array_distinct("matches.license")).alias("licenses"),
            F.array_sort(F.array_except("hints", "matches.license")).alias(
                "partial_licenses"
            ),
        )
    )


def compute_license_digests(catalogue: DataFrame) -> DataFrame:
    """Return the ``license``, ``digest``, ``opening`` and ``length`` of each catalogue text.

    Long paragraphs that are unique to one licence are also included, with ``is_entire`` false.
    """
    parts_df = _compute_digests(
        catalogue.select("license", "text").dropna(), "license", {}
    )
    paragraphs_df = (
        parts_df.filter(
            (F.col("scope") == PARAGRAPH) & (F.col("length") >= SHORTEST_HINT)
        )
        .groupBy("digest")
        .agg(F.min("license").alias("license"), F.max("license").alias("last"))
        .filter("license = last")
        .selectExpr("license", "digest", "false AS is_entire")
    )
    full_texts_df = parts_df.filter(
        (F.col("scope") == DOCUMENT) & (F.col("length") > 0)
    )
    full_texts_df = full_texts_df.selectExpr(
        "license", "opening", "length", "digest", "true AS is_entire"
    )
    return full_texts_df.unionByName(paragraphs_df, allowMissingColumns=True).distinct()


def _load_built_in_digests(spark: SparkSession) -> DataFrame:
    csv_lines = F.explode(
        F.lit(LONG_LICENSES_PATH.read_text(encoding="utf-8").splitlines()[1:])
    )
    fields_df = (
        spark.range(1, numPartitions=1)
        .select(csv_lines)
        .select(F.split("col", ",").alias("f"))
    )
    long_licenses_df = fields_df.selectExpr(
        "f[0]", "f[1]", "int(f[2])", "unhex(f[3])", "true"
    )
    return compute_license_digests(load_known_licenses(spark)).union(long_licenses_df)


def _collect_lengths_by_prefix(digests_df: DataFrame) -> dict[str, set[int]]:
    """Map each licence prefix and its spelling variants to the lengths of the matching licences."""
    prefixes_df = (
        digests_df.filter(F.col("length") >= SHORTEST_PASSAGE)
        .select("opening", "length")
        .distinct()
    )
    rows = prefixes_df.limit(MAX_LICENSE_PREFIXES + 1).collect()
    lengths_by_prefix = defaultdict(set)
    if len(rows) > MAX_LICENSE_PREFIXES:
        raise ValueError(
            f"Scan for at most {MAX_LICENSE_PREFIXES} full licence texts at a time."
        )
    for prefix, length in rows:
        variants = (
            prefix.replace(canonical, variant)
            for variant, canonical in EQUIVALENT_SPELLINGS.items()
        )
        for spelling in (prefix, *variants):
            lengths_by_prefix[spelling[:OPENING]].add(length)
    return lengths_by_prefix


def _extract_candidate_passages(
    lines: Column, lengths_by_prefix: dict[str, set[int]]
) -> Column:
    """Return runs of whole lines that match a licence's prefix and approximate length."""
    if not lengths_by_prefix:
        return F.array()
    lengths_map = F.create_map(
        *(
            F.lit(x)
            for prefix in lengths_by_prefix
            for x in (prefix, sorted(lengths_by_prefix[prefix]))
        )
    )

    def get_prefix(line: Column) -> Column:
        return F.left(line, F.lit(OPENING))

    def extract_by_length(start: Column, length: Column) -> Column:
        tolerance = LENGTH_SLACK + LENGTH_SLACK_SHARE * length
        candidate_lines = F.slice(lines, start + 1, length)

        def add_line_end(ends: Column, line: Column) -> Column:
            valid_ends = F.filter(ends, lambda end: end >= length - tolerance)
            updated_ends = F.array_prepend(valid_ends, ends[0] + F.length(line))
            return F.when(ends[0] > length + tolerance, ends).otherwise(updated_ends)

        line_ends = F.aggregate(candidate_lines, F.array(F.lit(0)), add_line_end)
        return F.transform(
            line_ends, lambda end: F.left(F.array_join(candidate_lines, ""), end)
        )

    def extract_from_line(start: Column) -> Column:
        return F.flatten(
            F.transform(
                lengths_map[get_prefix(lines[start])],
                lambda n: extract_by_length(start, n),
            )
        )

    start_indices = F.transform(
        lines, lambda line, i: F.when(get_prefix(line).isin(*lengths_by_prefix), i)
    )
    return F.flatten(F.transform(F.array_compact(start_indices), extract_from_line))


def _compute_digests(
    df: DataFrame, key_col: str, lengths_by_prefix: dict[str, set[int]]
) -> DataFrame:
    """Return the ``scope`` and canonical ``opening``, ``length`` and ``digest`` of each text part.

    On document-scope rows, ``restricts`` flags texts that contain a usage restriction.
    """
    text = F.lower(F.coalesce(F.col("text").cast("string"), F.lit("")))
    for old, new in (("\r\n", "\n"), ("\r", "\n"), ("&", "and")):
        text = F.replace(text, F.lit(old), F.lit(new))
    # Keep only line breaks and Unicode letters and digits.
    normalized = F.regexp_replace(
        F.regexp_replace(text, _LINE_NOISE, ""), r"[^a-z\p{L}\p{N}\n]+", ""
    )
    passages = _extract_candidate_passages(F.col("lines"), lengths_by_prefix)
    parts = F.array(F.array("bare"), F.split("bare", "\n\n"), "lines", passages)

    part = F.replace("part", F.lit("\n"))
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        part = F.replace(part, F.lit(variant), F.lit(canonical))
    # Strip "All rights reserved" as part of the copyright line, unless it stands alone.
    keep_unchanged = (F.col("part") == _RIGHTS_RESERVED_TEXT) | ~F.col("part").contains(
        _RIGHTS_RESERVED_TEXT
    )
    canonical = F.when(keep_unchanged, F.col("part")).otherwise(
        F.replace("part", F.lit(_RIGHTS_RESERVED_TEXT))
    )
    has_keyword = reduce(or_, map(F.col("part").contains, _RESTRICTION_KEYWORDS))
    has_restriction = (
        (F.col("scope") == DOCUMENT)
        & has_keyword
        & F.col("part").rlike(_RESTRICTION_PATTERN)
    )
    return (
        df.select(key_col, normalized.alias("bare"))
        .withColumn("lines", F.split("bare", "\n"))
        .select(key_col, F.posexplode(parts).alias("scope", "parts"))
        .select(key_col, "scope", F.explode("parts").alias("part"))
        .withColumn("part", part)
        .select(
            key_col,
            "scope",
            F.left(canonical, F.lit(2 * OPENING)).alias("opening"),
            F.length(canonical).alias("length"),
            F.unhex(F.sha2(canonical, 256)).alias("digest"),
            has_restriction.alias("restricts"),
        )
    )
