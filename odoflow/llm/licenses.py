"""Detect licences by hashing their canonical text, using only the DataFrame API.

Following the SPDX matching guidelines, canonicalisation ignores case, whitespace, punctuation,
list numbers, copyright lines, spelling variants and copyright holder names. Known texts and
documents are canonicalised the same way and joined on SHA-256, so any other change in wording,
such as an added "not", prevents a match.

Each document is matched in full, by paragraph and by line. This detects both standalone licence
files and notices embedded in other texts.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odoflow.llm.corpus import read_corpus
from odoflow.llm.license_texts import known_digests, known_texts
from odoflow.operators.lookup import lookup_join
from odoflow.sources.scratch import materialize
from odoflow.sources.tables import create_empty_df

KNOWN_LICENSE_SCHEMA = "license string, terms string, text string, digest string"
# Ordered from least to most restrictive. Any other value ranks as stricter than all of these.
TERMS = ("public_domain", "permissive", "copyleft", "restricted")

# Maps equivalent spellings to their canonical form.
_SPELLING_VARIANTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "artefact": "artifact",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "catalogue": "catalog",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# Maps the clauses that name the copyright holder in short licences to a form without the name.
_NAMING_CLAUSES = {
    "neitherthenames?of.{1,120}?maybeused": "nonamemaybeused",
    "thenameof.{1,80}?maynotbeused": "nonamemaybeused",
    "softwareisprovidedby.{1,80}?asisand": "softwareisprovidedasisand",
    "innoeventshall.{1,80}?beliable": "innoeventshallanyonebeliable",
}
# Cheap pre-check for the regexes above: every licence with those clauses contains this substring.
_DISCLAIMER_MARKER = "innoeventshall"

_DECORATION_PATTERN = r"[^\p{L}\p{N}\n(©]*+"
# Stop before any licence terms on the same line, which are not part of the copyright statement.
_HOLDER_PATTERN = r"(?:(?!all rights reserved|(?:licen[sc]ed|released) under)[^\n])"
# To avoid matching a wrapped line that starts with "copyright notice", a copyright line must have
# a symbol or a year, or be a short standalone paragraph.
_COPYRIGHT_PATTERN = (
    rf"(?:copyright\h*(?:\(c\)|©|\d|[<\[{{])|©|\(c\)\h*\d){_HOLDER_PATTERN}*+"
)
_BARE_COPYRIGHT_PATTERN = (
    rf"\n(?:(?<=\A\n)|{_DECORATION_PATTERN}\n){_DECORATION_PATTERN}"
    rf"copyright\h(?!and |holder){_HOLDER_PATTERN}{{1,100}}+(?=\n{_DECORATION_PATTERN}\n)"
)
_LIST_NUMBER_PATTERN = r"(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=\h+\p{L})"
_LINE_PREFIX_PATTERN = (
    rf"\n{_DECORATION_PATTERN}(?:{_COPYRIGHT_PATTERN}|\(?{_LIST_NUMBER_PATTERN})"
)
_NON_ALPHANUMERIC_PATTERN = r"[^a-z\p{L}\p{N}\n]++"
_RIGHTS_RESERVED_MARKER = "allrightsreserved"


def default_licenses(spark: SparkSession) -> DataFrame:
    """Return the texts and digests in `license_texts`, sent to the JVM as one JSON literal."""
    entries = [
        dict(zip(("license", "terms", "text"), record)) for record in known_texts()
    ]
    entries += [
        dict(zip(("license", "terms", "digest"), record)) for record in known_digests()
    ]
    parsed = F.from_json(
        F.lit(json.dumps(entries)), f"array<struct<{KNOWN_LICENSE_SCHEMA}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def read_license_folder(spark: SparkSession, folder: str, terms: str) -> DataFrame:
    """Read known licence texts from `<license>.txt` files and label them all with `terms`."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
    license_name = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files.select(license_name, F.lit(terms), "value").toDF(
        "license", "terms", "text"
    )


def canonicalise_lines(text: Column) -> Column:
    """Convert a text to its canonical form, preserving line breaks."""
    text = F.lower(F.concat_ws("", F.lit("\n"), text))
    text = F.regexp_replace(text, _BARE_COPYRIGHT_PATTERN, "\n")
    text = F.regexp_replace(text, _LINE_PREFIX_PATTERN, "\n")
    for variant, canonical in _SPELLING_VARIANTS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return F.regexp_replace(text, _NON_ALPHANUMERIC_PATTERN, "")


def scan_licenses(
    docs: DataFrame,
    known_licenses: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the `license` matching each document's full text, and all `notices` found in it.

    `terms` comes from the full-text match, falling back to the strictest notice and then to null.
    `digest` is the hash of the canonical text, so that unknown licences can be counted too.

    `known_licenses` follows `KNOWN_LICENSE_SCHEMA`. Each licence needs either its `text` or a
    `digest` from a previous scan. If several licences share a text, the first by name is used.

    Null, empty and wordless texts match nothing. Long texts are not truncated. Rows are
    deduplicated by id and canonical text, with null treated as an ordinary id. Other columns are
    ignored, and empty input returns no rows.
    """
    known_licenses = (
        default_licenses(docs.sparkSession)
        if known_licenses is None
        else known_licenses
    )
    texts = docs.select(
        F.col(id_column).alias("doc_id"),
        canonicalise_lines(F.col(text_column).cast("string")).alias("lines"),
    )
    # The explode stops Catalyst from recomputing the canonical form for each downstream use.
    texts = texts.select("doc_id", F.explode_outer(F.array("lines")).alias("lines"))
    texts = texts.withColumn("whole", _license_digest(F.col("lines")))

    paragraphs = F.when(F.contains("lines", F.lit("\n\n")), F.split("lines", "\n\n"))
    segments = F.concat(F.split("lines", "\n"), F.coalesce(paragraphs, F.array()))
    digests = F.array_union(F.array("whole"), F.transform(segments, _license_digest))
    candidates = texts.select(
        "doc_id", "whole", F.explode_outer(digests).alias("digest")
    )

    is_full_text = F.col("digest") == F.col("whole")
    matches = lookup_join(
        candidates, _build_license_lookup(known_licenses), "digest", how="left"
    )
    full_text_match = F.max(F.when(is_full_text, F.col("entry")))
    return (
        matches.filter(is_full_text | F.col("entry").isNotNull())
        .groupBy("doc_id", F.lower(F.hex("whole")).alias("digest"))
        .agg(
            full_text_match["license"].alias("license"),
            F.array_join(F.sort_array(F.collect_set("entry.license")), ",").alias(
                "notices"
            ),
            F.coalesce(full_text_match, F.max("entry"))["terms"].alias("terms"),
        )
    )


def _license_digest(lines: Column) -> Column:
    text = F.replace(lines, F.lit("\n"), F.lit(""))
    # "All rights reserved" is a notice when alone; otherwise it is part of the copyright line.
    body = F.replace(text, F.lit(_RIGHTS_RESERVED_MARKER), F.lit(""))
    anonymised = body = F.replace(
        body, F.lit("copyrightowner"), F.lit("copyrightholder")
    )
    for pattern, replacement in _NAMING_CLAUSES.items():
        anonymised = F.regexp_replace(anonymised, pattern, replacement)
    canonical = F.when(text == _RIGHTS_RESERVED_MARKER, text).when(
        text.contains(_DISCLAIMER_MARKER), anonymised
    )
    return F.unhex(F.sha2(canonical.otherwise(body), 256))


def _build_license_lookup(licenses: DataFrame) -> DataFrame:
    licenses = licenses.unionByName(
        create_empty_df(licenses.sparkSession, KNOWN_LICENSE_SCHEMA),
        allowMissingColumns=True,
    )
    digest = F.coalesce(
        F.unhex("digest"), _license_digest(canonicalise_lines(F.col("text")))
    )
    position = F.array_position(F.lit(list(TERMS)), F.col("terms"))
    strictness = (
        F.when(position > 0, position).otherwise(len(TERMS) + 1).alias("strictness")
    )
    entries = licenses.select(
        digest.alias("digest"), F.struct(strictness, "terms", "license")
    )
    entries = entries.toDF("digest", "entry").filter(
        F.col("digest") != _license_digest(F.lit(""))
    )
    first_by_name = F.min_by("entry", "entry.license").alias("entry")
    return materialize(entries.groupBy("digest").agg(first_by_name), "licenses")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detected licence, notices and resulting terms for every document."""
    return scan_licenses(read_corpus(spark, data_dir, "documents"))
