"""Tests for license detection. The copyright holders and modified licenses are fictitious."""

import random
import textwrap
from pathlib import Path

import pytest

from odoflow.llm.corpus import read_corpus
from odoflow.llm.license_texts import (
    DIGESTS,
    FULL_TEXTS,
    LICENSES,
    MIT,
    ALL_RIGHTS_RESERVED,
)
from odoflow.llm.licenses import document_licenses, read_license_folder, scan_licenses
from odoflow.session import session_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    STRESS_CONF,
    assert_no_python_udfs,
    documents,
    prose,
    with_colliding_columns,
)
from tests.support import collect_sorted_rows

NO_LICENSE = (None, "", None)
NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}

# Debian's directory of standard license texts. Some file names omit the ".0" version suffix.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def read_license_texts(names):
    for name in names:
        path = SYSTEM_LICENSES_DIR / name
        text = (
            path if path.exists() else SYSTEM_LICENSES_DIR / name.removesuffix(".0")
        ).read_text()
        yield name, text
        if name == "Apache-2.0":
            terms, end_marker, _ = text.partition("END OF TERMS AND CONDITIONS")
            yield from [(name, terms + end_marker), (name, terms)]


def expected_single_license(license_id):
    return license_id, license_id, LICENSES[license_id][0]


@pytest.mark.parametrize("settings", [{}, STRESS_CONF])
def test_matches_licenses_by_wording_regardless_of_formatting(spark, settings):
    filler = prose(random.Random(12), 100_000)
    bsd = FULL_TEXTS["BSD-3-Clause"].replace("1.", "*").replace("2.", "(b)")
    bsd = bsd.replace("COPYRIGHT HOLDER OR", "COPYRIGHT\nOWNER OR")
    bsd_with_holder = bsd.replace("the copyright holder", "Nobody, Inc.").replace(
        "HOLDERS", "REGENTS"
    )
    cases = {text: NO_LICENSE for text in EDGE_CASE_TEXTS}
    for name, text in FULL_TEXTS.items():
        for width in (23, 40, 57, 80, 10_000):
            paragraphs = (
                textwrap.fill(paragraph, width) for paragraph in text.split("\n\n")
            )
            cases[textwrap.indent("\n\n".join(paragraphs), " // ")] = (
                expected_single_license(name)
            )
    cases |= {
        "MIT License\r\n\r\nCopyright (c) 2031 A. Nobody\r\n"
        + MIT.upper(): expected_single_license("MIT"),
        "© Nobody\n"
        + MIT.replace("sublicense", "sub-licence").replace(
            '"', "”"
        ): expected_single_license("MIT"),
        f"Copyright 2031 Nobody.\nAll rights reserved.\n{bsd}": (
            "BSD-3-Clause",
            f"BSD-3-Clause,{ALL_RIGHTS_RESERVED}",
            "permissive",
        ),
        f"Copyright The Nobody Authors\n{MIT}": expected_single_license("MIT"),
        f"MIT License\r\n\r\nCopyright Nobody and others\r\n{MIT}": expected_single_license(
            "MIT"
        ),
        f"Copyright Nobody. Released under the MIT License.\n{MIT}": NO_LICENSE,
        MIT.replace(
            "THE AUTHORS OR COPYRIGHT HOLDERS", "A. NOBODY"
        ): expected_single_license("MIT"),
        bsd_with_holder: expected_single_license("BSD-3-Clause"),
        bsd_with_holder.replace("Neither the name", "The name"): NO_LICENSE,
        MIT.replace("is hereby granted", "is not granted"): NO_LICENSE,
        MIT + "The Software shall be used for good.": NO_LICENSE,
        "Not released under the MIT License.": NO_LICENSE,
        "Copyright 2031 Nobody": NO_LICENSE,
        f"{filler}\n\n{FULL_TEXTS['MPL-2.0']}\n\nThe end": (
            None,
            "MPL-2.0",
            "copyleft",
        ),
        f"{filler}\n(c) 2031 Nobody. Released under the MIT licence\nLicensed under CC BY-NC 4.0": (
            None,
            "CC-BY-NC-4.0,MIT",
            "restricted",
        ),
    }
    with session_settings(spark, settings):
        scanned = scan_licenses(with_colliding_columns(documents(spark, list(cases))))
        actual = [
            (row.license, row.notices, row.terms) for row in sorted(scanned.collect())
        ]
    assert actual == list(cases.values())


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(),
    reason="the published licence texts are not installed",
)
def test_matches_long_licenses_by_digest(spark):
    cases = {}
    for name, text in read_license_texts(dict(DIGESTS)):
        reformatted = textwrap.indent(text.upper(), "# ").replace("\n", "\r\n")
        cases[text] = cases[f"Copyright 2031 Nobody\n{reformatted}"] = name
        cases[text.replace(" not ", " ", 1)] = cases[f"{text}\nNo commercial use."] = (
            None
        )
    scanned = sorted(scan_licenses(documents(spark, list(cases))).collect())
    assert [row.license for row in scanned] == list(cases.values())
    assert {(row.license, row.digest) for row in scanned if row.license} == set(DIGESTS)


def test_query_detects_notices_without_python_udfs(spark, fleet, monkeypatch):
    result = assert_no_python_udfs(monkeypatch, lambda: document_licenses(spark, fleet))
    expected = [
        (doc_id, ",".join(sorted(map(NOTICES.get, NOTICES.keys() & text.split("\n")))))
        for doc_id, text in read_corpus(spark, fleet, "documents")[
            "doc_id", "text"
        ].collect()
    ]
    assert collect_sorted_rows(result["doc_id", "notices"]) == sorted(expected)


def test_handles_custom_license_folder_and_edge_case_rows(spark, tmp_path):
    (tmp_path / "Own-1.0.txt").write_text("Ask first.\n\nThen wait.")
    (tmp_path / "Blank.txt").write_text("...")
    known_licenses = read_license_folder(spark, str(tmp_path), "restricted")
    docs = documents(spark, ["ask first, then wait"] * 3 + [""], ids=[1, 1, None, 2])
    actual = scan_licenses(docs, known_licenses)["doc_id", "license"]
    assert collect_sorted_rows(actual) == [(1, "Own-1.0"), (2, None), (None, "Own-1.0")]
    assert scan_licenses(documents(spark, []), known_licenses).collect() == []
