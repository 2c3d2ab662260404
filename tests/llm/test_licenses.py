"""Test license scanning. The copyright holders and the custom license are fictional."""

import hashlib
import textwrap
from importlib.resources import files

from saldo.llm.known_licenses import LICENSE_TEXTS
from saldo.llm.licenses import read_catalog, scan_licenses
from tests.llm.support import documents, generate_text
from tests.support import rows


def run_license_scan(spark, texts, catalog=None):
    result_df = scan_licenses(documents(spark, list(enumerate(texts))), catalog)
    return [row[1:] for row in rows(result_df, "doc_id", "license_id", "notices")]


def perturb_license_text(text, width):
    paragraphs = (
        text.replace("\n1.", "\0(a)").replace("\n2.", "\0-").replace("\n3.", "\0iii)")
    )
    lines = [
        line
        for paragraph in paragraphs.split("\0")
        for line in textwrap.wrap(paragraph, width, break_long_words=False)
    ]
    body = (
        "\r\n".join(f" * {line}" for line in lines)
        .replace('"', "”")
        .replace("http:", "https:")
    )
    header = "/* Copyright (c) 2031 Nobody & Sons\n * All rights reserved.\n"
    return header + body.replace("License", "Licence").swapcase()


def test_ignores_layout_case_copyright_and_spelling_variants(spark):
    cases = [(name, width) for name in LICENSE_TEXTS for width in (40, 61, 79)]

    actual = run_license_scan(
        spark,
        [perturb_license_text(LICENSE_TEXTS[name], width) for name, width in cases],
    )

    assert [license_id for license_id, _ in actual] == [name for name, _ in cases]


def test_matches_full_licenses_with_or_without_title_and_appendix(spark):
    titles = [
        ("MIT", "MIT License"),
        ("MIT", "The MIT License (MIT)"),
        ("ISC", "ISC License"),
    ]
    cases = [
        (name, f"{title}\nCopyright 2031 Nobody\n{LICENSE_TEXTS[name]}")
        for name, title in titles
    ]
    for (
        name
    ) in (
        "Apache-2.0 CC-BY-3.0 CC0-1.0 GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0 MPL-2.0".split()
    ):
        text = (files("saldo.llm") / "license_texts" / f"{name}.txt").read_text("utf-8")
        cases += [
            (name, text),
            (name, text.split("\n\n", 1)[1]),
            (None, f"{text}No evil."),
        ]
        cases += [(name, text.split("END OF TERMS")[0])]

    actual = run_license_scan(spark, [text for _, text in cases])

    assert [license_id for license_id, _ in actual] == [name for name, _ in cases]


def test_modified_wording_does_not_match(spark):
    mit = LICENSE_TEXTS["MIT"]
    modified_texts = [
        mit.replace("and/or sell", ""),
        mit + "\nNo evil.",
        mit[:500],
        "Preface\n" + mit,
    ]
    assert run_license_scan(spark, modified_texts) == [(None, [])] * 4


def test_detects_full_line_notices_anywhere_in_text(spark):
    texts = [
        f"{generate_text(0, 200_000)}\nReleased under the MIT licence\n# SPDX-License-Identifier: GPL-3.0",
        "Licensed under CC BY-NC 4.0.",
        "This is not released under the MIT License.",
    ]
    assert run_license_scan(spark, texts) == [
        (None, ["GPL-3.0", "MIT"]),
        ("CC-BY-NC-4.0", ["CC-BY-NC-4.0"]),
        (None, []),
    ]


def test_file_catalog_works_without_broadcast(spark, tmp_path, no_broadcast):
    for name, text in {
        "Own-1": "Use it\nfreely.",
        "Own-2": "USE IT FREELY",
        "Blank": "©",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text, encoding="utf-8")

    catalog = read_catalog(spark, str(tmp_path))
    actual = run_license_scan(
        spark, ["use\nit, freely", "", LICENSE_TEXTS["MIT"]], catalog
    )

    assert actual == [("Own-1", []), (None, []), (None, [])]


def test_edge_case_rows_match_no_license(spark):
    result_df = scan_licenses(
        documents(spark, [(None, None), (1, ""), (1, ""), (2, " -- \n")])
    )

    no_match = hashlib.sha256().hexdigest(), None, []
    assert rows(result_df) == [(None, *no_match), (1, *no_match), (2, *no_match)]
    assert scan_licenses(documents(spark, [])).collect() == []
