"""Test license detection, including which text changes affect a license's canonical digest."""

import re
import textwrap
from importlib.resources import files

from shelfwise.llm.known_licenses import (
    FULL_TEXTS,
    ALL_RIGHTS_RESERVED_ID,
    iter_license_texts,
)
from shelfwise.llm.licenses import find_licenses
from shelfwise.llm.queries import document_licenses
from tests.comparing import assert_rows_equal, get_executed_plan, create_df
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)

LICENSE_BY_NOTICE = {
    "All rights reserved.": ALL_RIGHTS_RESERVED_ID,
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
}


def test_matches_variants_but_not_modified_terms(spark):
    # The copyright holders are fictional, and the license texts are deliberately altered.
    mit = FULL_TEXTS["MIT"]
    bsd = FULL_TEXTS["BSD-3-Clause"]
    british_mit = (
        mit.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "”")
    )
    bulleted_bsd = re.sub(r"\n\d\.", "\n *", bsd).replace("HOLDER OR", "OWNER OR")
    apache_header = textwrap.indent(
        "Copyright 2020 Ann\n" + FULL_TEXTS["Apache-2.0"], "// ", bool
    )
    cases = [
        (
            "MIT Licence\r\n\r\n© 2021 Bo\r\n" + textwrap.fill(british_mit.upper(), 31),
            ["MIT"],
            "text",
        ),
        (
            f"Copyright (c) Cy\nAll rights reserved.\n{bulleted_bsd}",
            ["BSD-3-Clause"],
            "text",
        ),
        (
            f"{apache_header.replace('http:', 'https:')}\nint main() {{}}",
            ["Apache-2.0"],
            "paragraph",
        ),
        (
            f"{generate_text(1, 70)}\nreleased  under the MIT licence\n{generate_text(2, 9)}",
            ["MIT"],
            "line",
        ),
        (
            "# SPDX-License-Identifier: ISC\nLicensed under the GPL v2",
            ["GPL-2.0", "ISC"],
            "line",
        ),
        (mit.replace("free of charge", "for a fee"), [], None),
        (mit + "It shall be used for good, not evil.", [], None),
        ("This is not released under the MIT License.", [], None),
        ("Copyright 2020 Ann", [], None),
    ]
    rows = (
        [(i, text) for i, (text, _, _) in enumerate(cases)]
        + [(None, mit)] * 2
        + make_edge_case_rows()
    )
    expected = [(i, *outcome) for i, (_, *outcome) in enumerate(cases)]
    expected += [(None, ["MIT"], "text")] * 2 + [
        (doc_id, [], None) for doc_id, _ in make_edge_case_rows()
    ]
    assert_rows_equal(find_licenses(documents(spark, rows)), expected)


def test_finds_multi_paragraph_license_inside_longer_text(spark):
    # The surrounding text is synthetic, and the last five cases are deliberately invalid.
    grant, condition, disclaimer = FULL_TEXTS["MIT"].strip().split("\n\n")
    lgpl_notice = dict(iter_license_texts())["LGPL-2.1-or-later"]
    cases = [
        ([grant, condition, disclaimer], ["MIT"]),
        ([grant, grant, "Copyright 2020 Ann", condition, "* * *", disclaimer], ["MIT"]),
        ([FULL_TEXTS["BSD-3-Clause"], FULL_TEXTS["ISC"]], ["BSD-3-Clause", "ISC"]),
        (
            [textwrap.indent(f"A small tool.\n{lgpl_notice}", "# ", bool)],
            ["LGPL-2.1-or-later"],
        ),
        ([f"{grant} {condition} {disclaimer}"], ["MIT"]),
        ([grant, disclaimer], []),
        ([condition, grant, disclaimer], []),
        ([grant, condition, "It shall be used for good, not evil.", disclaimer], []),
        ([grant] * 3, []),
        ([grant, condition, condition], []),
    ]
    texts = [
        "\n\n".join([generate_text(1, 70), *paragraphs, generate_text(2, 9)])
        for paragraphs, _ in cases
    ]
    expected = [
        (i, ids, "paragraph" if ids else None) for i, (_, ids) in enumerate(cases)
    ]
    assert_rows_equal(
        find_licenses(documents(spark, list(enumerate(texts)) * 3)), expected * 3
    )


def test_matches_long_licenses_by_full_text(spark):
    def read_license(license_id: str) -> str:
        return (
            files("shelfwise.llm") / "license_texts" / f"{license_id}.txt"
        ).read_text("utf-8")

    license_ids = (
        "Apache-2.0 GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0 MPL-1.1 MPL-2.0 Unlicense".split()
    )
    license_ids += ["CC0-1.0", "CC-BY-3.0", "CC-BY-SA-3.0", "CC-BY-SA-4.0"]
    cases = [
        (read_license(license_id), [license_id], "text") for license_id in license_ids
    ]
    # The surrounding text is synthetic, and the last license text is deliberately altered.
    cases += [
        (read_license("Apache-2.0").partition("APPENDIX")[0], ["Apache-2.0"], "text"),
        (read_license("CC0-1.0").upper().replace("\n", "\r\n"), ["CC0-1.0"], "text"),
        (
            f"{generate_text(1, 70)}\n\n{read_license('LGPL-3.0')}\n\n{generate_text(2, 9)}",
            ["LGPL-3.0"],
            "paragraph",
        ),
        (
            read_license("LGPL-3.0").replace("You may convey", "You may not convey"),
            [],
            None,
        ),
    ]
    docs = documents(spark, [(i, text) for i, (text, _, _) in enumerate(cases)])
    assert_rows_equal(
        find_licenses(docs), [(i, *outcome) for i, (_, *outcome) in enumerate(cases)]
    )


def test_each_known_text_matches_only_its_own_license(spark):
    known_licenses = list(enumerate(iter_license_texts()))
    actual = find_licenses(
        documents(spark, [(i, text) for i, (_, text) in known_licenses])
    )
    assert_rows_equal(
        actual, [(i, [license_id], "text") for i, (license_id, _) in known_licenses]
    )


def test_custom_license_catalog(spark):
    entries = [
        ("Own", "Use it, whilst it lasts."),
        ("Twin", "use it while it lasts"),
        ("No", None),
    ]
    catalog = create_df(spark, entries, "license_id string, text string")
    docs = documents(spark, [(1, "USE IT WHILE IT LASTS!"), (2, "")])
    assert_rows_equal(
        find_licenses(docs, catalog), [(1, ["Own", "Twin"], "text"), (2, [], None)]
    )
    assert find_licenses(documents(spark, []), catalog.limit(0)).isEmpty()


def test_report_finds_notices_without_python_udfs(spark, larger_dir):
    expected = [
        (
            doc_id,
            ",".join(
                sorted(
                    {
                        LICENSE_BY_NOTICE[line]
                        for line in text.split("\n")
                        if line in LICENSE_BY_NOTICE
                    }
                )
            ),
        )
        for doc_id, text in read_table_rows(larger_dir, "documents", "doc_id", "text")
    ]
    report = document_licenses(spark, larger_dir)
    assert sum(bool(licenses) for _, licenses in expected) > 20
    assert_rows_equal(report["doc_id", "licenses"], expected)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(report))
