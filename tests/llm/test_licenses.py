"""Tests for license detection. The copyright holders are fictitious."""

import textwrap

from tests.llm.corpus import assert_columns_preserved, make_documents, random_text
from tests.support import collect_dicts, collect_tuples, disable_broadcast_joins
from voxmart.llm.license_texts import RIGHTS_RESERVED, TEXTS
from voxmart.llm.licenses import find_licenses, read_licenses


def test_matching_ignores_cosmetic_differences_but_not_changed_terms(spark):
    bsd_text = TEXTS["BSD-3-Clause"].replace("HOLDER OR", "OWNER OR")
    for clause_number in "123":
        bsd_text = bsd_text.replace(f"{clause_number}. ", " * ")
    cases = [
        (f"MIT License\r\n\r\nCopyright (c) 2031 Nobody\r\n\r\n{TEXTS['MIT']}", "MIT"),
        (
            TEXTS["MIT"]
            .upper()
            .replace("SUBLICENSE", "sub-licence")
            .replace('"', "”")
            .replace(" AND ", " & "),
            "MIT",
        ),
        (
            textwrap.indent(f"© 2031 Nobody\n{textwrap.fill(TEXTS['ISC'], 16)}", "// "),
            "ISC",
        ),
        (f"Copyright 2031 Nobody\nAll rights reserved.\n\n{bsd_text}", "BSD-3-Clause"),
        (TEXTS["Apache-2.0"].replace("http:", "https:"), "Apache-2.0"),
        (f"{TEXTS['MIT']} It shall be used for good.", None),
        (TEXTS["MIT"].replace("free of charge", "for a fee"), None),
    ]
    result_df = find_licenses(make_documents(spark, [text for text, _ in cases]))
    assert collect_tuples(result_df, "doc_id", "whole_text_license") == [
        (doc_id, name) for doc_id, (_, name) in enumerate(cases)
    ]


def test_notices_match_only_as_whole_line_or_paragraph(spark):
    texts = [
        "Prose.\nReleased under the MIT Licence\nMore.\nLicensed under CC BY-NC 4.0.",
        f"Prose.\n\n{TEXTS['GPL-3.0-or-later']}\n\nMore.",
        "# SPDX-License-Identifier: MPL-2.0\nimport this",
        "It was never released under the MIT License.",
    ]
    assert collect_tuples(
        find_licenses(make_documents(spark, texts)),
        "doc_id",
        "licenses",
        "whole_text_license",
    ) == [
        (0, ["CC-BY-NC-4.0", "MIT"], None),
        (1, ["GPL-3.0-or-later"], None),
        (2, ["MPL-2.0"], None),
        (3, [], None),
    ]


def test_reads_catalogue_from_directory_and_lists_all_tied_matches(spark, tmp_path):
    for name, text in {
        "Own-1.0": "Do as\nyou please.",
        "Alias": "do as you please",
        "Empty": "",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    catalogue_df = read_licenses(spark, str(tmp_path)).union(
        spark.sql("VALUES (NULL, 'other'), ('Null', NULL)")
    )
    with disable_broadcast_joins(spark):
        result_df = find_licenses(
            make_documents(spark, ["Do as you please!", "other", ""]), catalogue_df
        )
        expected = [(0, ["Alias", "Own-1.0"], "Alias"), (1, [], None), (2, [], None)]
        assert (
            collect_tuples(result_df, "doc_id", "licenses", "whole_text_license")
            == expected
        )


def test_handles_edge_case_rows(spark):
    notice = "All rights reserved."
    conflicting_columns = ["row", "whole", "digest", "lines", "license"]
    rows = [
        None,
        "",
        (2, notice),
        (2, notice),
        (2, "other"),
        (None, notice),
        (3, f"{random_text(100_000, 1)}\n{notice}"),
    ]
    result_df = find_licenses(
        make_documents(spark, rows, [*conflicting_columns, "licenses"])
    )

    assert_columns_preserved(collect_dicts(result_df), conflicting_columns)
    reserved = [RIGHTS_RESERVED]
    expected = [
        (None, reserved),
        (0, []),
        (1, []),
        (2, []),
        (2, reserved),
        (2, reserved),
        (3, reserved),
    ]
    assert collect_tuples(result_df, "doc_id", "licenses") == expected
    assert collect_dicts(find_licenses(make_documents(spark, []))) == []
