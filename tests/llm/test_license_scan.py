import re
import textwrap

import pytest

from tests.llm.brute_force import dice
from tests.llm.samples import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, collect_by_key
from tillwise.llm.license_scan import scan_licenses
from tillwise.llm.license_templates import APACHE_HEADER, MIT, standard_templates


def test_detects_notices_regardless_of_position_and_formatting(spark):
    commented_header = "\n".join(f" * {line}" for line in APACHE_HEADER.split("\n"))
    cases = {
        f"MIT License\n\nCopyright (c) 2020 Somebody\n\n{MIT}": ["MIT"],
        f"/*\n{commented_header}\n */\n{generate_text(1, 500)}": ["Apache-2.0"],
        f"{generate_text(2, 20_000)}\nRELEASED UNDER THE **MIT LICENCE**": ["MIT"],
        f"{generate_text(3, 50)}\nLicensed under CC BY-NC 4.0.\n© Somebody. All rights reserved.": [
            "CC-BY-NC-4.0",
            "LicenseRef-All-Rights-Reserved",
        ],
        "This work is licensed under the GNU General Public License, version 3.": [
            "GPL-3.0"
        ],
        "This work is licensed under the GNU Lesser General Public License, version 3.": [
            "LGPL-3.0"
        ],
        "A driving license was released under the condition that MIT agreed.": [],
    }
    results = collect_by_key(
        scan_licenses(documents(spark, list(enumerate(cases)))), "doc_id"
    )
    assert [
        [match.license for match in results[k].matches] for k in range(len(cases))
    ] == list(cases.values())
    assert (results[3].license, results[3].dice) == ("CC-BY-NC-4.0", 1.0)
    assert results[3].matches[1].passage == "All rights reserved."


def test_detects_notices_without_paragraph_breaks(spark):
    notices = [
        (name, textwrap.fill(" ".join(text.split()), 30))
        for name, text in standard_templates()
    ]
    gpl = next(
        text for name, text in notices if name == "GPL-3.0" and "Foundation" in text
    )
    cases = {
        "İpek Inc, released under the MIT License, and so on.": ["MIT"],
        "Copyright 2020 Acme Inc, released under the MIT License.": ["MIT"],
        f"{generate_text(1, 300)} {gpl} released under the MIT License {generate_text(2, 300)}": [
            "GPL-3.0",
            "MIT",
        ],
    } | {
        f"{generate_text(1, 300)} {text} {generate_text(2, 300)}": [name]
        for name, text in notices
    }
    assert not any("\n\n" in text for text in cases)
    results = collect_by_key(
        scan_licenses(documents(spark, list(enumerate(cases)))), "doc_id"
    )
    assert [
        [match.license for match in results[k].matches] for k in range(len(cases))
    ] == list(cases.values())
    assert {match.dice for row in results.values() for match in row.matches} == {1.0}
    assert {results[k].matches[0].passage for k in (0, 1)} == {
        "released under the MIT License"
    }


def test_notice_matches_only_the_named_license(spark):
    cc_template = "a Creative Commons Attribution{} 4.0 International License"
    cases = {
        cc_template.format(""): "CC-BY-4.0",
        cc_template.format("-ShareAlike"): "CC-BY-SA-4.0",
        cc_template.format("-NoDerivatives"): "CC-BY-ND-4.0",
        cc_template.format("-NonCommercial"): "CC-BY-NC-4.0",
        cc_template.format("-NonCommercial-ShareAlike"): "CC-BY-NC-SA-4.0",
        cc_template.format("-NonCommercial-NoDerivatives"): "CC-BY-NC-ND-4.0",
        "the Apache License 2.0": "Apache-2.0",
        "the GNU Affero General Public License, version 3": "AGPL-3.0",
        "the Eclipse Public License, version 2.0": None,
        "the Apache License, Version 1.1": None,
        "the GNU Lesser General Public License, version 2": None,
        "the BSD 4-Clause License": None,
        "CC BY-SA 3.0": None,
    }
    rows = [(k, f"This work is licensed under {name}.") for k, name in enumerate(cases)]
    assert_rows_equal(
        scan_licenses(documents(spark, rows)).select("doc_id", "license"),
        enumerate(cases.values()),
    )


def compute_max_dice(line: str, template: str) -> float:
    """Return the highest Dice score over the whole line and its template-length sliding windows."""
    words = re.findall(r"[^\W_]+", line)
    window_size = len(re.findall(r"[^\W_]+", template))
    windows = (
        " ".join(words[start : start + window_size])
        for start in range(len(words) - window_size + 1)
    )
    return max(dice(passage, template) for passage in (line, *windows))


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_pruning_bounds_do_not_drop_matches(spark, threshold):
    templates = [
        (f"L{n_words}", generate_text(n_words, n_words, 999))
        for n_words in (4, 10, 31, 90)
    ]
    templates.append(("A tie", templates[1][1]))
    lines = [
        replace_random_words(template, seed, seed % 5)
        for _, template in templates
        for seed in range(10)
    ]
    lines += [
        " ".join(template.split()[start:])
        for _, template in templates
        for start in range(0, 70)
    ]
    lines += [
        f"{template} {generate_text(7, n_extra, 999)}"
        for _, template in templates
        for n_extra in range(1, 60)
    ]
    expected = []
    for doc_id, line in enumerate(lines):
        neg_dice, name = min(
            (-compute_max_dice(line, template), name) for name, template in templates
        )
        expected.append(
            (doc_id, name, -neg_dice)
            if -neg_dice >= threshold
            else (doc_id, None, None)
        )
    result_df = scan_licenses(
        documents(spark, list(enumerate(lines))), templates, threshold
    )
    assert_rows_equal(result_df.drop("matches"), expected)


def test_edge_case_rows_have_no_license(spark):
    assert_rows_equal(
        scan_licenses(documents(spark, make_edge_case_rows())),
        [(row[0], None, None, []) for row in make_edge_case_rows()],
    )


def test_handles_empty_documents_or_templates(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    assert_rows_equal(
        scan_licenses(documents(spark, [(1, MIT)]), [("X", None), ("Y", "word")]),
        [(1, None, None, [])],
    )


def test_scan_does_not_shuffle(table):
    plan = (
        scan_licenses(table("doc_id long, text string", [(1, MIT)]))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert "Exchange" not in plan.toString()
