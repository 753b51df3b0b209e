import math
import re
import textwrap
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pytest

from holdfast.llm.licenses.matching import match_templates
from holdfast.llm.licenses.scan import scan_licenses
from holdfast.llm.licenses.templates import (
    ALL_RIGHTS_RESERVED,
    MIT_TEXT,
    TEMPLATES,
    LICENSE_TEXTS,
)
from holdfast.session import small_frame
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    generate_text,
    with_clashing_columns,
)

# Fictional copyright holder used as test data.
HOLDER = "Copyright (c) 2019-2024 Example Widgets Ltd. and contributors.\nAll rights reserved.\n"
OFFICIAL_TEXTS = Path("/usr/share/common-licenses")


def run_license_scan(spark, rows):
    files_df = small_frame(
        spark, rows, "doc_id long, repo string, path string, text string"
    ).coalesce(2)
    return scan_licenses(with_clashing_columns(files_df))


def to_comment_block(text):
    paragraphs = (
        textwrap.fill(paragraph.strip(), 70) for paragraph in text.split("\n\n")
    )
    return textwrap.indent("\n\n".join(paragraphs), "# ", lambda line: True)


def test_similarities_match_reference_tf_idf_cosine(spark):
    templates = {
        "A": ["use it freely and use it often"],
        "B": ["do not use it", "keep out"],
        "C": ["keep out"],
    }
    passages = [
        "Use it, use it freely!",
        "please do not use",
        "KEEP OUT",
        "nothing shared",
    ]

    def count_terms(text):
        words = re.findall("[a-z]+", text.lower())
        return Counter([*words, *pairwise(words)])

    def to_unit_vector(text):
        doc_freqs = Counter(
            term
            for variants in templates.values()
            for variant in variants
            for term in count_terms(variant)
        )
        idf = {term: 1 + math.log(5 / (1 + count)) for term, count in doc_freqs.items()}
        weights = {
            term: (1 + math.log(count)) * idf.get(term, 1)
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def approx_cosine(left, right):
        return pytest.approx(
            sum(
                to_unit_vector(right).get(t, 0) * w
                for t, w in to_unit_vector(left).items()
            ),
            abs=1e-6,
        )

    matches_df = match_templates(
        small_frame(spark, enumerate(passages), "digest int, passage string"), templates
    )
    assert [row[1:3] for row in sorted(matches_df.collect())] == [
        ("A", approx_cosine(passages[0], templates["A"][0])),
        ("B", approx_cosine(passages[1], templates["B"][0])),
        ("B", 1.0),
        (None, None),
    ]


def test_detects_every_template_variant_in_headers_and_license_files(
    spark, plans_behind
):
    cases = [
        (name, path, text)
        for name, variants in TEMPLATES.items()
        for variant in variants
        for path, text in (
            (
                "main.py",
                f"{to_comment_block(variant)}\n\nprint('hello')\n{generate_text(1)}",
            ),
            ("notes.txt", f"{generate_text(2, 3000)}\n\n{variant}"),
            ("LICENSE", f"{HOLDER}\n{variant}"),
        )
    ]
    licenses_df = run_license_scan(
        spark,
        [
            (doc_id, str(doc_id), path, text)
            for doc_id, (_, path, text) in enumerate(cases)
        ],
    )
    assert [(row.license, row.path) for row in sorted(licenses_df.collect())] == [
        case[:2] for case in cases
    ]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plans_behind(licenses_df))


def test_bsd_header_retains_clause_naming_copyright_holder(spark):
    # The copyright holders and the code below the headers are synthetic test data.
    bsd2 = LICENSE_TEXTS["BSD-2-Clause"][0]
    bsd3 = LICENSE_TEXTS["BSD-3-Clause"][0]
    bsd3_variants = [
        bsd3.replace("the copyright holder", holder)
        for holder in ("the author", "Example Widgets Ltd.")
    ]
    code = "\n\n".join(f"value{i} = step{i}(value{i - 1})" for i in range(5000))
    cases = [
        (name, f"{to_comment_block(HOLDER + header)}\n\n{body}")
        for name, header in [
            ("BSD-2-Clause", bsd2),
            *(("BSD-3-Clause", header) for header in bsd3_variants),
        ]
        for body in ("print('hello')", f"{code}\n\nprint(license)")
    ]
    cases.append(("BSD-3-Clause", bsd3_variants[0].replace("promote\n", "promote\n\n")))
    actual = sorted(
        run_license_scan(
            spark,
            [(doc_id, "r", "main.py", text) for doc_id, (_, text) in enumerate(cases)],
        ).collect()
    )
    assert [row.license for row in actual] == [name for name, _ in cases]


def test_detects_license_notice_in_long_line(spark):
    filler = " ".join(f"Step {i} follows." for i in range(300))
    notices = {
        "Released under the MIT License.": "MIT",
        "Released under the\nMIT License.": "MIT",
        "(Licensed under CC BY-NC 4.0.)": "CC-BY-NC-4.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    }
    rows = [
        (doc_id, "r", "notes.txt", f"{filler} {notice} {filler}")
        for doc_id, notice in enumerate(notices)
    ]
    actual = sorted(
        run_license_scan(
            spark,
            [*rows, (9, "r", "car.txt", f"{filler} Bring your licence. {filler}")],
        ).collect()
    )
    assert [(row.license, row.similarity) for row in actual] == [
        *((name, 1) for name in notices.values()),
        (None, None),
    ]


@pytest.mark.skipif(
    not (OFFICIAL_TEXTS / "CC0-1.0").exists(),
    reason="needs the licence texts that Debian installs",
)
def test_official_license_texts_are_detected_and_inherited(spark):
    expected = {
        **{name: name for name in ("CC0-1.0", "Apache-2.0", "MPL-2.0", "LGPL-2.1")},
        **{name: f"{name}.0" for name in ("GPL-2", "GPL-3", "LGPL-3")},
        **dict.fromkeys(("Artistic", "GFDL-1.3"), "unknown"),
        "BSD": "BSD-3-Clause",
    }
    rows = [
        (0, filename, "LICENSE", (OFFICIAL_TEXTS / filename).read_text())
        for filename in expected
    ]
    actual = run_license_scan(
        spark, [*rows, *((1, filename, "main.py", "x = 1") for filename in expected)]
    ).collect()
    for origin in ("license file", "directory"):
        assert {
            row.repo: row.license for row in actual if row.origin == origin
        } == expected


def test_files_inherit_license_from_nearest_ancestor_directory_in_same_repo(spark):
    gpl = "This work is licensed under the GNU General Public Licence, version 3."
    expected = {
        ("r", "LICENSE.md", HOLDER + MIT_TEXT): ("MIT", "license file", "LICENSE.md"),
        ("r", "top.py", "x = 1"): ("MIT", "directory", "LICENSE.md"),
        ("r", "/a//b/./c/deep.py", None): ("MIT", "directory", "LICENSE.md"),
        ("r", "a/license.py", "def check_license(key): return driving_licence"): (
            "MIT",
            "directory",
            "LICENSE.md",
        ),
        ("r", "a/own.txt", f"{generate_text(1)}\nAll rights reserved."): (
            ALL_RIGHTS_RESERVED,
            "header",
            "a/own.txt",
        ),
        ("r", "lib/COPYING", gpl): ("GPL-3.0", "license file", "lib/COPYING"),
        ("r", "lib/x/y.c", ""): ("GPL-3.0", "directory", "lib/COPYING"),
        ("r", "library/y.c", ""): ("MIT", "directory", "LICENSE.md"),
        ("r", "lib/odd/LICENSE", "Ask me first."): (
            "unknown",
            "license file",
            "lib/odd/LICENSE",
        ),
        ("r", "lib/odd/z.c", ""): ("unknown", "directory", "lib/odd/LICENSE"),
        ("s", "top.py", ""): (None, "none", None),
        ("s", "dual/LICENSE-MIT", MIT_TEXT): (
            "MIT",
            "license file",
            "dual/LICENSE-MIT",
        ),
        ("s", "dual/LICENSE-ISC", LICENSE_TEXTS["ISC"][0]): (
            "ISC",
            "license file",
            "dual/LICENSE-ISC",
        ),
        ("s", "dual/m.rs", ""): ("ISC AND MIT", "directory", "dual/LICENSE-ISC"),
        (None, "LICENSE", MIT_TEXT): ("MIT", "license file", "LICENSE"),
        (None, "stray.py", ""): (None, "none", None),
        ("r", None, ""): (None, "none", None),
    }
    actual = sorted(
        run_license_scan(
            spark, [(doc_id, *file) for doc_id, file in enumerate(expected)]
        ).collect()
    )
    assert [(row.license, row.origin, row.license_path) for row in actual] == list(
        expected.values()
    )


def test_edge_case_rows_are_each_reported_once(spark):
    rows = [
        *((doc_id, "r", "", text) for doc_id, text in EDGE_CASE_ROWS),
        *[(500, "r", "LICENSE", MIT_TEXT)] * 2,
    ]
    licenses_df = run_license_scan(spark, rows).select(
        "doc_id", "license", "similarity"
    )
    assert to_sorted_tuples(licenses_df.collect()) == to_sorted_tuples(
        (row[0], "MIT", 1.0) for row in rows
    )


def test_empty_input_returns_no_licenses(spark):
    assert run_license_scan(spark, []).collect() == []
