"""Test licence detection and inheritance on a synthetic file tree."""

import math
import re
from collections import Counter

import pytest

from tests.llm.support import (
    assert_preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows
from vitrine.llm import licence_templates as wordings
from vitrine.llm.licences import nearest_templates, scan_licences
from vitrine.llm.workspace import store

FILES = "path string, text string"


def wrap_as_comment(text, prefix):
    """Rewrap the text as short comment lines starting with ``prefix``."""
    words = text.split()
    return "".join(
        f"{prefix} {' '.join(words[start : start + 6])}\n"
        for start in range(0, len(words), 6)
    )


def test_detects_declared_and_inherited_licences(spark):
    bsd = "Copyright (c) 2020, Some One\nAll rights reserved.\n\n" + wordings.BSD_TEXT
    gpl = wordings.GNU_HEADER.format(name="GNU General Public License", version="2")
    cases = [
        (
            "a/LICENSE",
            f"MIT License\n\nCopyright 2024 Some One\n\n{wordings.MIT_TEXT}",
            "MIT",
            "a/LICENSE",
        ),
        ("a/main.py", "print(1)", "MIT", "a/LICENSE"),
        ("a/main.py", "print(1)", "MIT", "a/LICENSE"),
        ("a/main.py", "# SPDX-License-Identifier: ISC", "ISC", "a/main.py"),
        ("a/x/y/empty", "", "MIT", "a/LICENSE"),
        (
            "a/x/license.py",
            "# Checks the driving licence of a customer.",
            "MIT",
            "a/LICENSE",
        ),
        (
            "a/x/own.c",
            f"/*\n{wrap_as_comment(gpl, ' *')} */\nint x;",
            "GPL-2.0",
            "a/x/own.c",
        ),
        (
            "a/x/own.sh",
            wrap_as_comment(wordings.APACHE_HEADER, "#") + "ls",
            "Apache-2.0",
            "a/x/own.sh",
        ),
        (
            "a/lib/COPYING.txt",
            bsd.format(third_clause=wordings.BSD_THIRD_CLAUSE),
            "BSD-3-Clause",
            "a/lib/COPYING.txt",
        ),
        ("a/lib/deep/null", None, "BSD-3-Clause", "a/lib/COPYING.txt"),
        (
            "a/lib2/LICENCE",
            bsd.format(third_clause=""),
            "BSD-2-Clause",
            "a/lib2/LICENCE",
        ),
        ("a/odd/LICENSE.md", "Ask me first.", "NOASSERTION", "a/odd/LICENSE.md"),
        ("a/odd/file", "text", "NOASSERTION", "a/odd/LICENSE.md"),
        ("ab/file", "# comment\n" * 30_000 + "copyright", None, None),
        (
            "b/long",
            f"{generate_text(50_000, 1)}\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "b/long",
        ),
        (
            "b/closed",
            "Copyright © 2021 Some Firm. All rights reserved.",
            wordings.PROPRIETARY,
            "b/closed",
        ),
        (None, "Released under the MIT licence.", "MIT", None),
        (None, None, None, None),
    ]
    files = with_clashing_columns(
        spark.createDataFrame([case[:2] for case in cases], FILES),
        "licence",
        "directory",
    )
    scanned = scan_licences(store(files))
    assert_same_rows(
        collect_rows(scanned, "path", "text", "licence", "licence_path"), cases
    )
    assert all(
        row.inherited == (row.path != row.licence_path)
        for row in scanned.dropna(subset="licence").collect()
    )
    assert_preserves_clashing_columns(scanned)


@pytest.mark.parametrize(
    "files",
    [[], [("LICENSE", "Licensed under the MIT License"), ("x", ""), ("y/z", "")]],
)
def test_handles_root_licence_and_empty_input(spark, files):
    scanned = scan_licences(spark.createDataFrame(files, FILES))
    assert collect_rows(scanned, "path", "licence") == [
        (path, "MIT") for path, _ in files
    ]


def test_similarity_matches_tf_idf_cosine(spark):
    templates = [
        ("A", "use it freely use it"),
        ("A", "free to use"),
        ("B", "never use it"),
        ("C", "pay first"),
    ]
    notices = [
        "use it freely",
        "never ever use it",
        "pay",
        "free to use it freely or pay first",
    ]

    def count_terms(text):
        words = re.findall(r"\w+", text)
        return Counter([*words, *zip(words, words[1:])])

    def vectorize(text):
        doc_freq = {
            term: len(
                {name for name, template in templates if term in count_terms(template)}
            )
            or 1
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(4 / (1 + doc_freq[term])))
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def cosine(left, right):
        return round(
            sum(
                weight * vectorize(right).get(term, 0)
                for term, weight in vectorize(left).items()
            ),
            6,
        )

    expected = [
        (notice, *max((cosine(notice, text), name) for name, text in templates))
        for notice in notices
    ]
    notices_df = spark.createDataFrame(
        [(text, text) for text in [*notices, "unknown"]], "digest string, notice string"
    )
    assert_same_rows(
        collect_rows(
            nearest_templates(notices_df, templates, store),
            "digest",
            "similarity",
            "licence",
        ),
        expected,
    )
