from __future__ import annotations

import math
import re
from collections import Counter
from random import Random
from textwrap import fill, indent

import pytest

from siftgate.llm import licenses
from siftgate.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from siftgate.llm.licenses import scan_licenses
from tests.llm.corpora import (
    collect_by_id,
    make_dataframe,
    generate_text,
    with_extra_columns,
)

FILES_SCHEMA = "doc_id bigint, repository string, path string, text string"
FULL_LICENSE_TEXTS = {name: fill(" ".join(text.split())) for name, text in TEMPLATES}
SAMPLE_CODE = "def main():\n    return 1\n"
MIT_FILE = "MIT License\n\nCopyright (c) 2020 Nobody\n\n" + FULL_LICENSE_TEXTS["MIT"]
BSD_HEADER = indent(
    "All rights reserved.\n" + FULL_LICENSE_TEXTS["BSD-2-Clause"], "// "
)

# Synthetic repositories, one tuple per file: repository, path and text, then the expected license, license_path and origin.
REPOSITORY_CASES = [
    ("a", "LICENSE", MIT_FILE, "MIT", "LICENSE", "license_file"),
    ("a", "main.py", SAMPLE_CODE, "MIT", "LICENSE", "inherited"),
    ("a", "src/deep/er/x.py", SAMPLE_CODE, "MIT", "LICENSE", "inherited"),
    (
        "a",
        "src/own.py",
        indent(FULL_LICENSE_TEXTS["Apache-2.0"], "# ") + "\n" + SAMPLE_CODE,
        "Apache-2.0",
        "src/own.py",
        "notice",
    ),
    ("a", "src/license.py", SAMPLE_CODE, "MIT", "LICENSE", "inherited"),
    ("a", "src/license_check.py", SAMPLE_CODE, "MIT", "LICENSE", "inherited"),
    (
        "a",
        "lib/COPYING.txt",
        FULL_LICENSE_TEXTS["GPL-2.0"],
        "GPL-2.0",
        "lib/COPYING.txt",
        "license_file",
    ),
    ("a", "lib/x.c", SAMPLE_CODE, "GPL-2.0", "lib/COPYING.txt", "inherited"),
    ("a", "./lib//sub/y.c", None, "GPL-2.0", "lib/COPYING.txt", "inherited"),
    ("a", "library/z.c", "", "MIT", "LICENSE", "inherited"),
    (
        "a",
        "lib/closed/Licence.md",
        "Ask us first.",
        "NOASSERTION",
        "lib/closed/Licence.md",
        "license_file",
    ),
    (
        "a",
        "lib/closed/x.c",
        SAMPLE_CODE,
        "NOASSERTION",
        "lib/closed/Licence.md",
        "inherited",
    ),
    ("a", None, SAMPLE_CODE, "MIT", "LICENSE", "inherited"),
    ("b", "main.py", SAMPLE_CODE, None, None, None),
    (
        "b",
        "gnu.c",
        "/*\n" + indent(FULL_LICENSE_TEXTS["GPL-3.0"], " * ") + "\n */\n" + SAMPLE_CODE,
        "GPL-3.0",
        "gnu.c",
        "notice",
    ),
    ("b", "two.c", BSD_HEADER, "BSD-2-Clause", "two.c", "notice"),
    (
        "b",
        "three.c",
        indent(FULL_LICENSE_TEXTS["BSD-3-Clause"], "// "),
        "BSD-3-Clause",
        "three.c",
        "notice",
    ),
    (
        "b",
        "mixed.py",
        f"# {generate_text(4, 90)}\n#\n" + indent(FULL_LICENSE_TEXTS["MPL-2.0"], "# "),
        "MPL-2.0",
        "mixed.py",
        "notice",
    ),
    (
        "b",
        "short.js",
        "// Copyright 2020 Nobody Inc. Licensed under the MIT license.",
        "MIT",
        "short.js",
        "notice",
    ),
    (
        "b",
        "tag.rs",
        "// SPDX-License-Identifier: MPL-2.0\r\n" + SAMPLE_CODE,
        "MPL-2.0",
        "tag.rs",
        "notice",
    ),
    (
        "b",
        "closed.txt",
        generate_text(1, 50) + "\nAll rights reserved.",
        RIGHTS_RESERVED,
        "closed.txt",
        "notice",
    ),
    (
        "b",
        "long.txt",
        generate_text(2, 200_000) + "\nLicenced under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "long.txt",
        "notice",
    ),
    (
        "b",
        "essay.txt",
        "She lost her license and went to MIT under a cloud.\nMit.",
        None,
        None,
        None,
    ),
    (
        None,
        "LICENSE",
        "Released under the MIT License.",
        "MIT",
        "LICENSE",
        "license_file",
    ),
    (
        None,
        "LICENSE-2.0",
        "Licensed under the Apache License Version 2.0",
        "Apache-2.0",
        "LICENSE-2.0",
        "license_file",
    ),
    (None, "tied.txt", SAMPLE_CODE, "Apache-2.0", "LICENSE-2.0", "inherited"),
]


def test_resolves_license_from_notice_or_nearest_license_file(shuffling_spark):
    rows = [(doc_id, *case[:3]) for doc_id, case in enumerate(REPOSITORY_CASES)]
    files_df = make_dataframe(
        shuffling_spark, [*rows, rows[1], (None, *rows[1][1:])], FILES_SCHEMA
    )
    results = scan_licenses(
        with_extra_columns(files_df, "license file directory passages grant")
    ).collect()
    expected = [(doc_id, *case[3:]) for doc_id, case in enumerate(REPOSITORY_CASES)]
    assert Counter(
        (row.doc_id, row.license, row.license_path, row.origin) for row in results
    ) == Counter([*expected, expected[1], (None, *expected[1][1:])])


def test_detects_wrapped_header_without_line_comment_markers(spark):
    def wrap_paragraphs(text):
        paragraphs = re.split(
            r" (?=The above|Redistributions|Neither|(?:THE|THIS) SOFTWARE IS)",
            " ".join(text.split()),
        )
        return "\n\n".join(map(fill, paragraphs))

    # The files are synthetic test data.
    delimiters = [
        ('"""', '"""'),
        ("'''", "'''"),
        ("<!--", "-->"),
        ("/*", "*/"),
        ("", ""),
    ]
    cases = [
        (
            name,
            f"{generate_text(5, 200)}\n{opening}\n{notice}\n{closing}\n{generate_text(6, 200)}",
        )
        for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause")
        for notice in (
            FULL_LICENSE_TEXTS[name],
            wrap_paragraphs(FULL_LICENSE_TEXTS[name]),
        )
        for opening, closing in delimiters
    ]
    rows = [
        (doc_id, "r", f"{doc_id}.txt", text) for doc_id, (_, text) in enumerate(cases)
    ]
    results = collect_by_id(
        scan_licenses(
            make_dataframe(
                spark,
                [*rows, (-1, "r", "COPYING", FULL_LICENSE_TEXTS["GPL-2.0"])],
                FILES_SCHEMA,
            )
        )
    )
    assert [
        (results[doc_id].license, results[doc_id].origin) for doc_id, *_ in rows
    ] == [(name, "notice") for name, _ in cases]


def test_similarity_matches_brute_force_tfidf_cosine(spark):
    rng = Random(3)
    words = generate_text(3, 25).split()
    templates = {
        f"L{i}": rng.choices(words[:20], k=rng.randint(3, 12)) for i in range(8)
    }
    texts = [
        rng.choices(rng.choice([*templates.values()]) * 9 + words, k=10)
        for _ in range(300)
    ]
    doc_freq = Counter(term for terms in templates.values() for term in set(terms))

    def compute_tfidf(terms):
        weights = {
            t: (1 + math.log(n)) * (1 + math.log(9 / (1 + doc_freq[t])))
            for t, n in Counter(terms).items()
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    def find_best_match(terms):
        doc_vector = compute_tfidf(terms)
        candidates = {
            name: compute_tfidf(template_terms)
            for name, template_terms in templates.items()
            if len(doc_vector.keys() & template_terms) >= 3
        }
        return max(
            (
                (sum(doc_vector[t] * template_vector[t] for t in doc_vector), name)
                for name, template_vector in candidates.items()
            ),
            default=(0, None),
        )

    results = collect_by_id(
        scan_licenses(
            make_dataframe(
                spark,
                [
                    (doc_id, "r", "x", " ".join(terms))
                    for doc_id, terms in enumerate(texts)
                ],
                FILES_SCHEMA,
            ),
            make_dataframe(
                spark,
                [(name, " ".join(terms)) for name, terms in templates.items()],
                "license string, text string",
            ),
        )
    )
    expected = [
        (pytest.approx(score), name) if score >= 0.75 else (None, None)
        for score, name in map(find_best_match, texts)
    ]
    assert [
        (results[doc_id].similarity, results[doc_id].license) for doc_id in range(300)
    ] == expected
    assert 30 < expected.count((None, None)) < 270


def test_handles_empty_input_and_no_valid_templates(spark):
    assert scan_licenses(make_dataframe(spark, [], FILES_SCHEMA)).count() == 0
    invalid_templates_df = make_dataframe(
        spark, [(None, "text"), ("L", None)], "license string, text string"
    )
    assert (
        scan_licenses(
            make_dataframe(spark, [(1, "r", "x", "text")], FILES_SCHEMA),
            invalid_templates_df,
        )
        .first()
        .license
        is None
    )


def test_raises_when_templates_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(licenses, "MAX_TEMPLATE_TERMS", 10)
    with pytest.raises(ValueError, match="broadcast"):
        scan_licenses(make_dataframe(spark, [], FILES_SCHEMA))
