from __future__ import annotations

import re
import time
from hashlib import sha256
from random import Random

from siftgate.llm.__main__ import main
from siftgate.llm.pii import detect_pii, mask_pii
from siftgate.llm.pii_parsers import BASE_PII_TYPES
from siftgate.sources.datasets import read_dataset
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    make_numbered_documents,
    get_physical_plan,
    generate_text,
    with_extra_columns,
)

# All addresses, numbers and credentials below are synthetic or taken from published examples.
EXAMPLES = {
    "Write to Ann.Lee+x@mail.example.com.": [("email", "Ann.Lee+x@mail.example.com")],
    "😀 josé@example.org": [("international_email", "josé@example.org")],
    "ñu.7@example.org": [
        ("email", "u.7@example.org"),
        ("international_email", "ñu.7@example.org"),
    ],
    "ann [AT] example [dot] com, please": [
        ("spelled_email", "ann [AT] example [dot] com")
    ],
    "from 192.0.2.17:80, not 192.0.2.256": [("ip", "192.0.2.17")],
    "host:2001:db8::8a2e:370: down": [("ipv6", "2001:db8::8a2e:370")],
    "pay 4111 1111-1111 1111 or 4111 1111 1111 1112": [("card", "4111 1111-1111 1111")],
    "call +1 (202) 555-0143.": [("phone", "+1 (202) 555-0143")],
    "Tel.: (030) 555/0143": [("local_phone", "(030) 555/0143")],
    "see (https://example.com/~ann/cv).": [("url", "https://example.com/~ann/cv")],
    "postgres://ann:made-up@localhost/db": [
        ("url", "postgres://ann:made-up@localhost/db")
    ],
    "at 221B North Baker Street, London": [("street", "221B North Baker Street")],
    "to BE68 5390 0754 7034 BIC X": [("iban", "BE68 5390 0754 7034")],
    "GB82WEST12345698765432 but not GB83WEST12345698765432": [
        ("iban", "GB82WEST12345698765432")
    ],
    "Account no. 1234-5678": [("account", "1234-5678")],
    "SSN: 078-05-1120, SSN 000-05-1120": [("national_id", "078-05-1120")],
    'authToken = "0123abcd0123abcd"; password=hunter2222': [
        ("secret", "0123abcd0123abcd"),
        ("secret", "hunter2222"),
    ],
    "token = next(tokens[0]); password: required; take into account 3 things": [],
    "hotel 1234567 at 12:30:45 via std::vector, @ann, a@b, https://example.com/docs, the street 5": [],
}


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(extract_digits(str(digit * (1 + i % 2))))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        % 10
        == 0
    )


REFERENCE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def spans_by_full_scans(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_detects_each_pii_type_with_exact_span_boundaries(spark):
    actual = detect_pii(make_numbered_documents(spark, EXAMPLES)).collect()
    assert {
        row.text: [
            (pii_type, row.text[start:end]) for pii_type, start, end in row.spans
        ]
        for row in actual
    } == EXAMPLES


def test_anchor_expansion_matches_full_regex_scan_for_base_pii_types(spark):
    rng = Random(4)
    tokens = [
        *"0012579....  --@@++()ab_é٣\n:",
        "25",
        "256",
        "1.2",
        ".3.4",
        "a.b",
        "4111",
        "0000",
        "+49 ",
        "x@y",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 150))) for _ in range(4000)]
    rows_by_id = collect_by_id(detect_pii(make_numbered_documents(spark, texts)))
    expected = list(map(spans_by_full_scans, texts))
    assert [
        [
            span
            for span in rows_by_id[doc_id].spans
            if span.kind in REFERENCE_PII_PATTERNS
        ]
        for doc_id in range(4000)
    ] == expected
    assert {span[0] for spans in expected for span in spans} == {
        pii_type.name for pii_type in BASE_PII_TYPES
    }


def test_detection_runs_in_linear_time_on_adversarial_input(spark):
    fragments = [
        "7",
        "a",
        "@",
        "a@",
        "1.",
        "+1 ",
        "(",
        ":",
        "a:",
        "http://",
        "token=",
        "tel (",
        "AB12",
        " street",
        "a[at]",
    ]
    texts = [
        fragment * (200_000 // len(fragment)) + " ann@example.com"
        for fragment in fragments
    ]
    start_time = time.monotonic()
    actual = detect_pii(make_numbered_documents(spark, texts)).collect()
    assert time.monotonic() - start_time < 60
    assert all(
        ("email", len(row.text) - 15, len(row.text)) in row.spans for row in actual
    )


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    clean_text = generate_text(1, 100)
    rows = [
        (1, "Hi ñu.7@example.org, +1 202 555 0143!"),
        (2, clean_text),
        (2, clean_text),
        (None, None),
    ]
    docs_df = with_extra_columns(make_documents(spark, rows), "spans")
    masked_df = mask_pii(docs_df)
    assert [row.text for row in masked_df.collect()] == [
        "Hi <international_email>, <phone>!",
        clean_text,
        clean_text,
        "",
    ]
    assert masked_df.columns == docs_df.columns and "Exchange" not in get_physical_plan(
        masked_df
    )
    assert [len(row.spans) for row in detect_pii(docs_df).collect()] == [3, 0, 0, 0]
    assert detect_pii(make_numbered_documents(spark, [])).count() == 0


def test_cli_query_matches_full_regex_scan_on_sample_dataset(
    spark, data_root, tmp_path
):
    data_dir = f"{data_root}/sf0.01"
    main(["personal-data", data_dir, str(tmp_path / "found")])
    rows_by_id = collect_by_id(spark.read.parquet(str(tmp_path / "found")))
    for doc in read_dataset(spark, data_dir, "documents").collect():
        spans = spans_by_full_scans(doc.text)
        serialized_spans = ",".join(
            f"{pii_type}:{start}:{end}" for pii_type, start, end in spans
        )
        counts = [
            sum(span[0] == pii_type for span in spans)
            for pii_type in REFERENCE_PII_PATTERNS
        ]
        assert rows_by_id[doc.doc_id][1:6] == (
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
        )
        assert rows_by_id[doc.doc_id].spans.startswith(serialized_spans)
