"""Detect and mask personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass finds the anchors for all PII types: at signs, digits, URL schemes and keywords such as
"account". Parsers run only at those anchors, so ordinary prose costs one scan regardless of the number of types. No
shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import ahocorasick
from pyspark.sql import DataFrame

from siftgate.llm.batches import apply_text_udf
from siftgate.llm.pii_parsers import PII_TYPES, PiiType


def detect_pii(docs: DataFrame, pii_types: Sequence[PiiType] = PII_TYPES) -> DataFrame:
    """Add a `spans` column with the `kind`, `start` and exclusive `end` (in code points) of each PII match in the text.

    Spans follow the order of `pii_types`, then start offset. Spans of the same type are leftmost, non-overlapping
    matches; spans of different types may overlap. Null or empty text has no spans. Texts are scanned in full, in linear
    time. All rows are preserved, including duplicates. An existing `spans` column is overwritten, and empty input
    returns an empty DataFrame.
    """
    spans = apply_text_udf(
        "array<struct<kind: string, start: int, end: int>>",
        lambda: _PiiScanner(pii_types),
    )
    return docs.withColumn("spans", spans)


def mask_pii(docs: DataFrame, pii_types: Sequence[PiiType] = PII_TYPES) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its type, such as `<email>`.

    Overlapping spans are merged and labeled with the first span's type. Null text becomes an empty string.
    """

    def make_masker() -> Callable[[str], str]:
        scanner = _PiiScanner(pii_types)

        def mask(text: str) -> str:
            parts, cursor = [], 0
            for type_name, start, end in sorted(
                scanner(text), key=lambda span: span[1]
            ):
                if start >= cursor:
                    parts += [text[cursor:start], f"<{type_name}>"]
                cursor = max(cursor, end)
            return "".join(parts) + text[cursor:]

        return mask

    return docs.withColumn("text", apply_text_udf("string", make_masker))


class _PiiScanner:
    def __init__(self, pii_types: Sequence[PiiType]):
        self._kinds = pii_types
        self._automaton = ahocorasick.Automaton()
        for anchor in {anchor for pii_type in pii_types for anchor in pii_type.anchors}:
            type_indices = [
                type_index
                for type_index, pii_type in enumerate(pii_types)
                if anchor in list(pii_type.anchors)
            ]
            self._automaton.add_word(anchor, (len(anchor), type_indices))
        self._automaton.make_automaton()

    def __call__(self, text: str) -> list[tuple[str, int, int]]:
        min_starts, spans = [0] * len(self._kinds), []
        # Lowercase only A-Z so that character offsets are preserved.
        for last_index, (length, type_indices) in self._automaton.iter(
            text.encode().lower().decode()
        ):
            for type_index in type_indices:
                if last_index + 1 - length < min_starts[type_index]:
                    continue
                if match := self._kinds[type_index].parse(
                    text,
                    last_index + 1 - length,
                    last_index + 1,
                    min_starts[type_index],
                ):
                    start, min_starts[type_index], is_valid = match
                    if is_valid:
                        spans.append((type_index, start, min_starts[type_index]))
        return [
            (self._kinds[type_index].name, start, end)
            for type_index, start, end in sorted(spans)
        ]
