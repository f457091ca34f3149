from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from siftgate.llm.batches import apply_text_udf, slice_by_weight
from siftgate.llm.folding import TextNormalizer, bare_letter, lower_letter


def test_normalizes_case_punctuation_and_whitespace():
    text = "  Ünder\u200b the ＢRIDGE,\t\ncafe\u0301 STRAẞE!  "
    assert TextNormalizer(lower_letter)(text) == "ünder the ｂridge cafe straße"
    assert TextNormalizer(bare_letter)(text) == "under the bridge cafe straße"


@settings(deadline=None, database=None)
@given(st.text())
def test_normalized_characters_map_to_source_offsets(text):
    normalizer = TextNormalizer(bare_letter)
    normalized = normalizer(text)
    assert normalized == " ".join("".join(map(bare_letter, text)).split())
    assert (
        "".join(
            bare_letter(text[offset])
            for offset in normalizer.origins(text)[: len(normalized)]
        )
        == normalized
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 30), min_size=1))
def test_slices_partition_input_with_bounded_weight(weights):
    batches = [
        weights[batch_slice] for batch_slice in slice_by_weight(np.array(weights), 10)
    ]
    assert sum(batches, []) == weights
    assert all(batch and sum(batch[1:]) < 10 for batch in batches)


def test_udf_receives_nulls_and_invalid_utf8_as_strings(spark):
    # The bytes are intentionally invalid UTF-8.
    texts_df = spark.sql(
        "SELECT * FROM VALUES (cast(X'61FF62' AS string)), (NULL) AS t(text)"
    )
    results = texts_df.select(apply_text_udf("string", lambda: ascii)).collect()
    assert sorted(text for (text,) in results) == ["''", r"'a\ufffdb'"]
