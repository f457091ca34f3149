"""Tokenize documents and split the token ids into chunks that fit a model's context window."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Sequence
from os import PathLike
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from siftgate.llm.batches import slice_by_bytes, sanitize_text

ID_BYTES = 4

_SLICE_BYTES = 2**22
_MAX_CACHED_WORDS = 500_000
_WORDS_PER_BATCH = 256
_WHITESPACE_PROBE = " It's 12.5\tper  cent,\r\nsaid Zoë .\n\n(Really?)\x0b\x0cYes "


def resolve_tokenizer_path(name: str, directory: str | PathLike | None = None) -> Path:
    """Return the path of tokenizer file `name` in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str | PathLike, end_id: int, window: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the ids into chunks of `window` tokens; the last may be shorter.

    Returns one row per chunk: `doc_id`, `start` (the token offset in the document), `length`, `doc_tokens` and `ids`
    (little-endian uint32). A null or empty text gives one chunk containing only `end_id`. Rows with a null or duplicate
    id are processed like any other, other columns are ignored, and empty input gives empty output.

    Only the driver needs the tokenizer's JSON file. Special tokens that appear in a text are encoded as their ids.
    """
    # A broadcast is deserialized once per worker, so all its tasks share one tokenizer and its word cache.
    worker_state = docs.sparkSession.sparkContext.broadcast(
        {"tokenizer": Tokenizer.from_file(str(tokenizer_path))}
    )

    def chunk_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = _Encoder(worker_state.value["tokenizer"])
        encode = worker_state.value["encoder"]
        end_bytes = pack("<I", end_id)
        for batch in batches:
            for sub_batch in map(
                batch.__getitem__, slice_by_bytes(batch["text"], _SLICE_BYTES)
            ):
                chunks = [
                    (
                        row_index,
                        start,
                        len(ids) // ID_BYTES,
                        ids[ID_BYTES * start : ID_BYTES * (start + window)],
                    )
                    for row_index, ids in enumerate(
                        text_ids + end_bytes for text_ids in encode(sub_batch["text"])
                    )
                    for start in range(0, len(ids) // ID_BYTES, window)
                ]
                row_indices, starts, doc_tokens, ids = map(pa.array, zip(*chunks))
                yield pa.record_batch(
                    {
                        "doc_id": sub_batch["doc_id"].take(row_indices),
                        "start": starts,
                        "doc_tokens": doc_tokens,
                        "ids": ids,
                    }
                )

    id_type = docs.select("doc_id").dtypes[0][1]
    return (
        docs.select("doc_id", sanitize_text().alias("text"))
        .mapInArrow(
            chunk_partition,
            f"doc_id {id_type}, start bigint, doc_tokens bigint, ids binary",
        )
        .selectExpr(
            "doc_id",
            "start",
            f"length(ids) div {ID_BYTES} AS length",
            "doc_tokens",
            "ids",
        )
    )


class _Encoder:
    """Encodes texts as token ids, caching the ids per word if the tokenizer ignores whitespace between words."""

    def __init__(self, tokenizer: Tokenizer):
        # Disable tokenizer parallelism, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe_words = _WHITESPACE_PROBE.split()
        per_word_ids = [self._ids_of_text(word) for word in probe_words]
        full_text_ids = self._ids_of_text(_WHITESPACE_PROBE)
        self._by_word = (
            full_text_ids == b"".join(per_word_ids)
            and self._ids_of_words(probe_words).to_pylist() == per_word_ids
        )
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> list[bytes]:
        if not self._by_word:
            return [self._ids_of_text(text) for text in texts.to_pylist()]
        # Cap the cache by keeping its oldest entries, since frequent words tend to be seen first.
        cached_words = self._words[:_MAX_CACHED_WORDS]
        cached_ids = self._ids[:_MAX_CACHED_WORDS]
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = pa.concat_arrays(
            [cached_words, words.flatten()]
        ).dictionary_encode()
        unique_words = dict_encoded.dictionary
        uncached_batches = (
            unique_words.slice(start, _WORDS_PER_BATCH).to_pylist()
            for start in range(len(cached_words), len(unique_words), _WORDS_PER_BATCH)
        )
        self._words, self._ids = unique_words, pa.concat_arrays(
            [cached_ids, *map(self._ids_of_words, uncached_batches)]
        )
        per_word_ids = pa.ListArray.from_arrays(
            words.offsets, self._ids.take(dict_encoded.indices[len(cached_words) :])
        )
        return pc.binary_join(per_word_ids, b"").to_pylist()

    def _ids_of_text(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4").tobytes()

    def _ids_of_words(self, words: Sequence[str]) -> pa.Array:
        """Encode the words as one text to amortize the per-call overhead, then split the ids by token offset."""
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        word_starts = np.cumsum([0, *(len(word) + 1 for word in words)])
        byte_offsets = ID_BYTES * np.searchsorted(
            [start for start, _ in encoding.offsets], word_starts
        )
        buffers = map(
            pa.py_buffer, [byte_offsets.astype(np.int32), np.array(encoding.ids, "<u4")]
        )
        return pa.Array.from_buffers(pa.binary(), len(words), [None, *buffers])
