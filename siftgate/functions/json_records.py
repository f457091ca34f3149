"""Schemaless parsing of JSON lines that preserves each value's type and original representation.

Spark's JSON functions are lossy: they do not distinguish `"2"` from `2`, rewrite `12345678.50` as `1.23456785E7`, and
ignore anything after the first value on a line. Most lines, however, are *flat*: a single object with no nesting or
escapes. Once a regex confirms this, all value offsets can be derived from the quote positions. Flat lines are therefore
parsed in batches with vectorized Arrow and NumPy kernels, which is faster than SQL string functions. The remaining
lines fall back to row-by-row decoding.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Collection, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import from_arrow_type

from siftgate.functions.json_values import (
    to_json_text,
    new_decoder,
    to_plain_text,
    shape_of,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STRING = r'"[^"\\\x00-\x1F]*"'
_MEMBER = rf"{_STRING}: ?(?:{_STRING}|-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?|null|true|false)"
_PLACEHOLDERS = ['""', "null", "true", "0", "0e0"]
_TEXT, _NULL, _BOOLEAN, _INTEGER, _FLOAT = range(len(_PLACEHOLDERS))


def is_flat_json_object(text: str) -> str:
    """Return a SQL predicate that checks whether `text` is a flat JSON object without escapes."""
    return rf"({text} RLIKE r'^\{{{_MEMBER}(?:, ?{_MEMBER})*+\}}\z')"


def parse_json_fields(
    line: str,
    names: Sequence[str],
    extra_fields: str | None = None,
    shape: str | None = None,
    as_json: Collection[str] = (),
) -> Column:
    """Parse the top-level fields `names` into a struct of strings, or null if the line is not exactly one JSON object.

    String values are unquoted unless their name is in `as_json`; other values are returned as JSON text. For duplicate
    keys, the last value is used. `extra_fields` and `shape` name two optional output fields: a JSON object with the
    remaining fields, and the shape of the whole line.
    """
    struct_type = pa.struct(
        [
            (name, pa.string())
            for name in [*names, extra_fields, shape]
            if name is not None
        ]
    )

    def extract_fields(record: Any) -> tuple | None:
        if type(record) is not dict:
            return None
        shape_field = [shape_of(record)] if shape else []
        values = [(record.pop(name, None), name in as_json) for name in names]
        texts = [
            to_json_text(value) if quote and value is not None else to_plain_text(value)
            for value, quote in values
        ]
        return (
            *texts,
            *([to_json_text(record) if record else None] if extra_fields else []),
            *shape_field,
        )

    def parse_flat_lines(lines: pa.Array) -> pa.Array:
        members = _MemberOffsets(lines, names)
        fields = [
            members.field(index, name in as_json) for index, name in enumerate(names)
        ]
        optional_fields = [
            build()
            for name, build in ((extra_fields, members.others), (shape, members.shapes))
            if name
        ]
        return pa.StructArray.from_arrays([*fields, *optional_fields], type=struct_type)

    @arrow_udf(from_arrow_type(struct_type))
    def json_fields(batch: pa.Array) -> pa.Array:
        lines = _to_valid_utf8(batch)
        is_flat = pc.match_substring_regex(
            lines, rf"^\{{{_MEMBER}(?:, ?{_MEMBER})*\}}$"
        ).fill_null(False)
        chunks = [
            _decode_and_apply(
                extract_fields, struct_type, lines.filter(pc.invert(is_flat))
            )
        ]
        if is_flat.true_count:
            chunks.append(parse_flat_lines(lines.filter(is_flat)))
        return pa.concat_arrays(chunks).take(pc.sort_indices(pc.sort_indices(is_flat)))

    # Mark as nondeterministic so that a downstream filter on a field is not pushed down, parsing every line twice.
    return json_fields.asNondeterministic()(line)


def map_json_values(
    result_type: pa.DataType, func: Callable[..., Any], *texts: str
) -> Column:
    """Decode the JSON `texts` and apply `func` row by row. Return null where the first is null or invalid JSON."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        return _decode_and_apply(func, result_type, *map(_to_valid_utf8, columns))

    return arrow_udf(process_batch, from_arrow_type(result_type)).asNondeterministic()(
        *map(expr, texts)
    )


class _MemberOffsets:
    """Byte offsets of every member's key and value in a batch of flat JSON lines."""

    def __init__(self, lines: pa.Array, names: Sequence[str]):
        self._text = pc.binary_join(
            pa.ListArray.from_arrays([0, len(lines)], lines), ""
        )[0].as_buffer()
        data = np.frombuffer(self._text, np.uint8)
        open_quotes, close_quotes = np.flatnonzero(data == ord('"')).reshape(-1, 2).T
        is_key = data[close_quotes + 1] == ord(":")
        self._starts = open_quotes[is_key]
        colons = close_quotes[is_key] + 1
        self._line = np.cumsum(data[self._starts - 1] == ord("{")) - 1
        self._n_lines = len(lines)
        self._values = colons + 1 + (data[colons + 1] == ord(" "))
        # The delimiter between members is one byte (`,`) or two (`, `, or `}{` at a line boundary).
        next_starts = self._starts[1:]
        self._ends = np.append(
            next_starts - 1 - (data[next_starts - 1] != ord(",")), len(data) - 1
        )
        self._keys = self._between(self._starts, colons + 1)
        requested_keys = pa.array([f'"{name}":' for name in names], pa.string())
        self._field = pc.index_in(self._keys, requested_keys).fill_null(-1).to_numpy()
        kind_by_first_byte = np.full(256, _INTEGER, np.int8)
        kind_by_first_byte[list(b'"ntf')] = _TEXT, _NULL, _BOOLEAN, _BOOLEAN
        self._kind = kind_by_first_byte[data[self._values]]

    def field(self, number: int, as_json: bool) -> pa.Array:
        matches = np.flatnonzero(self._field == number)
        last_per_line = matches[np.diff(self._line[matches], append=-1) != 0]
        non_null = last_per_line[self._kind[last_per_line] != _NULL]
        strip_quotes = (self._kind[non_null] == _TEXT) & (not as_json)
        values = self._between(
            self._values[non_null] + strip_quotes, self._ends[non_null] - strip_quotes
        )
        return _scatter(values, self._in_lines(non_null))

    def others(self) -> pa.Array:
        extras = np.flatnonzero(self._field < 0)
        return _scatter(
            self._objects(
                self._between(self._starts[extras], self._ends[extras]), extras
            ),
            self._in_lines(extras),
        )

    def shapes(self) -> pa.Array:
        kinds = self._kind.copy()
        numeric_indices = np.flatnonzero(self._kind == _INTEGER)
        unsigned = pc.ascii_ltrim(
            self._between(self._values[numeric_indices], self._ends[numeric_indices]),
            "-",
        )
        kinds[numeric_indices] = np.where(
            pc.ascii_is_decimal(unsigned), _INTEGER, _FLOAT
        )
        return self._objects(
            pc.binary_join_element_wise(self._keys, pc.take(_PLACEHOLDERS, kinds), ""),
            slice(None),
        )

    def _between(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract substrings at ascending offsets by taking every other element of an array that includes the gaps."""
        offsets = np.append(0, np.column_stack([starts, ends])).astype(np.int32)
        with_gaps = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), self._text
        )
        return with_gaps.take(np.arange(1, len(with_gaps), 2))

    def _objects(self, texts: pa.Array, members: np.ndarray | slice) -> pa.Array:
        """Join the `texts` of the given members into one JSON object per line, skipping lines that have none."""
        offsets = np.flatnonzero(
            np.diff(self._line[members], prepend=-1, append=-2)
        ).astype(np.int32)
        return pc.binary_join_element_wise(
            "{", pc.binary_join(pa.ListArray.from_arrays(offsets, texts), ","), "}", ""
        )

    def _in_lines(self, members: np.ndarray) -> np.ndarray:
        return np.bincount(self._line[members], minlength=self._n_lines) > 0


def _scatter(values: pa.Array, valid_mask: np.ndarray) -> pa.Array:
    """Return an array with `values` where `valid_mask` is true and null elsewhere."""
    return (
        values
        if valid_mask.all()
        else values.take(pa.array(np.cumsum(valid_mask) - 1, mask=~valid_mask))
    )


def _decode_and_apply(
    func: Callable[..., Any], result_type: pa.DataType, *columns: pa.Array
) -> pa.Array:
    decode = new_decoder()

    def process_row(*texts: str) -> Any:
        try:
            values = list(map(decode, texts))
        except ValueError:
            return None
        return func(*values)

    valid_mask = columns[0].is_valid().to_numpy(zero_copy_only=False)
    results = list(
        map(
            process_row,
            *(
                column.filter(valid_mask).to_numpy(zero_copy_only=False)
                for column in columns
            ),
        )
    )
    return _scatter(pa.array(results, result_type), valid_mask)


def _to_valid_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 with U+FFFD, since Spark strings can contain arbitrary bytes."""
    try:
        return texts.cast(pa.binary()).cast(pa.string())
    except pa.ArrowInvalid:
        raw_bytes = texts.cast(pa.binary()).to_pylist()
        return pa.array(
            [text and text.decode(errors="replace") for text in raw_bytes], pa.string()
        )
