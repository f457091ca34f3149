"""Lossless handling of nested and escaped JSON values, which SQL string functions cannot parse.

Decoded numbers keep their original text: integers as bytes, all other numbers as a bytearray.

The *shape* of a value is its JSON text with each scalar replaced by a placeholder for its type, such as
`{"id":"","sizes":[0,0e0]}`. Billions of lines reduce to a few distinct shapes, which suffice for schema inference.

Values can be nested to any depth. To avoid the recursion limit, the recursive functions here are generators that yield
their recursive calls, and `_run_trampoline` runs them on an explicit stack.
"""

from __future__ import annotations

import json
import re
import sys
from collections import defaultdict
from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from functools import partial
from json.encoder import encode_basestring
from typing import Any

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Group 1 matches an escaped backslash or a valid pair. Any other match is a lone surrogate, which UTF-8 cannot encode.
_SURROGATE = re.compile(
    r"(\\\\|\\u(?i:d[89ab][0-9a-f]{2})\\u(?i:d[c-f][0-9a-f]{2}))|\\u(?i:d[89a-f][0-9a-f]{2})"
)
_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*+"?|[][{}:,]|[^][{}:," \t\r\n]++', re.DOTALL)

_CONTAINER_TYPES = (dict, list)
_PLACEHOLDERS = {
    str: '""',
    bytes: "0",
    bytearray: "0e0",
    bool: "true",
    type(None): "null",
}
_TYPE_NAMES = {bytes: "bigint", bytearray: "double", bool: "boolean"}
_CONSTANTS = {None: "null", True: "true", False: "false"}


def new_decoder() -> Callable[[str], Any]:
    """Return a function that decodes exactly one JSON value and raises ValueError for any other input."""
    parse_float = partial(bytearray, encoding="ascii")
    stdlib_decode = json.JSONDecoder(
        parse_int=str.encode, parse_float=parse_float, parse_constant=parse_float
    ).decode

    def decode(text: str) -> Any:
        if "\\u" in text:
            text = _SURROGATE.sub(
                lambda match: match[1] or "\N{REPLACEMENT CHARACTER}", text
            )
        try:
            return stdlib_decode(text)
        except RecursionError:
            tokens = iter(_TOKEN.findall(text))
            value = _run_trampoline(
                _parse_value(next(tokens), partial(next, tokens, ""), stdlib_decode)
            )
            _expect(next(tokens, ""), "")
            return value

    return decode


def to_json_text(value: Any) -> str:
    """Serialize `value` as compact JSON."""
    return (
        _run_trampoline(_serialize(value, _serialize_scalar, list))
        if type(value) in _CONTAINER_TYPES
        else _serialize_scalar(value)
    )


def to_plain_text(value: Any) -> str | None:
    """Return strings and None unchanged, and serialize any other value as JSON."""
    return value if value is None or type(value) is str else to_json_text(value)


def shape_of(value: Any) -> str:
    if type(value) in _CONTAINER_TYPES:
        return _run_trampoline(
            _serialize(value, shape_of, lambda shapes: sorted(set(shapes)))
        )
    return _PLACEHOLDERS[type(value)]


def merge_types(values: Sequence) -> Any:
    """Return a template value of the narrowest common type. Nulls fit any type; incompatible types widen to string."""
    return _run_trampoline(_merge_types(values))


def spark_type_name(template: Any) -> str:
    """Return the Spark type of a template from `merge_types`, such as `array<struct<a:double>>`."""
    return _run_trampoline(_spark_type_name(template))


def iter_leaves(value: Any, template: Any) -> Iterator[tuple[str, str, str]]:
    """Yield the JSON Pointer, type name and plain text of each non-null part of `value` that is a leaf in `template`."""
    stack = [("", value, template)]
    while stack:
        path, value, template = stack.pop()
        if value is None:
            continue
        if type(template) is dict:
            segments = {
                name: name.replace("~", "~0").replace("/", "~1") for name in value
            }
            stack += [
                (f"{path}/{segment}", value[name], template[name])
                for name, segment in segments.items()
            ]
        elif type(template) is list:
            stack += [
                (f"{path}/{index}", item, template[0])
                for index, item in enumerate(value)
            ]
        else:
            yield path, _TYPE_NAMES.get(type(template), "string"), to_plain_text(value)


def coerce_to_type(value: Any, template: Any, max_depth: int) -> Any:
    """Stringify the parts of `value` that are strings in `template` or are nested deeper than `max_depth`."""
    if value is None or type(template) in _TYPE_NAMES:
        return value
    if type(template) is dict and max_depth:
        return {
            name: coerce_to_type(item, template[name], max_depth - 1)
            for name, item in value.items()
        }
    if type(template) is list and max_depth:
        return [coerce_to_type(item, template[0], max_depth - 1) for item in value]
    return to_plain_text(value)


def _run_trampoline(generator: Generator) -> Any:
    stack, result = [generator], None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as stop:
            stack.pop()
            result = stop.value
    return result


def _parse_value(
    token: str, next_token: Callable[[], str], parse_scalar: Callable[[str], Any]
) -> Generator:
    if token not in ("{", "["):
        return parse_scalar(token)
    value, end_token = ({}, "}") if token == "{" else ([], "]")
    while (token := next_token()) != end_token:
        if value:
            _expect(token, ",")
            token = next_token()
        if type(value) is list:
            value.append((yield _parse_value(token, next_token, parse_scalar)))
        else:
            _expect(token[:1] + next_token(), '":')
            value[parse_scalar(token)] = yield _parse_value(
                next_token(), next_token, parse_scalar
            )
    return value


def _expect(actual: str, expected: str) -> None:
    if actual != expected:
        raise ValueError(
            f"Expected {expected!r} in JSON text, but found {actual[:20]!r}."
        )


def _serialize_scalar(value: Any) -> str:
    if type(value) is str:
        return encode_basestring(value)
    return value.decode() if type(value) in (bytes, bytearray) else _CONSTANTS[value]


def _serialize(
    value: dict | list,
    encode_scalar: Callable[[Any], str],
    normalize_array: Callable[[list], Iterable],
) -> Generator:
    texts = []
    for item in value.values() if type(value) is dict else value:
        texts.append(
            (yield _serialize(item, encode_scalar, normalize_array))
            if type(item) in _CONTAINER_TYPES
            else encode_scalar(item)
        )
    if type(value) is list:
        return f"[{','.join(normalize_array(texts))}]"
    return (
        "{"
        + ",".join(
            [f"{encode_basestring(name)}:{text}" for name, text in zip(value, texts)]
        )
        + "}"
    )


def _merge_types(values: Sequence) -> Generator:
    values = [value for value in values if value is not None]
    value_types = set(map(type, values))
    if value_types == {list}:
        return [(yield _merge_types([item for value in values for item in value]))]
    if value_types == {dict}:
        values_by_field, template = defaultdict(list), {}
        for value in values:
            for name, item in value.items():
                values_by_field[name].append(item)
        for name in sorted(values_by_field):
            template[name] = yield _merge_types(values_by_field[name])
        return template
    if len(value_types) > 1:
        return bytearray(b"0e0") if value_types == {bytes, bytearray} else ""
    return values[0] if values else None


def _spark_type_name(template: Any) -> Generator:
    if type(template) is list:
        element_type = yield _spark_type_name(template[0])
        return f"array<{element_type}>"
    if type(template) is dict:
        fields = []
        for name, item in template.items():
            fields.append(name + ":" + (yield _spark_type_name(item)))
        return f"struct<{','.join(fields)}>"
    return _TYPE_NAMES.get(type(template), "string")
