"""Flatten JSON with an unknown schema into its leaf values.

This uses Python UDFs because built-in expressions cannot handle arbitrary nesting, and they reorder keys and
reformat numbers. Traversal is iterative. Loads have known keys, so they use `json_values` and stay in the JVM.
"""

import json
import re
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from daybook.functions.json_values import STRING_TOKEN, is_json_object

# Serialize this module with the UDFs so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FLAT_MAP_TYPE = pa.map_(pa.string(), pa.string())
_LEAF_LIST_TYPE = pa.list_(
    pa.struct(dict.fromkeys(("key_path", "spelling", "name", "json_type"), pa.string()))
)

_TOKEN_PATTERN = re.compile(rf'{STRING_TOKEN}|[\[\]{{}}]|[^\s"\[\]{{}},:]+')

Path = tuple[str, ...]


class _RawJson(str):
    """A JSON number or other fragment that is serialized verbatim."""


_JSON_TYPES = {
    str: "string",
    _RawJson: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def extract_leaf_types(document: str) -> Column:
    """Return one struct per leaf of a JSON object, or null if the input is not a JSON object.

    A leaf is any value except a non-empty object; arrays are not traversed. Each struct holds the leaf's
    slash-separated path (`key_path`), dot-separated path (`spelling`), column `name` and `json_type`.
    """

    def describe_leaves(root: dict) -> list[tuple[str, ...]]:
        return [
            (
                "/".join(path),
                ".".join(path),
                _column_name(path),
                _JSON_TYPES[type(leaf)],
            )
            for path, leaf in _iter_leaves(root)
        ]

    return _map_json_objects(document, _LEAF_LIST_TYPE, describe_leaves)


def flatten_json(document: str, prefix: str = "") -> Column:
    """Flatten a JSON object into a map of column name to string value. Return null for any other input."""
    return _map_json_objects(
        document, _FLAT_MAP_TYPE, lambda root: _flatten_members(root, prefix)
    )


def flatten_record_fields(record: str) -> Column:
    """Flatten the `fields` object of an API response record in the same way as `flatten_json`."""
    return _map_json_objects(
        record,
        _FLAT_MAP_TYPE,
        lambda root: _flatten_members(_as_dict(root.get("fields"))),
    )


def _map_json_objects(
    document: str, return_type: pa.DataType, convert: Callable[[dict], object]
) -> Column:
    @F.arrow_udf(from_arrow_type(return_type))
    def walk_json(batch: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(parse_int=_RawJson, parse_float=_RawJson)
        return pa.array(
            [text and convert(_decode(decoder, text)) for text in batch.to_pylist()],
            return_type,
        )

    # Prevent the optimizer from duplicating the UDF call in filters, which would parse each document again.
    return walk_json.asNondeterministic()(
        F.expr(f"IF({is_json_object(document)}, {document}, NULL)")
    )


def _decode(decoder: json.JSONDecoder, text: str) -> dict:
    try:
        return decoder.decode(text)
    except RecursionError:
        stack: list[list] = [[]]
        for token in _TOKEN_PATTERN.findall(text):
            if token in "[{":
                stack.append([])
            elif token in "]}":
                items = stack.pop()
                stack[-1].append(
                    items if token == "]" else dict(zip(items[::2], items[1::2]))
                )
            else:
                stack[-1].append(decoder.decode(token))
        return stack[0][0]


def _as_dict(value: object) -> dict:
    return value if isinstance(value, dict) else {}


def _iter_leaves(members: dict) -> Iterator[tuple[Path, object]]:
    path: list[str] = []
    stack = [(0, key, value) for key, value in members.items()]
    while stack:
        depth, key, value = stack.pop()
        path[depth:] = [_sanitize_utf8(key)]
        if isinstance(value, dict) and value:
            stack += [(depth + 1, *member) for member in value.items()]
        else:
            yield tuple(path), value


def _flatten_members(members: dict, prefix: str = "") -> list[tuple[str, str]]:
    populated_leaves = {
        path: leaf
        for path, leaf in _iter_leaves(members)
        if leaf is not None and leaf != {}
    }
    flattened = {}
    for path in sorted(populated_leaves, key=_path_precedence):
        text = (
            populated_leaves[path]
            if isinstance(populated_leaves[path], str)
            else _to_compact_json(populated_leaves[path])
        )
        flattened.setdefault(prefix + _column_name(path), _sanitize_utf8(text))
    return list(flattened.items())


def _column_name(path: Path) -> str:
    return "_".join(path).lower().replace(".", "_")


def _path_precedence(path: Path) -> tuple[int, Path]:
    """Return a sort key that orders nested, then dotted, then flat keys, breaking ties by path."""
    if len(path) > 1:
        return 0, path
    return (1 if "." in path[0] else 2), path


def _to_compact_json(value: object) -> str:
    parts, stack = [], [value]
    while stack:
        value = stack.pop()
        if isinstance(value, list):
            inner = [part for item in value for part in (_RawJson(","), item)]
            stack += reversed([_RawJson("["), *inner[1:], _RawJson("]")])
        elif isinstance(value, dict):
            inner = [
                part
                for key, item in value.items()
                for part in (_RawJson(","), key, _RawJson(":"), item)
            ]
            stack += reversed([_RawJson("{"), *inner[1:], _RawJson("}")])
        else:
            parts.append(
                value
                if isinstance(value, _RawJson)
                else json.dumps(value, ensure_ascii=False)
            )
    return "".join(parts)


def _sanitize_utf8(text: str) -> str:
    """Replace unpaired surrogates with '?', as Spark does. JSON can escape them, but UTF-8 cannot encode them."""
    return text if text.isascii() else text.encode("utf-8", "replace").decode()
