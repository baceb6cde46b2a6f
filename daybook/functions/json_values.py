"""SQL expression builders for strict JSON parsing and type conversion.

Spark's built-in functions are lenient: the parser ignores trailing content after the first value, and
casts coerce 1.5 to the integer 1 and "yes" to true. These expressions return null instead, and the
caller can distinguish invalid values from missing ones with `has_value`.
"""

import itertools
from collections.abc import Collection

from daybook.schemas import quoted

# By default, Spark's JSON reader limits strings to 20 million characters, nesting to 1,000 levels and numbers to 1,000 digits.
_UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNestingDepth", "maxNumLen"), str(2**31 - 1)
)
# For JSON files written by this library, where a malformed row must fail the read rather than become nulls.
INTERNAL_FILE_OPTIONS = {**_UNLIMITED_PARSER_OPTIONS, "mode": "FAILFAST"}
_STRICT_PARSER_OPTIONS = {
    **_UNLIMITED_PARSER_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

_OBJECT_TYPE = "MAP<STRING, VARIANT>"
# These token patterns assume that the input is valid JSON.
STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_TOKEN = r"-?\d[\d.eE+-]*+"

Path = tuple[str, ...]


def parse_document(text: str) -> str:
    """Parse `text` into a VARIANT document for `cast_document`. Validate it with `is_single_object` before use.

    The text is wrapped in an array, followed by its own hash as a sentinel. Finding the hash in the
    second element confirms that the first value had no trailing content.
    """
    return f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"


def is_single_object(document: str, text: str) -> str:
    """Check whether the `text` that `document` was parsed from is exactly one JSON object."""
    sentinel_matches = (
        f"try_variant_get({document}, '$[1]', 'BIGINT') <=> xxhash64({text})"
    )
    return f"({sentinel_matches} AND {_starts_with_brace(text)})"


def cast_document(document: str, sql_type: str) -> str:
    """Cast a document to a struct or map. Keys are case-sensitive; incompatible values become null."""
    return f"try_variant_get({document}, '$[0]', '{sql_type}')"


def parse_with_schema(text: str, sql_type: str) -> str:
    """Parse only the fields declared in `sql_type`. Unlike `parse_document`, this has no size or depth limit."""
    options = ", ".join(
        f"'{name}', '{value}'" for name, value in _STRICT_PARSER_OPTIONS.items()
    )
    return f"from_json({text}, '{sql_type}', map({options}))"


def is_json_object(text: str) -> str:
    """Apply the `is_single_object` sentinel check to text of any size or depth, without building a VARIANT."""
    wrapped = f"""concat('[', {text}, ',{{"hash_of_text":', xxhash64({text}), '}}]')"""
    sentinel = f"get({parse_with_schema(wrapped, 'ARRAY<STRUCT<hash_of_text: BIGINT>>')}, 1).hash_of_text"
    return f"({sentinel} <=> xxhash64({text}) AND {_starts_with_brace(text)})"


def quote_numbers(text: str) -> str:
    """Quote every number in valid JSON to preserve formatting that parsing would lose (1.0 becomes 1)."""
    return rf"""regexp_replace({text}, r'\G((?:[^"\d-]++|{STRING_TOKEN})*+)({_NUMBER_TOKEN})', '$1"$2"')"""


def normalise_to_shape(text: str) -> str:
    """Replace string and number values in valid JSON with fixed placeholders, preserving keys and types."""
    prefix_pattern = rf'\G((?:[^"\d-]++|{STRING_TOKEN}\s*+:)*+)'
    return rf"""regexp_replace({text}, r'{prefix_pattern}(?:(?=(")){STRING_TOKEN}|{_NUMBER_TOKEN})', '$1$2 0$2')"""


def build_string_schema(paths: Collection[Path]) -> str:
    """Build a nested struct type with a STRING field at each key path."""
    if () in paths:
        return "STRING"
    keys = dict.fromkeys(path[0] for path in paths)
    fields = (
        f"{quoted(key)}: {build_string_schema([path[1:] for path in paths if path[0] == key])}"
        for key in keys
    )
    return f"STRUCT<{', '.join(fields)}>"


def has_value(value: str) -> str:
    """Check that a value is neither missing nor JSON null."""
    return f"({value} IS NOT NULL AND NOT is_variant_null({value}))"


def as_string(value: str) -> str:
    """Return an unescaped JSON string, or null for other types."""
    return f"IF(schema_of_variant({value}) = 'STRING', CAST({value} AS STRING), NULL)"


def as_boolean(value: str) -> str:
    """Return a JSON boolean as BOOLEAN, or null for other types."""
    return f"IF(schema_of_variant({value}) = 'BOOLEAN', try_cast({value} AS BOOLEAN), NULL)"


def as_bigint(value: str) -> str:
    """Cast a quoted or unquoted JSON integer to BIGINT without losing precision."""
    return rf"""CASE schema_of_variant({value})
        WHEN 'BIGINT' THEN try_cast({value} AS BIGINT)
        WHEN 'STRING' THEN try_cast(regexp_substr(CAST({value} AS STRING), r'\A-?\d+\z') AS BIGINT)
    END"""


def parse_numbers_as_strings(text: str) -> str:
    """Parse valid JSON into a document for `as_text`, reading numbers as strings."""
    return f"try_parse_json(concat('[', {quote_numbers(text)}, ']'))"


def as_text(value: str) -> str:
    """Convert a value from `parse_numbers_as_strings` to STRING.

    Strings are unescaped, numbers and booleans are kept verbatim, and all other types become null.
    """
    return f"IF(schema_of_variant({value}) IN ('STRING', 'BOOLEAN'), CAST({value} AS STRING), NULL)"


def may_be_non_string(coerced_text: str) -> str:
    """Check whether a value read as STRING could be an object, array or number, and so needs `as_text`."""
    return f"({coerced_text} != '' AND contains('{{[-0123456789', left({coerced_text}, 1)))"


def may_have_unnormalised_keys(text: str) -> str:
    """Check whether any JSON key may contain an uppercase letter or an escape sequence."""
    return rf"""{text} RLIKE r'[A-Z\\][^"A-Z\\]*+"\s*:'"""


def lower_case_paths(name: str) -> list[Path]:
    """Return every lowercase key path that normalises to `name`, ordered as in `extract_matching_values`."""
    first, *rest = name.split("_")
    paths = []
    for separators in itertools.product("/._", repeat=len(rest)):
        key_path = first + "".join(
            separator + word for separator, word in zip(separators, rest)
        )
        paths.append(tuple(key_path.split("/")))
    return sorted(
        paths,
        key=lambda path: (0 if len(path) > 1 else 1 if "." in path[0] else 2, path),
    )


def extract_matching_values(text: str, names: Collection[str]) -> str:
    """Extract the non-null values whose key path normalises to one of `names`, converted with `as_text`.

    Normalising lowercases a path and replaces nesting and dots with underscores. Matches are sorted
    by precedence: nested, then dotted, then flat keys, with ties broken by the path's byte order.
    This traverses the whole document; read the result with `get_best_match`.
    """
    depth = max(name.count("_") for name in names) + 1
    values = _collect_nested_values(
        cast_document(parse_numbers_as_strings(text), _OBJECT_TYPE), (), depth
    )
    letters = "".join(sorted(set("".join(names)) - {"_"}))
    candidates = f"""transform({values}, found -> named_struct(
        'name', translate(array_join(found.path, '_'), '{letters.upper()}.', '{letters}_'),
        'form', CASE WHEN size(found.path) > 1 THEN 0 WHEN contains(found.path[0], '.') THEN 1 ELSE 2 END,
        'path', found.path,
        'value', found.value))"""
    name_literals = ", ".join(f"'{name}'" for name in names)
    sorted_matches = f"""array_sort(
        filter({candidates}, found -> found.name IN ({name_literals}) AND {has_value("found.value")}),
        (a, b) -> CASE WHEN a.form != b.form THEN a.form - b.form
                       WHEN a.path < b.path THEN -1 WHEN a.path > b.path THEN 1 ELSE 0 END)"""
    value = as_text("found.value")
    return f"transform({sorted_matches}, found -> named_struct('name', found.name, 'value', {value}))"


def get_best_match(matches: str, name: str) -> str:
    """Return the highest-precedence value for `name` from the result of `extract_matching_values`."""
    return f"get({matches}, CAST(array_position({matches}.name, '{name}') AS INT) - 1).value"


def _starts_with_brace(text: str) -> str:
    return rf"startswith(trim(LEADING ' \t\r\n' FROM {text}), '{{')"


def _collect_nested_values(members: str, path: Path, depth: int) -> str:
    """Build an array of (path, value) structs for every value in an object, up to `depth` levels deep."""
    entry = f"level{len(path)}"
    path = (*path, f"{entry}.key")
    node = f"named_struct('path', array({', '.join(path)}), 'value', {entry}.value)"
    if depth == 1:
        return f"transform(map_entries({members}), {entry} -> {node})"
    descendants = _collect_nested_values(
        f"try_cast({entry}.value AS {_OBJECT_TYPE})", path, depth - 1
    )
    return f"flatten(transform(map_entries({members}), {entry} -> array({node}) || coalesce({descendants}, array())))"
