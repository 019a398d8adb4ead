"""JSON object parsing that preserves types and numeric precision, and isolates invalid values.

Given a schema, `from_json` treats a type mismatch as a malformed record. Reading every value as a string
avoids that, but makes 7 and "7" indistinguishable and round-trips decimals through a double. Numbers are
therefore first rewritten as strings prefixed with a type marker. Strings also get a marker when they must
be distinguished from objects. All of this runs in the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendloom.functions.columns import first_matching_label

_NUMBER_MARK = "~5f0c7d1eN"
_STRING_MARK = "~5f0c7d1eS"
_END_FIELD = "end_5f0c7d1e"

# Each match is anchored to the end of the previous one and consumes whole strings, so none starts inside a string.
_REST_OF_STRING = r"""(?:[^"\\]++|\\.)*+\x22"""
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_UP_TO_NUMBER = (
    rf"""\G((?:[^"0-9-]++|"{_REST_OF_STRING})*+)({_NUMBER})(?=\s*+[,\]}}])"""
)
_UP_TO_STRING = rf"""\G((?:[^"]++|"{_REST_OF_STRING}\s*+:)*+)"({_REST_OF_STRING})"""
_TYPE_MARKER_PATTERN = (
    f'"(?:{_STRING_MARK})?{_NUMBER_MARK}([^"]*)"|{_NUMBER_MARK}|{_STRING_MARK}'
)

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def parse_json_object(
    payload: Column, fields: list[str] | None = None, mark_strings: bool = False
) -> Column:
    """Parse UTF-8 JSON for `object_body`, as a struct of `fields` if given, otherwise as a map of all fields.

    `from_json` ignores anything after the first value. To detect trailing content, the payload is wrapped in
    an array ending with a sentinel object, so extra text either fails to parse or displaces the sentinel.
    """
    text = F.regexp_replace(
        F.try_validate_utf8(payload.cast("string")),
        _UP_TO_NUMBER,
        f'$1"{_NUMBER_MARK}$2"',
    )
    if mark_strings:
        text = F.regexp_replace(text, _UP_TO_STRING, f'$1"{_STRING_MARK}$2')
    wrapped = F.concat(F.lit('{"values":['), text, F.lit(f',{{"{_END_FIELD}":""}}]}}'))
    element_schema = (
        _string_struct_schema([*fields, _END_FIELD])
        if fields
        else "map<string, string>"
    )
    return F.from_json(
        wrapped, f"`values` array<{element_schema}>, malformed string", _OPTIONS
    )


def object_body(parsed_col: str) -> Column:
    """Extract marked values from a `parse_json_object` column; null unless the payload was one well-formed object."""
    values = F.col(parsed_col)["values"]
    has_sentinel = (F.size(values) == 2) & F.get(values, 1)[_END_FIELD].isNotNull()
    return F.when(
        F.col(parsed_col)["malformed"].isNull() & has_sentinel, F.get(values, 0)
    )


def member(marked: Column, name: str) -> Column:
    """Extract a field's marked value from a nested object; null for non-objects. Requires `mark_strings=True`."""
    return F.from_json(
        F.when(marked.startswith("{"), marked), _string_struct_schema([name])
    )[name]


def as_text(marked: Column) -> Column:
    """Return strings unescaped and other non-null values as compact JSON text."""
    has_markers = marked.contains(_NUMBER_MARK) | marked.contains(_STRING_MARK)
    return F.when(
        has_markers, F.regexp_replace(marked, _TYPE_MARKER_PATTERN, "$1")
    ).otherwise(marked)


def as_long(marked: Column) -> Column:
    """Cast a JSON integer to long; null on overflow or for any other type."""
    return _extract_number_text(marked).try_cast("long")


def as_double(marked: Column) -> Column:
    """Cast a JSON number to double; null for any other type."""
    return _extract_number_text(marked).try_cast("double")


def as_boolean(marked: Column) -> Column:
    """Cast JSON true or false to boolean; null for any other value. Requires `mark_strings=True`."""
    return F.when(marked.isin("true", "false"), marked == "true")


def json_type(marked: Column) -> Column:
    """Return a value's original JSON type, distinguishing integers from decimals. Requires `mark_strings=True`."""
    return first_matching_label(
        {
            "null": marked.isNull(),
            "integer": _extract_number_text(marked).rlike(r"^-?[0-9]+\z"),
            "decimal": _extract_number_text(marked).isNotNull(),
            "string": marked.startswith(_STRING_MARK),
            "object": marked.startswith("{"),
            "array": marked.startswith("["),
        },
        otherwise="boolean",
    )


def _extract_number_text(marked: Column) -> Column:
    is_number = marked.startswith(_NUMBER_MARK) | marked.startswith(
        _STRING_MARK + _NUMBER_MARK
    )
    return F.when(is_number, F.substring_index(marked, _NUMBER_MARK, -1))


def _string_struct_schema(fields: list[str]) -> str:
    return f"struct<{', '.join(f'`{name}`: string' for name in fields)}>"
