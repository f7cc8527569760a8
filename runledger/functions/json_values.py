"""Strict JSON parsing and lenient coercion of loosely typed values.

Parsed as strings, the number 4.8 and the string "4.8" would be indistinguishable, and 1.50 would lose a digit.
To avoid this, every non-null scalar is rewritten as a type-tagged string before parsing: strings get a
leading colon, and numbers and booleans a trailing one. A *loose value* is such a tagged string, or the JSON
text of an object or array of them. All coercions return null for both missing values and JSON nulls.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from runledger.functions.numbers import finite_or_null
from runledger.functions.times import parse_iso_time

# Patterns for JSON text. Each match is anchored to the end of the previous one, so none can start inside a string.
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_LITERAL_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|true|false"
_SCALAR_PREFIX_PATTERN = (
    rf'\G((?:[\s{{}}\[\],:]++|null|"{_STRING_CONTENT_PATTERN}"(?=\s*+:))*+)'
)
_SCALAR_PATTERN = rf'{_SCALAR_PREFIX_PATTERN}(?:({_LITERAL_PATTERN})(?!\s*+:)|"({_STRING_CONTENT_PATTERN})")'
_LOOSE_SCALAR_PATTERN = (
    rf'{_SCALAR_PREFIX_PATTERN}(?:("):({_STRING_CONTENT_PATTERN}")|"([^:]++):")'
)

# Patterns for loose values: a boolean, a number, or a numeric string with optional surrounding spaces.
_NUMERIC_PATTERN = (
    r"^(true|false|-?\d|: *[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *\z)"
)
_INTEGER_COERCIBLE_PATTERN = r"^(true|false|-?\d|: *[+-]?\d++ *\z)"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Input cannot spoof this sentinel, because its own true literals have already been rewritten as tagged strings.
_SENTINEL_JSON = '{"is_marker":true}'


def parse_object(text: Column, schema: str) -> Column:
    """Parse ``text`` as exactly one JSON object matching the DDL ``schema``, or return null.

    The schema's leaf fields must be STRING and are returned as loose values. On its own, ``from_json``
    ignores trailing content and returns partial results for truncated objects. Parsing the text as the
    only array element between two sentinels detects both cases.
    """
    tagged_json = F.regexp_replace(text, _SCALAR_PATTERN, '$1"$2:$3"')
    wrapped_json = F.concat(
        F.lit(f'{{"items":[{_SENTINEL_JSON},'),
        tagged_json,
        F.lit(f",{_SENTINEL_JSON}]}}"),
    )
    wrapper_schema = f"items ARRAY<STRUCT<{schema}, is_marker STRING>>, corrupt STRING"

    def extract_object(parsed: Column) -> Column:
        items = parsed["items"]
        has_sentinels = (F.get(items, 0)["is_marker"] == "true") & (
            F.get(items, 2)["is_marker"] == "true"
        )
        return F.when(
            parsed["corrupt"].isNull() & has_sentinels, items[1].dropFields("is_marker")
        )

    # Bind the result to a lambda argument so the text is parsed once, however often the result is referenced.
    return F.transform(
        F.array(F.from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)),
        extract_object,
    )[0]


def json_type(value: Column) -> Column:
    """Return 'string', 'number', 'boolean', 'null', 'array' or 'object'. Missing values count as 'null'."""
    types_by_prefix = F.expr(
        "map(':', 'string', 't', 'boolean', 'f', 'boolean', '[', 'array', '{', 'object')"
    )
    type_name = F.coalesce(
        F.try_element_at(types_by_prefix, value.substr(1, 1)), F.lit("number")
    )
    return F.when(value.isNull(), "null").otherwise(type_name)


def is_present(value: Column) -> Column:
    """Return whether the value exists and is not JSON null."""
    return value.isNotNull()


def only_string(value: Column) -> Column:
    """Return the content of a JSON string, or null for any other type."""
    return F.when(value.startswith(":"), F.substr(value, F.lit(2)))


def to_text(value: Column) -> Column:
    """Return a string's content or any other value's JSON text, preserving the original number formatting."""
    literal = F.when(value.endswith(":"), F.substring_index(value, ":", 1))
    return F.coalesce(
        only_string(value),
        literal,
        F.regexp_replace(value, _LOOSE_SCALAR_PATTERN, "$1$2$3$4"),
    )


def to_json_text(value: Column) -> Column:
    """Serialize a value as JSON text, including the quotes around strings."""
    quoted = F.btrim(F.to_json(F.array(only_string(value))), F.lit("[]"))
    return F.when(value.startswith(":"), quoted).otherwise(to_text(value))


def to_timestamp(value: Column) -> Column:
    """Parse an ISO 8601 string as a timestamp. Return null for anything else, including numbers."""
    return parse_iso_time(only_string(value))


def is_numeric(value: Column) -> Column:
    """Return whether the value is a number, a boolean, or a string in decimal or scientific notation."""
    return value.isNotNull() & value.rlike(_NUMERIC_PATTERN)


def is_countable(value: Column) -> Column:
    """Return whether the value is a number, a boolean, or an integer string."""
    return value.isNotNull() & value.rlike(_INTEGER_COERCIBLE_PATTERN)


def to_double(value: Column) -> Column:
    """Coerce to double, with booleans as 1 and 0. Return null on non-numeric input or overflow."""
    return finite_or_null(
        _extract_numeric_text(value, _NUMERIC_PATTERN).try_cast("double")
    )


def to_bigint(value: Column) -> Column:
    """Coerce to bigint, truncating toward zero, with booleans as 1 and 0.

    Return null on overflow or if the value fails ``is_countable``.
    """
    numeric_text = _extract_numeric_text(value, _INTEGER_COERCIBLE_PATTERN)
    with_exponent = F.when(
        value.rlike(r"\d[eE]"), numeric_text.try_cast("double").try_cast("bigint")
    )
    return with_exponent.otherwise(
        F.substring_index(numeric_text, ".", 1).try_cast("bigint")
    )


def _extract_numeric_text(value: Column, pattern: str) -> Column:
    numeric_text = F.when(value.rlike(pattern), F.btrim(value, F.lit(": ")))
    return (
        F.when(value == "true:", "1")
        .when(value == "false:", "0")
        .otherwise(numeric_text)
    )
