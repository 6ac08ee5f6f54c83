"""Strict JSON decoding with Spark's built-in parser.

`from_json` is too permissive for payments: it ignores trailing text after the first value, and it
parses `5` and `"5"` into the same string. `tag_strings` addresses both by prefixing every key and
string with a tag. A field read as a string then shows whether it was quoted, and an untagged
sentinel key appended to the input confirms that the parser consumed all of it.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    lit,
    map_keys,
    regexp_replace,
    size,
    substr,
    to_json,
    when,
)

from cardwatch.functions.numbers import finite_or_null
from cardwatch.functions.planning import let

_TAG = "~"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "error"}


def tag_strings(text: Column) -> Column:
    """Prefix every JSON key and string with the tag that this module's parsers expect."""
    return regexp_replace(text, rf'\G([^"]*+")({_STRING_BODY}")', f"$1{_TAG}$2")


def starts_with_bracket(text: Column, bracket: str) -> Column:
    return text.rlike(rf"^[ \t\r\n]*+\{bracket}")


def parse(tagged: Column, schema: str) -> Column:
    """Parse tagged JSON, returning null unless it is exactly one value matching the schema.

    Unquoted NaN, Infinity and -Infinity are accepted as numbers.
    """
    envelope = from_json(
        concat(lit('{"members":{"values":['), tagged, lit('],"complete":[]}}')),
        f"members MAP<STRING, ARRAY<{schema}>>, error STRING",
        _OPTIONS,
    )

    def extract_single_value(parsed: Column) -> Column:
        # Input that closes the envelope's array early either adds a key or hides the sentinel key.
        values = parsed["members"]["values"]
        is_complete = map_keys(parsed["members"]) == lit(["values", "complete"])
        return when(
            is_complete & parsed["error"].isNull() & (size(values) == 1), values[0]
        )

    return when(~_has_nonstandard_infinity(tagged), let(envelope, extract_single_value))


def parse_object(tagged: Column, keys: Iterable[str]) -> Column:
    """Parse the given keys of a JSON object for use with `get_member`; null for any other input."""
    return parse(
        tagged, "STRUCT<" + ", ".join(f"`{_TAG}{key}`: STRING" for key in keys) + ">"
    )


def get_member(parsed_object: Column, key: str) -> Column:
    """Return a member's value as tagged text. Convert it with one of the `as_*` functions."""
    return parsed_object[_TAG + key]


def as_finite(value: Column) -> Column:
    return finite_or_null(value.try_cast("double"))


def as_integer(value: Column) -> Column:
    """Cast to bigint; null unless written as a 64-bit integer with no decimal point or exponent."""
    return value.try_cast("bigint")


def as_boolean(value: Column) -> Column:
    return when(value.isin("true", "false"), value == "true")


def as_string(value: Column) -> Column:
    return when(value.startswith(_TAG), substr(value, lit(len(_TAG) + 1)))


def as_json(value: Column) -> Column:
    """Convert a tagged member or array element back to plain JSON text."""
    quoted = regexp_replace(to_json(array(value)), r"^\[|\]\z", "")
    text = when(value.startswith(_TAG), quoted).otherwise(coalesce(value, lit("null")))
    # The only untagged strings are non-finite numbers, which the parser quotes when it copies them.
    string_pattern = rf'\G([^"]*+)(?:("){_TAG}({_STRING_BODY}")|"([^"]*+)")'
    return regexp_replace(text, string_pattern, "$1$2$3$4")


def _has_nonstandard_infinity(text: Column) -> Column:
    """Check for unquoted +INF, -INF or +Infinity, which Spark would otherwise accept."""
    unquoted_text = regexp_replace(text, rf'\G([^"]*+)"{_STRING_BODY}"', "$1")
    is_candidate = text.contains("+I") | text.contains("-INF")
    return is_candidate & unquoted_text.rlike(r"\+I|-INF")
