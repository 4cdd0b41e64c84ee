"""SQL expression builders for extracting typed values from JSON stored as ``VARIANT``.

A variant distinguishes a missing key (SQL null) from a JSON null, and a number from a quoted
numeric string. Both distinctions are needed to validate polls and messages.

Each function takes and returns a SQL expression string. A payload needs dozens of expressions, and
sending one string to the JVM is much faster than building the equivalent ``Column`` objects.
"""

from __future__ import annotations

from collections.abc import Iterable

# Maximum nesting depth of arrays and objects that Spark's parser allows in a document.
MAX_NESTING_DEPTH = 999

# Match a JSON string, and the next number outside any string along with the text preceding it.
STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
NUMBER_PATTERN = rf'\G((?:[^"0-9-]++|{STRING_PATTERN})*+)(-?[0-9][-+.0-9eE]*+)'

_EMPTY_DOCUMENT_PATTERN = r"\A[ \t\r\n]*+(?:null|\{[ \t\r\n]*+\})[ \t\r\n]*+\z"
_NUMBER_SENTINEL = "\ufdd0"
_MARKED_NUMBER_PATTERN = f"{_NUMBER_SENTINEL}([-+.0-9eE]+){_NUMBER_SENTINEL}"


def _cast_if_type(value: str, sql_type: str) -> str:
    return f"if(schema_of_variant({value}) = '{sql_type}', CAST({value} AS {sql_type}), NULL)"


def may_lose_formatting(
    text: str, keys: Iterable[str], array_keys: Iterable[str] = ()
) -> str:
    """Check for a number, object or array under ``keys`` or in an element of ``array_keys``.

    A variant does not preserve the original formatting of those types. Matching the raw text is
    faster than checking each variant's type, and a false positive only costs a second parse.
    """
    patterns = [rf'(?:{"|".join(keys)})"\s*+:']
    if array_keys:
        simple_element = rf"\s*+(?:{STRING_PATTERN}|[a-z]++)\s*+,"
        patterns.append(
            rf'(?:{"|".join(array_keys)})"\s*+:\s*+\[(?:{simple_element})*+'
        )
    return rf"""{text} RLIKE r'"(?:{"|".join(patterns)})\s*+[-0-9{{\[]'"""


def quote_json_numbers(text: str) -> str:
    """Wrap each JSON number in a sentinel-delimited string so that parsing cannot reformat it."""
    return f"""regexp_replace({text}, r'{NUMBER_PATTERN}', '$1"{_NUMBER_SENTINEL}$2{_NUMBER_SENTINEL}"')"""


def as_text(value: str, quoted_value: str) -> str:
    """Return a string unchanged, JSON null as null, and any other value as its JSON text.

    ``quoted_value`` is the same value read as a string from the output of
    :func:`quote_json_numbers`. It preserves number formatting and key order, and may be null
    when there is no formatting to lose.
    """
    unquoted = (
        f"""regexp_replace({quoted_value}, r'"?{_MARKED_NUMBER_PATTERN}"?', '$1')"""
    )
    return f"coalesce({unquoted}, string({value}))"


def as_text_array(value: str, quoted_value: str) -> str:
    """Convert array elements as in :func:`as_text`, keeping order and nulls; null for non-arrays."""
    unquoted = rf"""regexp_replace(to_json({quoted_value}), r'(?:\\")?{_MARKED_NUMBER_PATTERN}(?:\\")?', '$1')"""
    return f"coalesce(from_json({unquoted}, 'array<string>'), try_cast({value} AS ARRAY<STRING>))"


def exceeds_max_depth(text: str) -> str:
    """Check whether ``text`` exceeds the parser's nesting limit. It may still be valid JSON."""
    brackets = f"regexp_replace({text}, r'{STRING_PATTERN}?|[^\\[\\]{{}}\"]++', '')"
    depth_delta = "if(bracket IN ('[', '{'), 1, -1)"
    depth = f"""aggregate(split({brackets}, ''), 0,
        (depth, bracket) -> if(depth > {MAX_NESTING_DEPTH}, depth, depth + {depth_delta}))"""
    return f"(length({text}) > {MAX_NESTING_DEPTH} AND {depth} > {MAX_NESTING_DEPTH})"


def as_string(value: str) -> str:
    """Return the value if it is a JSON string, otherwise null."""
    return _cast_if_type(value, "STRING")


def as_integer(value: str) -> str:
    """Return the value if it is a 64-bit JSON integer; null if quoted, fractional or too large."""
    return _cast_if_type(value, "BIGINT")


def as_boolean(value: str) -> str:
    """Return the value if it is a JSON boolean, otherwise null."""
    return _cast_if_type(value, "BOOLEAN")


def is_empty_document(text: str) -> str:
    """Check whether ``text`` is SQL null, JSON null or an empty object."""
    return f"({text} IS NULL OR {text} RLIKE r'{_EMPTY_DOCUMENT_PATTERN}')"


def decode_utf8(raw_bytes: str) -> str:
    """Decode ``raw_bytes`` as UTF-8, returning null if the encoding is invalid."""
    return f"try_validate_utf8(CAST({raw_bytes} AS STRING))"
