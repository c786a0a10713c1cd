"""SQL expression builders for strict parsing of JSON with an unknown schema."""

from boxspark.functions.numeric import finite_or_null

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_NUMBER = r"r'\A-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+\z'"


def parse_json_object(text: str) -> str:
    """Parse a JSON object into a map of strings, or return null for any other input.

    Non-string values are kept as JSON text.

    ``from_json`` ignores content after the first value. To reject trailing content, the input is
    parsed as the first element of an array whose second element must be a sentinel. The sentinel
    is the input's own hash, so the input cannot contain it.
    """
    sentinel = f"string(xxhash64({text}))"
    wrapped = f"""'[' || {text} || ', {{"seal": ' || {sentinel} || '}}]'"""
    parsed = (
        f"from_json({wrapped}, 'array<map<string, string>>', {_STRICT_JSON_OPTIONS})"
    )
    return f"get(get(filter(array({parsed}), list -> get(list, 1)['seal'] = {sentinel}), 0), 0)"


def parse_json_array(text: str) -> str:
    """Parse a JSON array into an array of strings."""
    return f"from_json({text}, 'array<string>', {_STRICT_JSON_OPTIONS})"


def parse_json_number(text: str) -> str:
    """Parse ``text`` as a double if it is exactly one finite JSON number, otherwise return null."""
    return f"if({text} RLIKE {_NUMBER}, {finite_or_null(f'try_cast({text} AS double)')}, NULL)"
