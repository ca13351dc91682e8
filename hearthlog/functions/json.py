"""Strict JSON parsing and text formatting of JSON values.

Each function takes and returns a SQL expression, so that DataFrame code and catalog views share one definition.
Values are VARIANTs, which distinguish a missing field (SQL null), a JSON null, ``false`` and ``"false"``.

A VARIANT would round a number with an exponent or more than 38 digits to a double. Such *wide* numbers are therefore
parsed as marker-prefixed strings that preserve the original literal, and the functions here treat them as numbers.
"""

_END_SENTINEL = "~end of text 5f3a~"
_WIDE_NUMBER_MARKER = "~wide number 5f3a~"
_OBJECT_TYPE = "map<string, variant>"

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_WIDE_NUMBER_PATTERN = r"(?=-?(?:[\d.]{38}|[\d.]++[eE]))-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?(?=\s*+(?:[,\]}]|$))"
_MARKED_NUMBER_PATTERN = f'"{_WIDE_NUMBER_MARKER}([^"]*)"'


def _mark_wide_numbers(text: str) -> str:
    """Rewrite wide numbers as marker-prefixed strings. A cheap pre-check skips the full regex scan for most inputs."""
    pattern = rf"""\G((?:{_STRING_PATTERN}|[^"\d-]++|(?!{_WIDE_NUMBER_PATTERN})[-+.\deE]++)*+)({_WIDE_NUMBER_PATTERN})"""
    marked = f"""regexp_replace({text}, r'{pattern}', '$1"{_WIDE_NUMBER_MARKER}$2"')"""
    return rf"IF({text} RLIKE r'\d(?:[eE][-+\d]++\s*+(?:[,\]}}]|$)|[\d.]{{37}})', {marked}, {text})"


def _parse_with_sentinel(text: str) -> str:
    # Spark's parser stops after the first value and would accept two concatenated lines. Inside an array,
    # the sentinel is the second element only if the whole text is exactly one value.
    return f"""try_parse_json(concat('[', {_mark_wide_numbers(text)}, ',"{_END_SENTINEL}"]'))"""


def _unwrap_value(pair: str, as_type: str = "variant") -> str:
    is_single_value = f"try_variant_get({pair}, '$[1]', 'string') = '{_END_SENTINEL}'"
    return f"IF({is_single_value}, try_variant_get({pair}, '$[0]', '{as_type}'), NULL)"


def parse(text: str, as_type: str = "variant") -> str:
    """Parse all of ``text`` as one JSON value. Return SQL null if it is invalid or cannot be cast to ``as_type``."""
    return f"transform(array({_parse_with_sentinel(text)}), _pair -> {_unwrap_value('_pair', as_type)})[0]"


def parse_object(text: str) -> str:
    """Parse a JSON object into a map of its fields. Return null for any other text."""
    return parse(text, _OBJECT_TYPE)


def parse_flat_object(text: str) -> str:
    """Parse like ``parse_object``, with a fast path for inputs without nested objects."""
    all_but_last_byte = (
        f"string(substring(binary({text}), 1, octet_length({text}) - 1))"
    )
    no_early_closing_brace = f"NOT contains({all_but_last_byte}, '}}')"
    return object_to_map(
        f"IF({no_early_closing_brace}, try_parse_json({_mark_wide_numbers(text)}), {_unwrap_value(_parse_with_sentinel(text))})"
    )


def strip_braces(text: str) -> str:
    """Return the raw text between the outer braces of a valid JSON object."""
    sliced = f"string(substring(binary({text}), 2, octet_length({text}) - 2))"
    extracted = rf"regexp_extract({text}, r'(?s)\{{(.*)\}}')"
    return f"IF(startswith({text}, '{{') AND endswith({text}, '}}'), {sliced}, {extracted})"


def merge_objects(object_bodies: str) -> str:
    """Merge an array of non-empty ``strip_braces`` results into one object.

    The Spark session must allow duplicate keys; the last value of each key is kept.
    """
    merged_json = f"concat('{{', array_join({object_bodies}, ','), '}}')"
    return f"parse_json(transform(array({merged_json}), _whole -> {_mark_wide_numbers('_whole')})[0])"


def object_to_map(value: str) -> str:
    """Cast an object to a map of its fields. Return null for any other value."""
    return f"try_cast({value} AS {_OBJECT_TYPE})"


def extract_records(value: str, *field_names: str) -> str:
    """Extract the given fields from each element of an array. Return null for any other value.

    Non-object elements and missing fields become null.
    """
    struct_fields = ", ".join(f"`{name}`: variant" for name in field_names)
    return f"try_cast({value} AS array<struct<{struct_fields}>>)"


def is_object(value: str) -> str:
    """Check whether the value is an object. Never returns null."""
    return f"(try_cast({value} AS struct<_: variant>) IS NOT NULL)"


def is_string(value: str) -> str:
    """Check whether the value is a string. Never returns null."""
    return f"(schema_of_variant({value}) <=> 'STRING' AND NOT {_is_wide_number(value)})"


def _is_wide_number(value: str) -> str:
    return f"startswith(CAST({value} AS string), '{_WIDE_NUMBER_MARKER}')"


def is_null_or_missing(value: str) -> str:
    """Check whether the value is missing or JSON null. Never returns null."""
    return f"({value} IS NULL OR is_variant_null({value}))"


def type_name(value: str) -> str:
    """Return the JSON type (string, number, boolean, null, array or object), or SQL null for a missing value."""
    return f"""element_at(
        map('STR', 'string', 'BIG', 'number', 'DEC', 'number', 'DOU', 'number',
            'BOO', 'boolean', 'VOI', 'null', 'ARR', 'array', 'OBJ', 'object'),
        IF({_is_wide_number(value)}, 'DEC', substring(schema_of_variant({value}), 1, 3)))"""


def number(value: str) -> str:
    """Cast a JSON number to a double. Return null for all other values, including numeric strings."""
    number_text = f"replace(CAST({value} AS string), '{_WIDE_NUMBER_MARKER}')"
    return f"IF({type_name(value)} = 'number', try_cast({number_text} AS double), NULL)"


def format_plain_decimal(double: str) -> str:
    """Format a double without an exponent or trailing fractional zeros."""
    return f"format_number({double} + 0d, concat('0.', repeat('#', 340)))"


def text(value: str) -> str:
    """Return the canonical text used to display and compare a value.

    Strings are unquoted, numbers use plain decimal notation, JSON null becomes SQL null, and the rest is compact JSON.
    """
    quoted = f"""IF(startswith(_shown, '{_WIDE_NUMBER_MARKER}'), concat('"', _shown, '"'), _shown)"""
    zip_args = f"split({quoted}, '{_MARKED_NUMBER_PATTERN}'), regexp_extract_all({quoted}, '{_MARKED_NUMBER_PATTERN}')"
    expanded = f"concat_ws('', zip_with({zip_args}, (_piece, _wide) -> concat_ws('', _piece, {_expand_exponent('_wide')})))"
    formatted = f"IF(contains(_shown, '{_WIDE_NUMBER_MARKER}'), {expanded}, _shown)"
    return f"transform(array(CAST({value} AS string)), _shown -> {formatted})[0]"


def _expand_exponent(number_text: str) -> str:
    """Convert scientific notation to plain decimal. Numbers that would exceed a megabyte are left unchanged."""
    sign, integer_part, fraction, exponent = (
        rf"regexp_extract({number_text}, r'(-?)(\d+)\.?(\d*)[eE]?(.*)', {group})"
        for group in range(1, 5)
    )
    shift = f"coalesce(try_cast({exponent} AS int), 0)"
    digits = f"concat(repeat('0', -{shift}), {integer_part}, {fraction}, repeat('0', {shift}))"
    decimal_text = f"overlay({digits} PLACING '.' FROM length({integer_part}) + greatest({shift}, 0) + 1 FOR 0)"
    return rf"""CASE
        WHEN {number_text} RLIKE r'^[-0.]*+(?!\d)' THEN '0'
        WHEN {number_text} RLIKE r'[eE][-+]?0*+\d{{7}}' THEN {number_text}
        ELSE {sign} || trim(TRAILING '.' FROM trim(TRAILING '0' FROM regexp_replace({decimal_text}, r'^0+(?=\d)', '')))
    END"""


def write(value: str) -> str:
    """Serialize a value, or a map of values, to JSON."""
    return f"regexp_replace(to_json({value}), '{_MARKED_NUMBER_PATTERN}', '$1')"


def may_contain(json_text: str, *substrings: str) -> str:
    """Build a cheap pre-filter to avoid parsing: false only if no key or string contains any of ``substrings``.

    The substrings must consist of characters whose only escaped form in JSON is a Unicode escape.
    """
    predicate = " OR ".join(
        f"contains({json_text}, r'{substring}')" for substring in (*substrings, "\\u00")
    )
    return f"({predicate})"
