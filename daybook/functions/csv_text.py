"""Column expressions for parsing and validating the CSV text of a sales file.

Each record is one line. A field that starts with a double quote must end with one, and embedded
quotes are escaped by doubling; quotes anywhere else are literal. Spark's CSV reader silently
repairs malformed quoting, cannot distinguish too few fields from too many and provides no line
numbers. The data quality checks and the first-line-wins rule need all of that information.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, get, ltrim, when

from daybook.functions.literals import sql_list
from daybook.rules import NULL_TOKENS
from daybook.schema import SALES_COLUMNS

BYTE_ORDER_MARK = "\ufeff"
EXPECTED_HEADER = f"array({sql_list(SALES_COLUMNS)})"

# Reasons a file can fail to parse, most severe first.
PARSE_ERRORS = ("no_header", "bad_encoding", "bad_quotes", "too_many_fields")

# Possessive quantifiers keep matching linear and avoid stack overflows on long input.
_FIELD = r'(?>"[^"\r\n]*+(?:""[^"\r\n]*+)*+"|(?!")[^,\r\n]*)'
_LINE_END = r"(?:[\r\n]++|\z)"
_NUMBER = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"

_UNQUOTED = """
    if(startswith(field, '"'),
       replace(substring(field, 2, length(field) - 2), r'""', '"'),
       field)"""


def strip_byte_order_mark(text: str) -> Column:
    return expr(
        f"if(startswith({text}, '{BYTE_ORDER_MARK}'), substring({text}, 2), {text})"
    )


def non_blank_lines(text: str) -> Column:
    """Split text on LF, CRLF or CR, dropping lines that are empty or contain only spaces."""
    return expr(
        rf"filter(split(replace({text}, '\r', '\n'), '\n'), line -> ltrim(line) <> '')"
    )


def first_non_blank_line(text: str) -> Column:
    """Return the first of `non_blank_lines`, or null. Splits only if the first line is blank."""
    first_line = expr(rf"substring_index(substring_index({text}, '\n', 1), '\r', 1)")
    return when(ltrim(first_line) != "", first_line).otherwise(
        get(non_blank_lines(text), 0)
    )


def parse_header(line: str) -> Column:
    """Parse a header line with valid quoting into unquoted, trimmed column names."""
    return expr(f"transform({_fields(line)}, field -> trim({_UNQUOTED}))")


def parse_record(line: str) -> Column:
    """Parse a line with valid quoting into unquoted fields, converting null tokens to null."""
    null_literals = sql_list([*NULL_TOKENS, *[f'"{token}"' for token in NULL_TOKENS]])
    value = f"if(field IN ({null_literals}), NULL, {_UNQUOTED})"
    return expr(f"transform({_fields(line)}, field -> {value})")


def _fields(line: str) -> str:
    return rf"""if(contains({line}, '"'),
                   regexp_extract_all(concat({line}, ','), r'\G({_FIELD}),', 1),
                   split({line}, ','))"""


def fault_code(text: str, header: str) -> Column:
    """Return the text's parse error as an index into `PARSE_ERRORS`, or null if it is valid.

    Valid text needs a single regex match, which allows each line at most as many fields as
    `header`. The header has zero fields if its first field has malformed quoting.
    """
    max_commas = f"string(greatest(size({header}) - 1, 0))"
    prefix = rf"\A(?:{_FIELD}(?:,{_FIELD})"
    suffix = rf"+{_LINE_END})*+\z"
    return expr(f"""
        CASE WHEN {header} IS NULL THEN {PARSE_ERRORS.index("no_header")}
             WHEN NOT is_valid_utf8({text}) THEN {PARSE_ERRORS.index("bad_encoding")}
             WHEN {text} RLIKE concat(r'{prefix}{{0,', {max_commas}, r'}}{suffix}') THEN NULL
             WHEN {text} RLIKE r'{prefix}*{suffix}' THEN {PARSE_ERRORS.index("too_many_fields")}
             ELSE {PARSE_ERRORS.index("bad_quotes")}
        END""")


def most_severe_error(error_code: str) -> Column:
    """Aggregate error codes to the name of the most severe error, or null if there is none."""
    return expr(f"get(array({sql_list(PARSE_ERRORS)}), min({error_code}))")


def match_positions_by_name(header: str) -> Column:
    """Return each expected column's first position in the header (1-based), or 0 if missing."""
    return expr(
        f"transform({EXPECTED_HEADER}, name -> int(array_position({header}, name)))"
    )


def find_unmatched_positions(header: str, matched_positions: str) -> Column:
    """Return the positions of header names not matched to an expected column, left to right."""
    positions = (
        f"transform({header}, (name, place) -> if(name IS NULL, NULL, place + 1))"
    )
    return expr(f"array_except(array_compact({positions}), {matched_positions})")


def fill_missing_positions(matched_positions: str, unmatched_positions: str) -> Column:
    """Assign the next unmatched position to each expected column missing from the header."""
    return expr(
        f"""
        transform({matched_positions}, (position, index) -> if(
            position > 0,
            position,
            get({unmatched_positions}, index - size(array_remove(slice({matched_positions}, 1, index), 0)))))"""
    )


def parse_number(text: str) -> Column:
    """Parse decimal or scientific notation as a double; return null for anything else.

    A bare cast would also accept `1d`, `0x1p3` and `Infinity`. Overflow yields infinity.
    """
    return expr(
        f"CASE WHEN {text} RLIKE r'{_NUMBER}' THEN try_cast({text} AS double) END"
    )


def parse_integer(text: str) -> Column:
    """Parse a number as an int; return null if it has any fractional part or is out of range.

    The check uses the digits, since a double would round `2.99999999999999999` to 3: the exponent
    plus the number of trailing zeros must be at least the number of decimal places.
    """
    digits = f"regexp_replace({text}, '[eE].*|[^0-9]', '')"
    significant_digits = f"trim(TRAILING '0' FROM {digits})"
    exponent = f"coalesce(try_cast(regexp_extract({text}, '[eE](.*)') AS double), 0)"
    decimal_places = f"length(regexp_extract({text}, '[.]([0-9]*)'))"
    return expr(rf"""
        CASE WHEN {text} RLIKE r'^\d++\z' THEN try_cast({text} AS int)
             WHEN {text} NOT RLIKE r'{_NUMBER}' THEN NULL
             WHEN {significant_digits} = '' THEN 0
             WHEN {exponent} + length({digits}) - length({significant_digits}) >= {decimal_places}
                 THEN try_cast(try_cast({text} AS double) AS int)
        END""")
