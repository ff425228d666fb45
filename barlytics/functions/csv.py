"""SQL expressions for parsing CSV lines into fields and numbers.

Spark's CSV reader maps columns by position across all files and cannot report which line it rejected or why. Bar files
have varying schemas and need line-level errors, so they are read as text and parsed with these expressions. The
functions take and return SQL strings: they are repeated for every column, and Spark builds them much faster from SQL.
"""

# Field values treated as null, whether quoted or not.
MISSING_VALUES = ("", "NA", "N/A", "NaN", "nan", "null", "NULL")

CSV_FIELD_PATTERN = r',(?:"((?:[^"]++|"")*+)"(?=,|\z)|([^,]*+))'
DECIMAL_PATTERN = (
    r"^\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
)
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def strip_byte_order_mark(text: str) -> str:
    """Remove the leading byte order mark (BOM), if present."""
    return f"if(startswith({text}, '{BYTE_ORDER_MARK}'), substr({text}, 2), {text})"


def strip_line_end(line: str) -> str:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return f"if(endswith({line}, chr(13)), trim(TRAILING chr(13) FROM {line}), {line})"


def split_fields(line: str) -> str:
    """Split a line into fields, removing enclosing quotes and unescaping doubled quotes.

    Fields never contain newlines, so a newline is a safe temporary delimiter for lines with quotes.
    """
    delimited = f"substr(regexp_replace(',' || {line}, r'{CSV_FIELD_PATTERN}', chr(10) || '$1$2'), 2)"
    return f"""if(contains({line}, '"'), split(replace({delimited}, '""', '"'), chr(10)), split({line}, ','))"""


def parse_header(header_line: str) -> str:
    """Parse a header line into an array of column names. An empty line yields an empty array."""
    return f"if({header_line} = '', array(), {split_fields(header_line)})"


def null_if_missing(field: str) -> str:
    """Replace ``MISSING_VALUES`` with null. The length check skips the comparison for most fields."""
    max_length = max(map(len, MISSING_VALUES))
    return f"if(octet_length({field}) <= {max_length} AND {field} IN {MISSING_VALUES}, NULL, {field})"


def parse_price(field: str) -> str:
    """Parse a decimal number, or return null. A plain cast would also accept ``inf``, ``1d`` and hexadecimals."""
    return f"if({field} RLIKE r'{DECIMAL_PATTERN}', try_cast({field} AS double), NULL)"


def parse_volume(field: str) -> str:
    """Parse a 64-bit integer, or return null."""
    return f"try_cast({field} AS bigint)"


def is_invalid_number(field: str, parsed_value: str) -> str:
    """Check whether a field is non-null but its ``parsed_value`` is null or has overflowed."""
    return f"({field} IS NOT NULL AND (abs(double({parsed_value})) < double('infinity')) IS NOT TRUE)"
