"""Column expressions that parse the data lines of a SQL dump, such as::

    INSERT INTO `category` VALUES (1,'a),(b',5),(2,'L\\'été',NULL),(3,0xC3A9,1.2e-05);

Lines can be megabytes long, so all patterns use possessive quantifiers to match in linear time without deep recursion.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STATEMENT_START = "^INSERT INTO `[^`]++` VALUES "
_STRING_LITERAL = r"'[^'\\]*+(?:(?:\\(?s:.)|'')[^'\\]*+)*+'"
_HEX = r"0x(?:\p{XDigit}{2})++"
_NUMBER = r"-?+\d++(?:\.\d++)?+(?:[eE][-+]?\d++)?+"
_VALUE = f"(?>{_STRING_LITERAL}|{_HEX}|{_NUMBER}|NULL)"
_TUPLE = rf"\({_VALUE}(?:,{_VALUE})*+\)"
_NEXT_FIELD = rf"(?:{_STATEMENT_START}|\G)[(),]++({_STRING_LITERAL}|[^,);]++)"
_DATE_OR_TIME = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\z"
)

# Escape sequences in string literals. A backslash before any other character yields that character.
_ESCAPES = {r"\0": "\0", r"\n": "\n", r"\r": "\r", r"\t": "\t", r"\Z": "\x1a"}

# Decode lines with a single-byte charset to preserve bytes that are not valid UTF-8. This also
# leaves code points from U+0100 upward free to use as placeholders.
_BYTE_CHARSET = "ISO-8859-1"
_BACKSLASH_PLACEHOLDER = "\u0100"


def is_data_line(line: Column) -> Column:
    return line.startswith("INSERT")


def profile_line(line: Column) -> Column:
    """Generate the columns ``width``, ``n_tuples`` and ``fault`` for a data line, or nulls for any other line.

    ``fault`` is null if the line is well-formed and every tuple has ``width`` values. Otherwise it is
    ``cut_short``, ``wrong_field_count`` or ``malformed``, and both counts are null.
    """

    def profile_with_width(width: Column) -> Column:
        # Replace each tuple of the expected width with one marker. Only a match at the end of the line consumes the ";".
        tuple_pattern = (
            rf"(?:{_STATEMENT_START}|\G,)\({_VALUE}(?:,{_VALUE}){{%d}}+\)(?:;\z)?+"
        )
        markers = F.regexp_replace(
            line,
            F.format_string(tuple_pattern, F.greatest(width - 1, F.lit(0))),
            F.lit("|"),
        )
        return _let(
            markers, lambda marked_line: _build_line_profile(line, width, marked_line)
        )

    first_tuple = F.regexp_extract(line, _STATEMENT_START + _TUPLE, 0)
    profile = _let(F.regexp_count(first_tuple, F.lit(_NEXT_FIELD)), profile_with_width)
    # Use a generator so the line is scanned once, however often downstream filters reference the profile.
    return F.inline_outer(F.when(is_data_line(line), F.array(profile)))


def extract_fields(line: Column) -> Column:
    """Extract the raw fields of all tuples in a well-formed data line into one array, for :func:`cast_field`."""
    return F.regexp_extract_all(
        F.decode(line.cast("binary"), _BYTE_CHARSET), F.lit(_NEXT_FIELD), 1
    )


def extract_validated_fields(line: Column, width: int) -> Column:
    """Generate a data line's ``values`` if every tuple has ``width`` fields, or its ``fault`` otherwise.

    Each tuple is validated and split in one match, whereas :func:`profile_line` and :func:`extract_fields` each
    take a pass. The line must not contain a line feed, which is used as the field delimiter.
    """
    tuple_pattern = (
        rf"(?:{_STATEMENT_START}|\G,)\({','.join([f'({_VALUE})'] * width)}\)(?:;\z)?+"
    )
    replacement = "".join(f"${group}\n" for group in range(1, width + 1))

    def build_parse_result(delimited: Column) -> Column:
        is_valid = line.endswith(";") & delimited.endswith("\n")
        values = F.split(F.btrim(delimited, F.lit("\n")), "\n")
        return F.struct(
            F.when(is_valid, values).alias("values"),
            F.when(~is_valid, _classify_parse_error(line)).alias("fault"),
        )

    delimited = F.regexp_replace(
        F.decode(line.cast("binary"), _BYTE_CHARSET), tuple_pattern, replacement
    )
    return F.inline(F.array(_let(delimited, build_parse_result)))


def cast_field(field: Column, data_type: str) -> Column:
    """Cast a raw field to ``data_type``. Unquoted ``NULL`` and values that cannot be cast become null."""
    if data_type == "binary":
        return _field_to_bytes(field)
    if data_type == "string":
        return F.try_validate_utf8(_field_to_bytes(field).cast("string"))
    unquoted = F.when(field.startswith("'"), _strip_quotes(field)).when(
        field != "NULL", field
    )
    if data_type in ("date", "timestamp_ntz"):
        unquoted = F.when(unquoted.rlike(_DATE_OR_TIME), unquoted)
    return unquoted.try_cast(data_type)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _build_line_profile(line: Column, width: Column, marked_line: Column) -> Column:
    is_valid = line.endswith(";") & ~marked_line.endswith(";")
    counts = F.when(is_valid, width).alias("width"), F.when(
        is_valid, F.octet_length(marked_line)
    ).alias("n_tuples")
    return F.struct(
        *counts, F.when(~is_valid, _classify_parse_error(line)).alias("fault")
    )


def _classify_parse_error(line: Column) -> Column:
    return (
        F.when(
            line.rlike(rf"{_STATEMENT_START}{_TUPLE}(?:,{_TUPLE})*+;\z"),
            "wrong_field_count",
        )
        .when(line.rlike(rf"^(?:[^';]++|{_STRING_LITERAL}|;(?!\z))*+;\z"), "malformed")
        .otherwise("cut_short")
    )


def _strip_quotes(field: Column) -> Column:
    return F.substr(field.cast("binary"), F.lit(2), F.octet_length(field) - 2).cast(
        "string"
    )


def _field_to_bytes(field: Column) -> Column:
    unquoted = _strip_quotes(field)
    # Inlining this rare branch for every text column would make the generated method too large for the JVM to compile.
    text = F.when(
        field.contains("\\") | field.contains("''"), _let(unquoted, _unescape)
    ).otherwise(unquoted)
    return (
        F.when(field.startswith("'"), F.encode(text, _BYTE_CHARSET))
        .when(field.startswith("0x"), F.unhex(F.substr(field, F.lit(3))))
        .when(field != "NULL", field.cast("binary"))
    )


def _unescape(text: Column) -> Column:
    # Replace escaped backslashes with a placeholder first, so every remaining backslash starts an escape sequence.
    for escape, character in {"\\\\": _BACKSLASH_PLACEHOLDER, **_ESCAPES}.items():
        text = F.replace(text, F.lit(escape), F.lit(character))
    text = F.regexp_replace(text, r"(?s)\\(.)|'(')", "$1$2")
    return F.replace(text, F.lit(_BACKSLASH_PLACEHOLDER), F.lit("\\"))
