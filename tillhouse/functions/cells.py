"""Parse raw CSV records into typed values.

Spark's casts are more lenient than the feeds allow (`yes` is a boolean, `2024` a date, `1d` a double),
so each parser validates the input format and returns null for anything that does not match.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings treated as null, whether or not they are quoted.
NULL_MARKERS = ("", "NA", "N/A", "NULL", "null", "NaN", "None")

# Possessive quantifiers keep the match iterative, so long fields cannot overflow the JVM stack.
_QUOTED_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_PATTERN = rf",({_QUOTED_PATTERN}|[^,]*+)"
_QUOTED_NAME_PATTERN = rf'(?<![^,])(?:"([^",]*+)"(?![^,])|{_QUOTED_PATTERN})'
_NUMBER_PATTERN = r"\A *[+-]?([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))? *\z"
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_BOOLEAN_PATTERN = r"(?i)\A *(?:true|false) *\z"
_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T]|\z)"


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(record: Column) -> Column:
    """Split a CSV record or header into unquoted fields. Input without quotes skips the field regex."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def plain_header(header: Column) -> Column:
    """Unquote a header and blank any names that require quoting, so every comma is a delimiter."""
    return F.when(
        header.contains('"'), F.regexp_replace(header, _QUOTED_NAME_PATTERN, "$1")
    ).otherwise(header)


def has_value(text: Column) -> Column:
    """Return true if the text is neither null nor a null marker; otherwise false or null."""
    exceeds_marker_length = F.octet_length(text) > max(map(len, NULL_MARKERS))
    return exceeds_marker_length | (
        F.find_in_set(text, F.lit(",".join(NULL_MARKERS))) == 0
    )


def read_string(text: Column) -> Column:
    """Return the text untrimmed, or null if it is a null marker."""
    return F.when(has_value(text), text)


def read_double(text: Column) -> Column:
    """Parse a double from digits with an optional sign, fraction and exponent."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def read_bigint(text: Column) -> Column:
    """Parse a 64-bit integer. Accepts `46.0`, `046` and `4.6e1`, but not `46.5`."""
    integer_part, fraction, exponent = (
        F.regexp_extract(text, _NUMBER_PATTERN, group) for group in (1, 2, 3)
    )
    last_nonzero_pos = F.length(F.rtrim(F.concat(integer_part, fraction), F.lit("0")))
    decimal_point_pos = F.length(integer_part) + F.coalesce(
        exponent.try_cast("double"), F.lit(0)
    )
    return (
        F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
        .when(~text.rlike(_NUMBER_PATTERN), None)
        .when(last_nonzero_pos == 0, 0)
        .when(
            last_nonzero_pos <= decimal_point_pos,
            text.try_cast("decimal(38,0)").try_cast("bigint"),
        )
    )


def read_boolean(text: Column) -> Column:
    """Parse `true` or `false`, ignoring case."""
    return F.when(text.rlike(_BOOLEAN_PATTERN), text.try_cast("boolean"))


def read_date(text: Column) -> Column:
    """Parse a valid yyyy-MM-dd date, ignoring any time component after a space or `T`."""
    return F.when(
        text.rlike(_DATE_PATTERN), F.substring(F.ltrim(text), 1, 10).try_cast("date")
    )


CELL_READERS = {
    "string": read_string,
    "bigint": read_bigint,
    "double": read_double,
    "boolean": read_boolean,
    "date": read_date,
}
