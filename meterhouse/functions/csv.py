"""Strict CSV field parsing.

Spark's CSV reader and casts are lenient: they accept unterminated quotes, skip empty lines and
parse date-only strings as timestamps. The loader must reject all of these, so each value is
validated against its format before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    is_valid_utf8,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    TimestampNTZType,
    VarcharType,
)

# An RFC 4180 field, quoted or unquoted. Possessive quantifiers keep matching linear on long lines.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'

_INTEGER = r"[+-]?\d++"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_FORMATS = {
    ShortType: _INTEGER,
    IntegerType: _INTEGER,
    LongType: _INTEGER,
    DecimalType: _INTEGER + r"(?:\.\d++)?(?:[eE][+-]?\d++)?",
    DateType: _DATE,
    TimestampNTZType: _DATE + r" \d\d:\d\d:\d\d(?:\.\d{1,6})?",
    BooleanType: r"(?i:true|false|t|f|yes|no|y|n|1|0)",
}


def split_record(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null unless it is one valid UTF-8 record."""
    has_special_chars = line.contains('"') | line.contains("\r") | line.contains("\n")
    terminated = concat(line, lit(","))
    fields = regexp_extract_all(terminated, lit(f"({_FIELD}),"), 1)
    return (
        when(~is_valid_utf8(line), None)
        .when(~has_special_chars, split(line, ","))
        .when(terminated.rlike(rf"^(?:{_FIELD},)++\z"), fields)
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def typed_value(text: Column, dtype: DataType) -> Column:
    """Parse a field as ``dtype``, returning null if it is empty, malformed or too large for the type.

    Strings are preserved as is. Other types may have leading and trailing spaces.
    """
    if isinstance(dtype, VarcharType):
        return when(length(text).between(1, dtype.length), text)
    value = text.try_cast(dtype)
    if isinstance(dtype, DecimalType):
        # Rescaling 1e-99999999 exactly would take hours, and 0e99 would count as an overflow.
        value = when(text.try_cast("double") == 0, lit(0).cast(dtype)).otherwise(value)
    return when(text.rlike(rf"^ *+{_FORMATS[type(dtype)]} *+\z"), value)
