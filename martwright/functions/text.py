"""String cleaning and strict parsing. Parsers return null for invalid input and never raise."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    create_map,
    from_json,
    get,
    json_array_length,
    lit,
    nullif,
    translate,
    try_element_at,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from martwright.functions.columns import ColumnOrName, as_column

ISO_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_TIMESTAMP = ISO_DATE + " [0-9]{2}:[0-9]{2}:[0-9]{2}"

_CORRUPT_RECORD_COLUMN = "_malformed"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def strip_to_null(text: ColumnOrName, characters: str = " ") -> Column:
    """Trim leading and trailing ``characters``, returning null if the result is empty."""
    return nullif(btrim(text, lit(characters)), lit(""))


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def parse_as(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    """Cast text only if it matches ``pattern``. A plain cast would also accept padding, exponents, etc."""
    return when(matches(text, pattern), as_column(text).try_cast(data_type))


def recode(text: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Look up each value in ``mapping``, returning null for unmapped values."""
    entries = [lit(item) for entry in mapping.items() for item in entry]
    return try_element_at(create_map(*entries), as_column(text))


def parse_json_object(text: ColumnOrName, schema: StructType) -> Column:
    """Parse JSON into a struct, returning null unless the text is a single object that conforms to ``schema``."""
    text = as_column(text)
    parsed = from_json(
        text,
        StructType([*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]),
        _STRICT_JSON_OPTIONS,
    )
    # Bind the struct to a lambda variable so it can be validated and returned without parsing twice.
    valid_record = get(
        F.filter(array(parsed), lambda record: record[_CORRUPT_RECORD_COLUMN].isNull()),
        0,
    )
    return when(_is_single_json_value(text), valid_record)


def _is_single_json_value(text: Column) -> Column:
    """Check that the text is exactly one JSON value.

    Spark stops parsing after the first value, so the text is wrapped in an array to detect trailing content.
    A second check with an extra element catches input that closes the wrapper array itself.
    """

    def wrapped_array_length(suffix: str) -> Column:
        return json_array_length(concat(lit("["), text, lit(suffix)))

    return (wrapped_array_length("]") == 1) & (
        ~text.contains("]") | (wrapped_array_length(",0]") == 2)
    )
