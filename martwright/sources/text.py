"""Read CSV and JSON Lines against a declared schema, separating malformed records as rejects.

Spark's built-in readers are lenient: they trim, round, and accept many number and timestamp formats.
These readers accept a record only if every field strictly matches its declared type. Non-nullable
fields are required, and ``pattern`` in a field's metadata overrides the default regex for its type.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    struct,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from martwright.functions.columns import columns_except
from martwright.functions.text import (
    ISO_DATE,
    ISO_TIMESTAMP,
    matches,
    parse_as,
    parse_json_object,
)
from martwright.operators.load import ValidationResult
from martwright.sources.parquet import read_parquet
from martwright.storage.scratch import materialize

RAW_RECORD = "raw_record"

_CSV_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIME_TYPES = (DateType, TimestampNTZType, TimestampType)


def read_source(
    spark: SparkSession, path: str, fmt: str, schema: StructType
) -> ValidationResult:
    """Read ``parquet``, ``csv`` or ``json`` files. Both valid and rejected rows include ``file_name``."""
    records = read_records(spark, path, fmt, schema)
    return _split_rejects(records if fmt == "parquet" else materialize(records), schema)


def read_records(
    spark: SparkSession, path: str, fmt: str, schema: StructType
) -> DataFrame:
    """Read valid and rejected rows in one pass, without a scratch table. ``raw_record`` is set only for rejects."""
    file_name = col("_metadata.file_name")
    if fmt == "parquet":
        null_raw_record = lit(None).cast("string").alias(RAW_RECORD)
        return read_parquet(spark, path, schema).select(
            file_name, null_raw_record, *schema.names
        )
    if fmt not in ("csv", "json"):
        raise ValueError(f"Unknown format {fmt!r}; expected parquet, csv or json.")
    parse = _parse_csv_records if fmt == "csv" else _parse_json_records
    return parse(spark.read.text(path).select(file_name, "value"), "value", schema)


def write_extract(df: DataFrame, path: str, fmt: str) -> StructType:
    """Write ``df`` to a new directory and return the schema for reading it back with ``read_source``.

    The CSV reader does not support multiline values or empty strings, so use JSON or Parquet for free text.
    """
    timestamp_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, TimestampNTZType | TimestampType)
    ]
    output_df = (
        df
        if fmt == "parquet"
        else df.withColumns(
            {name: col(name).cast("string") for name in timestamp_columns}
        )
    )
    output_df.write.save(path, fmt, **(_CSV_WRITE_OPTIONS if fmt == "csv" else {}))
    timestamp_metadata = {"pattern": ISO_TIMESTAMP + r"(\.[0-9]{1,6})?"}
    return StructType(
        [
            StructField(
                f.name,
                f.dataType,
                metadata=timestamp_metadata if f.name in timestamp_columns else None,
            )
            for f in df.schema
        ]
    )


def parse_csv_lines(
    lines: DataFrame, text: str, schema: StructType
) -> ValidationResult:
    """Parse one CSV record per row. Empty lines, lines starting with # and the header are skipped.

    Fields may be enclosed in double quotes, with embedded quotes escaped by doubling. Empty fields are null.
    """
    return _split_rejects(materialize(_parse_csv_records(lines, text, schema)), schema)


def parse_json_lines(
    lines: DataFrame, text: str, schema: StructType
) -> ValidationResult:
    """Parse one JSON object per row. Blank lines are skipped and undeclared fields ignored."""
    return _split_rejects(materialize(_parse_json_records(lines, text, schema)), schema)


def _parse_csv_records(lines: DataFrame, text: str, schema: StructType) -> DataFrame:
    line = col(text)
    records = lines.where(
        (line != "") & ~line.startswith("#") & (line != ",".join(schema.names))
    )
    is_well_formed = matches(line, ",".join([_CSV_FIELD_PATTERN] * len(schema)))
    tokens = regexp_extract_all(concat(line, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),"))
    tokenized = records.withColumn("_fields", when(is_well_formed, tokens))
    fields = struct(
        *(
            _unquote(col("_fields")[i]).alias(name)
            for i, name in enumerate(schema.names)
        )
    )
    return _cast_fields(
        tokenized.withColumn("_fields", when(col("_fields").isNotNull(), fields)),
        text,
        schema,
    )


def _parse_json_records(lines: DataFrame, text: str, schema: StructType) -> DataFrame:
    records = lines.where(~matches(text, "[ \t]*"))
    json_fields = [
        StructField(
            field.name,
            StringType() if isinstance(field.dataType, _TIME_TYPES) else field.dataType,
        )
        for field in schema
    ]
    return _cast_fields(
        records.withColumn("_fields", parse_json_object(text, StructType(json_fields))),
        text,
        schema,
    )


def _cast_fields(records: DataFrame, text: str, schema: StructType) -> DataFrame:
    """Cast the ``_fields`` struct (null for malformed records) to ``schema``, keeping the raw text of rejects."""
    raw_schema = records.schema["_fields"].dataType
    typed_columns = []
    checks = [col("_fields").isNotNull()]
    for field in schema:
        raw_value = col("_fields")[field.name]
        is_string = isinstance(raw_schema[field.name].dataType, StringType)
        typed_columns.append(
            (_parse_field(raw_value, field) if is_string else raw_value).alias(
                field.name
            )
        )
        is_not_null = col(field.name).isNotNull()
        checks.append(
            is_not_null | raw_value.isNull() if field.nullable else is_not_null
        )
    passthrough_columns = columns_except(records, [text, "_fields"])
    return (
        records.select(
            *passthrough_columns, col(text).alias(RAW_RECORD), "_fields", *typed_columns
        )
        .withColumn(RAW_RECORD, when(~reduce(and_, checks), col(RAW_RECORD)))
        .drop("_fields")
    )


def _split_rejects(records: DataFrame, schema: StructType) -> ValidationResult:
    is_valid = col(RAW_RECORD).isNull()
    return ValidationResult(
        records.where(is_valid).drop(RAW_RECORD),
        records.where(~is_valid).drop(*schema.names),
    )


def _unquote(token: Column) -> Column:
    unquoted = replace(token.substr(lit(2), length(token) - 2), lit('""'), lit('"'))
    return nullif(when(token.startswith('"'), unquoted).otherwise(token), lit(""))


def _parse_field(text: Column, field: StructField) -> Column:
    pattern = field.metadata.get("pattern") or _get_type_pattern(field.dataType)
    return parse_as(text, pattern, field.dataType.simpleString()) if pattern else text


def _get_type_pattern(data_type: DataType) -> str | None:
    match data_type:
        case StringType():
            return None
        case BooleanType():
            return "true|false"
        case IntegralType() | DecimalType(scale=0):
            return "-?[0-9]+"
        case DecimalType(precision=precision, scale=scale):
            return rf"-?[0-9]{{1,{max(precision - scale, 1)}}}(\.[0-9]{{1,{scale}}})?"
        case FloatType() | DoubleType():
            return r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?"
        case DateType():
            return ISO_DATE
        case TimestampNTZType() | TimestampType():
            return ISO_TIMESTAMP
    raise ValueError(f"A text field cannot hold the type {data_type.simpleString()}.")
