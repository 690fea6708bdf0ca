"""Read and write CSV without losing text or silently turning unparseable values into nulls.

Dialect: header row, comma delimiter, quotes doubled inside quoted fields, line breaks allowed in
quoted fields, no backslash escapes, and an empty field for null.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType, StructField, StructType

from wickline.functions.columns import evaluate_once
from wickline.functions.text import null_if_empty, read_as
from wickline.sources.versions import VersionedDirectory

Conversion = Callable[[Column, DataType], Column]

_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CORRUPT_RECORD_COLUMN = "miscounted_record"
_READ_OPTIONS = {
    **_DIALECT,
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_WRITE_OPTIONS = {
    **_DIALECT,
    "header": True,
    "lineSep": "\n",
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    # Cap the file size, because a multiline CSV file is not splittable and is read by one task.
    "maxRecordsPerFile": 1_000_000,
}

# A record consists of the fields up to the first unquoted line feed. Empty lines are skipped.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,\n]*+'
_RECORD_PATTERN = rf"(?!\r?(?:\n|\z)){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_RECORDS_PER_CHUNK = 1000


class CsvOutput(VersionedDirectory):
    """A table published as a directory of CSV files, each with a header row."""

    @property
    def path(self) -> str:
        """The directory containing the current version's files."""
        return self.folder.child(self._chain()[0].name)

    def replace(self, df: DataFrame) -> None:
        """Publish ``df`` as a new version that replaces the previous output."""
        self._publish(df.write.options(**_WRITE_OPTIONS).csv, self.version + 1, since=0)

    def records(self, schema: StructType) -> DataFrame:
        """Read the current version's records, accepting any value Spark can write (e.g. year 50000)."""
        return read_csv(
            self.spark,
            self.path,
            schema,
            convert=lambda text, data_type: text.try_cast(data_type),
        )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    multi_line: bool = True,
    convert: Conversion = read_as,
) -> DataFrame:
    """Read CSV files into typed records (see :func:`_cast_records`); ``file_id`` is the file path.

    Pass ``multi_line=False`` for large files without quoted line breaks, so Spark can split them.
    """
    # An explicit lineSep stops the reader from rewriting carriage returns inside quotes.
    line_options = {"multiLine": multi_line, "lineSep": "\n"}
    reader = spark.read.schema(_as_text(schema)).options(
        header=True, **_READ_OPTIONS, **line_options
    )
    raw_records = reader.csv(path).select(
        F.col("_metadata.file_path").alias("file_id"), "*"
    )
    last_column = schema.names[-1]
    trimmed = raw_records.withColumn(
        last_column, null_if_empty(_strip_carriage_return(last_column))
    )
    record_text = F.to_csv(F.struct(*schema.names), _DIALECT)
    records = trimmed.withColumn(
        "record", F.coalesce(_CORRUPT_RECORD_COLUMN, record_text)
    )
    is_empty_line = F.coalesce(
        F.col(_CORRUPT_RECORD_COLUMN).rlike(r"\A[\r\n]*\z"), F.lit(False)
    )
    return _cast_records(records.where(~is_empty_line), schema, convert)


def parse_csv_texts(files: DataFrame, schema: StructType) -> DataFrame:
    """Parse whole CSV files in the ``csv_text`` column into typed records (see :func:`_cast_records`).

    Splitting a file into records is cheap compared with casting them, so the records are
    repartitioned after the split to spread a large file across tasks.
    """
    record_texts = F.regexp_extract_all("csv_text", F.lit(_RECORD_PATTERN), 0)
    records = (
        files.select("file_id", F.posexplode(record_texts).alias("record_no", "record"))
        .where(F.col("record_no") > 0)
        .repartition("file_id", F.floor(F.col("record_no") / _RECORDS_PER_CHUNK))
        .select("file_id", _strip_carriage_return("record").alias("record"))
    )
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), "record"), F.lit(f",({_FIELD_PATTERN})")
    )
    columns = {
        name: _unquote(F.get("fields", index))
        for index, name in enumerate(schema.names)
    }
    columns[_CORRUPT_RECORD_COLUMN] = F.when(
        F.size("fields") != len(schema), F.col("record")
    )
    parsed = records.withColumn("fields", evaluate_once(fields)).withColumns(columns)
    return _cast_records(parsed, schema, read_as)


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return the successfully parsed records, with only the table's columns."""
    return records.where(F.col("reason").isNull()).drop("file_id", "record", "reason")


def get_records_or_fail(records: DataFrame) -> DataFrame:
    """Return all records with only the table's columns. Evaluating an invalid record fails the job."""
    error = F.raise_error(F.concat_ws(": ", "file_id", "reason", "record"))
    validated = records.where(F.when(F.col("reason").isNull(), True).otherwise(error))
    return validated.drop("file_id", "record", "reason")


def get_invalid_records(records: DataFrame) -> DataFrame:
    """Return the ``file_id``, ``record`` text and ``reason`` of each record that failed to parse."""
    return records.where(F.col("reason").isNotNull()).select(
        "file_id", "record", "reason"
    )


def _as_text(schema: StructType) -> StructType:
    return StructType(
        [
            StructField(name, StringType())
            for name in [*schema.names, _CORRUPT_RECORD_COLUMN]
        ]
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(~field.isin("", '""'), F.when(is_quoted, unquoted).otherwise(field))


def _strip_carriage_return(column: str) -> Column:
    return F.regexp_replace(column, r"\r\z", "")


def _cast_records(
    records: DataFrame, schema: StructType, convert: Conversion
) -> DataFrame:
    """Cast string fields to their declared types and add a ``reason``, which is null if valid.

    Otherwise it is ``wrong_field_count``, or ``unreadable_<column>`` for the first non-empty field
    that fails to cast. ``NaN`` is accepted as a number and converted to null.
    """
    values = F.struct(
        *(convert(F.col(f.name), f.dataType).alias(f.name) for f in schema)
    )
    converted = records.withColumn("value", evaluate_once(values))

    reason = F.when(F.col(_CORRUPT_RECORD_COLUMN).isNotNull(), "wrong_field_count")
    columns = []
    for field in schema:
        value = F.col(f"value.{field.name}")
        cast_failed = F.col(field.name).isNotNull() & value.isNull()
        reason = reason.when(cast_failed, f"unreadable_{field.name}")
        if field.dataType == DoubleType():
            value = F.when(~F.isnan(value), value)
        columns.append(value.alias(field.name))
    validated = converted.select("file_id", "record", reason.alias("reason"), *columns)
    return validated.withColumn(
        "record", F.when(F.col("reason").isNotNull(), F.col("record"))
    )
