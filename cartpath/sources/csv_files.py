"""Lossless reading and writing of CSV files with a header."""

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cartpath.functions.columns import first_match, zero_if_null
from cartpath.functions.csv_text import split_csv_line, has_unbalanced_quotes
from cartpath.plans.ordered import with_global_row_number
from cartpath.plans.scratch import materialize
from cartpath.schemas import TEXT

# Spark's defaults trim strings, backslash-escape quotes and truncate timestamps to milliseconds.
_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

_CORRUPT_RECORD_COLUMN = "_malformed_record"

# An empty field is null and a quoted empty field is an empty string. Spark distinguishes them only
# if nullValue is set to something else, here two code points Unicode reserves as non-characters.
# It detects records with the wrong number of fields only if column pruning is disabled.
_READ_OPTIONS = {
    "escape": '"',
    "enforceSchema": "false",
    "nullValue": "\ufffe\uffff",
    "columnPruning": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for CSV files with headers that :func:`read_export` can read back."""
    return df.write.format("csv").options(**_WRITE_OPTIONS)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`csv_writer`; each file is written and read by a single task."""
    reader = spark.read.options(
        **_READ_OPTIONS, header=True, multiLine=True, lineSep="\n"
    )
    raw_df = reader.schema(_build_string_schema(schema.names)).csv(path)
    return raw_df.select(*(F.col(field.name).cast(field.dataType) for field in schema))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    optional: tuple[str, ...] = (),
    multiline: bool = False,
) -> DataFrame:
    """Read the schema's columns by header name, in any order, and cast them to their types.

    Records may end in LF or CRLF, and blank lines are skipped. A wrong field count or an unparsable
    value raises an error. So does a missing column, unless it is ``optional``, in which case it is
    omitted. ``multiline`` allows line breaks inside quotes, at the cost of a materialized copy and
    a shuffle. In both modes, large files are split across tasks.
    """
    raw_df = _read_fields(spark, path, multiline, mode="FAILFAST")
    fields = _present_fields(raw_df, schema, optional, path)
    return raw_df.select(
        *(
            _get_raw_value(field).cast(field.dataType).alias(field.name)
            for field in fields
        )
    )


def check_csv(
    spark: SparkSession, path: str, schema: StructType, *, multiline: bool = False
) -> DataFrame:
    """Read like :func:`read_csv`, but return each malformed ``record`` with its ``reason``.

    Malformed records do not raise. Empty strings become null, quoted or not, since many tools
    quote every field.
    """
    raw_df = _read_fields(spark, path, multiline, mode="PERMISSIVE")
    fields = _present_fields(raw_df, schema, (), path)
    raw_values = {
        field.name: F.nullif(F.col(field.name), F.lit("")) for field in fields
    }
    parsed = {
        field.name: raw_values[field.name].try_cast(field.dataType) for field in fields
    }
    rules = [(F.col(_CORRUPT_RECORD_COLUMN).isNotNull(), "wrong number of fields")]
    rules += [
        (raw_values[c].isNotNull() & parsed[c].isNull(), f"unreadable {c}")
        for c in parsed
    ]
    reason = first_match(rules)
    record = F.coalesce(_CORRUPT_RECORD_COLUMN, F.to_json(F.struct(*schema.names)))
    return raw_df.select(
        *(value.alias(name) for name, value in parsed.items()),
        reason.alias("reason"),
        F.when(reason.isNotNull(), record).alias("record"),
    )


def _build_string_schema(names: list[str]) -> StructType:
    return StructType([StructField(name, TEXT) for name in names])


def _get_raw_value(field: StructField) -> Column:
    """Return a field's raw value, treating an empty string as null for non-string types."""
    return (
        F.col(field.name)
        if field.dataType == TEXT
        else F.nullif(F.col(field.name), F.lit(""))
    )


def _present_fields(
    df: DataFrame, schema: StructType, optional: tuple[str, ...], path: str
) -> list[StructField]:
    missing = [name for name in schema.names if name not in (*df.columns, *optional)]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    return [field for field in schema if field.name in df.columns]


def _read_fields(
    spark: SparkSession, path: str, multiline: bool, mode: str
) -> DataFrame:
    """Read every column as a string. All files must have the same header."""
    options = {**_READ_OPTIONS, "mode": mode}
    header = spark.read.options(**options, header=True).csv(path).columns
    schema = _build_string_schema(
        [*header, _CORRUPT_RECORD_COLUMN] if mode == "PERMISSIVE" else header
    )
    if not multiline:
        return spark.read.options(**options, header=True).schema(schema).csv(path)

    fields = F.from_csv("record", schema.toDDL(), {**options, "lineSep": "\n"})
    matches_header = F.array(*(fields[name] for name in header)) == F.lit(header)
    header_error = F.raise_error(f"the files in {path} have different headers")
    is_data = (
        F.when(~F.col("is_header"), True)
        .when(matches_header, False)
        .otherwise(header_error)
    )
    return (
        _read_multiline_records(spark, path)
        .where(is_data)
        .select(F.inline(F.array(fields)))
    )


def _read_multiline_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``record`` as a string, reassembling quoted fields that span multiple lines.

    A line starts inside a field if an odd number of preceding lines have unbalanced quotes. These
    are counted per file block, so no task has to read a whole file.
    """
    block_keys = ["file_path", "file_block_start"]
    quote_toggles = has_unbalanced_quotes("line").cast("long")
    lines = _materialize_lines(spark.read.text(path, lineSep="\n"), flips=quote_toggles)
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    prior_toggle_counts = (
        lines.groupBy(*block_keys)
        .agg(F.sum("flips").alias("flips"))
        .select(
            *block_keys,
            (F.sum("flips").over(file_window) - F.col("flips")).alias("carried"),
        )
        .where(F.col("carried") > 0)
    )
    block_window = Window.partitionBy(*block_keys).orderBy("within_block")
    annotated_lines = lines.join(prior_toggle_counts, block_keys, "left").withColumns(
        {
            "flips_before": zero_if_null("carried")
            + F.sum("flips").over(block_window)
            - F.col("flips"),
            "is_header": (F.col("file_block_start") == 0)
            & (F.row_number().over(block_window) == 1),
        }
    )
    is_complete_record = (F.col("flips") == 0) & (F.col("flips_before") % 2 == 0)
    fragments = F.sort_array(
        F.collect_list(F.struct("file_block_start", "within_block", "line"))
    )
    multiline_records = (
        annotated_lines.where(~is_complete_record)
        .groupBy("file_path", F.floor(F.col("flips_before") / 2))
        .agg(
            F.bool_or("is_header").alias("is_header"),
            F.array_join(fragments["line"], "\n").alias("line"),
        )
    )
    return (
        annotated_lines.where(is_complete_record)
        .select("is_header", "line")
        .union(multiline_records.select("is_header", "line"))
        .where(F.col("line").rlike(r"\S"))
        .select("is_header", F.rtrim("line", F.lit("\r")).alias("record"))
    )


def _read_text(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    text_df = spark.read.text(path, lineSep=line_sep)
    if text_df.isEmpty():
        raise FileNotFoundError(f"there is nothing to load in {path}")
    return text_df


def _add_line_positions(text_df: DataFrame) -> DataFrame:
    """Return each ``line`` with its file, its block and an ID that is consecutive in the block."""
    return text_df.select(
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("within_block"),
        F.col("value").alias("line"),
    )


def _materialize_lines(text_df: DataFrame, **derived_columns: Column) -> DataFrame:
    """Materialize lines with their positions so that they are stable across multiple passes.

    Spark sizes blocks by the number of cores, so a second scan may split the files differently
    if executors have been added or removed.
    """
    return materialize(_add_line_positions(text_df).withColumns(derived_columns))


def read_lines_with_headers(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as one row per ``line``; the files may have different columns.

    Each row has ``file_id`` (a hash of the path), ``file_name``, a 1-based ``line_no``, and the
    fields of the file's first line as ``header``. Lines end in LF or CRLF. They are counted per
    file block, so no task has to read a whole file.
    """
    lines = _materialize_lines(_read_text(spark, path, "\n"))
    block_keys = ["file_path", "file_block_start"]
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    blocks = (
        lines.groupBy(*block_keys)
        .agg(
            F.count("*").alias("lines"),
            F.max("within_block").alias("last"),
            F.min_by("line", "within_block").alias("opening"),
        )
        .select(
            *block_keys,
            (F.sum("lines").over(file_window) - F.col("last")).alias("shift"),
            split_csv_line(
                _strip_carriage_return(F.first("opening").over(file_window))
            ).alias("header"),
        )
    )
    return lines.join(materialize(blocks), block_keys).select(
        F.xxhash64("file_path").alias("file_id"),
        "file_name",
        "header",
        (F.col("within_block") + F.col("shift")).alias("line_no"),
        _strip_carriage_return(F.col("line")).alias("line"),
    )


def _strip_carriage_return(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per line, with a ``line_id`` that increases in file order."""
    lines = _add_line_positions(_read_text(spark, path))
    sort_keys = ["file_path", "file_block_start", "within_block"]
    return with_global_row_number(lines, sort_keys, "line_id").select(
        "line_id", "file_name", "line"
    )
