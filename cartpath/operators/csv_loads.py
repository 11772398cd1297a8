"""Parsing and validation of CSV text stored in DataFrames, with one file or one line per row."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartpath.functions.columns import first_match
from cartpath.functions.csv_text import (
    split_csv_line,
    field_at,
    has_unbalanced_quotes,
    parse_amount_strict,
    parse_timestamp_strict,
)
from cartpath.operators.quality import rejection_reason
from cartpath.plans.scratch import materialize
from cartpath.plans.skew import lookup_join, get_salt_count
from cartpath.schemas import EVENT_FACT

REQUIRED_ORDER_COLUMNS = ("order_id", "user_id", "order_timestamp")

# Lines from files larger than this are repartitioned across all tasks before parsing.
LARGE_FILE_BYTES = 1 << 20

_LINE_END = r"\r?\n"


class ValidationResult(NamedTuple):
    """The accepted and rejected rows. Each rejected row has a ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def _header_rejection_reason() -> Column:
    missing = F.array_except(F.lit(list(REQUIRED_ORDER_COLUMNS)), "header")
    return F.when(
        F.size(missing) > 0, F.concat(F.lit("no column "), F.array_join(missing, ", "))
    )


def _split_order_files(files: DataFrame, large_file_bytes: int) -> DataFrame:
    """Explode files into data lines with their header, or one ``reason`` row per rejected file."""
    is_empty = F.coalesce("content", F.lit("")) == ""
    file_error = F.when(is_empty, "empty file").otherwise(_header_rejection_reason())
    first_line = F.split("content", _LINE_END, 2)[0]
    validated = files.withColumn("header", split_csv_line(first_line)).withColumn(
        "reason", file_error
    )

    def explode_lines(df: DataFrame) -> DataFrame:
        line_array = F.when(F.col("reason").isNull(), F.split("content", _LINE_END))
        lines = df.select("*", F.posexplode_outer(line_array).alias("at", "line")).drop(
            "content"
        )
        numbered = lines.withColumn("line_no", F.col("at").cast("long") + 1).drop("at")
        return numbered.where(F.col("reason").isNotNull() | _is_data_line())

    is_large = (F.octet_length("content") > large_file_bytes).eqNullSafe(True)
    num_partitions = get_salt_count(files.sparkSession)
    return explode_lines(validated.where(~is_large)).unionByName(
        explode_lines(validated.where(is_large)).repartition(
            num_partitions, "file_id", "line_no"
        )
    )


def _is_data_line() -> Column:
    return (F.col("line_no") > 1) & (F.col("line") != "")


def parse_order_files(
    files: DataFrame, large_file_bytes: int = LARGE_FILE_BYTES
) -> ValidationResult:
    """Parse orders from whole files (``file_id``, ``file_name``, ``content``) using their headers.

    A file is rejected, with a null ``line_no``, if it is empty or lacks a required column. A line
    is rejected if it has unbalanced quotes or its field count differs from the header's. Invalid
    timestamps and amounts become null.
    """
    return _parse_orders(_split_order_files(files, large_file_bytes))


def parse_order_lines(lines: DataFrame) -> ValidationResult:
    """Parse orders like :func:`parse_order_files`, but line by line to support files of any size.

    ``lines`` has ``file_id``, ``file_name``, the file's ``header``, ``line_no`` and ``line``.
    """
    has_valid_header = F.col("reason").isNull()
    return _parse_orders(
        lines.withColumn("reason", _header_rejection_reason())
        .where(
            F.when(has_valid_header, _is_data_line()).otherwise(F.col("line_no") == 1)
        )
        .withColumns(
            {
                name: F.when(has_valid_header, F.col(name))
                for name in ("line_no", "line")
            }
        )
    )


def _parse_orders(lines: DataFrame) -> ValidationResult:
    header, fields = F.col("header"), F.col("fields")

    def get_field(name: str) -> Column:
        return field_at(fields, (F.array_position(header, name) - 1).cast("int"))

    line_error = first_match(
        [
            (has_unbalanced_quotes("line"), "unbalanced quotes"),
            (F.size(fields) != F.size(header), "wrong number of fields"),
        ]
    )
    columns = {
        "order_id": get_field("order_id"),
        "user_id": get_field("user_id"),
        "order_timestamp": parse_timestamp_strict(get_field("order_timestamp")),
        "transaction_amount_inr": parse_amount_strict(
            get_field("transaction_amount_inr")
        ),
    }
    parsed = materialize(
        lines.withColumn("fields", split_csv_line("line")).select(
            "file_id",
            "file_name",
            "line_no",
            F.coalesce("reason", line_error).alias("reason"),
            F.when(line_error.isNotNull(), F.col("line")).alias("line"),
            *(column.alias(name) for name, column in columns.items()),
        )
    )
    is_valid = F.col("reason").isNull()
    return ValidationResult(
        parsed.where(is_valid).select("file_id", *columns),
        parsed.where(~is_valid).drop(*columns),
    )


def parse_event_lines(lines: DataFrame) -> ValidationResult:
    """Parse lines (``line_id``, ``file_name``, ``line``) and validate them as event fact rows.

    Empty lines and headers are skipped. Valid lines are deduplicated by event ID, keeping the
    first. All other lines are rejected, so skipped, accepted and rejected lines sum to the input.
    """
    fields = F.col("fields")
    raw_cols = {
        name: field_at(fields, index) for index, name in enumerate(EVENT_FACT.names)
    }
    typed_cols = raw_cols | {
        "event_timestamp": parse_timestamp_strict(raw_cols["event_timestamp"]),
        "cart_value_inr": parse_amount_strict(
            F.coalesce(raw_cols["cart_value_inr"], F.lit("0"))
        ),
    }
    allowed_field_counts = (len(EVENT_FACT) - 1, len(EVENT_FACT))
    reason = F.coalesce(
        F.when(~F.size(fields).isin(*allowed_field_counts), "wrong number of fields"),
        rejection_reason(),
        F.when(F.col("cart_value_inr").isNull(), "no valid cart_value_inr"),
    )
    is_header = F.col("line").rlike(r'\A(event_id|"event_id")(,|\z)')
    parsed = materialize(
        lines.where((F.col("line") != "") & ~is_header)
        .withColumn("fields", split_csv_line("line"))
        .withColumns(typed_cols)
        .withColumn("reason", reason)
        .drop("fields")
    )

    # Shuffle only event and line IDs to find duplicates, and join back only the duplicated IDs.
    valid = parsed.where(F.col("reason").isNull())
    duplicate_ids = materialize(
        valid.groupBy("event_id")
        .agg(F.min("line_id").alias("first_line_id"), F.count("*").alias("lines"))
        .where(F.col("lines") > 1)
        .drop("lines")
    )
    is_duplicate = (F.col("line_id") > F.col("first_line_id")).eqNullSafe(True)
    joined = lookup_join(valid, duplicate_ids, ["event_id"], "left")

    quarantine_cols = ("line_id", "file_name", "line", "reason")
    duplicates = joined.where(is_duplicate).withColumn(
        "reason", F.lit("repeated event_id")
    )
    invalid = parsed.where(F.col("reason").isNotNull())
    return ValidationResult(
        joined.where(~is_duplicate).select(*EVENT_FACT.names),
        invalid.select(*quarantine_cols).unionByName(
            duplicates.select(*quarantine_cols)
        ),
    )
