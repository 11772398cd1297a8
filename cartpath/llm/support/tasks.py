"""Run NumPy code in Spark tasks on Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from importlib import resources
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartpath.plans.scratch import get_application_dir
from cartpath.sources.folders import Location

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 16

# Lower Spark's 64 MB default: each batch has several off-heap copies across the JVM and Python.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 << 20

# Maps each column name to an Arrow array, a NumPy array or a list.
Columns = Mapping[str, Any]


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    max_rows: int = SLICE_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Split batches to fit the byte and row limits. An oversized row becomes its own batch."""
    for batch in batches:
        if len(batch) > 1 and (len(batch) > max_rows or batch.nbytes > max_bytes):
            mid = len(batch) // 2
            yield from slice_batches([batch[:mid], batch[mid:]], max_bytes, max_rows)
        elif len(batch):
            yield batch


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches, producing any number of rows with ``schema``."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(map_batches, schema)


def with_computed_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    inputs: Sequence[Column | str],
    schema: str,
    max_bytes: int = SLICE_BYTES,
    max_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add the columns computed by ``func``, replacing existing columns with the same names.

    ``func`` takes one Arrow array per input and must return one row per input row. Only the input
    columns are serialized to Python.
    """
    _prepare_session(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def compute_columns(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            map(pa.RecordBatch.from_struct_array, structs), max_bytes, max_rows
        ):
            yield _to_record_batch(func(*batch.columns), arrow_schema).to_struct_array()
            pa.default_memory_pool().release_unused()

    # The optimizer would duplicate a deterministic UDF in every filter and projection that uses it.
    udf = F.arrow_udf(compute_columns, result_type).asNondeterministic()
    result_col = unique_column_name(df, "computed")
    result_df = df.withColumn(result_col, udf(F.struct(*inputs))).drop(
        *result_type.names
    )
    return result_df.select("*", f"{result_col}.*").drop(result_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_array(values: Any, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [to_array(columns[field.name], field.type) for field in schema], schema
    )


def _prepare_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, and ship the library to executors."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    _ship_library(f"{get_application_dir(spark)}/cartpath-for-tasks.zip")


@cache
def _ship_library(path: str) -> None:
    """Zip and distribute this library so executors can import it without installing it."""
    spark = SparkSession.active()
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [("cartpath", resources.files("cartpath"))]
        for name, entry in pending:
            if entry.is_dir():
                pending.extend(
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                )
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    Location(spark, path).write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(path)
