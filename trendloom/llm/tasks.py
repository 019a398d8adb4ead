"""Helpers for running vectorised text operations in Spark tasks, in size-bounded chunks."""

import io
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any, TypeVar
from weakref import WeakSet
from zipfile import ZipFile

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trendloom.sources.files import ManagedDirectory
from trendloom.sources.scratch import get_scratch_root

# Vectorised code uses about 40x its input size in memory, and is fastest when that roughly fits in the CPU cache.
CHUNK_BYTES = 2 * 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Any]
Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size, unless it is already configured.

    The default is up to 64 MB per batch, and both the JVM and the worker hold several copies of it and its results.
    """
    if not spark.conf.get(_BATCH_BYTES_SETTING, None):
        spark.conf.set(_BATCH_BYTES_SETTING, str(4 * CHUNK_BYTES))
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship the package to the executors once per application, so it doesn't have to be installed on them."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for file in package_dir.rglob("*.py"):
            archive.writestr(
                file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
            )
    staging_dir = ManagedDirectory(spark, get_scratch_root(spark), "trendloom_code")
    path = staging_dir.write(f"{staging_dir.name}.zip", buffer.getvalue())
    staging_dir.remove_at_exit()
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def sanitise_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Columns],
    schema_ddl: str,
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Add or replace the columns in `schema_ddl` by applying `func` to chunks of `input_col`.

    Chunks are capped at `limit` bytes, which bounds memory use without affecting the results.
    `func` is broadcast along with any model it is bound to, so each worker deserialises it once for all its tasks.
    Only `input_col` is sent to Python. Other columns stay in the JVM, or are pruned if unused.
    """
    prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema_ddl)
    schema = to_arrow_schema(spark_schema)
    func_bc = df.sparkSession.sparkContext.broadcast(func)

    def compute(array: pa.Array) -> pa.Array:
        array = (
            array.cast(pa.string()) if pa.types.is_large_string(array.type) else array
        )
        results = [
            to_record_batch(func_bc.value(chunk), schema).to_struct_array()
            for chunk in iter_chunks(array, limit)
        ]
        return pa.chunked_array(results, pa.struct(schema)).combine_chunks()

    # Spark would inline a deterministic UDF into every filter on its result, evaluating it twice.
    udf = F.arrow_udf(compute, spark_schema).asNondeterministic()
    temp_col = unique_column_name(df, "_computed")
    columns = {field: F.col(temp_col)[field] for field in spark_schema.names}
    return df.withColumn(temp_col, udf(input_col)).withColumns(columns).drop(temp_col)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches and return a DataFrame with the given schema."""
    prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema_ddl)
    schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (to_record_batch(columns, schema) for columns in func(batches)),
        spark_schema,
    )


def iter_chunks(rows: Rows, limit: int = CHUNK_BYTES) -> Iterator[Rows]:
    """Yield consecutive chunks of at most `limit` bytes. An oversized row is never split and gets its own chunk."""
    if len(rows) > 1 and rows.nbytes > limit:
        rows_per_chunk = max(1, int(0.9 * len(rows) * limit / rows.nbytes))
        for start in range(0, len(rows), rows_per_chunk):
            yield from iter_chunks(rows.slice(start, rows_per_chunk), limit)
    elif len(rows):
        yield rows


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from Arrow arrays, NumPy arrays or lists."""

    def to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )
