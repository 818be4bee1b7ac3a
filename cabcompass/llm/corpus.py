"""Helpers to read document tables (`doc_id`, `text` and any other columns) and apply vectorized text functions."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    inline,
    make_valid_utf8,
    max_by,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabcompass.functions.missing import named
from cabcompass.llm.arrays import slice_by_size
from cabcompass.shipping import ship_library
from cabcompass.sources.tables import repartition_small_input, read_table, table_path

# Vectorized code needs about 30x the text size in memory, so tasks process rows in chunks of this size.
CHUNK_BYTES = 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# One Arrow array, NumPy array or list for each column of a schema.
Columns = tuple


def read_texts(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a table from `data_dir`, repartitioning it across all cores if it has only a few small files."""
    df = read_table(spark, data_dir, table)
    has_few_files = len(df.inputFiles()) < spark.sparkContext.defaultParallelism
    return (
        repartition_small_input(df, table_path(data_dir, table))
        if has_few_files
        else df
    )


def dedup_by_id(
    df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Deduplicate rows by id, for operators that require a unique key.

    Rows with a null id are dropped. Among rows with the same id, the one whose text sorts last is
    kept. If there are no duplicates, only the ids are shuffled.
    """
    df = df.where(col(id_column).isNotNull())
    if df.groupBy(id_column).count().where(col("count") > 1).count() == 0:
        return df
    row = struct(*map(named, df.columns))
    max_row = max_by(row, struct(text_column, row.cast("string")))
    return df.groupBy(id_column).agg(max_row.alias("row")).select("row.*")


def valid_utf8_text() -> Column:
    """Return `text` as valid UTF-8 for Arrow. Invalid bytes, which Spark strings allow, are replaced with U+FFFD."""
    return make_valid_utf8("text").alias("text")


def _configure_workers(spark: SparkSession) -> None:
    """Ship the library to the workers and limit Arrow batches to one chunk, unless the session sets its own limit.

    Small batches save memory because Spark holds several copies of each one.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES)


def _chunk_slices(texts: pa.Array) -> list[slice]:
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), CHUNK_BYTES)


def batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that builds a record batch with `schema`. It needs no session, so it can run in a task."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.RecordBatch.from_arrays(
        list(columns), schema=arrow_schema
    )


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Apply `func` to each chunk of the input and return the resulting rows, without a shuffle."""
    _configure_workers(df.sparkSession)
    build_batch = batch_builder(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _chunk_slices(batch[sized_by]):
                yield build_batch(func(batch[chunk]))

    return df.select(
        *(valid_utf8_text() if name == "text" else name for name in df.columns)
    ).mapInArrow(process_batches, schema)


def with_text_columns(
    docs: DataFrame, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns that `func` computes from each chunk of texts, replacing any with the same names."""
    _configure_workers(docs.sparkSession)
    return_type = StructType.fromDDL(schema)
    build_batch = batch_builder(schema)

    @arrow_udf(return_type)
    def compute_columns(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                build_batch(func(texts[chunk])).to_struct_array()
                for chunk in _chunk_slices(texts)
            ]
        )

    # Wrap the UDF in a generator so a downstream filter on the new columns cannot make Spark evaluate it twice.
    return docs.select(
        *map(named, docs.drop(*return_type.names).columns),
        inline(array(compute_columns(valid_utf8_text())))
    )
