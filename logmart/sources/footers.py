"""Checks that Parquet files have the columns they are declared to have."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

# Footers that one task reads.
FILES_PER_TASK = 64


def wrong_columns(found: T.StructType, declared: T.StructType) -> str:
    """The declared columns that ``found`` lacks or has with another type, nested fields included."""
    types = {f.name: f.dataType.simpleString() for f in found}
    return ", ".join(f"{f.name} is {types.get(f.name, 'missing')}" for f in declared if types.get(f.name) != f.dataType.simpleString())


def check_columns(found: T.StructType, declared: T.StructType, source: str) -> None:
    wrong = wrong_columns(found, declared)
    if wrong:
        raise ValueError(f"{source} does not have the declared columns: {wrong}")


def _footer(uri: str) -> T.StructType:
    """Schema of one file, from its footer."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyarrow.fs import FileSystem

    files, path = FileSystem.from_uri(unquote(uri).replace("s3a://", "s3://", 1))
    with files.open_input_file(path) as file:
        schema = pq.read_schema(file)
    # Spark's older timestamps carry no zone in the file but are instants all the same.
    return from_arrow_schema(pa.schema([f.with_type(pa.timestamp("us", "UTC")) if f.type == pa.timestamp("ns") else f for f in schema]))


def check_files(table: DataFrame, declared: T.StructType) -> None:
    """Raise unless every file of ``table`` has every declared column with its type.

    The footers are read in Spark tasks; the error names one of the files.
    """
    files, spark = table.inputFiles(), table.sparkSession
    if len(files) <= 1:
        for file in files:
            check_columns(spark.read.parquet(unquote(file)).schema, declared, file)
        return

    def faults(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = batch.assign(wrong=[wrong_columns(_footer(file), declared) for file in batch["file"]])
            yield found[found["wrong"] != ""]

    named = spark.createDataFrame([(f,) for f in files], "file string").repartition(len(files) // FILES_PER_TASK + 1)
    fault = named.mapInPandas(faults, "file string, wrong string").first()
    if fault:
        raise ValueError(f"{fault.file} does not have the declared columns: {fault.wrong}")
