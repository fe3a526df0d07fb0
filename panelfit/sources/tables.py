"""Readers for the panel's tables and for raw CSV files."""

from __future__ import annotations

import csv
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from panelfit.functions.text import clean_header_name_py
from panelfit.sources.files import data_files, first_line


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder: ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


#: Quotes are doubled within quotes and a backslash is a character like any other; white space belongs to its field.
CSV_FORMAT = {"header": True, "escape": '"', "encoding": "UTF-8", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files, each with a header line, that ``read_csv`` reads back without changing a value.

    A null is an empty field and an empty text is "" in quotes. Doubles have as many digits as tell them apart.
    """
    df.write.options(**CSV_FORMAT).csv(path)


def _headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files at or below ``path``, by their header line."""
    found: dict[str, list[str]] = {}
    files = data_files(spark, path)
    with ThreadPoolExecutor(16) as several:
        for file, line in zip(files, several.map(lambda f: first_line(spark, f), files)):
            if line is not None:
                found.setdefault(line.removeprefix("\ufeff"), []).append(file)
    return found


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """CSV files with raw headers as a typed table with the columns of ``schema``, found by name.

    Header names are trimmed and their spaces and '/' become '_'. Each file may have its own order of columns; one
    that it lacks is null and further ones are left out. Names of a file that are equal after clean-up fail the
    load, as does a value that doesn't fit its type. Fields in quotes may hold line breaks, header names may not;
    an empty field is null and "" an empty text. Files without a line hold no rows.
    """
    # A word that no field holds, since the reader would take a text equal to it for a null.
    options = CSV_FORMAT | {"multiLine": True, "mode": "FAILFAST", "nullValue": uuid.uuid4().hex, "emptyValue": ""}
    parts = []
    for line, files in _headers(spark, path).items():
        names = [clean_header_name_py(name) for name in next(csv.reader([line]))]
        if twice := sorted({n for n in names if names.count(n) > 1}):
            raise ValueError(f"header names are equal after clean-up: {twice}")
        kinds = {f.name: f.dataType for f in schema}
        typed = StructType([StructField(n, kinds.get(n, StringType())) for n in names])
        table = spark.read.schema(typed).options(**options).csv(files)
        parts.append(table.select(*[F.col(f"`{f.name}`") if f.name in names else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)
