"""Headed CSV files: reading exports as delivered and writing tables back out.

Values are taken as they are: no trimming on read or write.  By default an empty
field is NULL, as the sites write it; a table written with a ``null_value`` token
and read back with the same token keeps empty strings and NULLs apart, so it comes
back unchanged.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

log = logging.getLogger(__name__)

_OPTIONS = {
    "header": "true",
    # A quote inside a quoted field is written twice.
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             null_value: str = "") -> DataFrame:
    """Read headed CSV files as delivered.  Without a schema, types are inferred (an extra
    pass over the files); give the schema for large or regular loads."""
    reader = spark.read.options(**_OPTIONS).option("nullValue", null_value)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    df = reader.csv(path)
    log.info("read %s: columns %s, schema %s", path, df.columns, df.schema.simpleString())
    return df


def storable_name(name: str, lower: bool = True) -> str:
    """A header name usable as a column name everywhere: '/' and other characters that
    table formats reject become '_'; optionally lower-cased."""
    cleaned = re.sub(r"[ ,;{}()\n\t=/]", "_", name)
    return cleaned.lower() if lower else cleaned


def sanitize_names(df: DataFrame, lower: bool = True) -> DataFrame:
    """Rename columns to storable names (``Class/ASD`` becomes ``class_asd``); values untouched."""
    return df.toDF(*[storable_name(c, lower) for c in df.columns])


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", null_value: str = "") -> None:
    """Write a table as headed CSV files, padding kept; NULL is written as ``null_value``
    and the empty string as a quoted empty field."""
    (df.write.mode(mode).options(**_OPTIONS).option("nullValue", null_value)
     .option("emptyValue", '""').csv(path))
