"""The delivered input tables and their declared schemas.

Inputs live as one Parquet dataset per table below a base folder:
``screenings`` (export rows), ``upload_files`` (the delivery manifest),
``upload_lines`` (raw text of web uploads) and ``age_bands`` (band edges).
Readers declare the schema, so no inference pass runs and a drifted file fails
loudly instead of silently changing types.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ITEM_COLUMNS = [f"a{i}_score" for i in range(1, 11)]

# The 21 answer columns of a questionnaire export, in file order.
SCREENING_ANSWER_COLUMNS = ITEM_COLUMNS + [
    "age",
    "gender",
    "ethnicity",
    "jundice",
    "austim",
    "contry_of_res",
    "used_app_before",
    "result",
    "age_desc",
    "relation",
    "class_asd",
]

_INT_ANSWERS = set(ITEM_COLUMNS) | {"result"}

# Where and when a delivered row landed.
DELIVERY_COLUMNS = ["source_file", "line_no", "received_at"]

SCREENING_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("taken_at", T.TimestampType()),
    ]
    + [
        T.StructField(c, T.IntegerType() if c in _INT_ANSWERS else T.StringType())
        for c in SCREENING_ANSWER_COLUMNS
    ]
)

SCREENING_COLUMNS = [f.name for f in SCREENING_SCHEMA.fields]

UPLOAD_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("declared_rows", T.LongType()),
        T.StructField("sender_note", T.StringType()),
    ]
)

UPLOAD_LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

AGE_BANDS_SCHEMA = T.StructType(
    [
        T.StructField("band_label", T.StringType()),
        T.StructField("min_age", T.IntegerType()),
        T.StructField("max_age_exclusive", T.IntegerType()),
    ]
)

_SCHEMAS = {
    "screenings": SCREENING_SCHEMA,
    "upload_files": UPLOAD_FILES_SCHEMA,
    "upload_lines": UPLOAD_LINES_SCHEMA,
    "age_bands": AGE_BANDS_SCHEMA,
}


def _path(base: str, name: str) -> str:
    if "://" in base:
        return f"{base.rstrip('/')}/{name}.parquet"
    return os.path.join(base, f"{name}.parquet")


@dataclass(frozen=True)
class InputTables:
    """The delivered tables below one base folder, read with their declared schemas."""

    spark: SparkSession
    base: str

    def path(self, name: str) -> str:
        return _path(self.base, name)

    def read(self, name: str) -> DataFrame:
        schema = _SCHEMAS.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    @property
    def screenings(self) -> DataFrame:
        return self.read("screenings")

    @property
    def upload_files(self) -> DataFrame:
        return self.read("upload_files")

    @property
    def upload_lines(self) -> DataFrame:
        return self.read("upload_lines")

    @property
    def age_bands(self) -> DataFrame:
        return self.read("age_bands")
