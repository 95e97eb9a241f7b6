"""Parsing CSV text delivered line by line (web uploads) with Spark expressions.

Each file's first line is its header and names the columns in any order.  Fields
are split at commas; a field wholly wrapped in double quotes may hold commas, and
a doubled double quote inside it stands for one.  Single quotes are ordinary
characters.  A leading byte-order mark and a trailing carriage return are removed
first.  Splitting is one regular expression per line (JVM-side, no Python), and
header names reach their data lines through a join on the file name that Spark's
adaptive execution can turn into a broadcast once it has measured the header side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.cleaning import cast_columns

BOM = "﻿"

# One field with the comma before it (the line gets one in front): a wholly double-quoted
# field (inner quotes doubled) that ends at a comma or the end of the line, or else any run of
# non-comma characters.  Nothing is given back once matched, so long fields need no deep stack.
# Group 1 is a quoted field's inside, group 2 an unquoted field.
_FIELD = r',(?:"((?:[^"]++|"")*+)"(?=,|\z)|([^,]*+))'
_INTEGER = r"^[+-]?[0-9]+\z"


def strip_line(line: Column) -> Column:
    """Remove a leading byte-order mark and a trailing carriage return."""
    head = F.when(line.startswith(BOM), F.substring(line, 2, 2**31 - 1)).otherwise(line)
    return F.when(head.endswith("\r"), F.left(head, F.length(head) - 1)).otherwise(head)


def field_arrays(line: Column) -> tuple[Column, Column]:
    """Per field of the line: the inside of a quoted field ('' otherwise) and the text of an
    unquoted field ('' otherwise), as two aligned arrays."""
    led = F.concat(F.lit(","), line)
    return (F.regexp_extract_all(led, F.lit(_FIELD), 1), F.regexp_extract_all(led, F.lit(_FIELD), 2))


def field_value(quoted: Column, plain: Column, pos: Column) -> Column:
    """The text of field ``pos`` (1-based) with quotes undone; '' for an empty field."""
    inside = F.try_element_at(quoted, pos)
    return F.when(inside != "", F.replace(inside, F.lit('""'), F.lit('"'))).otherwise(F.try_element_at(plain, pos))


def split_fields(line: Column) -> Column:
    """The line's fields as an array of strings, quotes removed from wholly quoted fields."""
    quoted, plain = field_arrays(line)
    return F.zip_with(quoted, plain, lambda q, p: F.when(q != "", F.replace(q, F.lit('""'), F.lit('"'))).otherwise(p))


def header_name(field: Column) -> Column:
    """A header name as an output column name: lower-cased, '/' read as '_'."""
    return F.replace(F.lower(field), F.lit("/"), F.lit("_"))


def parse_lines(lines: DataFrame, columns: Sequence[str], int_columns: Sequence[str],
                file_col: str = "source_file", line_no_col: str = "line_no",
                text_col: str = "line") -> DataFrame:
    """Parse uploaded lines by each file's header into one row per non-header line:
    ``file_col, line_no_col, reason`` and ``columns`` (``int_columns`` as int, the rest as
    untrimmed text; an empty field is NULL).  ``reason`` is NULL for a line that parses,
    else ``empty_line``, ``comment``, ``no_header``, ``field_count`` or ``bad_integer``.

    Header names are resolved to field positions once per file; each data line is split
    by one regular expression into aligned arrays and its values are picked by position,
    with no per-row lambda, so the whole projection is compiled.  Stage the result
    before taking :func:`parsed_rows` and :func:`rejected_lines` from it, so lines are
    split once.
    """
    prepared = lines.select(F.col(file_col), F.col(line_no_col), strip_line(F.col(text_col)).alias("_text"))
    names = F.transform(split_fields(F.col("_text")), header_name)
    headers = (prepared.where(F.col(line_no_col) == 1)
               .select(F.col(file_col), names.alias("_names"))
               .select(F.col(file_col), F.size("_names").alias("_width"),
                       *[F.array_position(F.col("_names"), F.lit(c)).cast("int").alias(f"_at_{c}") for c in columns]))
    data = prepared.where(F.col(line_no_col) > 1).join(headers, file_col, "left")
    quoted, plain = field_arrays(F.col("_text"))
    split = data.select(F.col(file_col), F.col(line_no_col), "_text", "_width",
                        *[F.col(f"_at_{c}") for c in columns],
                        quoted.alias("_quoted"), plain.alias("_plain"))
    values = {c: F.when(F.col(f"_at_{c}") > 0, field_value(F.col("_quoted"), F.col("_plain"), F.col(f"_at_{c}")))
              for c in columns}
    texts = split.select(F.col(file_col), F.col(line_no_col), "_text", "_width",
                         F.size("_quoted").alias("_count"),
                         *[F.when(v != "", v).alias(c) for c, v in values.items()])
    ints_ok = F.lit(True)
    for c in int_columns:
        ints_ok = ints_ok & F.coalesce(F.col(c).rlike(_INTEGER), F.lit(True))
    reason = (F.when(F.col("_text") == "", "empty_line")
              .when(F.col("_text").startswith("#"), "comment")
              .when(F.col("_width").isNull(), "no_header")
              .when(F.col("_count") != F.col("_width"), "field_count")
              .when(~ints_ok, "bad_integer"))
    typed = cast_columns(texts.withColumn("reason", reason), dict.fromkeys(int_columns, "int"), strict=False)
    return typed.select(file_col, line_no_col, "reason", *columns)


def parsed_rows(parsed: DataFrame, columns: Sequence[str], file_col: str = "source_file",
                line_no_col: str = "line_no") -> DataFrame:
    """The lines that parsed, as rows."""
    return parsed.where(F.col("reason").isNull()).select(file_col, line_no_col, *columns)


def rejected_lines(parsed: DataFrame, file_col: str = "source_file", line_no_col: str = "line_no") -> DataFrame:
    """The lines that gave no row, with the reason."""
    return parsed.where(F.col("reason").isNotNull()).select(file_col, line_no_col, "reason")


def header_profile(lines: DataFrame, expected: Sequence[str], aliases: dict[str, str],
                   outcome_names: Sequence[str], file_col: str = "source_file",
                   line_no_col: str = "line_no", text_col: str = "line") -> DataFrame:
    """One row per file: byte-order mark, CRLF ending, which outcome header it uses,
    whether the header is exactly ``expected`` (after ``aliases``), and its data lines."""
    per_file = lines.groupBy(file_col).agg(
        F.max(F.when(F.col(line_no_col) == 1, F.col(text_col))).alias("_header"),
        F.count_if(F.col(line_no_col) > 1).alias("data_lines"))
    header = F.col("_header")
    names = split_fields(strip_line(header))
    outcome = F.lit(None).cast("string")
    for name in reversed(list(outcome_names)):
        outcome = F.when(F.array_contains(names, F.lit(name)), F.lit(name)).otherwise(outcome)
    canonical = F.transform(names, lambda n: _alias(n, aliases))
    standard = F.array(*[F.lit(c) for c in expected])
    return per_file.select(
        F.col(file_col),
        header.startswith(BOM).alias("has_bom"),
        header.endswith("\r").alias("crlf"),
        F.when(header.isNotNull(), outcome).alias("outcome_header"),
        F.when(header.isNotNull(), canonical == standard).alias("standard_order"),
        F.col("data_lines"))


def _alias(name: Column, aliases: dict[str, str]) -> Column:
    out = name
    for src, dst in aliases.items():
        out = F.when(name == F.lit(src), F.lit(dst)).otherwise(out)
    return out
