"""Delivered ``;``-separated files, given as their physical lines.

Each file is one ``file_name``; ``line_no`` orders it and line 1 is the
header.  Fields bind to the header by name, so files may order their columns
differently.  Parsing is pure Spark: the header of every file is joined to its
lines (broadcast when the number of files is proven small), fields are read from
left to right, and each declared column is picked by its position in
that file's header.  Lines with the wrong number of fields or an unreadable
key are quarantined with a reason instead of failing the load.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.operators.joins import bounded_broadcast
from tripflow.schemas import TRIP_COLUMNS, TRIP_SCHEMA

BOM = "﻿"
# A ';' and the field after it: text without ';', of which double quotes enclose parts
# that may hold one.  A quote without a partner encloses the rest of the line.
FIELD = r';((?:[^;"]++|"[^"]*+(?:"|$))*+)'
NULL_TOKENS = ("", "NA", "NULL")
WHOLE_NUMBER = r"^[+-]?\d+(\.0*)?$"
OUTPUT_COLUMNS = ["file_name", "line_no", *TRIP_COLUMNS]
REJECT_COLUMNS = ["file_name", "line_no", "line", "reason"]


def clean_line(line: Column) -> Column:
    """The line without a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, f"^{BOM}", ""), "\r$", "")


def split_fields(line: Column) -> Column:
    """Fields of a cleaned line, split on ``;`` outside quotes, quotes removed."""
    fields = F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(FIELD), F.lit(1))
    return F.transform(fields, lambda f: F.replace(f, F.lit('"'), F.lit("")))


def as_null(field: Column) -> Column:
    """Empty fields and the tokens NA and NULL read as null."""
    return F.when(~field.isin(*NULL_TOKENS), field)


def whole_number(text: Column) -> Column:
    """A whole number written as ``1003`` or ``1003.0``, as bigint; else null."""
    return F.when(text.rlike(WHOLE_NUMBER), F.regexp_replace(text, r"\.0*$", "").try_cast("bigint"))


@dataclass
class ParsedFiles:
    accepted: DataFrame  # file_name, line_no and the declared columns
    rejected: DataFrame  # file_name, line_no, line, reason
    headers: DataFrame  # file_name, header (array of names)


def parse_lines(lines: DataFrame, schema: T.StructType, renamed: Mapping[str, str] | None = None) -> ParsedFiles:
    """Typed rows of ``schema``, whose first column is the key, from the lines of delivered files.

    ``renamed`` maps header names to the columns they stand for.  Whole-number and
    decimal columns are null where unreadable; text stays unchanged.
    """
    cleaned = lines.select("file_name", "line_no", "line", clean_line(F.col("line")).alias("text"))
    name = lambda h: F.trim(h)
    if renamed:
        known = F.create_map(*(F.lit(x) for pair in renamed.items() for x in pair))
        name = lambda h: F.coalesce(known[F.trim(h)], F.trim(h))
    headers = cleaned.where(F.col("line_no") == 1).select(
        "file_name", F.transform(split_fields(F.col("text")), name).alias("header")
    )
    data = cleaned.where(F.col("line_no") > 1).withColumn("fields", split_fields(F.col("text")))
    bound = data.join(bounded_broadcast(headers), "file_name", "left")

    def pick(field: T.StructField) -> Column:
        pos = F.array_position(F.col("header"), field.name)
        text = as_null(F.when(pos > 0, F.get(F.col("fields"), pos.cast("int") - 1)))
        if isinstance(field.dataType, T.LongType):
            return whole_number(text)
        return text if isinstance(field.dataType, T.StringType) else text.try_cast(field.dataType)

    fits = F.col("header").isNotNull() & (F.size("fields") == F.size("header"))
    picked = bound.select("file_name", "line_no", "line", fits.alias("fits"), *[pick(f).alias(f.name) for f in schema.fields])
    reason = F.when(~F.col("fits"), F.lit("field_count")).when(F.col(schema.names[0]).isNull(), F.lit("bad_key"))
    typed = picked.withColumn("reason", reason)
    return ParsedFiles(
        typed.where(F.col("reason").isNull()).select("file_name", "line_no", *schema.names),
        typed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS),
        headers,
    )


def parse_trip_lines(lines: DataFrame) -> ParsedFiles:
    """Typed trip rows from the lines of delivered files."""
    return parse_lines(lines, TRIP_SCHEMA)


def require_columns(parsed: ParsedFiles, schema: T.StructType) -> None:
    """Raise ``ValueError`` if a file has no header or one that lacks a declared column."""
    missing = F.array_except(F.array(*map(F.lit, schema.names)), F.coalesce("header", F.array().cast("array<string>")))
    bad = parsed.headers.select("file_name", missing.alias("missing")).where(F.size("missing") > 0).orderBy("file_name").limit(5).collect()
    if bad:
        raise ValueError(f"headers lack columns: {[(r['file_name'], r['missing']) for r in bad]}")


def file_quality(lines: DataFrame, expected_order: list[str] = TRIP_COLUMNS) -> DataFrame:
    """Per file: lines, accepted and rejected data lines, reordered header, arrival."""
    parsed = parse_trip_lines(lines)
    per_file = lines.groupBy("file_name").agg(F.count("*").alias("lines"), F.max("received_at").alias("received_at"))
    ok = parsed.accepted.groupBy("file_name").agg(F.count("*").alias("accepted"))
    bad = parsed.rejected.groupBy("file_name").agg(F.count("*").alias("rejected"))
    order = parsed.headers.select(
        "file_name", (F.col("header") != F.array(*[F.lit(c) for c in expected_order])).alias("reordered")
    )
    return (
        per_file.join(ok, "file_name", "left")
        .join(bad, "file_name", "left")
        .join(order, "file_name", "left")
        .select(
            "file_name",
            "lines",
            F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted"),
            F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
            F.coalesce("reordered", F.lit(False)).alias("reordered"),
            F.col("received_at").cast("timestamp_ntz").alias("received_at"),
        )
    )
