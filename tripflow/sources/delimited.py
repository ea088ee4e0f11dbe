"""Reading ``;``-separated files with a header, the trip exports' own format.

Every column is read as text and bound by its header name, then cast to the
declared type.  This keeps ``7.0`` as the id 7 and turns the tokens ``NA`` and
``NULL`` (and empty fields) into nulls; a reader given a typed schema would
instead silently null ``7.0`` in a bigint column.  Spark's CSV reader already
drops a byte-order mark and carriage returns.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.schemas import LOCATION_SCHEMA, STATE_SCHEMA, TRIP_SCHEMA, VEHICLE_SCHEMA

NULL_TOKENS = ("", "NA", "NULL")
# Headers that vehicle files carry, and the columns they stand for.
HEADER_NAMES = {"consumo urbano": "consumo_urbano", "consumo a 120km/hr": "consumo_120kmh"}
WHOLE = r"^[+-]?\d+(\.0*)?$"


def _typed(text, dtype: T.DataType):
    value = F.when(~F.trim(text).isin(*NULL_TOKENS), F.trim(text))
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return F.when(value.rlike(WHOLE), F.regexp_replace(value, r"\.0*$", "").try_cast(dtype))
    if isinstance(dtype, T.DoubleType):
        return value.try_cast(dtype)
    return F.when(~text.isin(*NULL_TOKENS), text)


def _name(header: str) -> str:
    header = header.strip().lstrip("\ufeff").strip('"')
    return HEADER_NAMES.get(header, header)


def _headers(spark: SparkSession, path: str, wanted: list[str], sep: str) -> dict[tuple[str, ...], list[str]]:
    """The files of each header; raises ``ValueError`` for files whose header lacks a wanted column."""
    lines = spark.read.text(path)
    spellings = [[name, *(raw for raw, known in HEADER_NAMES.items() if known == name)] for name in wanted]
    is_header = reduce(and_, (reduce(or_, (F.contains("value", F.lit(x)) for x in names)) for names in spellings))
    files: dict[tuple[str, ...], list[str]] = {}
    for row in lines.where(is_header).select("value", F.col("_metadata.file_path").alias("file")).distinct().collect():
        names = tuple(_name(x) for x in row["value"].rstrip("\r").split(sep))
        if set(wanted) <= set(names):
            files.setdefault(names, []).append(row["file"])
    if unbound := len(lines.inputFiles()) - len({f for group in files.values() for f in group}):
        raise ValueError(f"{unbound} file(s) under {path} have no header with all of: {', '.join(wanted)}")
    return files


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";") -> DataFrame:
    """Rows of the delimited file(s) at ``path`` with ``schema``'s columns and types.

    Columns bind by each file's own header, so files may differ in column order.
    A file whose header lacks a column of ``schema`` raises ``ValueError``.
    """
    parts = []
    for names, files in _headers(spark, path, schema.names, sep).items():
        reader = spark.read.option("header", True).option("sep", sep).option("nullValue", "\\u0000").option("emptyValue", "")
        texts = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(names))])
        rows = reader.schema(texts).csv(path).where(F.col("_metadata.file_path").isin(files))
        parts.append(rows.select(*(_typed(F.col(f"c{names.index(f.name)}"), f.dataType).alias(f.name) for f in schema.fields)))
    return reduce(DataFrame.unionByName, parts)


# Declared schemas of the files a trip load receives, as they arrive.
FILE_SCHEMAS = {
    "trips": TRIP_SCHEMA,
    "trip_states": STATE_SCHEMA,
    "locations": LOCATION_SCHEMA,
    "vehicle_types": VEHICLE_SCHEMA,
}
