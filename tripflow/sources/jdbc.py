"""Exporting the fact table to a relational database over JDBC.

The target table is typed like the relational fact table: a numeric primary
key, text limited to 255 characters, a zone-less timestamp, floating-point
measures and a date.  Rows are checked before anything is written, and the
write runs in parallel, one connection per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripflow.operators.quality import FactConstraintError, fact_constraint_violations

# Columns whose type the database would not choose by itself; measures and dates map as they are.
FACT_DDL_TYPES = (
    "id_trip NUMERIC(20, 0), start VARCHAR(255), end_trip VARCHAR(255), state VARCHAR(255), "
    "vehicle_type VARCHAR(255), name VARCHAR(255)"
)


def export_fact_jdbc(
    fact: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partitions: int = 8,
    batch_size: int = 10_000,
) -> None:
    """Append ``fact`` to ``table`` at ``url``, creating the table if absent.

    Refuses before writing when a key is null or repeated or a text is over
    255 characters.  Each partition commits its own transaction; for one
    all-or-nothing load, export to a staging table and move the rows with a
    single statement inside the database.  The primary key itself is the
    database's to declare (Spark's writer creates columns, not constraints).
    """
    bad = fact_constraint_violations(fact).limit(5).collect()
    if bad:
        raise FactConstraintError(f"fact rows break constraints: {[tuple(r) for r in bad]}")
    writer = (
        fact.repartition(partitions, "id_trip")
        .write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("createTableColumnTypes", FACT_DDL_TYPES)
        .option("batchsize", batch_size)
        .option("isolationLevel", "READ_COMMITTED")
    )
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode("append").save()


def read_fact_jdbc(spark, url: str, table: str, properties: dict[str, str] | None = None, partitions: int = 8) -> DataFrame:
    """Read the exported fact table back, split on the key into ``partitions`` ranges."""
    bounds_query = f"(SELECT MIN(id_trip) AS lo, MAX(id_trip) AS hi FROM {table}) b"
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    row = reader.option("dbtable", bounds_query).load().collect()[0]
    if row["lo"] is None:
        return reader.option("dbtable", table).load()
    return (
        reader.option("dbtable", table)
        .option("partitionColumn", "id_trip")
        .option("lowerBound", int(row["lo"]))
        .option("upperBound", int(row["hi"]) + 1)
        .option("numPartitions", partitions)
        .load()
    )
