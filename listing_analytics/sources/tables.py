"""Typed scans of the listing tables.

Every table is read with its declared schema (``listing_analytics.schema``).
``check_schema`` compares a file's own footer schema with the declaration and
raises on a missing column or a type change, so a drifted file fails the job
instead of turning into silent NULLs.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from listing_analytics import schema as S


class SchemaMismatch(ValueError):
    """A file does not hold the columns and types its table declares."""


def table_path(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}.parquet"


def check_schema(spark: SparkSession, path: str, name: str) -> None:
    """Raise ``SchemaMismatch`` when the file lacks a declared column or types differ."""
    declared: T.StructType = S.TABLES[name]
    found = {f.name: f.dataType for f in spark.read.parquet(table_path(path, name)).schema}
    problems = []
    for field in declared:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, name: str, check: bool = False) -> DataFrame:
    """Scan one table with its declared schema (no inference)."""
    if check:
        check_schema(spark, path, name)
    return spark.read.schema(S.TABLES[name]).parquet(table_path(path, name))


def load_tables(spark: SparkSession, path: str, names=None, check: bool = False) -> dict[str, DataFrame]:
    """Scan several tables at once; returns ``{name: DataFrame}``."""
    return {n: read_table(spark, path, n, check) for n in (names or S.TABLES)}


def table_files(folder: str, name: str) -> str:
    """Path glob of a table stored in ``folder`` as ``<name>.parquet`` or ``<name>-<part>.parquet``.

    Each may be a single file or a folder of files, as Spark writes it.
    """
    return "%s/{%s.parquet,%s-*.parquet}" % (folder.rstrip("/"), name, name)


def read_table_files(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan every file of one table in ``folder`` (single file or parts) with its schema; none yet means no rows."""
    reader = spark.read.schema(S.TABLES[name])
    try:
        return reader.parquet(table_files(folder, name))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder).limit(0)


def read_jdbc_table(spark: SparkSession, url: str, name: str, partition_column: str = "id",
                    lower_bound: int = 0, upper_bound: int = 1, num_partitions: int = 1,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Scan one table of a live database in ``num_partitions`` parallel range reads.

    The database table must hold the declared columns; ``customSchema`` fixes
    their Spark types instead of inferring them. Reads split the key range
    ``[lower_bound, upper_bound)`` of ``partition_column`` evenly; choose the
    bounds from the key's real range so the partitions come out balanced.
    """
    declared = S.TABLES[name]
    columns = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in declared)
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", name)
              .option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
              .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions))
              .option("customSchema", columns))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*[f.name for f in declared])
