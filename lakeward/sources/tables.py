"""Reading the lake's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the lake.  Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_declared(spark: SparkSession, tables_dir: str, name: str,
                  schema=None) -> DataFrame:
    """Read a table with its declared columns and types.

    A missing column, or one whose stored type cannot be read as the declared
    type, fails the job.  Extra stored columns are ignored.
    """
    schema = schema or schemas.TABLES[name]
    df = read_table(spark, tables_dir, name)
    stored = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in stored]
    if missing:
        raise ValueError(f"table {name} lacks declared columns {missing}")
    cols = []
    for f in schema.fields:
        have = stored[f.name]
        if have != f.dataType and not _widens(have, f.dataType):
            raise TypeError(f"table {name}: column {f.name} is {have.simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
        cols.append(F.col(f.name).cast(f.dataType).alias(f.name) if have != f.dataType
                    else F.col(f.name))
    return df.select(*cols)


_INTEGRAL_ORDER = ["tinyint", "smallint", "int", "bigint"]


def _widens(have, want) -> bool:
    """True when a stored integral type fits the declared integral type."""
    h, w = have.simpleString(), want.simpleString()
    if h in _INTEGRAL_ORDER and w in _INTEGRAL_ORDER:
        return _INTEGRAL_ORDER.index(h) <= _INTEGRAL_ORDER.index(w)
    return h == "timestamp_ntz" and w == "timestamp"
