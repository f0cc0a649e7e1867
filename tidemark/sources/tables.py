"""Loading the named input tables of a data folder.

Every job reads its inputs through :func:`load`, so a folder of Parquet files
(one ``<name>.parquet`` per table) is the only layout the jobs assume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def load(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame:
    """Read table ``name`` from the folder ``root``, with its declared ``schema`` if given:
    columns and nested fields that the files lack are then NULL, others are not read.

    Timestamps stored without a zone are read as UTC instants, so that
    ``timestamp`` columns compare and format the same on every machine.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    df = reader.parquet(f"{root.rstrip('/')}/{name}.parquet")
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)]
    if not ntz:
        return df
    return df.withColumns({c: ntz_as_utc(F.col(c)) for c in ntz})


def ntz_as_utc(c):
    """Wall-clock timestamp (no zone) -> the UTC instant it names, in any session zone."""
    return F.make_timestamp(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
        F.date_part(F.lit("SECOND"), c), F.lit("UTC"),
    )


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | str, line_end: str = "\n", split: bool = False) -> DataFrame:
    """Headered CSV with declared types, every value intact.

    Quotes inside a quoted value are doubled; line breaks, backslashes, empty
    text and outer blanks survive; only a value missing without quotes is NULL.
    As values may span lines, a file is read by one task.  With ``split``, for exports
    whose values hold no line breaks, many tasks share a large file.  A malformed line
    fails the load instead of shifting values.
    """
    return spark.read.schema(schema).csv(
        path, header=True, multiLine=not split, lineSep=line_end, quote='"', escape='"', mode="FAILFAST",
        emptyValue="", nullValue="\0",  # an empty null marker would turn empty text into NULL
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, enforceSchema=False,
    )
