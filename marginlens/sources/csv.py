"""Headed CSV files that read back to exactly the rows written.

Fields holding commas, double quotes, inch marks, line breaks or non-ASCII
letters are quoted with doubled inner quotes (RFC 4180). Leading and trailing
spaces are kept. Booleans are written as ``True``/``False``, NULL as an empty
unquoted field and an empty string as ``""``. Timestamps keep microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_READ_NULL = "\u0000null\u0000"
_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a folder of headed CSV files."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.BooleanType):
            c = F.when(c, F.lit("True")).when(~c, F.lit("False"))
        cols.append(c.alias(f.name))
    writer = df.select(*cols).write.mode(mode)
    for k, v in _OPTIONS.items():
        writer = writer.option(k, v)
    writer.option("quoteAll", "false").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` with a fixed schema."""
    text_schema = T.StructType(
        [
            T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.BooleanType) else f.dataType, True)
            for f in schema.fields
        ]
    )
    reader = spark.read.schema(text_schema).option("mode", "FAILFAST").option("multiLine", "true")
    for k, v in _OPTIONS.items():
        if k not in ("emptyValue", "nullValue"):
            reader = reader.option(k, v)
    # An unquoted empty field reads as the null marker (then NULL); a quoted
    # empty field reads as the empty string. Using one text for both would
    # turn empty strings into NULL.
    df = reader.option("nullValue", _READ_NULL).option("emptyValue", "").csv(path)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.BooleanType):
            c = F.when(c == "True", F.lit(True)).when(c == "False", F.lit(False))
        cols.append(c.alias(f.name))
    return df.select(*cols)
