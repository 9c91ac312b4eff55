"""Key-value table exports with typed attributes.

A key-value store exports each item as a JSON object whose attributes are wrapped by
type: ``{"S": text}`` for strings and timestamps, ``{"N": "12.50"}`` for numbers; null
or absent attributes are left out. The reader derives the tagged schema from the target
schema, so the whole export is parsed by Spark's JSON reader and cast column by column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _tag(dt: T.DataType) -> str:
    if isinstance(dt, _NUMERIC):
        return "N"
    if isinstance(dt, T.BooleanType):
        return "BOOL"
    return "S"


def _text(c: Column, dt: T.DataType) -> Column:
    if isinstance(dt, (T.TimestampNTZType, T.TimestampType)):
        return F.date_format(c, TS_FORMAT)
    if isinstance(dt, T.BooleanType):
        return c
    return c.cast("string")


def to_typed_items(df: DataFrame) -> DataFrame:
    """One JSON text per row (column ``item``) with every non-null attribute wrapped by type."""
    attrs = [F.when(F.col(f.name).isNotNull(), F.struct(_text(F.col(f.name), f.dataType).alias(_tag(f.dataType))))
             .alias(f.name) for f in df.schema.fields]
    return df.select(F.to_json(F.struct(*attrs)).alias("item"))


def write_kv_export(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as typed JSON lines."""
    to_typed_items(df).write.mode(mode).text(path)


def tagged_schema(schema: T.StructType) -> T.StructType:
    """The export's JSON schema for a target schema: each attribute a one-field struct."""
    def wrap(dt):
        inner = T.BooleanType() if isinstance(dt, T.BooleanType) else T.StringType()
        return T.StructType([T.StructField(_tag(dt), inner, True)])
    return T.StructType([T.StructField(f.name, wrap(f.dataType), True) for f in schema.fields])


def read_kv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read typed JSON lines back into ``schema``; absent attributes become null."""
    raw = spark.read.schema(tagged_schema(schema)).json(path)
    cols = []
    for f in schema.fields:
        v = F.col(f.name)[_tag(f.dataType)]
        if isinstance(f.dataType, T.TimestampNTZType):
            v = F.to_timestamp_ntz(v, F.lit(TS_FORMAT))
        elif not isinstance(f.dataType, (T.StringType, T.BooleanType)):
            v = v.cast(f.dataType)
        cols.append(v.alias(f.name))
    return raw.select(*cols)
