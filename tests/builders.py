"""Small tables built row by row for hand-worked cases. All values are made up for the
tests; fields not given are null."""

import datetime as dt
from decimal import Decimal

from kirana.schemas import TABLES


def table(spark, name, rows, schema=None):
    schema = schema or TABLES[name]
    names = schema.fieldNames()
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, schema)


def D(x):
    return Decimal(str(x))


def ts(s):
    return dt.datetime.fromisoformat(s)
