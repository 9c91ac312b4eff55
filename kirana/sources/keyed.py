"""Tables of which a change rewrites only the part that it touches.

A table lies in folders by a hash of chosen columns. A change reads the folders of its keys, works
out their next rows and overwrites just these folders (Spark's dynamic partition overwrite).

Overwriting several folders is not one step, so the next rows are written beside the table first.
From then on the change counts: if it is stopped while it overwrites, the next use of the table
completes it. One writer at a time may change a table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.operators import apply_patch, delete_matching, upsert
from kirana.session import list_dirs, path_exists, touch


def fingerprint(schema: T.StructType) -> Column:
    """A 64-bit hash of a row that tells null from every value."""
    def value(f: T.StructField) -> Column:
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            return F.to_json(F.struct(F.col(f.name)), {"ignoreNullFields": "false"})
        return F.col(f.name)
    return F.xxhash64(*map(value, schema.fields), *[F.col(f.name).isNull() for f in schema.fields])


class KeyedTable:
    """The table in folder ``path``, spread over ``parts`` folders by a hash of the columns ``by``. These columns
    must be among every change's keys, and a row must keep their values. Choose ``parts`` so that a folder holds
    some hundred megabytes."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, by: Sequence[str], parts: int = 32):
        self.spark, self.path, self.schema, self.by, self.parts = spark, path.rstrip("/"), schema, list(by), parts
        self.rows = f"{self.path}/rows"
        # A folder without rows would not be overwritten, so each has a row that is not ``held``.
        self.stored = T.StructType([*schema.fields, T.StructField("held", T.BooleanType()), T.StructField("part", T.IntegerType())])

    def part(self) -> Column:
        return F.pmod(F.xxhash64(*self.by), F.lit(self.parts)).cast("int")

    def exists(self) -> bool:
        return path_exists(self.spark, f"{self.path}/created")

    def create(self, rows: DataFrame) -> None:
        """Write the table's first rows, unless it exists."""
        if not self.exists():
            self._overwrite(self._spread(rows, range(self.parts)))
            touch(self.spark, f"{self.path}/created")

    def read(self, parts: Sequence[int] | None = None) -> DataFrame:
        """All rows, or those of some folders only."""
        self.complete()
        stored = self.spark.read.schema(self.stored).parquet(self.rows)
        if parts is not None:
            stored = stored.where(F.col("part").isin(*parts))
        return stored.where("held").select(*self.schema.fieldNames())

    def changes(self) -> list[str]:
        """The names of all changes that count, in order."""
        return [c.split("-", 1)[1] for c in self._written()]

    def change(self, keys: DataFrame, step: Callable[[DataFrame], DataFrame], name: str = "change") -> list[int]:
        """Replace the rows of all folders that ``keys`` (with the columns ``by``) lie in by what ``step`` makes of
        them. Returns the numbers of the folders overwritten."""
        touched = sorted(r.part for r in keys.select(self.part().alias("part")).distinct().collect())    # at most ``parts``
        return self.replace(touched, step(self.read(touched)), name)

    def replace(self, parts: Sequence[int], rows: DataFrame, name: str = "change") -> list[int]:
        """Overwrite the folders ``parts`` by ``rows``, which must belong there."""
        number = 1 + max((int(c.split("-")[0]) for c in list_dirs(self.spark, f"{self.path}/changes")), default=0)
        self._spread(rows, parts).write.partitionBy("part").parquet(f"{self.path}/changes/{number:08d}-{name}")
        self.complete()
        return list(parts)

    def upsert(self, rows: DataFrame, keys: Sequence[str], name: str = "change") -> list[int]:
        return self.change(rows, lambda old: upsert(old, rows, keys), name)

    def patch(self, patch: DataFrame, keys: Sequence[str], fields: Sequence[str], changed: str | None = "changed") -> list[int]:
        return self.change(patch, lambda old: apply_patch(old, patch, keys, fields, changed))

    def delete(self, keys: DataFrame, on: Sequence[str], pred: Column | None = None) -> list[int]:
        return self.change(keys, lambda old: delete_matching(old, keys, on, pred))

    def sums(self, rows: DataFrame) -> dict[int, tuple]:
        """Per folder: the number of ``rows`` that belong there and two checksums of them."""
        found = rows.select(self.part().alias("part"), fingerprint(self.schema).alias("mark")).groupBy("part").agg(
            F.count(F.lit(1)), F.bit_xor("mark"), F.sum(F.col("mark").cast("decimal(38,0)")))
        return {r[0]: tuple(r)[1:] for r in found.collect()}

    def copy_from(self, source: DataFrame, keys: Sequence[str]) -> list[int]:
        """Upsert ``source``, but only into folders whose checksums differ from its own. Rows that the source
        doesn't have stay; their folders always differ."""
        theirs, ours = self.sums(source), self.sums(self.read())
        differing = sorted(p for p in theirs if theirs[p] != ours.get(p))
        if not differing:
            return []
        rows = source.where(self.part().isin(*differing))
        return self.replace(differing, upsert(self.read(differing), rows, keys))

    def complete(self) -> None:
        """Overwrite the folders of changes that count but were stopped."""
        done = set(list_dirs(self.spark, f"{self.path}/applied"))
        for change in self._written():
            if change not in done:
                self._overwrite(self.spark.read.schema(self.stored).parquet(f"{self.path}/changes/{change}"))
                touch(self.spark, f"{self.path}/applied/{change}/done")

    def _written(self) -> list[str]:
        folder = f"{self.path}/changes"
        return [c for c in list_dirs(self.spark, folder) if path_exists(self.spark, f"{folder}/{c}/_SUCCESS")]

    def _spread(self, rows: DataFrame, parts: Sequence[int]) -> DataFrame:
        marks = self.spark.createDataFrame([(False, p) for p in parts], "held boolean, part int")
        held = rows.select(*self.schema.fieldNames()).withColumns({"held": F.lit(True), "part": self.part()})
        return held.unionByName(marks, allowMissingColumns=True).hint("rebalance", "part")

    def _overwrite(self, stored: DataFrame) -> None:
        stored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(self.rows)
