"""Stored tables cut into ranges of their key.

A stored table has one row per key.  Its rows lie in one folder per range of
keys, so a load that brings a few keys rewrites a few folders and leaves the
others as they are.  Every write makes a new version: a folder with the
ranges that changed, and a manifest that names the folder of every range,
changed or not.  The manifest is written last, so a version without one was
never finished.

Many loads can be written as one version.  Every row then has the number of
the load that brought it and of the one that replaced it, so the table can be
read as each load left it, and what is written grows with what the loads
bring, not with the size of the table for each of them.

Inside a range, files are sorted by key: a filter on keys skips the row groups
outside it.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

#: Keys in one range of a new table.  At 5 kB a row this makes folders of up to 5 GB.
KEYS_PER_RANGE = 1_000_000
#: A full range is written by so many tasks.
FILES_PER_RANGE = 32
RANGE, SLOT = "key_range", "range_slot"
#: The load that brought a row (none: it was there before) and the one that replaced it (none: it is current).
LOADED, REPLACED = "loaded_by", "replaced_by"
MANIFEST_SCHEMA = "key string, width bigint, table_schema string, folders map<bigint, string>"


@dataclass(frozen=True)
class RangedTable:
    """One version of a stored table; ``folders`` has the place of each range below ``root``.

    With ``load``, it is read as that load left it, else as the last one did.
    """

    root: str
    key: str
    width: int
    schema: StructType
    folders: dict[int, str]
    load: int | None = None

    def at(self, load: int) -> RangedTable:
        """The table as one of the loads of this version left it."""
        return replace(self, load=load)

    def history(self, spark: SparkSession, ranges: set[int] | None = None) -> DataFrame:
        """All rows of this version, replaced ones too, with ``LOADED`` and ``REPLACED``."""
        chosen = [x for x in sorted(self.folders) if ranges is None or x in ranges]
        schema = StructType([*self.schema.fields, StructField(LOADED, LongType()), StructField(REPLACED, LongType())])
        if not chosen:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*(os.path.join(self.root, self.folders[x]) for x in chosen))

    def read(self, spark: SparkSession, ranges: set[int] | None = None) -> DataFrame:
        """The rows of the given ranges, or of all."""
        return self.left_of(self.history(spark, ranges))

    def left_of(self, history: DataFrame) -> DataFrame:
        """The rows of this version's ``history`` that are in the table."""
        stays = F.col(REPLACED).isNull()
        if self.load is not None:
            stays = (stays | (F.col(REPLACED) > self.load)) & (F.col(LOADED).isNull() | (F.col(LOADED) <= self.load))
        return history.where(stays).drop(LOADED, REPLACED)

    def ranges_of(self, rows: DataFrame) -> set[int]:
        """The ranges that the keys of ``rows`` fall into."""
        return _distinct_ranges(rows.select(range_of(self.key, self.width).alias(RANGE)))


def range_of(key: str, width: int) -> Column:
    """The number of the range that a key falls into; keys around zero share range 0."""
    return F.call_function("div", F.col(key), F.lit(width)).cast("bigint")


def _distinct_ranges(numbers: DataFrame) -> set[int]:
    """Range numbers on the driver: as many as the table has folders, not rows."""
    return {x[0] for x in numbers.where(F.col(RANGE).isNotNull()).distinct().collect()}


def _manifest(root: str, version: str) -> str:
    return os.path.join(root, "manifests", version)


def _dealt(rows: DataFrame, key: str, width: int) -> DataFrame:
    """Rows with their range, all rows of a key in one task."""
    slots = {RANGE: range_of(key, width), SLOT: F.pmod(F.col(key), F.lit(FILES_PER_RANGE))}
    return rows.withColumns(slots).repartition(RANGE, SLOT)


def write_ranges(rows: DataFrame, root: str, version: str, key: str, width: int = KEYS_PER_RANGE) -> RangedTable:
    """Write ``rows``, unique on ``key``, as a new version of the table in ``root``."""
    dealt = _dealt(rows, key, width).sortWithinPartitions(RANGE, key)
    return _write(dealt, version, RangedTable(root, key, width, rows.schema, {}))


def _write(dealt: DataFrame, version: str, earlier: RangedTable) -> RangedTable:
    """Ranges of ``earlier`` that no row falls into stay as they are; the others are replaced whole."""
    spark, root = dealt.sparkSession, earlier.root
    target = os.path.join(root, version)
    dealt.drop(SLOT).write.mode("errorifexists").partitionBy(RANGE).parquet(target)
    stored = StructType([x for x in dealt.schema.fields if x.name not in (RANGE, SLOT)]).add(RANGE, LongType())
    written = _distinct_ranges(spark.read.schema(stored).parquet(target).select(RANGE))
    table = replace(earlier, folders=earlier.folders | {x: f"{version}/{RANGE}={x}" for x in written}, load=None)
    manifest = spark.createDataFrame([(table.key, table.width, table.schema.json(), table.folders)], MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("errorifexists").parquet(_manifest(root, version))
    return table


def read_ranges(spark: SparkSession, root: str, version: str) -> RangedTable:
    """A version that ``write_ranges`` wrote."""
    row = spark.read.schema(MANIFEST_SCHEMA).parquet(_manifest(root, version)).first()
    schema = StructType.fromJson(json.loads(row["table_schema"]))
    return RangedTable(root, row["key"], row["width"], schema, row["folders"])


def upsert_ranges(batch: DataFrame, version: str, table: RangedTable, touched: set[int]) -> RangedTable:
    """``table`` with ``batch`` applied: new keys are added, rows of known keys replaced whole, none deleted.

    ``batch`` is unique on the key or, if it holds several loads, on the key
    and their number in ``LOADED``.  Only the ``touched`` ranges are read and
    written, once for all loads.
    """
    if LOADED not in batch.columns:
        batch = batch.withColumn(LOADED, F.lit(1).cast("bigint"))
    before = table.read(batch.sparkSession, touched).withColumn(LOADED, F.lit(None).cast("bigint"))
    dealt = _dealt(before.unionByName(batch.select(*before.columns)), table.key, table.width)
    # The columns that the rows were dealt by come first, so they aren't moved again.
    later = Window.partitionBy(RANGE, SLOT, table.key).orderBy(F.col(LOADED).asc_nulls_first())
    return _write(dealt.withColumn(REPLACED, F.lead(LOADED).over(later)), version, table)
