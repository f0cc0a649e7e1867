"""A small store of named Parquet tables registered in the session catalog.

Each table is an external Parquet table.  An overwrite writes a fresh folder
and then repoints the catalog entry, so a job may read the table it replaces
(the write is staged).  Appends and insert-only merges add files to the current
folder.  This assumes one writer per table and is not transactional: a failed
overwrite leaves the previous folder in place and current, a failed append may
leave partial files that a rerun of the same merge ignores by key.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.merge import insert_only_rows, keys_present, type1_merge


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch folder: the session's ``spark.checkpoint.dir``."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    Several passes over the result (counts, quantiles, joins) then do not
    recompute its plan, a lost executor does not force a recompute either, and
    the planner sees the real size of the data.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/tidemark/stage/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _by_partition(df: DataFrame, partition: str) -> DataFrame:
    """Rows of a partition together, in as many tasks and files as their size asks for."""
    return df.hint("rebalance", partition)


def _values(df: DataFrame, partition: str) -> list[int]:
    return sorted(r[0] for r in df.select(partition).distinct().collect())


def _literal(text: str) -> str:
    """A text as a SQL literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


class TableStore:
    """Named tables under ``root``, registered in catalog database ``database``."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.db = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/_db'")

    @classmethod
    def scratch(cls, spark: SparkSession, job: str) -> "TableStore":
        """A store of its own for one run of ``job``, under the shared folder."""
        run = f"{job}_{uuid.uuid4().hex[:12]}"
        return cls(spark, f"{shared_dir(spark)}/tidemark/{run}", run)

    def name(self, table: str) -> str:
        return f"`{self.db}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.db}.{table}")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def location(self, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").collect()
        return next(r.data_type for r in rows if r.col_name == "Location")

    def overwrite(self, table: str, df: DataFrame, partition: str | None = None) -> DataFrame:
        """Replace all rows and the schema; staged, so ``df`` may read ``table``.

        With ``partition`` the files are laid out by that column, which keyed
        merges then use to read only what a batch touches.
        """
        path = f"{self.root}/{table}/v_{uuid.uuid4().hex[:12]}"
        if partition is None:
            df.write.mode("errorifexists").parquet(path)
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
            self.spark.sql(f"CREATE TABLE {self.name(table)} USING parquet LOCATION '{path}'")
            return self.read(table)
        staging = f"{table}__{uuid.uuid4().hex[:12]}"
        (
            _by_partition(df, partition).write.format("parquet").partitionBy(partition)
            .option("path", path).saveAsTable(self.name(staging))
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        self.spark.sql(f"ALTER TABLE {self.name(staging)} RENAME TO {self.name(table)}")
        return self.read(table)

    def append(self, table: str, df: DataFrame, evolve: bool = False) -> DataFrame:
        """Append without deduplication.  With ``evolve`` new columns are added to
        the table (older rows read them as NULL) and absent ones are written NULL;
        shared columns are cast to the table's types."""
        if not self.exists(table):
            return self.overwrite(table, df)
        current = self.read(table).schema
        have = {f.name for f in current.fields}
        new = [f for f in df.schema.fields if f.name not in have]
        if new and not evolve:
            raise ValueError(f"append: {[f.name for f in new]} not in {table}")
        if new:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD COLUMNS ({cols})")
            current = self.read(table).schema
        present = set(df.columns)
        out = df.select(
            *[
                (F.col(f"`{f.name}`") if f.name in present else F.lit(None))
                .cast(f.dataType)
                .alias(f.name)
                for f in current.fields
            ]
        )
        out.write.insertInto(self.name(table))
        self.spark.catalog.refreshTable(self.name(table))
        return self.read(table)

    def merge_insert_only(
        self, table: str, source: DataFrame, keys: Sequence[str], partition: str | None = None
    ) -> DataFrame:
        """Create on first load, else add only rows whose key is absent.

        ``source`` must hold one row per key (choose the winner before).
        ``partition`` names an integer column that the key determines: the table
        is laid out by it, and a merge reads only the partitions of its batch.
        """
        if not self.exists(table):
            return self.overwrite(table, source.where(keys_present(source, keys)), partition)
        target = self.read(table)
        if partition:
            source = self._stage(source)
            target = target.where(F.col(partition).isin(_values(source, partition)))
        rows = insert_only_rows(target, source.select(*target.columns), keys)
        # materialise the new rows first: the insert then no longer reads the target
        staged = self._stage(rows)
        (_by_partition(staged, partition) if partition else staged).write.insertInto(self.name(table))
        self.spark.catalog.refreshTable(self.name(table))
        return self.read(table)

    def merge_type1(
        self,
        table: str,
        source: DataFrame,
        keys: Sequence[str],
        compare: Sequence[str] | None = None,
        partition: str | None = None,
    ) -> DataFrame:
        """Create on first load, else a type-1 upsert.

        Without ``partition`` the merged table is written as a staged overwrite.
        With it (an integer column that the key determines) a merge reads only
        the partitions its source rows fall in, writes their merged rows to a
        new folder and repoints just those partitions, so its cost follows the
        batch, not the table, and no file is deleted.
        """
        clean = source.where(keys_present(source, keys))
        if not self.exists(table):
            return self.overwrite(table, clean, partition)
        target = self.read(table)
        clean = clean.select(*target.columns)
        if partition is None:
            return self.overwrite(table, type1_merge(target, clean, keys, compare, action=None))
        clean = self._stage(clean)
        touched = _values(clean, partition)
        merged = type1_merge(target.where(F.col(partition).isin(touched)), clean, keys, compare, action=None)
        base = f"{self.root}/{table}/p_{uuid.uuid4().hex[:12]}"
        _by_partition(merged.select(*target.columns), partition).write.partitionBy(partition).parquet(base)
        for k in touched:
            self._point(table, f"{partition}={k}", f"{base}/{partition}={k}")
        self.spark.catalog.refreshTable(self.name(table))
        return self.read(table)

    def replace_slots(self, table: str, df: DataFrame, slots: Sequence[str]) -> DataFrame:
        """Replace, for each combination of the text columns ``slots`` in ``df``, all
        rows that ``table`` holds for it; other combinations stay as they are.

        The rows go to new folders, numbered rather than named by the values, to
        which the catalog is then pointed; earlier files stay where they are.
        """
        data = [f for f in df.schema.fields if f.name not in slots]
        if not self.exists(table):
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data)
            parts = ", ".join(f"`{c}` string" for c in slots)
            self.spark.sql(
                f"CREATE TABLE {self.name(table)} ({cols}, {parts}) USING parquet PARTITIONED BY "
                f"({', '.join(f'`{c}`' for c in slots)}) LOCATION '{self.root}/{table}/t_{uuid.uuid4().hex[:12]}'"
            )
        df = self._stage(df)
        # one row per slot: as many as the catalog has to list anyway
        found = [tuple(r) for r in df.select(*slots).distinct().collect()]
        if not found:
            return self.read(table)
        schema = ", ".join(f"`{c}` string" for c in slots) + ", _slot int"
        numbers = self.spark.createDataFrame([(*values, i) for i, values in enumerate(found)], schema)
        base = f"{self.root}/{table}/s_{uuid.uuid4().hex[:12]}"
        numbered = df.join(numbers, list(slots)).select(*[f.name for f in data], "_slot")
        _by_partition(numbered, "_slot").write.partitionBy("_slot").parquet(base)
        for i, values in enumerate(found):
            slot = ", ".join(f"`{c}`={_literal(v)}" for c, v in zip(slots, values))
            self._point(table, slot, f"{base}/_slot={i}")
        self.spark.catalog.refreshTable(self.name(table))
        return self.read(table)

    def _point(self, table: str, partition: str, location: str) -> None:
        name = self.name(table)
        self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({partition}) LOCATION '{location}'")
        self.spark.sql(f"ALTER TABLE {name} PARTITION ({partition}) SET LOCATION '{location}'")

    def _stage(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/_staged/{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
