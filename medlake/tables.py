"""Warehouse tables on plain files, with staged, atomic replacement.

Plain Parquet/ORC tables cannot be updated in place, and Spark refuses to
overwrite a table that the same plan reads.  A :class:`Warehouse` therefore
writes every new content of a table to a fresh version folder and then points
the catalog entry at it with ``ALTER TABLE ... SET LOCATION``: a reader sees
either the old or the new version, never a partial one, and a failed write
leaves the old version in place.  The swap assumes one writer per table.

Several tables are replaced together in a new generation: they are built under
names of their own, and a single change of the database's properties says which
names are current.  A stop at any moment leaves either all old or all new tables.
A :class:`Warehouse` keeps to the generation it found when it was made; the old
tables stay until the next one is begun.

Version folders live under the warehouse root, which defaults to a run folder
under the session's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from medlake.session import new_run_dir, unique_name


# What tells the tables of one generation from those of another.
GENERATION = re.compile("__[0-9a-f]{12}$")


def _sql_type(dtype) -> str:
    return dtype.simpleString()


def _shape(schema):
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def ddl_columns(schema) -> str:
    """Column list for CREATE TABLE from a schema."""
    return ", ".join(f"`{f.name}` {_sql_type(f.dataType)}" for f in schema.fields)


class Warehouse:
    """A catalog database whose tables are versioned folders under ``root``."""

    def __init__(self, spark: SparkSession, database: str, root: str):
        self.spark = spark
        self.database = database
        self.root = root.rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/_managed'")
        self.current = self._generation()

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "Warehouse":
        """A new, empty warehouse for one run of ``job``."""
        return cls(spark, unique_name(job), new_run_dir(spark, job))

    def _generation(self) -> dict[str, str]:
        """The catalog name of every table that was last replaced together with others."""
        about = self.spark.sql(f"DESCRIBE DATABASE EXTENDED `{self.database}`").where("info_name = 'Properties'").first()
        return dict(re.findall(r"\(current\.(\w+),(\w+)\)", about[1])) if about else {}

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{self.current.get(table, table)}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{self.current.get(table, table)}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def new_location(self, table: str) -> str:
        return f"{self.root}/{table}/v-{uuid.uuid4().hex[:12]}"

    def replace(self, table: str, df: DataFrame, fmt: str = "parquet") -> DataFrame:
        """Make ``df`` the table's whole content in one step.

        The rows are written to a new version folder first; only then does the
        catalog entry move to it.  A schema change drops and recreates the
        entry, which is not atomic.
        """
        location = self.new_location(table)
        df.write.format(fmt).save(location)
        if self.exists(table) and _shape(self.table(table).schema) == _shape(df.schema):
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{location}'")
            self.spark.sql(f"REFRESH TABLE {self.name(table)}")
        else:
            self.drop(table)
            self.spark.sql(f"CREATE TABLE {self.name(table)} ({ddl_columns(df.schema)}) "
                           f"USING {fmt} LOCATION '{location}'")
        return self.table(table)

    def create_partitioned(self, table: str, schema, partition_col: str, fmt: str = "parquet") -> None:
        """An empty table partitioned by ``partition_col`` (the last column)."""
        if not self.exists(table):
            self.spark.sql(f"CREATE TABLE {self.name(table)} ({ddl_columns(schema)}) USING {fmt} "
                           f"PARTITIONED BY (`{partition_col}`) LOCATION '{self.new_location(table)}'")

    def overwrite_partition(self, table: str, df: DataFrame, column: str, value: str) -> None:
        """Replace exactly one partition with ``df``'s rows (a rerun of the
        same batch rewrites its own partition instead of adding rows twice).

        A static partition spec limits the overwrite to that partition
        whatever the session's partition-overwrite mode."""
        cols = [c for c in self.table(table).columns if c != column]
        view = unique_name("_stage")
        df.select(*cols).createOrReplaceTempView(view)
        try:
            col_list = ", ".join(f"`{c}`" for c in cols)
            self.spark.sql(f"INSERT OVERWRITE TABLE {self.name(table)} PARTITION (`{column}` = '{value}') "
                           f"SELECT {col_list} FROM {view}")
        finally:
            self.spark.catalog.dropTempView(view)

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows, matched to the table's columns by name."""
        df.select(*self.table(table).columns).write.insertInto(self.name(table))

    def drop(self, table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")

    def next_generation(self, tables: list[str]) -> "Warehouse":
        """The same warehouse with new names for ``tables``, which do not exist yet.

        What is left of older generations, finished or not, is dropped first."""
        found = Warehouse(self.spark, self.database, self.root)
        for name in self._catalog_names():
            if GENERATION.search(name) and name not in found.current.values():
                self.spark.sql(f"DROP TABLE IF EXISTS `{self.database}`.`{name}`")
        mark = uuid.uuid4().hex[:12]
        found.current |= {table: f"{table}__{mark}" for table in tables}
        return found

    def adopt(self, following: "Warehouse", tables: list[str]) -> None:
        """Make the finished ``tables`` of the ``following`` generation current, all at once."""
        names = ", ".join(f"'current.{t}' = '{following.current[t]}'" for t in tables)
        self.spark.sql(f"ALTER DATABASE `{self.database}` SET DBPROPERTIES ({names})")
        self.current = self._generation()

    def truncate(self, table: str) -> DataFrame:
        """Remove every row and keep the schema (an empty new version)."""
        empty = self.spark.createDataFrame([], self.table(table).schema)
        return self.replace(table, empty)

    def _catalog_names(self) -> list[str]:
        return [t.name for t in self.spark.catalog.listTables(self.database) if not t.isTemporary]

    def tables(self) -> list[str]:
        """The current tables, by the names that :meth:`table` takes."""
        there = set(self._catalog_names())
        return sorted(t for t in {GENERATION.sub("", name) for name in there} if self.current.get(t, t) in there)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation,
    and values that depend on the partitioning are fixed from here on.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, name)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_if_exists(reader, path: str):
    """``reader(path)``, or None when the path does not exist."""
    try:
        return reader(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return None
        raise
