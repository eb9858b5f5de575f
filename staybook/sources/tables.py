"""Reading, writing and publishing tables.

A database is a folder with one Parquet table per name. `Database` reads
tables lazily under their declared schemas, so a query touches only the
tables it names and Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staybook.sources.catalog import TABLES, schema_of


def table_path(root: str, name: str) -> str:
    """Location of a table under a database folder.

    A table is a single `<name>.parquet` file or a folder of part files named
    `<name>` (what `append_rows` and `write_table` produce).
    """
    single = os.path.join(root, f"{name}.parquet")
    folder = os.path.join(root, name)
    return folder if not _exists(single) and _exists(folder) else single


def _exists(path: str) -> bool:
    """Whether the file system that Spark reads `path` from has it."""
    spark = SparkSession.active()
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read every row and column of a table under its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


class Database(Mapping):
    """Tables of one database folder, read on first use and then reused.

    Entries can be replaced with `with_tables`, which returns a new database
    that reads the remaining tables from the same folder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 tables: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._tables: dict[str, DataFrame] = dict(tables or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.root is None:
                raise KeyError(name)
            self._tables[name] = scan_table(self.spark, self.root, name)
        return self._tables[name]

    def _names(self) -> list[str]:
        stored = [] if self.root is None else [
            n for n in TABLES if n not in self._tables and _exists(table_path(self.root, n))]
        return [*self._tables, *stored]

    def __iter__(self):
        return iter(self._names())

    def __len__(self) -> int:
        return len(self._names())

    def with_tables(self, **tables: DataFrame) -> "Database":
        merged = dict(self._tables)
        merged.update(tables)
        return Database(self.spark, self.root, merged)


def load_db(spark: SparkSession, root: str) -> Database:
    return Database(spark, root)


def conform_rows(df: DataFrame, name: str) -> DataFrame:
    """Rows with any column list as rows of a stored table: columns matched by
    name and cast to the declared types (text dates become dates, unusable
    values NULL), omitted columns NULL, extra columns dropped."""
    from staybook.functions.columns import parse_date, parse_datetime

    schema = TABLES[name].schema
    given = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = given.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        value = F.col(src)
        if isinstance(df.schema[src].dataType, T.StringType) and \
                isinstance(field.dataType, (T.TimestampNTZType, T.DateType)):
            parsed = parse_datetime(value) if isinstance(field.dataType, T.TimestampNTZType) \
                else parse_date(value)
            cols.append(parsed.cast(field.dataType).alias(field.name))
        else:
            cols.append(value.try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def append_rows(df: DataFrame, root: str, name: str) -> None:
    """Append rows to a table folder, in the table's declared column order."""
    cols = [f.name for f in schema_of(name).fields]
    df.select(*[F.col(c).cast(schema_of(name)[c].dataType) for c in cols]) \
        .write.mode("append").parquet(os.path.join(root, name))


def write_table(df: DataFrame, root: str, name: str) -> str:
    """Write a table to a new folder; refuses to replace an existing one."""
    path = os.path.join(root, name)
    df.write.mode("errorifexists").parquet(path)
    return path


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Publish tables and derived views by name, for SQL reads. A name that is
    already published is replaced."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def stored_table_names() -> list[str]:
    return list(TABLES)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Taken from `spark.checkpoint.dir` (or the context's checkpoint folder);
    callers that run without one must set it on the session first.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one job run."""
    return os.path.join(shared_dir(spark), "staybook-runs", f"{label}-{uuid.uuid4().hex[:12]}")


def materialise(df: DataFrame, label: str = "stage") -> DataFrame:
    """Compute a frame once and cut its lineage: writes it as a table in a new
    folder under the shared checkpoint folder and reads it back. Later steps
    that use the frame several times then scan the table instead of
    recomputing it, and a lost executor costs a re-read, not a recompute."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
