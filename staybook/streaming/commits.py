"""Exactly-once outputs for `foreachBatch` streams.

Structured Streaming may run a micro-batch again after a failure, with the same
batch id. A micro-batch writes all its tables to new folders and then one commit
record that names them. Readers follow the records, so the tables of a batch
become visible together, an interrupted batch shows nothing, and a batch that has
a record is not written again. Nothing is deleted.

A record can also hold notes, such as the last id given out, for the next
micro-batch. It reads one record and none of the rows written before.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class BatchLog:
    """The outputs of one stream, in a folder of its own."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.records = f"{self.root}/_commits"

    def _file(self, path: str):
        place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return place, place.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def committed(self, batch_id: int) -> bool:
        place, files = self._file(f"{self.records}/{batch_id}")
        return files.exists(place)

    def notes(self, batch_id: int) -> dict:
        """What the batch before this one noted; nothing for the first batch."""
        place, files = self._file(f"{self.records}/{batch_id - 1}")
        if not files.exists(place):
            return {}
        stream = files.open(place)
        try:
            return json.loads(bytes(stream.readAllBytes()))["notes"]
        finally:
            stream.close()

    def write(self, tables: Mapping[str, DataFrame], batch_id: int, notes: dict | None = None) -> None:
        """Write the tables of one micro-batch and commit them together."""
        if self.committed(batch_id):
            return
        folder = f"batch={batch_id}-{uuid.uuid4().hex}"
        for name, rows in tables.items():
            rows.write.parquet(f"{self.root}/{name}/{folder}")
        place, files = self._file(f"{self.records}/{batch_id}")
        out = files.create(place, False)
        out.write(bytearray(json.dumps(
            {"batch": batch_id, "folder": folder, "tables": list(tables), "notes": notes or {}}).encode()))
        out.close()

    def _folders(self, table: str) -> list[str]:
        place, files = self._file(self.records)
        if not files.exists(place):
            return []
        rows = self.spark.read.schema("batch long, folder string, tables array<string>").json(self.records) \
            .where(F.array_contains("tables", table)).orderBy("batch").select("folder").collect()
        return [f"{self.root}/{table}/{r['folder']}" for r in rows]

    def _read(self, folders: list[str], schema: T.StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """All committed rows of a table."""
        return self._read(self._folders(table), schema)

    def latest(self, table: str, schema: T.StructType) -> DataFrame:
        """The rows of the last committed batch, for outputs that are snapshots."""
        return self._read(self._folders(table)[-1:], schema)
