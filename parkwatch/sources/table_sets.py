"""Tables in one folder that change together.

Each table is a list of data folders. A version file holds the lists of all tables, and the newest version is
what readers see, so a new version switches every table at once. Data is written first, into folders that no version
names yet; a job that stops before its switch leaves nothing that readers can see. Nothing is
deleted: a reader that began before a switch goes on reading the old folders.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

VERSIONS, DATA = "_versions", "_data"
FILE_BYTES = 128 << 20

Tables = dict[str, list[str]]


class TableSet:
    """The tables in the folder ``root``, which is made by the first switch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")

    def _files(self):
        return self._path("").getFileSystem(self._conf)

    def exists(self) -> bool:
        return self._files().exists(self._path(VERSIONS))

    def current(self, version: int | None = None) -> tuple[int, Tables]:
        """The newest version's number and tables, or those of an earlier one; 0 and none before the first switch."""
        files = self._files()
        if not self.exists() or version == 0:
            return 0, {}
        names = [s.getPath().getName() for s in files.listStatus(self._path(VERSIONS))]
        newest = max((n for n in names if n.endswith(".json") and n[0] != "_" and version in (None, int(n[:-5]))), default=None)
        if newest is None:
            return 0, {}
        stream = files.open(self._path(f"{VERSIONS}/{newest}"))
        try:
            return int(newest[:-5]), json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def write(self, name: str, rows: DataFrame) -> str:
        """Write rows into a new data folder; a switch makes them part of a table."""
        folder = f"{name}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.root}/{DATA}/{folder}")
        return folder

    def _publish(self, number: int, tables: Tables) -> bool:
        """Create version ``number``; false if it was there already."""
        files, draft = self._files(), self._path(f"{VERSIONS}/_{uuid.uuid4().hex}")
        out = files.create(draft, False)
        out.write(bytearray(json.dumps(tables).encode()))
        out.close()
        kinds = getattr(self._jvm.org.apache.hadoop.fs, "Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(kinds, 1)
        options[0] = kinds.NONE
        try:
            context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), self._conf)
            context.rename(files.makeQualified(draft), files.makeQualified(self._path(f"{VERSIONS}/{number:012d}.json")), options)
            return True
        except Py4JJavaError as error:
            if "FileAlreadyExists" not in error.java_exception.getClass().getName():
                raise
            return False

    def switch(self, change: Callable[[Tables], Tables]) -> int:
        """Make a new version out of the newest one by ``change``, which runs again if another job was faster."""
        while True:
            number, tables = self.current()
            changed = change(dict(tables))
            if changed == tables:
                return number
            if self._publish(number + 1, changed):
                return number + 1

    def read(self, name: str, schema, version: int | None = None) -> DataFrame:
        """The rows of a table as of now, or of an earlier version. Columns of ``schema`` that older folders lack are null there."""
        folders = self.current(version)[1].get(name, [])
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{DATA}/{folder}" for folder in folders])

    def files_of(self, name: str) -> str:
        """A glob of all data folders of a table, for streams that watch for new files."""
        return f"{self.root}/{DATA}/{name}-*"

    def file_sizes(self, name: str) -> dict[str, list[int]]:
        """The sizes of the data files in each folder of a table."""
        files = self._files()
        return {folder: [s.getLen() for s in files.listStatus(self._path(f"{DATA}/{folder}")) if s.getPath().getName()[0] not in "_."]
                for folder in self.current()[1].get(name, [])}

    def merge_files(self, name: str, file_bytes: int = FILE_BYTES) -> int:
        """Rewrite the folders of a table whose files are small into files of about ``file_bytes``; returns the version.

        Rows that are added meanwhile stay. A merge that stops halfway has changed nothing and can be run again.
        """
        small = {folder: sizes for folder, sizes in self.file_sizes(name).items() if sum(sizes) < len(sizes) * file_bytes / 2}
        total, count = sum(map(sum, small.values())), sum(map(len, small.values()))
        wanted = max(1, round(total / file_bytes))
        if wanted >= count:
            return self.current()[0]
        rows = self.spark.read.option("mergeSchema", "true").parquet(*[f"{self.root}/{DATA}/{folder}" for folder in small])
        merged = self.write(name, rows.coalesce(wanted))

        def replace(tables: Tables) -> Tables:
            if not set(small) <= set(tables[name]):  # another merge was faster
                return tables
            return tables | {name: [merged, *[folder for folder in tables[name] if folder not in small]]}

        return self.switch(replace)
