"""Writers with explicit overwrite rules.

* ``write_text`` writes one string column as text lines into a folder that
  must not exist yet (one part file per partition; ``single_file`` merges the
  partitions first, which funnels the output through one task and is meant
  for small results only).
* ``write_table`` writes a Parquet table, load by load. Each load gets a folder of
  its own, and counts once a small file in ``_loads`` says that it is complete and
  what it replaces. So a load that is cut off leaves the table as it was and can be
  run again, and nothing that an earlier run wrote is deleted. ``read_written``
  reads the current rows; folders of replaced loads can be removed by hand.
* ``write_csv`` writes a quoted CSV folder with a header line; leading and
  trailing blanks of values are kept (Spark's CSV writer trims them by default).
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_text(df: DataFrame, column: str, path: str, single_file: bool = False) -> None:
    """Text lines of ``column`` into the new folder ``path`` (fails if it exists)."""
    out = df.select(F.col(column).cast("string").alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("error").text(path)


LOADS = "_loads"


class _Folder:
    """A table folder on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self.jvm = spark.sparkContext._jvm
        self.files = self._at().getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _at(self, *parts: str):
        return self.jvm.org.apache.hadoop.fs.Path("/".join([self.path, *parts]))

    def loads(self) -> list[dict]:
        """What the finished loads say, in their order."""
        if not self.files.exists(self._at(LOADS)):
            return []
        found = []
        for name in sorted(status.getPath().getName() for status in self.files.listStatus(self._at(LOADS))):
            stream = self.files.open(self._at(LOADS, name))
            try:
                text = self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            if text.endswith("\n"):  # otherwise its writer was cut off
                found.append({"number": int(name.split("-")[0]), **json.loads(text)})
        return found

    def prepare(self) -> None:
        if self.files.exists(self._at()) and not self.files.exists(self._at(LOADS)):
            raise FileExistsError(f"{self.path} exists and was not written by this library; not writing to it")
        self.files.mkdirs(self._at(LOADS))

    def finish(self, name: str, load: dict) -> None:
        stream = self.files.create(self._at(LOADS, name), False)
        try:
            stream.write(bytearray((json.dumps(load) + "\n").encode()))
        finally:
            stream.close()


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, replace: dict[str, list[str]] | None = None,
                batch: str | None = None) -> None:
    """Add ``df`` to the table at ``path`` as a load that replaces all rows before it.

    With ``replace``, a partition column and its values as text, only these partitions are replaced, also those that
    ``df`` has no rows for. With ``batch`` nothing is replaced, and a batch that is already in the table is not
    written again. Raises ``FileExistsError`` when ``path`` exists but is no table of this library.
    """
    folder = _Folder(df.sparkSession, path)
    folder.prepare()
    loads = folder.loads()
    if batch is not None and any(load["batch"] == batch for load in loads):
        return
    name = f"{max((load['number'] for load in loads), default=0) + 1:08d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(f"{folder.path}/load={name}")
    folder.finish(name, {"load": name, "schema": df.schema.jsonValue(), "replace": replace, "batch": batch})


def read_written(spark: SparkSession, path: str, batch: str | None = None, with_load: bool = False) -> DataFrame:
    """The current rows of a table written by :func:`write_table`, or those that ``batch`` added.

    ``with_load`` keeps the column ``load``, which is larger for later loads.
    """
    loads = _Folder(spark, path).loads()
    if not loads:
        raise FileNotFoundError(f"no finished load at {path}")
    current: dict[str, set[str]] = {}  # load -> values replaced since
    column = None
    for load in loads:
        if load["replace"]:
            [(column, values)] = load["replace"].items()
            for gone in current.values():
                gone.update(values)
        elif load["batch"] is None:
            current.clear()
        current[load["load"]] = set()
    if batch is not None:
        current = {load["load"]: set() for load in loads if load["batch"] == batch}
    schema = T.StructType.fromJson(loads[-1]["schema"])
    rows = spark.read.schema(schema).option("basePath", path).parquet(*[f"{path.rstrip('/')}/load={load}" for load in current])
    for load, gone in current.items():
        if gone:
            rows = rows.filter((F.col("load") != load) | ~F.col(column).cast("string").isin(sorted(gone)))
    return rows.select(*schema.names, *["load"] * with_load)


def write_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Quoted CSV with a header line into ``path`` (fails if it exists by default)."""
    (df.write.mode(mode)
     .option("header", True)
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(path))
