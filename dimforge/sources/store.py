"""Versioned Parquet tables with atomic publish.

Parquet files cannot be updated in place, and overwriting a path while reading
it destroys the data. Each table therefore lives in numbered version folders
``<root>/<table>/version=<n>``. A version is written first (``stage``), can be
checked by reading the written files, and becomes visible only when a small
``_PUBLISHED`` marker is created (``commit``). Readers always take the newest
published version, so a load that dies part-way leaves an unmarked folder
that nobody reads, and the previous version stays current.

A version may also take over folders of older ones; a ``_PARTS`` file lists all that belong to it.
An append writes only its new rows this way. A table stored in slices (one folder for each value of a
column, such as a month) can have single slices replaced or compacted, while the files of all others
stay as they are, and a filter on that column reads only the slices it needs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_PREFIX = "version="
_MARKER = "_PUBLISHED"
_PARTS = "_PARTS"


class TableStore:
    """A folder of versioned tables on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._made: set[tuple[str, int]] = set()

    def _fs(self, path: str):
        p = self._Path(path)
        return p.getFileSystem(self._conf), p

    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _version_path(self, table: str, version: int) -> str:
        return f"{self.table_path(table)}/{_PREFIX}{version:06d}"

    def versions(self, table: str) -> list[tuple[int, bool]]:
        """All version folders of a table as ``(number, complete)``, oldest first."""
        fs, p = self._fs(self.table_path(table))
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_PREFIX):
                n = int(name[len(_PREFIX) :])
                done = fs.exists(self._Path(f"{status.getPath().toString()}/{_MARKER}"))
                out.append((n, bool(done)))
        return sorted(out)

    def current_version(self, table: str) -> int | None:
        complete = [n for n, done in self.versions(table) if done]
        return complete[-1] if complete else None

    def exists(self, table: str) -> bool:
        return self.current_version(table) is not None

    def read(self, table: str, schema: StructType | None = None, version: int | None = None, where: Column | None = None) -> DataFrame | None:
        """The newest complete version (or a given one), or None if the table has none.

        ``where`` may test the column that the table is sliced by; other slices are then not read.
        """
        v = self.current_version(table) if version is None else version
        return None if v is None else self._load(table, self.parts(table, v), schema, where)

    def read_latest(self, table: str, keys: list[str], schema: StructType, version: int | None = None) -> DataFrame | None:
        """A version (the newest complete one by default) of a table whose appended rows replace earlier ones of the same key."""
        v = self.current_version(table) if version is None else version
        if v is None or len(self.parts(table, v)) < 2:
            return self.read(table, schema, v)
        first, *later = self.parts(table, v)
        base, changes = self._load(table, [first], schema), self._load(table, later, schema, keep_version=True)
        row = F.max_by(F.struct(*schema.fieldNames()), "version").alias("row")
        newest = changes.groupBy(*[F.col(k).alias(f"__{k}") for k in keys]).agg(row).select("row.*")
        return base.join(newest.select(*keys), keys, "left_anti").select(*schema.fieldNames()).unionByName(newest)

    def read_apart(self, table: str, schema: StructType, one: int, other: int) -> DataFrame | None:
        """The rows in folders that belong to only one of two versions, or None if the versions share no folder."""
        a, b = set(self.parts(table, one)), set(self.parts(table, other))
        return self._load(table, sorted(a ^ b), schema) if a & b else None

    def _load(self, table: str, folders: list[str], schema: StructType | None, where: Column | None = None, keep_version: bool = False) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)  # the limit lets Spark plan for no rows
        reader = self.spark.read.option("basePath", self.table_path(table))
        df = (reader if schema is None else reader.schema(schema)).parquet(*[f"{self.table_path(table)}/{f}" for f in folders])
        df = df if where is None else df.where(where)
        # The folders' own columns come after those of the files.
        slices = [part.split("=")[0] for part in folders[0].split("/")]
        return df.drop(*[c for c in slices if not (keep_version and c == "version")])

    def parts(self, table: str, version: int) -> list[str]:
        """The folders, below the table's own, whose files make up a version."""
        text = self._text(f"{self._version_path(table, version)}/{_PARTS}")
        return self._own_parts(table, version) if text is None else text.split()

    def _own_parts(self, table: str, version: int) -> list[str]:
        """The folders that a version wrote itself: one for each slice, or a single one."""
        fs, p = self._fs(self._version_path(table, version))
        found = [(s.isDirectory(), s.getPath().getName()) for s in fs.listStatus(p)]
        slices = sorted(name for folder, name in found if folder and "=" in name)
        if slices:
            return [f"{p.getName()}/{name}" for name in slices]
        return [p.getName()] if any(name.endswith(".parquet") for _, name in found) else []

    def _text(self, path: str) -> str | None:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _put(self, path: str, text: str = "") -> None:
        fs, p = self._fs(path)
        stream = fs.create(p, False)
        stream.write(text.encode())
        stream.close()

    def note(self, table: str) -> str:
        """What was noted when the current version was made."""
        v = self.current_version(table)
        return "" if v is None else self._text(f"{self._version_path(table, v)}/{_MARKER}")

    def stage(
        self,
        table: str,
        df: DataFrame,
        *,
        sort_within: list[str] | None = None,
        partition_by: list[str] | None = None,
        bloom_filter: list[str] | None = None,
    ) -> int:
        """Write ``df`` as the next, not yet visible, version of ``table`` and return its number.

        ``sort_within`` sorts each file by the lookup key so row-group statistics
        let later reads skip data, and ``bloom_filter`` writes Parquet bloom
        filters for point lookups on those columns (together, the role of an
        index on the key). ``partition_by`` stores one slice for each value; rows are first brought
        together by slice, in as many tasks as its size needs.
        """
        existing = self.versions(table)
        version = (existing[-1][0] + 1) if existing else 1
        out = df.hint("rebalance", *partition_by) if partition_by else df
        if sort_within:
            out = out.sortWithinPartitions(*(partition_by or []), *sort_within)
        writer = out.write.mode("errorifexists")
        for col in bloom_filter or []:
            writer = writer.option(f"parquet.bloom.filter.enabled#{col}", "true")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self._version_path(table, version))
        self._made.add((table, version))
        return version

    def read_staged(self, table: str, version: int, schema: StructType | None = None) -> DataFrame:
        return self._load(table, self._own_parts(table, version), schema)

    def commit(self, table: str, version: int, *, append: bool = False, replace: Iterable[str] = (), note: str = "") -> None:
        """Make a staged version the current one (an atomic marker-file creation).

        With ``append`` the rows of the version current until now stay part of the table, but for
        the slices named in ``replace``, such as ``month=202412``.
        """
        before = self.current_version(table) if append or replace else None
        if before is not None:
            gone = set(replace)
            kept = [f for f in self.parts(table, before) if f.rsplit("/", 1)[-1] not in gone]
            self._put(f"{self._version_path(table, version)}/{_PARTS}", "\n".join(kept + self._own_parts(table, version)))
        self._put(f"{self._version_path(table, version)}/{_MARKER}", note)

    def compact(self, table: str, schema: StructType, slice_by: str, **kwargs) -> int:
        """Rewrite slices that lie in several folders as one each; returns how many there were."""
        folders: dict[str, int] = {}
        for f in self.parts(table, self.current_version(table)):
            name = f.rsplit("/", 1)[-1]
            folders[name] = folders.get(name, 0) + 1
        crowded = [name for name, n in folders.items() if n > 1]
        if crowded:
            values = [name.split("=")[1] for name in crowded]
            every = StructType([*schema.fields, StructField(slice_by, StringType())])
            paths = [f"{self.table_path(table)}/{f}" for f in self.parts(table, self.current_version(table)) if f.rsplit("/", 1)[-1] in crowded]
            rows = self.spark.read.option("basePath", self.table_path(table)).schema(every).parquet(*paths).where(F.col(slice_by).isin(values)).drop("version")
            self.commit(table, self.stage(table, rows, partition_by=[slice_by], **kwargs), replace=crowded, note=self.note(table))
        return len(crowded)

    def remove_unused(self, table: str, keep: int = 2) -> int:
        """Delete folders that none of the newest ``keep`` versions uses; returns how many.

        Only versions that this object wrote are touched. By default the version before the current one stays,
        so whoever still reads it can finish.
        """
        complete = [n for n, done in self.versions(table) if done]
        used = {f for n in complete[-keep:] for f in self.parts(table, n)}
        removed = 0
        for n in complete[:-keep]:
            if (table, n) in self._made:
                own = self._own_parts(table, n)
                fs, marker = self._fs(f"{self._version_path(table, n)}/{_MARKER}")
                fs.delete(marker, False)  # no longer a version that can be read
                for f in own:
                    if f not in used:
                        fs.delete(self._Path(f"{self.table_path(table)}/{f}"), True)
                        removed += 1
        return removed

    def older_folders(self, table: str) -> list[str]:
        """Paths of folders with rows that the current version doesn't use, those of unfinished versions included."""
        current = self.current_version(table)
        used = set() if current is None else set(self.parts(table, current))
        return [f"{self.table_path(table)}/{f}" for n, _ in self.versions(table) for f in self._own_parts(table, n) if f not in used]

    def publish(self, table: str, df: DataFrame, **kwargs) -> int:
        """Stage and commit in one step."""
        version = self.stage(table, df, **kwargs)
        self.commit(table, version)
        return version

    def create_if_missing(self, table: str, schema: StructType, slice_by: str | None = None) -> bool:
        """Publish an empty first version with the declared types if the table has none."""
        if self.exists(table):
            return False
        rows = self.spark.createDataFrame([], schema)
        if slice_by:
            self.publish(table, rows.withColumn(slice_by, F.lit(0)), partition_by=[slice_by])
        else:
            self.publish(table, rows)
        return True
