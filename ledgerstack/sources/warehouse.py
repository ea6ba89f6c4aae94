"""Storage of the warehouse's tables, replaced all together or not at all.

A load writes its rows to new folders under ``<root>/<layer>/<table>/``. Only after the write and
any checks succeed does a commit add one record per table to ``<root>/_log/<commit>``, a single file
that names the folders which make up each table from then on. Readers follow the latest record, so a
failed load never changes what they see, and rerunning a load gives the same rows.

A large table can be written in blocks of its key, one folder each. A later load then replaces only
the blocks that it changes and names the other folders again.

A table can also be dealt by its key into buckets. Two tables dealt alike are joined on that key
without sending a row to another task.

Superseded folders stay until ``remove_superseded`` deletes them.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_RECORD = ("layer string, name string, version string, path string, rows bigint, batch bigint, committed string, "
           "folders map<string,string>, schema string, removed boolean, key string, buckets int")
_BLOCK = "_block"


def new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableMissing(LookupError):
    pass


@contextmanager
def bucketed_table(spark: SparkSession, path: str, schema: StructType, key: str, buckets: int, sort: list[str] | None = None) -> Iterator[str]:
    """Name of the table in ``path`` whose rows are dealt by ``key``; the session knows it for the block only, its files stay."""
    name = f"bucketed_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    order = f"SORTED BY ({', '.join(f'`{c}`' for c in sort)})" if sort else ""
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet OPTIONS (compression 'zstd') "
              f"CLUSTERED BY (`{key}`) {order} INTO {buckets} BUCKETS LOCATION '{path}'")
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE {name}")


@dataclass
class Staged:
    """One version of a table: where its rows are and how many there are."""

    layer: str
    name: str
    version: str
    path: str
    rows: int
    batch: int | None = None
    #: Names the commit; later commits have greater names, whenever the rows were staged.
    committed: str = ""
    #: Folder of each block; a table written whole has one, named ''.
    folders: dict[str, str] = field(default_factory=dict)
    #: The columns as JSON, which spares readers a look into the files.
    schema: str | None = None
    #: The column that the rows are dealt by, and into how many buckets.
    key: str | None = None
    buckets: int | None = None


class Warehouse:
    """Layer tables under ``root``; the tables of one commit become current together."""

    def __init__(self, spark: SparkSession, root: str, new: bool = False):
        """``new=True`` declares ``root`` unused so far: there is no log to look up."""
        self.spark = spark
        self.root = root.rstrip("/")
        self._current: dict[tuple[str, str], Staged] = {}
        self._log_loaded = new
        self._made: set[str] = set()

    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    # writing -----------------------------------------------------------------

    def stage(self, layer: str, name: str, df: DataFrame, sort_within: list[str] | None = None,
              batch: int | None = None, block_column: str | None = None, keep: dict[str, str] | None = None,
              key: str | None = None, buckets: int | None = None) -> Staged:
        """Write ``df`` to a new, not yet visible version and count its rows on the way.

        With ``block_column``, each of its values gets a folder of its own and the column is not
        stored; ``keep`` names folders of other blocks that stay part of the table as they are.
        With ``key``, the rows are dealt by it into so many ``buckets``.
        """
        version = new_version()
        path = f"{self.table_dir(layer, name)}/data/{version}"
        obs = Observation(f"rows_{name}_{version[-8:]}")
        out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        folders = {"": path}
        if key:
            with bucketed_table(self.spark, path, df.schema, key, buckets, sort_within) as table:
                out.write.insertInto(table)
            self._made.add(path)
            return Staged(layer, name, version, path, int(obs.get.get("rows", 0)), batch, folders=folders, schema=df.schema.json(),
                          key=key, buckets=buckets)
        if block_column:
            out = out.withColumnRenamed(block_column, _BLOCK)
        if sort_within:
            out = out.sortWithinPartitions(*([_BLOCK] if block_column else []), *sort_within)
        writer = out.write.mode("errorifexists").option("compression", "zstd")
        (writer.partitionBy(_BLOCK) if block_column else writer).parquet(path)
        self._made.add(path)
        if block_column:
            files = self.spark.read.schema("x int").parquet(path).inputFiles()
            written = {f.split(f"/{_BLOCK}=")[1].split("/")[0] for f in files if f"/{_BLOCK}=" in f}
            folders = {**(keep or {}), **{b: f"{path}/{_BLOCK}={b}" for b in written}}
        schema = StructType([f for f in df.schema if f.name != block_column]).json()
        return Staged(layer, name, version, path, int(obs.get.get("rows", 0)), batch, folders=folders, schema=schema)

    def _log(self, records: list[tuple], commit: str) -> None:
        self.spark.createDataFrame(records, _RECORD).coalesce(1).write \
            .mode("errorifexists").json(f"{self.root}/_log/{commit}")

    def commit(self, *staged: Staged) -> None:
        """Make staged versions current, all in one log record file."""
        if not staged:
            return
        commit = new_version()
        self._log([(s.layer, s.name, s.version, s.path, s.rows, s.batch, commit, s.folders, s.schema, None, s.key, s.buckets) for s in staged], commit)
        for s in staged:
            s.committed = commit
            self._current[(s.layer, s.name)] = s

    def publish(self, layer: str, name: str, df: DataFrame, sort_within: list[str] | None = None,
                batch: int | None = None, key: str | None = None, buckets: int | None = None) -> Staged:
        """Stage ``df`` and commit it at once."""
        staged = self.stage(layer, name, df, sort_within, batch, key=key, buckets=buckets)
        self.commit(staged)
        return staged

    # reading -----------------------------------------------------------------

    def _records(self) -> list[Staged]:
        """All versions that a commit made current and nobody removed, latest first."""
        try:
            rows = self.spark.read.schema(_RECORD).option("recursiveFileLookup", True).json(f"{self.root}/_log").collect()
        except Exception as e:
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return []
            raise
        removed = {(r.layer, r.name, r.version) for r in rows if r.removed}
        found = [Staged(r.layer, r.name, r.version, r.path, r.rows, r.batch, r.committed or r.version, r.folders or {"": r.path}, r.schema, r.key, r.buckets)
                 for r in rows if (r.layer, r.name, r.version) not in removed]
        return sorted(found, key=lambda s: s.committed, reverse=True)

    def _load_log(self) -> None:
        """Read the commit log once and remember each table's latest version."""
        for s in self._records():
            known = self._current.get((s.layer, s.name))
            if known is None or known.committed < s.committed:
                self._current[(s.layer, s.name)] = s
        self._log_loaded = True

    def current(self, layer: str, name: str) -> Staged | None:
        """The latest committed version of a table, or None."""
        if (layer, name) not in self._current and not self._log_loaded:
            self._load_log()
        return self._current.get((layer, name))

    def tables(self, layer: str) -> list[str]:
        """Names of all published tables of a layer, in order."""
        if not self._log_loaded:
            self._load_log()
        return sorted(name for at, name in self._current if at == layer)

    def exists(self, layer: str, name: str) -> bool:
        return self.current(layer, name) is not None

    def open(self, version: Staged, blocks: set[str] | None = None) -> DataFrame:
        """The rows of a version, committed or not; of some ``blocks`` only, if given."""
        folders = [f for b, f in version.folders.items() if blocks is None or b in blocks]
        if not version.schema:
            return self.spark.read.parquet(*folders)
        schema = StructType.fromJson(json.loads(version.schema))
        if version.key:
            with bucketed_table(self.spark, version.path, schema, version.key, version.buckets) as table:
                return self.spark.table(table)
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def read(self, layer: str, name: str) -> DataFrame:
        """The latest committed version of a table as a DataFrame."""
        s = self.current(layer, name)
        if s is None:
            raise TableMissing(f"{layer}.{name} has not been published in {self.root}")
        return self.open(s)

    def forget(self) -> None:
        """Drop cached versions so the next read looks up the latest commits again."""
        self._current.clear()
        self._log_loaded = False

    # cleaning up ---------------------------------------------------------------

    def versions(self, layer: str, name: str) -> list[Staged]:
        """The versions of a table that can still be read, the current one first."""
        return [s for s in self._records() if (s.layer, s.name) == (layer, name)]

    def remove_superseded(self, keep: int = 2) -> int:
        """Delete all but the newest ``keep`` versions of every table; returns how many went.

        A folder that a kept version still uses stays, and so does anything written by another run:
        only what this object wrote is deleted. A version is first logged as removed, so nobody
        finds one whose files are half gone.
        """
        if keep < 1:
            raise ValueError("keep must be at least 1")
        versions: dict[tuple[str, str], list[Staged]] = {}
        for s in self._records():
            versions.setdefault((s.layer, s.name), []).append(s)
        old = [s for found in versions.values() for s in found[keep:] if s.path in self._made]
        used = {f for found in versions.values() for s in found if s not in old for f in s.folders.values()}
        if not old:
            return 0
        commit = new_version()
        self._log([(s.layer, s.name, s.version, s.path, None, None, commit, None, None, True, None, None) for s in old], commit)
        path_class, conf = self.spark._jvm.org.apache.hadoop.fs.Path, self.spark._jsc.hadoopConfiguration()
        for folder in {f for s in old for f in s.folders.values() if any(f.startswith(made) for made in self._made)} - used:
            path = path_class(folder)
            path.getFileSystem(conf).delete(path, True)
        return len(old)
