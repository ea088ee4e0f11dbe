"""A versioned fact table on plain Parquet with an append-only commit log.

Parquet has no transactions, so a load writes its rows to fresh folders, one for
each month that trips start in, and then appends a commit record that lists the
folders of the new version.  Folders of months that a load does not touch are
listed again, not written again.  Readers follow the latest record, so a load that
stops before its commit leaves the previous version current and readable.  The
record also names the batch it applied, which lets a restarted load skip work that
already reached the table.  Of two writers at work at the same time, the one that
commits later is refused and has to build on the version of the other.

Layout under ``root``::

    data/<load>/part=<yyyy-MM>/    rows of trips that start in a month
    data/<load>/part=undated/      rows without a start
    data/<load>/part=rejected/     rows that the table's constraints rejected
    _commits/<version>.json        one record per version
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tripflow.operators.joins import BROADCAST_MAX_ROWS, bounded_broadcast, row_count_at_most
from tripflow.plans.storage import files_in, folders_in, parts_side_by_side, write_once
from tripflow.schemas import FACT_SCHEMA

COMMIT_SCHEMA = "version long, batch_id string, folders array<string>, rejects array<string>, committed_at string"
#: Parts of rows without a month, and of rejected rows.
UNDATED, REJECTED = "undated", "rejected"
#: Bytes of stored files for one task, and files of one part for each such task beyond which they are put together.
TASK_BYTES, SCATTERED_FILES = 32 << 20, 4
#: Which load brought a row; kept in the files, not among the table's columns.
LOADED_BY = T.StructField("loaded_by", T.StringType())


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without one
    (a single machine, as in tests) gets a fresh temporary folder; a cluster
    must name shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tripflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make reliable ``DataFrame.checkpoint()`` write under the session's work root."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = work_root(spark)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the work root for one job's tables."""
    return f"{work_root(spark)}/tripflow/{purpose}-{uuid.uuid4().hex[:12]}"


class ConcurrentLoadError(RuntimeError):
    """Another writer committed to the table while this load was at work."""


@dataclass(frozen=True)
class Staged:
    """Written rows that no version holds yet: their folders, and the folder of rejected rows if there are any."""

    folders: tuple[str, ...]
    rejects: tuple[str, ...]


@dataclass(frozen=True)
class StoredFile:
    """A file of the table; ``number`` stands for it where its name would be too long."""

    folder: str
    name: str
    size: int
    number: int

    @property
    def part(self) -> str:
        return self.folder.rsplit("/", 1)[1]


@dataclass(frozen=True)
class Found:
    """Keys looked up in the table: ``few`` enough for one broadcast, or each with its ``file``; and how many each file holds."""

    keys: DataFrame
    few: bool
    counts: dict[int, int]


def start_month(column: str = "start_datetime") -> Column:
    return F.date_format(column, "yyyy-MM")


class FactStore:
    """The fact table at ``root``: read, inspect and commit versions.

    ``part`` tells into which folder a row goes.  ``log`` names the commit log;
    a store with a log of its own works on a private line of versions in the same
    place, which :meth:`adopt` can make public at once.
    """

    PUBLIC_LOG = "_commits"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType = FACT_SCHEMA,
        key: str = "id_trip",
        part: Column | None = None,
        log: str = PUBLIC_LOG,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.part = start_month() if part is None else part
        self.log = log
        self._log: list | None = None

    # -- log -------------------------------------------------------------
    def commits(self, refresh: bool = False) -> list:
        """Commit records in version order (a small table: one row per load).

        Read once per store object and kept current by its own commits; a commit
        by another writer is noticed when this one commits.
        """
        if self._log is None or refresh:
            try:
                rows = self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/{self.log}").collect()
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                rows = []
            self._log = sorted(rows, key=lambda r: r["version"])
        return self._log

    def current(self):
        log = self.commits()
        return log[-1] if log else None

    def applied_batches(self) -> set[str]:
        return {r["batch_id"] for r in self.commits() if r["batch_id"]}

    # -- data ------------------------------------------------------------
    def folders(self) -> list[str]:
        """Folders of the current version, relative to ``root``."""
        head = self.current()
        return list(head["folders"]) if head else []

    def read(self) -> DataFrame:
        """Rows of the current version; an empty table before the first commit."""
        return self.read_folders(self.folders())

    def read_folders(self, folders: Iterable[str], *extra: T.StructField) -> DataFrame:
        """Rows of some folders; ``extra`` names columns that the table keeps beside its own, such as ``LOADED_BY``."""
        schema = T.StructType([*self.schema.fields, *extra])
        paths = [f"{self.root}/{f}" for f in folders]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def rejected(self) -> DataFrame:
        """Rows that the loads of the current version have set aside."""
        head = self.current()
        return self.read_folders(head["rejects"] if head else [])

    def stage(
        self, rows: DataFrame, rejected: Column | None = None, loaded_by: str | None = None, dealt: bool = False
    ) -> Staged:
        """Write rows, uncommitted, into a folder for each part; ``rejected`` marks rows to set aside.

        One write does both.  Each row also says which load brought it, unless it
        says so already.  Small batches are dealt out by part first, so that they leave
        few files.  ``dealt`` says that every task's rows are many enough, or of few
        enough parts, to be written where they are, without a shuffle.
        """
        part = F.coalesce(self.part, F.lit(UNDATED))
        if rejected is not None:
            part = F.when(rejected, F.lit(REJECTED)).otherwise(part)
        if LOADED_BY.name not in rows.columns:
            rows = rows.withColumn(LOADED_BY.name, F.lit(loaded_by).cast("string"))
        base = f"data/{uuid.uuid4().hex[:16]}"
        placed = rows.select(*self.schema.names, LOADED_BY.name, part.alias("part"))
        placed = placed if dealt else placed.hint("rebalance", F.col("part"))
        with parts_side_by_side(self.spark):
            placed.write.mode("errorifexists").partitionBy("part").parquet(f"{self.root}/{base}")
        names = [n for n in folders_in(self.spark, f"{self.root}/{base}") if n.startswith("part=")]
        aside = f"part={REJECTED}"
        return Staged(
            tuple(f"{base}/{n}" for n in names if n != aside), tuple(f"{base}/{n}" for n in names if n == aside)
        )

    def staged_rows(self, staged: Staged) -> DataFrame:
        return self.read_folders(staged.folders)

    def replacing(self, staged: Staged, gone: DataFrame | None = None) -> tuple[Staged, list[str]]:
        """Put staged rows in the place of stored rows with the same key, and remove those with a key in ``gone``.

        Returns what to commit and the folders to drop.  Only parts that hold such a
        row are written again, and their rows are not shuffled for it.
        """
        if not self.folders():
            return staged, []
        keys = self.staged_rows(staged).select(self.key)
        keys = keys if gone is None else keys.unionByName(gone.select(self.key))
        found = self._found(keys)
        held = self._folders_with(found)
        if not held:
            return staged, []
        rest = [self.stage(rows, dealt=True) for rows in self._matching(held, found, "left_anti")]
        return Staged(tuple(f for r in rest for f in r.folders) + staged.folders, staged.rejects), held

    def rows_with(self, keys: DataFrame, folders: Iterable[str] | None = None) -> DataFrame:
        """Rows of some folders (default: the current version) that have one of ``keys``, and which load brought them; they are not shuffled."""
        folders = self.folders() if folders is None else list(folders)
        found = self._found(keys.select(self.key), folders)
        tables = self._matching(self._folders_with(found, folders), found, "left_semi")
        return reduce(DataFrame.unionByName, tables, self.read_folders([], LOADED_BY))

    def _found(self, keys: DataFrame, folders: Iterable[str] | None = None) -> Found:
        """Where some folders (default: the current version) hold any of ``keys``; reads the key column only."""
        stored = self.read_folders(self.folders() if folders is None else folders)
        _, few = row_count_at_most(keys, BROADCAST_MAX_ROWS)
        # Keys that have to be shuffled take a number along instead of the file's name.
        place = F.xxhash64(F.substring_index("_metadata.file_path", "/", -3)).alias("file")
        places = stored.select(self.key, place).join(F.broadcast(keys) if few else keys, self.key, "left_semi")
        if not few:
            ensure_checkpoint_dir(self.spark)
            places = places.checkpoint()
        return Found(keys if few else places, few, {r["file"]: r["count"] for r in places.groupBy("file").count().collect()})

    def _files(self, folders: Iterable[str]) -> list[StoredFile]:
        """The files of some folders, those of one part next to each other."""
        rows = [(folder, name, size) for folder in folders for name, size in files_in(self.spark, f"{self.root}/{folder}")]
        numbers = self.spark.createDataFrame(rows, "folder string, name string, size long").select(
            "*", F.xxhash64(F.concat_ws("/", F.substring_index("folder", "/", -2), "name")).alias("number")
        )
        return sorted((StoredFile(*r) for r in numbers.collect()), key=lambda f: (f.part, f.folder, f.name))

    def _folders_with(self, found: Found, folders: Iterable[str] | None = None) -> list[str]:
        """Folders of all parts in which a key was found."""
        folders = self.folders() if folders is None else list(folders)
        parts = {f.part for f in self._files(folders) if f.number in found.counts} if found.counts else set()
        return [f for f in folders if f.rsplit("/", 1)[1] in parts]

    def _matching(self, folders: list[str], found: Found, how: str) -> Iterator[DataFrame]:
        """Rows with (``left_semi``) or without (``left_anti``) a found key, as tables that each take as many files as hold keys for one broadcast."""
        files = [f for f in self._files(folders) if how == "left_anti" or f.number in found.counts]
        groups, size = [[]], 0
        for file in files:
            count = 0 if found.few else found.counts.get(file.number, 0)
            if groups[-1] and size + count > BROADCAST_MAX_ROWS:
                groups.append([])
                size = 0
            size += count
            groups[-1].append(file)
        for group in filter(None, groups):
            numbers = [f.number for f in group]
            keys = found.keys if found.few else found.keys.where(F.col("file").isin(numbers)).select(self.key)
            yield self._read_packed(group).join(F.broadcast(keys) if found.few else bounded_broadcast(keys), self.key, how)

    def _read_packed(self, files: list[StoredFile]) -> DataFrame:
        """Rows of some files; many small files of one part are read by few tasks, which put them together when they write."""
        together, tables = [], []
        for _, part in groupby(files, key=lambda f: f.part):
            part = list(part)
            # At least two, as Spark makes one task of a union of tables that have one each.
            tasks = 2 + sum(f.size for f in part) // TASK_BYTES
            if len(part) > SCATTERED_FILES * tasks:
                tables.append(self.read_folders([f"{f.folder}/{f.name}" for f in part], LOADED_BY).coalesce(tasks))
            else:
                together += part
        if together:
            tables.append(self.read_folders([f"{f.folder}/{f.name}" for f in together], LOADED_BY))
        return reduce(DataFrame.unionByName, tables)

    def holding(self, keys: DataFrame) -> list[str]:
        """Folders of the parts in which the current version holds any of ``keys``; reads the key column only."""
        return self._folders_with(self._found(keys)) if self.folders() else []

    def commit(self, staged: Staged, batch_id: str | None = None, drop: Iterable[str] = ()) -> DataFrame:
        """Make the current version without the folders ``drop``, plus the staged ones, the next version.

        Refused if another writer has committed since this store last read the
        log, as the staged rows were built on an older version.  Whoever creates
        the next record first has committed; a record is never overwritten.
        """
        head, gone = self.current(), set(drop)
        version = (head["version"] if head else 0) + 1
        record = {
            "version": version,
            "batch_id": batch_id,
            "folders": [f for f in self.folders() if f not in gone] + list(staged.folders),
            "rejects": [*(head["rejects"] if head else ()), *staged.rejects],
            "committed_at": dt.datetime.now(dt.timezone.utc).isoformat(),
        }
        if not write_once(self.spark, f"{self.root}/{self.log}/{version:08d}.json", json.dumps(record)):
            self.commits(refresh=True)
            raise ConcurrentLoadError(f"version {version} of {self.root} was committed by another writer; load again")
        self._log = [*self.commits(), Row(**record)]
        return self.read()

    @property
    def public(self) -> bool:
        return self.log == self.PUBLIC_LOG

    def branch(self, name: str) -> FactStore:
        """A private line of versions that starts with the current one; the same name continues a stopped run's."""
        work = FactStore(self.spark, self.root, self.schema, self.key, self.part, log=f"_runs/{name}")
        if work.current() is None and self.current() is not None:
            work.commit(Staged(tuple(self.folders()), tuple(self.current()["rejects"])))
        return work

    def adopt(self, work: FactStore, batch_id: str) -> DataFrame:
        """Make the latest version of a branch this table's next version, in one commit."""
        head = work.current()
        aside = [f for f in head["rejects"] if not self.current() or f not in self.current()["rejects"]]
        return self.commit(Staged(tuple(head["folders"]), tuple(aside)), batch_id, drop=self.folders())
