"""Small file operations on the storage that Spark writes to."""

from __future__ import annotations

import contextlib
import os
import threading
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path on it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = where.getFileSystem(spark._jsc.hadoopConfiguration())
    return system, system.makeQualified(where)


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; none if it does not exist."""
    system, where = _at(spark, path)
    if not system.exists(where):
        return []
    return sorted(f.getPath().getName() for f in system.listStatus(where) if f.isDirectory())


def files_in(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Names and sizes of the data files directly under ``path``."""
    system, where = _at(spark, path)
    found = [(f.getPath().getName(), f.getLen()) for f in system.listStatus(where) if f.isFile()]
    return sorted(f for f in found if not f[0].startswith(("_", ".")))


#: Folders that one task may write to at the same time.
OPEN_FOLDERS = 100
_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
_lock = threading.Lock()
#: Of each session with such writes at work: how many, and its own setting.
_at_work: dict[SparkSession, tuple[int, str]] = {}


@contextlib.contextmanager
def parts_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Partitioned writes within keep a file open for each part, instead of sorting all rows of a task by part.

    The session's own setting is back once no such write is at work any more.
    """
    with _lock:
        writes, own = _at_work.get(spark) or (0, spark.conf.get(_WRITERS))
        _at_work[spark] = writes + 1, own
        spark.conf.set(_WRITERS, OPEN_FOLDERS)
    try:
        yield
    finally:
        with _lock:
            writes, own = _at_work.pop(spark)
            if writes > 1:
                _at_work[spark] = writes - 1, own
            else:
                spark.conf.set(_WRITERS, own)


def write_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create the file ``path`` with ``text``; False, changing nothing, if it exists already.

    The text is written to a hidden draft, which takes its final name in one step
    that fails if the name is taken: a hard link on a local or mounted file system,
    a rename elsewhere.  Of writers that try the same name at the same moment exactly
    one succeeds, provided that the storage renames atomically, as HDFS does and
    plain object stores do not.
    """
    system, where = _at(spark, path)
    draft = f".{where.getName()}-{uuid.uuid4().hex}"
    if system.getScheme() == "file":
        final = where.toUri().getPath()
        hidden = os.path.join(os.path.dirname(final), draft)
        os.makedirs(os.path.dirname(final), exist_ok=True)
        with open(hidden, "x", encoding="utf-8") as out:
            out.write(text)
        try:
            os.link(hidden, final)
        except FileExistsError:
            return False
        finally:
            os.unlink(hidden)
        return True
    hidden = spark._jvm.org.apache.hadoop.fs.Path(where.getParent(), draft)
    with contextlib.closing(system.create(hidden, False)) as out:
        out.write(text.encode("utf-8"))
    if not system.exists(where) and system.rename(hidden, where):
        return True
    system.delete(hidden, False)
    return False

