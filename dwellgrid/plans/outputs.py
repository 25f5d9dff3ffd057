"""Output folders that hold one whole result, however often a job runs or stops midway.

A job writes to a new folder beside its output and renames it once everything is
there. An earlier result makes way by a rename too, so nothing is ever deleted:
it stays beside the output under a name that Spark's readers skip.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

#: An empty file that marks a folder written here; Spark's readers skip it.
MARKER = "_dwellgrid"


def _locate(spark: SparkSession, path: str):
    """File system and full path of a folder, on whatever storage the cluster reads."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = found.getFileSystem(spark._jsc.hadoopConfiguration())
    return files, files.makeQualified(found)


def check_apart(spark: SparkSession, source: str, output: str) -> None:
    """Refuse an output that is the input, holds it or lies inside it."""
    one, other = (f"{_locate(spark, p)[1].toString().rstrip('/')}/" for p in (source, output))
    if one.startswith(other) or other.startswith(one):
        raise ValueError(f"output {output!r} overlaps with input {source!r}")


@contextmanager
def output_folder(spark: SparkSession, path: str, replace: bool = False) -> Iterator[str]:
    """A new folder to write to, which becomes ``path`` when the block ends without an error.

    An existing ``path`` is refused; with ``replace``, a result that an earlier run
    wrote there is renamed to ``_replaced-<name>-<time>``. Other folders
    are refused even then. Renaming is a copy on object stores.
    """
    files, target = _locate(spark, path)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path

    def check() -> bool:
        if not files.exists(target):
            return False
        if not replace:
            raise AnalysisException(f"[PATH_ALREADY_EXISTS] {path} exists; pass replace to put a new result in its place")
        if not files.exists(hadoop_path(target, MARKER)):
            raise ValueError(f"{path} was not written by this library and is left as it is")
        return True

    check()
    parent, name = target.getParent(), target.getName()
    fresh = hadoop_path(parent, f"_new-{name}-{uuid.uuid4().hex}")
    yield fresh.toString()
    files.create(hadoop_path(fresh, MARKER)).close()
    if check():
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        _rename(files, target, hadoop_path(parent, f"_replaced-{name}-{stamp}"))
    _rename(files, fresh, target)


def _rename(files, old, new) -> None:
    if not files.rename(old, new):
        raise OSError(f"could not rename {old.toString()} to {new.toString()}")
