"""Shared work folders and versioned table sets with commit markers.

Parquet has no transactional update, so every job writes a complete new version
of the tables it changes under ``<root>/v<version>/<attempt>/<table>`` and then
creates the one ``_COMMITTED`` marker of the version, which names the attempt; of
two writers only one can create it. Readers only see committed
versions; a version that was written but not committed is rewritten on retry,
and a committed version is never written again, which makes replays of the
same batch id no-ops. Paths being read are never overwritten.
"""

from __future__ import annotations

import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    folder). Only a local-mode session without one gets a fresh folder of its
    own, which is also registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running launchsieve jobs")
    root = tempfile.mkdtemp(prefix="launchsieve-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a job under the shared work root."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


class _Fs:
    """Minimal Hadoop FileSystem access for markers and listings."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = self._Path(path).getFileSystem(conf)
        self._files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(self.fs.getUri(), conf)
        option = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
        self._no_options = spark.sparkContext._gateway.new_array(option, 0)

    def exists(self, path: str) -> bool:
        return bool(self.fs.exists(self._Path(path)))

    def is_dir(self, path: str) -> bool:
        p = self._Path(path)
        return bool(self.fs.exists(p) and self.fs.getFileStatus(p).isDirectory())

    def create_once(self, path: str, text: str) -> bool:
        """Make a small file with this text appear at once; False if the path exists.

        The text goes to a file of its own first, which then takes the path's name
        unless something has it, so no reader or writer ever meets half a file.
        """
        if self.exists(path):
            return False
        folder, _, name = path.rpartition("/")
        draft = self._Path(f"{folder}/.{name}-{uuid.uuid4().hex[:12]}")
        out = self.fs.create(draft, False)
        out.writeUTF(text)
        out.close()
        try:
            self._files.rename(draft, self._Path(path), self._no_options)
        except Py4JJavaError:
            self.fs.delete(draft, False)
            if self.exists(path):
                return False
            raise
        return True

    def read_text(self, path: str) -> str | None:
        p = self._Path(path)
        if not self.fs.exists(p) or not self.fs.getFileStatus(p).getLen():
            return None
        source = self.fs.open(p)
        text = source.readUTF()
        source.close()
        return text

    def children(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self.fs.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(p)]


class Attempt:
    """Tables written for one version, which readers see once ``commit`` has succeeded."""

    def __init__(self, store: VersionedTables, version: int):
        self._store = store
        self._name = uuid.uuid4().hex[:12]
        self._folder = store._vdir(version)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and return it read back."""
        return write_table(df, f"{self._folder}/{self._name}/{name}")

    def commit(self) -> bool:
        """Make this attempt the version's result; False if another attempt already is."""
        return self._store._fs.create_once(f"{self._folder}/{MARKER}", self._name)


class VersionedTables:
    """A set of tables committed together per version (a batch id)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _Fs(spark, self.root)

    def _vdir(self, version: int) -> str:
        return f"{self.root}/v{version:012d}"

    def _attempt(self, version: int) -> str | None:
        return self._fs.read_text(f"{self._vdir(version)}/{MARKER}")

    def is_committed(self, version: int) -> bool:
        return self._attempt(version) is not None

    def committed_versions(self) -> list[int]:
        out = []
        for name in self._fs.children(self.root):
            if name.startswith("v") and name[1:].isdigit():
                v = int(name[1:])
                if self.is_committed(v):
                    out.append(v)
        return sorted(out)

    def latest(self, before: int | None = None) -> int | None:
        """The newest committed version, or the newest one below ``before``."""
        versions = [v for v in self.committed_versions() if before is None or v < before]
        return versions[-1] if versions else None

    def commit(self, version: int, tables: dict[str, DataFrame]) -> bool:
        """Write all tables of a version as a new attempt, then mark that attempt committed.

        Returns False, writing nothing, when the version is already committed.
        """
        if self.is_committed(version):
            return False
        attempt = self.attempt(version)
        for name, df in tables.items():
            attempt.write(name, df)
        return attempt.commit()

    def attempt(self, version: int) -> Attempt:
        """A new attempt at a version, for jobs that read back one of its tables to build the next."""
        return Attempt(self, version)

    def read(self, name: str, version: int | None = None) -> DataFrame:
        version = self.latest() if version is None else version
        attempt = None if version is None else self._attempt(version)
        if attempt is None:
            raise FileNotFoundError(f"no committed version of {name} under {self.root}")
        return self.spark.read.parquet(f"{self._vdir(version)}/{attempt}/{name}")

    def read_all(self, name: str, through: int | None = None) -> DataFrame:
        """Rows of all committed versions up to ``through``, for tables to which each version adds its rows."""
        paths = [
            f"{self._vdir(v)}/{self._attempt(v)}/{name}" for v in self.committed_versions() if through is None or v <= through
        ]
        if not paths:
            raise FileNotFoundError(f"no committed version of {name} under {self.root}")
        return self.spark.read.parquet(*paths)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table to a new path and return it read back, cutting the lineage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def attempt_path(folder: str) -> str:
    """A new, unique subfolder for one attempt at writing a part of a table."""
    return f"{folder.rstrip('/')}/attempt={uuid.uuid4().hex[:12]}"
