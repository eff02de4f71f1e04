"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can write to."""

from __future__ import annotations

from codecs import BOM_UTF8
from collections.abc import Collection, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Archive for replaced folders. It is never read, so it is safe to delete at any time.
SUPERSEDED_FOLDER = "_superseded"

# Limits for reading first lines: bytes read per file, and files open concurrently.
_HEAD_BYTES = 1024
_MAX_OPEN_FILES = 16


class Location:
    """A file or folder on any file system available to the session. ``str()`` returns its fully qualified URI."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        hadoop_path = self._hadoop("Path")(str(path))
        self._fs = hadoop_path.getFileSystem(self._conf)
        self._path = self._fs.makeQualified(hadoop_path)
        self._uri = self._path.toString()

    def __str__(self) -> str:
        return self._uri

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def names(self) -> list[str]:
        """List the names of the folder's entries, or return an empty list if it doesn't exist."""
        return (
            [entry.getPath().getName() for entry in self._fs.listStatus(self._path)]
            if self.exists()
            else []
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, destination: Location) -> None:
        """Rename this file or folder. Raises ``OSError`` if ``destination`` exists or the rename fails."""
        if destination.exists() or not self._fs.rename(self._path, destination._path):
            raise OSError(f"{self} can't be moved to {destination}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create the file containing ``text``. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._hadoop("Path")(
            self._path.getParent(), f".draft-{uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            renamed = not self.exists() and self._fs.rename(temp_path, self._path)
        except Py4JJavaError:
            if not self.exists():
                raise
            renamed = False
        if not renamed:
            self._fs.delete(temp_path, False)
            raise FileExistsError(str(self))

    def _hadoop(self, class_name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{class_name}")


class OwnedFolder(Location):
    """A uniquely named folder created on instantiation. This is the only kind of location that can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)

    def remove_when_spark_exits(self) -> None:
        self._fs.deleteOnExit(self._path)


@contextmanager
def replacing(
    spark: SparkSession, target: str, retired: Collection[str] = ()
) -> Iterator[Location]:
    """Yield a staging folder whose entries replace those in ``target`` when the block succeeds.

    This gives external readers complete tables at stable paths. Replaced entries and those listed in ``retired`` are
    archived in ``SUPERSEDED_FOLDER``. If the block or a move fails, ``target`` is rolled back.
    """
    staging = OwnedFolder(spark, target, "_draft")
    root = Location(spark, target)
    archive = root / f"{SUPERSEDED_FOLDER}/{uuid4().hex}"
    completed_moves = []
    try:
        yield staging
        for name in sorted({*staging.names(), *retired}):
            for source_folder, destination_folder in ((root, archive), (staging, root)):
                if (source_folder / name).exists():
                    destination_folder.make_folder()
                    (source_folder / name).move_to(destination_folder / name)
                    completed_moves.append(
                        (source_folder / name, destination_folder / name)
                    )
    except Exception:
        for source, destination in reversed(completed_moves):
            destination.move_to(source)
        raise
    finally:
        staging.remove()


def read_first_lines(spark: SparkSession, path: str) -> dict[str, str | None]:
    """Return the first line of each text file Spark finds at ``path``, keyed by ``_metadata.file_path``.

    Empty files are skipped. Only the leading bytes are read; an unreadable or truncated line is returned as None.
    """
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    uri_class = spark._jvm.java.net.URI
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    open_decompressed = (
        spark._jvm.org.apache.spark.sql.execution.datasources.CodecStreams.createInputStream
    )

    def read_first_line(uri: str) -> dict[str, str | None]:
        hadoop_path = path_class(uri_class(uri))
        file_path = path_class(hadoop_path.toString()).toUri().toString()
        try:
            with closing(open_decompressed(conf, hadoop_path)) as stream:
                head = bytes(stream.readNBytes(_HEAD_BYTES))
        except Py4JJavaError:
            return {file_path: None}
        lines = head.removeprefix(BOM_UTF8).splitlines()
        if len(head) == _HEAD_BYTES and len(lines) == 1:
            return {file_path: None}
        return {file_path: lines[0].decode(errors="replace")} if lines else {}

    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        results = pool.map(read_first_line, spark.read.text(path).inputFiles())
        return {
            file_path: line for result in results for file_path, line in result.items()
        }


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> int:
    """Hash the path, size and modification time of all files under ``paths``, recursively, without opening them."""
    if not paths:
        return 0
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files_df.selectExpr(
        "coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0)"
    ).first()[0]
