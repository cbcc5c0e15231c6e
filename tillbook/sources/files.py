"""Helpers for small metadata files on any Hadoop-compatible file system."""

import json
import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from tillbook.errors import MissingInputError

# High-cardinality IDs and names exceed Parquet's dictionary size limit, and Spark's default codec
# then compresses them poorly.
PARQUET_CODEC = "zstd"


def unglobbed(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


class Folder:
    """A directory on a Hadoop-compatible file system. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def join(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._locate(name))

    def children(self, name: str = ".") -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it is missing."""
        if not self.exists(name):
            return []
        entries = self._fs.listStatus(self._locate(name))
        return sorted(entry.getPath().getName() for entry in entries)

    def data_files(self, name: str) -> list[str]:
        """List the paths of the non-hidden files at `name`, which may be a file or a directory."""
        entries = self._fs.listStatus(self._locate(name)) if self.exists(name) else []
        paths = sorted(entry.getPath().toString() for entry in entries)
        return [
            path for path in paths if not path.rpartition("/")[2].startswith(("_", "."))
        ]

    def first_bytes(self, path: str, num_bytes: int) -> bytes:
        """Read the first `num_bytes` of a `data_files` path, decompressing it as Spark would."""
        file_path = self._hadoop_path(path)
        factory = getattr(
            self.spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = factory(self._fs.getConf()).getCodec(file_path)
        stream = self._fs.open(file_path)
        with closing(
            codec.createInputStream(stream) if codec else stream
        ) as input_stream:
            return bytes(input_stream.readNBytes(num_bytes))

    def read_json(self, name: str) -> dict:
        if not self.exists(name):
            raise MissingInputError(f"{self.join(name)} does not exist")
        stream = self._fs.open(self._locate(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, document: dict) -> None:
        """Create a JSON file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self._locate(f"{name}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(document, indent=1).encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._locate(name)):
            raise FileExistsError(f"{self.join(name)} was written by another job")

    def child_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid4().hex}"
        self._fs.mkdirs(self._locate(name))
        self._fs.deleteOnExit(self._locate(name))
        return self.join(name)

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Yield a unique temporary path and delete it recursively when the context exits."""
        name = f"{prefix}-{uuid4().hex}"
        try:
            yield self.join(name)
        finally:
            self._fs.delete(self._locate(name), True)

    def _locate(self, name: str):
        return self._hadoop_path(self.join(name))


class VersionedDocument:
    """A JSON document stored as numbered revisions in one directory; the highest is current."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def exists(self) -> bool:
        return self._has(1)

    def current_file(self) -> str:
        return self._folder.join(self._current_name())

    def read(self) -> dict:
        return self._folder.read_json(self._current_name())

    def write(self, content: dict) -> None:
        self._folder.create_json(self._name(self._latest() + 1), content)

    def _current_name(self) -> str:
        revision = self._latest()
        if revision == 0:
            raise MissingInputError(f"nothing has been written to {self._folder.path}")
        return self._name(revision)

    def _latest(self) -> int:
        """Return the latest revision number, or 0 if there is none.

        Revisions are contiguous, so exponential search avoids listing a long history.
        """
        revision, step = 0, 1
        while step:
            if self._has(revision + step):
                revision, step = revision + step, step * 2
            else:
                step //= 2
        return revision

    def _has(self, revision: int) -> bool:
        return self._folder.exists(self._name(revision))

    @staticmethod
    def _name(revision: int) -> str:
        return f"{revision:08d}.json"
