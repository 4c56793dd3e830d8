"""Small-file I/O and directory listings via the Hadoop FileSystem API, for any path Spark can read."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or directory on a file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def children(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def first_data_file(self) -> str | None:
        """Return the first file name found at or under this path or glob, skipping markers and checksums."""
        for match in self._fs.globStatus(self._path) or []:
            files = self._fs.listFiles(match.getPath(), True)
            while files.hasNext():
                name = files.next().getPath().getName()
                if not name.startswith(("_", ".")):
                    return name
        return None

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path or glob."""
        matches = self._fs.globStatus(self._path) or []
        return sum(
            self._fs.getContentSummary(match.getPath()).getLength() for match in matches
        )

    def claim(self) -> bool:
        """Create an empty file at this path. Return False if it already exists."""
        return self._fs.createNewFile(self._path)

    def new_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        path = f"{self._path.toString()}/{prefix}-{uuid.uuid4().hex}"
        temp_dir = Location(self._spark, path)._path
        self._fs.mkdirs(temp_dir)
        self._fs.deleteOnExit(temp_dir)
        return path

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        path = self.new_temporary_folder(prefix)
        try:
            yield path
        finally:
            temp_dir = Location(self._spark, path)._path
            self._fs.delete(temp_dir, True)
            self._fs.cancelDeleteOnExit(temp_dir)

    def read_text(self) -> str:
        if not self.exists():
            raise FileNotFoundError(self._path.toString())
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_json(self) -> Any:
        return json.loads(self.read_text())

    def write_json(self, document: Any) -> None:
        """Write a new JSON file atomically."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.tmp")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(document, indent=2, default=str).encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path):
            raise OSError(f"Could not write {self._path.toString()}")
