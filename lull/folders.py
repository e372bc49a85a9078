"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
import uuid
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def encode_path_segment(text: str) -> str:
    """Encode a string as a collision-free path segment that Spark does not treat as hidden."""
    encoded = quote(text, safe="")
    if encoded[:1] in (".", "_"):
        return f"%{ord(encoded[0]):02X}{encoded[1:]}"
    return encoded or "%"


def escape_glob(path: str) -> str:
    """Escape a path for Spark's readers, which treat every path as a glob pattern."""
    return re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", path)


def resolve_task_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path with PyArrow for use in Python tasks, which cannot access the JVM."""
    if path.startswith("/"):
        path = f"file:{path}"
    # Hadoop uses the s3a scheme for S3 and does not URL-encode paths.
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe="/:@"))


class Folder:
    """A folder on the Hadoop file system that Spark resolves ``path`` to."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._resolve().getFileSystem(hadoop_conf)

    def _resolve(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._resolve()).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or the entry ``name`` in it, exists."""
        return self._fs.exists(self._resolve(name))

    def file_size(self) -> int | None:
        """Return the file size in bytes, or ``None`` if the path is a folder or does not exist."""
        path = self._resolve()
        return self._fs.getFileStatus(path).getLen() if self._fs.isFile(path) else None

    def matches_anything(self) -> bool:
        """Return whether the path, treated as a glob pattern, matches any file or folder."""
        return bool(self._fs.globStatus(self._resolve()))

    def names(self, pattern: str, within: str = "") -> list[str]:
        """Return the sorted entry names that fully match a regular expression."""
        entries = (
            self._fs.listStatus(self._resolve(within)) if self.exists(within) else []
        )
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if re.fullmatch(pattern, name))

    def create(self, name: str = "") -> None:
        """Create the folder, or the subfolder ``name``."""
        self._fs.mkdirs(self._resolve(name))

    def touch(self, name: str) -> None:
        """Create an empty marker file."""
        self._fs.createNewFile(self._resolve(name))

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._resolve(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_name = f"{name}.{uuid.uuid4().hex}.open"
        stream = self._fs.create(self._resolve(temp_name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry within the folder. The target must not already exist."""
        source = self._resolve(name)
        target = self._resolve(new_name)
        if self._fs.exists(target) or not self._fs.rename(source, target):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")

    def remove(self, name: str = "") -> None:
        """Recursively delete the folder or an entry. Only for data the caller wrote in this run."""
        self._fs.delete(self._resolve(name), True)

    def remove_on_exit(self) -> None:
        """Mark a temporary folder the caller just wrote for deletion on application exit."""
        self._fs.deleteOnExit(self._resolve())
