"""Small-file I/O and directory listings through the Hadoop FileSystem API."""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*:/")
_WILDCARD = re.compile(r"[\\*?\[\]{}]")


@dataclass(frozen=True)
class Location:
    """A file or directory on any file system accessible to the Spark session."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def resolve(self, path: str) -> "Location":
        """Resolve ``path`` against this directory, unless it is a full URI on any file system."""
        return Location(self.spark, path) if _SCHEME.match(path) else self / path

    @property
    def literal(self) -> str:
        """The URI with glob characters escaped, so that Spark's readers treat it literally."""
        return _WILDCARD.sub(r"\\\g<0>", self.uri)

    def glob(self, pattern: str) -> list["Location"]:
        """Return the distinct matches of a glob, either a full URI or relative to this location."""
        matches = {status.getPath().toString() for status in self._glob(pattern)}
        return [Location(self.spark, uri) for uri in sorted(matches)]

    def hidden_entries(self) -> list["Location"]:
        """Recursively list the files and directories whose names make Spark's readers skip them."""
        entries, glob_prefix = [], ""
        while len(self._glob(f"{glob_prefix}*")):
            entries += self.glob(f"{glob_prefix}[._]*") + self.glob(
                f"{glob_prefix}*._COPYING_"
            )
            glob_prefix += "[^._]*/"
        return [
            entry for entry in entries if not re.search(r"/_[^/]*=[^/]*$", entry.uri)
        ]

    def absolute_path(self) -> str:
        """Return the path from the file system root, without a trailing slash."""
        fs, path = self._in_jvm()
        return fs.makeQualified(path).toUri().getPath().rstrip("/")

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        fs, path = self._in_jvm()
        return fs.getContentSummary(path).getLength()

    def qualified_uri(self) -> str:
        """Return the fully qualified URI, using the default file system if no scheme was given."""
        fs, path = self._in_jvm()
        return fs.makeQualified(path).toUri().toString()

    def exists(self) -> bool:
        """Return whether this file or directory exists."""
        fs, path = self._in_jvm()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        fs, path = self._in_jvm()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        fs, path = self._in_jvm()
        fs.mkdirs(path)

    def new_temporary_folder(self) -> "Location":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"temporary-{uuid.uuid4().hex}"
        fs, path = temp_dir._in_jvm()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return temp_dir

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        fs, path = self._in_jvm()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, content: str | bytes) -> bool:
        """Create a small file in this directory; return False without writing if it already exists.

        The content is written to a hidden temporary file and then renamed, so the write is atomic.
        """
        if (self / name).exists():
            return False
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        fs, path = temp_file._in_jvm()
        stream = fs.create(path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        temp_file.move_into(self, name)
        return True

    def move_into(self, target_dir: "Location", name: str) -> None:
        """Move this file or directory to ``target_dir / name``, which must not already exist."""
        fs, path = self._in_jvm()
        _, target_path = (target_dir / name)._in_jvm()
        target_dir.make_folder()
        if fs.exists(target_path) or not fs.rename(path, target_path):
            raise OSError(f"could not create {name} in {target_dir.uri}")

    def _glob(self, pattern: str) -> Sequence[JavaObject]:
        fs, path = Location(self.spark, self.literal).resolve(pattern)._in_jvm()
        return fs.globStatus(path) or []

    def _in_jvm(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` JVM objects for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
