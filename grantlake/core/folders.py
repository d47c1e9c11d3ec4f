"""Folder operations on any Hadoop-compatible file system available to the Spark session."""

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from grantlake.errors import LakeError


class Folder:
    """A folder identified by a path or URI. It does not have to exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def _hadoop(self) -> tuple[JavaObject, JavaObject]:
        hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def qualified(self) -> "Folder":
        """Return the folder with a fully qualified URI. The catalog resolves relative paths against its warehouse."""
        fs, hadoop_path = self._hadoop()
        return Folder(self.spark, fs.makeQualified(hadoop_path).toString())

    def exists(self) -> bool:
        """Return whether the folder exists."""
        fs, hadoop_path = self._hadoop()
        return fs.exists(hadoop_path)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        fs, hadoop_path = self._hadoop()
        fs.mkdirs(hadoop_path)

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        fs, hadoop_path = self._hadoop()
        if not fs.exists(hadoop_path):
            return []
        return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]

    def glob(self, pattern: str) -> list[str]:
        """List the paths matching ``pattern``, relative to this folder."""
        fs, hadoop_path = (self / pattern)._hadoop()
        paths = (
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        )
        return ["/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths]

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small text file in the folder, or None if it does not exist."""
        fs, hadoop_path = (self / name)._hadoop()
        if not fs.exists(hadoop_path):
            return None
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file to the folder, failing if the file already exists."""
        fs, hadoop_path = (self / name)._hadoop()
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())

    def pin(self, name: str, value: int) -> int:
        """Return the value pinned under ``name``, persisting ``value`` on first use so restarted jobs reuse it."""
        if pinned := (self / name).names():
            return int(pinned[0])
        (self / name / str(value)).create()
        return value

    def move_to(self, target: "Folder") -> None:
        """Rename the folder to ``target``, which must not exist yet."""
        fs, source_path = self._hadoop()
        _, target_path = target._hadoop()
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(source_path, target_path):
            raise LakeError(
                f"cannot move {self.path} to {target.path}; is another job writing there?"
            )


class WorkFolder(Folder):
    """A uniquely named working folder. It is private to its creator, so it is the only folder type we delete."""

    def __init__(self, parent: Folder, purpose: str) -> None:
        super().__init__(parent.spark, f"{parent.path}/{purpose}-{uuid.uuid4().hex}")

    def discard(self) -> None:
        """Recursively delete the folder and its contents."""
        fs, hadoop_path = self._hadoop()
        fs.delete(hadoop_path, True)


class VersionedFolder:
    """Snapshots stored in subfolders ``v1``, ``v2``, ..., where the highest version is current.

    A version is fully written, then committed with a single rename. Readers therefore see either the old or
    the new snapshot, never a mix, and an interrupted write causes no data loss. Earlier versions stay in place,
    and a new version can reuse their unchanged subfolders by reference.
    """

    _CARRIED = "_carried"

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def _numbers(self) -> list[int]:
        return sorted(
            int(name[1:])
            for name in self.folder.names()
            if re.fullmatch("v[0-9]+", name)
        )

    def number(self) -> int:
        """Return the current version number, or 0 if there are no versions."""
        return max(self._numbers(), default=0)

    def current(self) -> Folder | None:
        """Return the current version's folder, or None if there are no versions."""
        version = self.number()
        return self.folder / f"v{version}" if version else None

    def pieces(self, version: int) -> list[str]:
        """Return the relative paths of a version's folder and the subfolders it reuses from earlier versions."""
        return [
            f"v{version}",
            *(
                (self.folder / f"v{version}").read_text(self._CARRIED) or ""
            ).splitlines(),
        ]

    def pattern(self, version: int | None = None) -> Folder | None:
        """Return a glob matching all paths of a version (default: current), or None if there are no versions."""
        version = self.number() if version is None else version
        if not version:
            return None
        version_path, *reused_paths = self.pieces(version)
        values_by_prefix = defaultdict(list)
        for path in reused_paths:
            prefix, separator, value = path.rpartition("=")
            values_by_prefix[prefix + separator].append(value)
        patterns = [
            version_path,
            *(
                f"{prefix}{{{','.join(values)}}}"
                for prefix, values in values_by_prefix.items()
            ),
        ]
        return self.folder / (
            f"{{{','.join(patterns)}}}" if reused_paths else version_path
        )

    def superseded(self) -> list[Folder]:
        """List the folders that the current version does not reference.

        A retention policy may delete them once they have no active readers.
        """
        active_paths = self.pieces(self.number())

        def find_unreferenced(path: str) -> list[Folder]:
            if any(active_path.startswith(f"{path}/") for active_path in active_paths):
                names = (
                    name
                    for name in (self.folder / path).names()
                    if not name.startswith("_")
                )
                return [
                    folder
                    for name in sorted(names)
                    for folder in find_unreferenced(f"{path}/{name}")
                ]
            return [] if path in active_paths else [self.folder / path]

        return [
            folder
            for version in self._numbers()
            for folder in find_unreferenced(f"v{version}")
        ]

    def adopt(
        self, staging_folder: Folder, reused_paths: Collection[str] = ()
    ) -> Folder:
        """Commit a fully written folder as the current version, referencing ``reused_paths`` from earlier ones."""
        if reused_paths:
            staging_folder.write_text(self._CARRIED, "\n".join(reused_paths))
        version_folder = self.folder / f"v{self.number() + 1}"
        staging_folder.move_to(version_folder)
        return version_folder

    def publish(self, write: Callable[[str], None]) -> Folder:
        """Call ``write`` with a new staging path, then commit its output as the current version."""
        staging_folder = WorkFolder(self.folder, "draft")
        write(staging_folder.path)
        return self.adopt(staging_folder)
