"""File operations that the DataFrame API lacks, for any Hadoop file system configured in Spark."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        location = self._new_path(path)
        self._fs = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._location = self._fs.makeQualified(location)
        self.path: str = self._location.toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``, relative to this folder."""
        matches = self._fs.globStatus(self._child(pattern)) or []
        return sorted(
            match.getPath().toString()[len(self.path) + 1 :] for match in matches
        )

    def exists(self) -> bool:
        return self._fs.exists(self._location)

    def contains(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def size(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes of this path."""
        summary = self._fs.getContentSummary(self._location)
        return summary.getFileCount(), summary.getLength()

    def file_sizes(self) -> dict[str, int]:
        """Return the size in bytes of this file, or of each non-hidden file in this folder, keyed and sorted by path."""
        files = (
            (status.getPath().toString(), status.getLen())
            for status in self._fs.listStatus(self._location)
        )
        return {
            path: size
            for path, size in sorted(files)
            if not path.rpartition("/")[2].startswith(("_", "."))
        }

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raises ``FileExistsError`` if it already exists."""
        target_path = self._child(name)
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    def new_subfolder(self, prefix: str) -> "OwnFolder":
        """Return a uniquely named subfolder, without creating it on the file system."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        return OwnFolder(self._fs, self._child(name), name)

    def _child(self, name: str):
        return self._new_path(self._location, name)


class OwnFolder:
    """A folder named and written by this process. These are the only folders that it may delete."""

    def __init__(self, fs, location, name: str):
        self._fs = fs
        self._location = location
        self.name = name
        self.path: str = location.toString()

    def remove(self) -> None:
        self._fs.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._fs.mkdirs(self._location)
        self._fs.deleteOnExit(self._location)
