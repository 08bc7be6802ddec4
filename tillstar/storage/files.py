"""Manage small metadata files on any file system that Spark is configured to access."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API: local, HDFS or an object store."""

    # Run id, unique to each process. Any name containing it must have been created by this run.
    RUN = uuid.uuid4().hex[:20]

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._to_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(self._to_path(path)).toString()

    def exists(self, name: str) -> bool:
        """Return whether the named file or folder exists."""
        return self._fs.exists(self._child(name))

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        path = self._child(subfolder)
        if not self._fs.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(path)
        )

    def data_file_sizes(self, subfolder: str) -> list[int]:
        """Return the size in bytes of each Parquet file under a subfolder, recursively."""
        if not self.exists(subfolder):
            return []
        sizes = []
        for status in self._fs.listStatus(self._child(subfolder)):
            name = status.getPath().getName()
            if status.isDirectory():
                sizes += self.data_file_sizes(f"{subfolder}/{name}")
            elif name.endswith(".parquet"):
                sizes.append(status.getLen())
        return sizes

    def modified_at(self, subfolder: str) -> float:
        """Return the latest modification time of a subfolder's entries, in epoch seconds."""
        entries = self._fs.listStatus(self._child(subfolder))
        return (
            max((status.getModificationTime() for status in entries), default=0) / 1000
        )

    def is_own(self, name: str) -> bool:
        """Return whether the entry was created by this run."""
        return self.RUN in name

    def delete_own(self, name: str) -> None:
        """Delete an entry created by this run. Raise ``PermissionError`` for any other entry."""
        if not self.is_own(name):
            raise PermissionError(f"{self.path}/{name} was not made by this run")
        self._fs.delete(self._child(name), True)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry. The destination must not exist."""
        target = self._child(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._child(name), target):
            raise OSError(f"Cannot move {name} to {new_name} in {self.path}")

    def read_text(self, name: str) -> str:
        """Return the contents of a text file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. The file must not already exist."""
        target = self._child(name)
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            raise FileExistsError(
                f"Another writer has already created {self.path}/{name}"
            )

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")
