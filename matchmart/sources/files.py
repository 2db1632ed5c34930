"""Small-file I/O and directory listings on any storage that Spark can access."""

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper for the Hadoop file system at ``location``, using the session's configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._temporary = {}

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._system.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def holds(self, folder: str, suffix: str) -> bool:
        """Check recursively for a file with the given suffix. The folder must exist."""
        file_iterator = self._system.listFiles(self._path(folder), True)
        while file_iterator.hasNext():
            if file_iterator.next().getPath().getName().endswith(suffix):
                return True
        return False

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._path(f"{path}.{uuid4().hex}.tmp")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            self._system.delete(temp_path, False)
            raise FileExistsError(path)

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def temporary_folder(self, parent: str) -> str:
        """Create a subfolder of ``parent``. Only the subfolder is deleted on application exit."""
        folder = f"{parent}/scratch-{uuid4().hex}"
        self.make_folder(folder)
        self._temporary[folder] = self._path(folder)
        self._system.deleteOnExit(self._temporary[folder])
        return folder

    def release(self, folder: str) -> None:
        """Delete a folder before exit. It must come from this instance's ``temporary_folder``."""
        temp_path = self._temporary.pop(folder)
        self._system.delete(temp_path, True)
        self._system.cancelDeleteOnExit(temp_path)
