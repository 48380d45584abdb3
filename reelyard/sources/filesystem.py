"""Hadoop FileSystem wrappers for file operations that Spark's readers and writers do not provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory on any file system Spark can access, given as a plain path or a URI."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def children(self) -> list[str]:
        """List the names of the files and subdirectories directly inside this directory."""
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create the file atomically, so that readers never see a partial write. The file must not already exist."""
        temp_file = SharedPath(self._spark, f"{self.location}.{uuid4().hex}.pending")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            raise FileExistsError(self.location)


class OwnedFolder(SharedPath):
    """A newly created directory with a unique name. Only directories created this way support deletion."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid4().hex}")
        self.make_folder()

    def remove_when_application_ends(self) -> None:
        """Schedule the directory for deletion on normal exit, when no lazy DataFrame can still depend on it."""
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
