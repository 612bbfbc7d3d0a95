"""File system operations that Spark's readers and writers do not provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_type(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_local(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    def create_until_exit(self) -> None:
        """Create the folder and mark it for deletion on exit. Do nothing if it already exists."""
        if not self.exists():
            self._files.mkdirs(self._path)
            self._files.deleteOnExit(self._path)

    def holds(self, name: str) -> bool:
        return self._files.exists(self._path_type(self._path, name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path_type(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a new text file."""
        temp_path = self._path_type(self._path, f"_draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(
            temp_path, self._path_type(self._path, name)
        ):
            raise FileExistsError(f"{self._path}/{name} was written by someone else")

    def move_to(self, path: str) -> None:
        """Move the folder to ``path``, which must not already exist."""
        target = self._path_type(path)
        self._files.mkdirs(self._files.makeQualified(target).getParent())
        if self._files.exists(target) or not self._files.rename(self._path, target):
            raise FileExistsError(f"{path} was written by someone else")

    def remove(self) -> None:
        self._files.delete(self._path, True)
