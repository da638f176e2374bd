"""A minimal wrapper around the Hadoop FileSystem API, for any file system that Spark can write to."""

from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _hadoop(self, name: str):
        """Look up a Hadoop class by its fully qualified name, avoiding a classpath search at each package level."""
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")

    def resolve(self):
        """Return the folder's Hadoop FileSystem and Path."""
        path = self._hadoop("Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        file_system, path = self.resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def absolute(self) -> str:
        """Return the fully qualified path without percent-encoding, as Spark's readers and catalog expect."""
        file_system, path = self.resolve()
        return file_system.makeQualified(path).toString()

    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def beside(self, template: str) -> "Folder":
        """Return a sibling folder, named by formatting `template` with this folder's name."""
        parent, _, name = self.absolute().rpartition("/")
        return Folder(self.spark, f"{parent}/{template.format(name)}")

    def exists(self) -> bool:
        file_system, path = self.resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self.resolve()
        return file_system.isFile(path)

    def make(self) -> None:
        file_system, path = self.resolve()
        file_system.mkdirs(path)

    def _entries(self, pattern: str):
        file_system, path = self.resolve()
        if not file_system.isDirectory(path):
            return []
        return file_system.listStatus(path, self._hadoop("GlobFilter")(pattern))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob pattern, or an empty list if the folder does not exist."""
        return sorted(entry.getPath().getName() for entry in self._entries(pattern))

    def file_sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file matching a glob pattern, keyed by name."""
        return {
            entry.getPath().getName(): entry.getLen()
            for entry in self._entries(pattern)
        }

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        file_system, path = self.resolve()
        return file_system.getContentSummary(path).getLength()

    def holds(self, name: str) -> bool:
        return (self / name).exists()

    def mark(self, name: str) -> None:
        """Atomically create an empty marker file."""
        file_system, path = (self / name).resolve()
        file_system.createNewFile(path)

    def put(self, name: str, text: str) -> None:
        """Write a small text file, overwriting it if it exists."""
        file_system, path = (self / name).resolve()
        with closing(file_system.create(path, True)) as stream:
            stream.write(text.encode())

    def text(self, name: str) -> str:
        """Read a small text file."""
        file_system, path = (self / name).resolve()
        with closing(file_system.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def take(self, source: "Folder", name: str) -> None:
        """Move a file on the same file system into this folder as `name`, overwriting any existing file."""
        source.move_to(self / name, replacing=True)

    def move_to(self, target: "Folder", replacing: bool = False) -> None:
        """Rename within one file system. Fails if the target exists, unless `replacing` is set."""
        (file_system, path), rename_enum = self.resolve(), self._hadoop(
            "Options$Rename"
        )
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if replacing else rename_enum.NONE
        context = self._hadoop("FileContext").getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        context.rename(path, target.resolve()[1], options)
