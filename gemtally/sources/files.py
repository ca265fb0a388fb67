"""Read and write small metadata files on any file system that Spark is configured to use."""

from __future__ import annotations

import json
import os
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Exceptions that Hadoop file systems raise when a file is read while it is being written.
_PARTIAL_WRITE_ERRORS = ("ChecksumException", "EOFException", "FileNotFoundException")
_COMMITS_PER_FOLDER = 10_000


class CommitConflictError(RuntimeError):
    """Raised when another job has committed first and this job's write conflicts with that commit."""


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def count(spark: SparkSession, path: str) -> int:
    """Count the files under a folder, recursively."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getFileCount()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


class OwnedFolders:
    """Creates uniquely named folders. An instance can only delete the folders that it created."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: dict[str, str] = {}

    def make(self, parent: str) -> str:
        """Create an empty folder inside ``parent`` and return its name."""
        name = uuid.uuid4().hex
        make_folder(self._spark, f"{parent}/{name}")
        self._made[name] = f"{parent}/{name}"
        return name

    def remove(self, name: str) -> None:
        """Delete the named folder if this instance created it; otherwise do nothing."""
        if path := self._made.pop(name, None):
            file_system, hadoop_path = _resolve_hadoop_path(self._spark, path)
            file_system.delete(hadoop_path, True)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the files and folders directly inside ``folder``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def read_json_file(spark: SparkSession, path: str) -> dict | None:
    """Read a JSON object from a small file, or return None if the file is missing or partially written."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    try:
        with closing(file_system.open(hadoop_path)) as stream:
            return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in _PARTIAL_WRITE_ERRORS:
            return None
        raise


def write_note(spark: SparkSession, path: str, note: dict) -> None:
    """Write a JSON object to a small file, overwriting any existing file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(json.dumps(note, indent=1).encode())


def create_json_if_absent(spark: SparkSession, path: str, note: dict) -> bool:
    """Create a JSON file unless ``path`` exists, and return whether it was created. Only one concurrent writer succeeds.

    The write is atomic: the content goes to a temporary file, which is then linked or renamed to ``path``.
    """
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_note(spark, temp_path, note)
    (file_system, temp_file), (_, target) = _resolve_hadoop_path(
        spark, temp_path
    ), _resolve_hadoop_path(spark, path)
    try:
        if file_system.getUri().getScheme() == "file":
            # A local rename overwrites its target, so Hadoop checks first, which can race. A hard link is atomic.
            os.link(
                *(
                    file_system.makeQualified(hadoop_path).toUri().getPath()
                    for hadoop_path in (temp_file, target)
                )
            )
        else:
            _rename_if_absent(spark, file_system, temp_file, target)
        return True
    except FileExistsError:
        return False
    finally:
        file_system.delete(temp_file, False)


def _rename_if_absent(
    spark: SparkSession, file_system: JavaObject, source: JavaObject, target: JavaObject
) -> None:
    hadoop = spark._jvm.org.apache.hadoop.fs
    context = hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    try:
        context.rename(
            source,
            target,
            spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0),
        )
    except Py4JJavaError as error:
        if (
            error.java_exception.getClass().getSimpleName()
            == "FileAlreadyExistsException"
        ):
            raise FileExistsError(target.toString()) from error
        raise


class CommitLog:
    """A versioned JSON object with optimistic concurrency control. Each version is an immutable file, numbered from 1.

    A job that has not read the latest version cannot commit, because its next version number is already taken.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self.number, self.content = 0, {}
        self.catch_up()

    def catch_up(self) -> None:
        """Load the latest version, using exponential search to avoid listing the folder."""
        latest_version, step = self.number, 1
        while exists(self._spark, self._path(latest_version + step)):
            latest_version = latest_version + step
            step = 2 * step
        while step := step // 2:
            if exists(self._spark, self._path(latest_version + step)):
                latest_version += step
        if latest_version > self.number:
            self.number, self.content = latest_version, self.version(latest_version)

    def version(self, number: int) -> dict:
        """Read the content of the given version."""
        return read_json_file(self._spark, self._path(number))

    def commit(self, content: dict) -> bool:
        """Commit ``content`` as the next version and return True. On conflict, load the latest version and return False."""
        if create_json_if_absent(self._spark, self._path(self.number + 1), content):
            self.number, self.content = self.number + 1, content
            return True
        self.catch_up()
        return False

    def _path(self, number: int) -> str:
        return f"{self._folder}/{number // _COMMITS_PER_FOLDER}/{number}.json"


class DoubleBufferedState:
    """A persisted JSON object with a single writer and any number of concurrent readers.

    Not every file system can replace a file atomically, so saves alternate between two files. If a save is interrupted
    or still in progress, readers see the previous one.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        even_path, odd_path = self._paths = (f"{path}-even.json", f"{path}-odd.json")
        # Two saves in quick succession could each overwrite the file being read, so the first file is read again.
        snapshots = filter(
            None,
            (
                read_json_file(spark, file_path)
                for file_path in (even_path, odd_path, even_path)
            ),
        )
        self.content = max(
            snapshots, key=lambda note: note["saves"], default={"saves": 0}
        )
        self._saves = self.content.pop("saves")

    def save(self, content: dict) -> None:
        """Persist ``content`` as the current state."""
        write_note(
            self._spark,
            self._paths[(self._saves + 1) % 2],
            content | {"saves": self._saves + 1},
        )
        self.content, self._saves = content, self._saves + 1
