"""Helpers for small control files and directory listings on any Hadoop file system configured in Spark."""

import posixpath
import re
import uuid
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_SPARK_OUTPUT_PATTERN = re.compile(r"part-.*|_SUCCESS|_temporary|\..*\.crc")
# Writer metadata, and partition directories, which Spark reads even if they start with an underscore.
_METADATA_OR_PARTITION_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_(spark_|common_)?metadata|_(started|committed)_.*|.*=.*"
)


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, path = resolve(spark, directory)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_hidden_paths(spark: SparkSession, path: str) -> list[str]:
    """List files and directories at or below ``path`` that Spark skips because of a leading underscore.

    Writer metadata is excluded. Globbing runs in the JVM, so only matches are transferred to Python.
    """
    file_system, glob_path = resolve(spark, path)
    candidates = (
        [path]
        if glob_path.getName().startswith("_") and file_system.isFile(glob_path)
        else []
    )
    while len(file_system.globStatus(glob_path.suffix("/*")) or []):
        candidates += [
            status.getPath().toString()
            for status in file_system.globStatus(glob_path.suffix("/_*")) or []
        ]
        glob_path = glob_path.suffix("/[^_.]*")
    return [
        entry
        for entry in candidates
        if not _METADATA_OR_PARTITION_PATTERN.fullmatch(posixpath.basename(entry))
    ]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the input files of ``df`` from a sample of up to 64 files."""
    spark = df.sparkSession
    uris = sorted(df.inputFiles())
    sampled_files = [
        resolve(spark, unquote(uri)) for uri in uris[:: len(uris) // 64 + 1]
    ]
    sampled_bytes = sum(
        file_system.getFileStatus(path).getLen() for file_system, path in sampled_files
    )
    return sampled_bytes * len(uris) // max(len(sampled_files), 1)


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, path = resolve(spark, directory)
    file_system.mkdirs(path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. Raise if it already exists."""
    create_binary_file(spark, path, text.encode())


def create_binary_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small binary file. Raise if it already exists."""
    temp_path = posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    file_system, hadoop_path = resolve(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raise if the target already exists."""
    file_system, target_path = resolve(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(resolve(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def validate_overwrite_target(
    spark: SparkSession, directory: str, *allowed_names: str
) -> None:
    """Raise if the directory contains anything other than Spark output files and ``allowed_names``."""
    unexpected_names = [
        name
        for name in list_names(spark, directory)
        if name not in allowed_names and not _SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"won't replace {directory}, because {unexpected_names[0]} is not the output of an earlier run"
        )
