"""Path checks on any file system Spark can reach (local, HDFS, object stores)."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system and Path object for ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return fs.exists(p)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder."""
    fs, p = hadoop_fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def list_files(spark: SparkSession, path: str) -> list[str]:
    """The files in the folder ``path``; none if it doesn't exist."""
    fs, p = hadoop_fs(spark, path)
    return [f"{path}/{s.getPath().getName()}" for s in fs.listStatus(p) if s.isFile()] if fs.exists(p) else []


def stored_bytes(spark: SparkSession, path: str) -> int:
    """The size of a file, or of all files in a folder."""
    fs, p = hadoop_fs(spark, path)
    return fs.getContentSummary(p).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = hadoop_fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small file; folders on the way are made."""
    fs, p = hadoop_fs(spark, path)
    stream = fs.create(p, False)
    stream.write(bytearray(text.encode()))
    stream.close()


def claim(spark: SparkSession, path: str) -> None:
    """Mark ``path`` as a table of this library before it is written, or refuse.

    The mark lies beside the table, in a file that Spark's readers skip, so a write that broke
    off can be repeated. A folder or file that has no mark and that no completed Spark write
    left is someone else's; it is never overwritten.
    """
    fs, p = hadoop_fs(spark, path)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    mark = hadoop_path(p.getParent(), f"_{p.getName()}.owned")
    if fs.exists(mark):
        return
    if fs.exists(p) and not (fs.getFileStatus(p).isDirectory() and fs.exists(hadoop_path(p, "_SUCCESS"))):
        raise FileExistsError(f"{path} exists and is not a stored table; not overwriting it")
    fs.create(mark, False).close()


def parquet_columns(spark: SparkSession, path: str) -> list[tuple[str, dict[str, str]]]:
    """The different sets of columns that the Parquet files at ``path`` have, each with one file that has it.

    Maps column names to types as Parquet writes them, such as ``int64`` or ``binary (STRING)``.
    """
    fs, p = hadoop_fs(spark, path)
    reader = spark.sparkContext._jvm.org.apache.parquet.hadoop.ParquetFileReader
    examples: dict[str, str] = {}
    for footer in reader.readAllFootersInParallel(fs.getConf(), fs.getFileStatus(p), True):
        examples.setdefault(footer.getParquetMetadata().getFileMetaData().getSchema().toString(), footer.getFile().toString())
    column = re.compile(r"^  \w+ (\w+) (\S+?)( \(.*\))?( = \d+)?;$", re.MULTILINE)
    return [(file, {name: kind + (note or "") for kind, name, note, _ in column.findall(schema)}) for schema, file in examples.items()]
