"""Small file operations on the cluster's file system (HDFS, object stores, local)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, conf, p, p.getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    jvm, conf, p, fs = _hadoop(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    jvm, conf, p, fs = _hadoop(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly in ``path``, sorted; none when it does not exist."""
    jvm, conf, p, fs = _hadoop(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly in ``path``, sorted; none when it does not exist."""
    jvm, conf, p, fs = _hadoop(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile()) if fs.exists(p) else []


def delete(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the caller made in this run."""
    jvm, conf, p, fs = _hadoop(spark, path)
    fs.delete(p, True)


def make_folder(spark: SparkSession, path: str) -> None:
    jvm, conf, p, fs = _hadoop(spark, path)
    fs.mkdirs(p)


def move(spark: SparkSession, path: str, to: str) -> None:
    """Rename a file or folder that the caller made in this run; nothing may be at ``to``."""
    jvm, conf, p, fs = _hadoop(spark, path)
    if not fs.rename(p, jvm.org.apache.hadoop.fs.Path(to)):
        raise OSError(f"cannot move {path} to {to}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 text file."""
    jvm, conf, p, fs = _hadoop(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """First line of a small text file, or None when it does not exist."""
    jvm, conf, p, fs = _hadoop(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def replace_atomically(spark: SparkSession, path: str, text: str, tag: str) -> None:
    """Write ``text`` to ``path`` through a temporary file and an atomic rename over it."""
    tmp = f"{path}.{tag}.tmp"
    write_text(spark, tmp, text)
    jvm, conf, src, fs = _hadoop(spark, tmp)
    dst = jvm.org.apache.hadoop.fs.Path(path)
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(src.toUri(), conf)
    opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(src, dst, opts)
