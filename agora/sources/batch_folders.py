"""Per-batch output folders: finding the latest complete one.

Snapshot publication and streaming jobs write each micro-batch's output (or carried state) to
its own ``batch_id=<n>`` folder, overwriting on replay. A batch reads what
the batch before it left, which keeps a replayed batch's result identical.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def latest_complete_batch(spark: SparkSession, root: str, batch_id: int) -> int | None:
    """The greatest batch id below ``batch_id`` with a complete folder ``root/batch_id=<n>``.

    Each batch writes its folder, so that is normally ``batch_id - 1`` and
    costs one existence check; otherwise the folder names are listed once and
    checked for completeness from the newest down.
    """
    jvm = spark.sparkContext._jvm
    fs_path = jvm.org.apache.hadoop.fs.Path
    base = fs_path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def complete(number: int) -> bool:
        return fs.exists(fs_path(f"{root}/batch_id={number}/_SUCCESS"))

    if batch_id > 0 and complete(batch_id - 1):
        return batch_id - 1
    if not fs.exists(base):
        return None
    earlier = sorted(
        (
            int(name.split("=", 1)[1])
            for name in (status.getPath().getName() for status in fs.listStatus(base))
            if name.startswith("batch_id=") and name.split("=", 1)[1].isdigit()
        ),
        reverse=True,
    )
    for number in earlier:
        if number < batch_id and complete(number):
            return number
    return None


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists in the file system of its path."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling run wrote itself."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
