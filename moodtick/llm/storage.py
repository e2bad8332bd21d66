"""Tables and files in the folder that the driver and all executors share."""

from __future__ import annotations

import uuid

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession

from moodtick.session import shared_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """The URI of a fresh folder for one run of a job, not made yet."""
    return f"{shared_dir(spark)}/moodtick-{purpose}-{uuid.uuid4().hex[:12]}"


def settle(df: DataFrame, folder: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Cuts the lineage at a point that survives lost executors, and keeps work
    that several later steps need from running again.
    """
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and path behind a URI or an absolute path, for use inside tasks."""
    return pafs.FileSystem.from_uri(uri)


def write_new(fs: pafs.FileSystem, path: str, parts: list[bytes]) -> None:
    """Write one file from byte strings. Names are unique to a task attempt, so retries never meet."""
    fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(path) as out:
        for part in parts:
            out.write(part)
