"""Tables as streaming sources: new files in a table's folder are new rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from widen.sources.tables import SCHEMAS, table_location


def _is_file(spark: SparkSession, location: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path) and fs.getFileStatus(path).isFile()


def read_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None,
                with_position: bool = False) -> DataFrame:
    """Stream table ``name`` under ``base`` with its declared schema.

    The table is a folder of Parquet files (each new file is new rows), or a
    single file, streamed as the one matching file of its folder.
    ``with_position`` adds ``_file`` and ``_row``: each row's file name and
    index inside it, which order rows along the table.
    """
    location = table_location(base, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, location):
        folder, file_name = location.rsplit("/", 1)
        df = reader.option("pathGlobFilter", file_name).parquet(folder)
    else:
        df = reader.parquet(location)
    if with_position:
        df = df.select("*", df["_metadata.file_name"].alias("_file"), df["_metadata.row_index"].alias("_row"))
    return df
