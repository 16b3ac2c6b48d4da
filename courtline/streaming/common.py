"""Stream sources, per-batch idempotent writes and run helpers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.operators.cleaning import drop_placed_duplicates
from courtline.operators.placement import partitions_for
from courtline.session import checkpoint_root, ensure_checkpoint_dir, source_tag
from courtline.sources.files import WRITTEN, is_folder, is_written, replace_partitions, write_marker
from courtline.sources.tables import table_path


def file_stream(spark: SparkSession, source_dir: str, schema: T.StructType, glob: str,
                max_files: int | None = None) -> DataFrame:
    """Parquet files landing in ``source_dir`` whose names match ``glob``, oldest first."""
    reader = (spark.readStream.schema(schema).option("pathGlobFilter", glob)
              .option("latestFirst", "false"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source_dir)


def table_files(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern to stream table ``name`` from.

    A table stored as a folder of part files is streamed from that folder. A table that is one file
    cannot be a stream source, so its parent folder is, narrowed to the file's name.
    """
    path = table_path(data_dir, name)
    return (path, "*.parquet") if is_folder(spark, path) else (data_dir, f"{name}.parquet")


def touched(df: DataFrame, column: str) -> Column:
    """Filter on the values that ``df`` has in a date or month partition column.

    They are literals, so a scan reads only these partitions; the calendar bounds their number.
    """
    return F.col(column).isin([row[0] for row in df.select(column).distinct().collect()])


def stream_checkpoint(spark: SparkSession, job: str, source_dir: str) -> str:
    """Checkpoint folder of one job over one source, on the shared checkpoint storage."""
    return f"{checkpoint_root(spark)}/{job}-{source_tag(spark, source_dir)}"


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                        checkpoint: str, name: str | None = None) -> None:
    """Process everything available now, batch by batch, then stop."""
    ensure_checkpoint_dir(stream.sparkSession)
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under batch_id=<n>, replacing that batch's earlier attempt."""
    (df.withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def overwrite_partitions(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Replace exactly the partitions present in ``df``; other partitions stay."""
    replace_partitions(df, path, columns)


def append_partitions(df: DataFrame, path: str, columns: Sequence[str], order: Sequence[str] = ()) -> None:
    """Append the distinct rows into their partitions, sorted by ``order``, and mark the table written.

    Equal rows meet in one range of ``order``, so one shuffle and one sort both drop repeats and lay out the files.
    """
    sort = [*columns, *order]
    placed = df.select(*sort, *[c for c in df.columns if c not in sort]).repartitionByRange(
        partitions_for(df), *sort)
    spread = drop_placed_duplicates(placed).sortWithinPartitions(*sort)
    spread.write.mode("append").partitionBy(*columns).parquet(path)
    write_marker(df.sparkSession, f"{path.rstrip('/')}/{WRITTEN}")


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path`` with a declared schema, or no rows when it was never written."""
    if is_written(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
