"""File readers and writers: CSV, JSON, text, Parquet and Avro.

Every writer takes its output path as an argument and overwrites or appends
there; nothing here deletes a path it did not create.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kestrel.session import clustered, run_together

# Spark's own class name for the Avro file source; works without the short alias.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Types whose Parquet form is the same from Spark and from Arrow, and those of them that name folders as they are.
_PLAIN_TYPES = {"byte", "short", "integer", "long", "float", "double", "boolean", "string", "binary", "date"}
_FOLDER_TYPES = {"byte", "short", "integer", "long", "date"}
_ROW_GROUP_BYTES = 64 << 20

# One task reads a whole CSV file, as its cells may hold line breaks; a table therefore gets many files.
_CSV_FILE_ROWS = 250_000

# Text cells are kept byte for byte: no trimming on write or read.
_KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv_typed(spark: SparkSession, path: str, schema: StructType, header: bool = False) -> DataFrame:
    """CSV with a declared schema; an unparsable cell becomes null, never an error.

    An unquoted empty cell is null and a quoted empty cell (``""``) is empty text,
    which is how ``write_csv`` tells the two apart. A quoted cell may hold line
    breaks, so each file is read by one task.
    """
    return (
        spark.read.schema(schema)
        .options(mode="PERMISSIVE", header=str(header).lower(), nullValue="\u0000", multiLine="true", **_KEEP_SPACES)
        .csv(path)
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header row and inferred column types."""
    return spark.read.options(header="true", inferSchema="true", multiLine="true", **_KEEP_SPACES).csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", header: bool = False) -> None:
    """Headerless CSV by default: overwrite to seed a history, append to extend it."""
    df.write.mode(mode).options(header=str(header).lower(), maxRecordsPerFile=_CSV_FILE_ROWS, **_KEEP_SPACES).csv(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, in a ``value`` column."""
    return spark.read.text(path)


def write_text_lines(df: DataFrame, path: str, cols: Sequence[str] | None = None, sep: str = ",") -> None:
    """Save rows as text, one line per row; several columns are joined by ``sep``."""
    cols = list(cols or df.columns)
    line = F.col(cols[0]).cast("string") if len(cols) == 1 else F.concat_ws(sep, *[F.col(c).cast("string") for c in cols])
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Newline-delimited JSON, inferred unless a schema is given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.json(path)


def read_json_documents(spark: SparkSession, path: str) -> DataFrame:
    """Files that each hold a JSON array (a row per element) or a lone object (one row).

    Returns one ``record`` column of JSON text per element, for the caller to
    decode with its own schema, so one mistyped element spoils only itself. A file
    that starts an array but does not parse fails the read and is named in the error.
    An array of objects that has each of them on a line of its own is read line by
    line, by many tasks and at any size. Any other file is parsed whole by one task.
    """
    line, file = F.trim("value"), F.col("_metadata.file_path")
    # A line's objects as an array of their own, to tell one from several.
    array = F.concat(F.lit("["), F.regexp_extract(line, r"(?s)^\[?(\{.*\})[,\]]?\z", 1), F.lit("]"))
    element = F.from_json(array, "array<string>")
    bracket = line.isin("[", "]")
    lines = spark.read.text(path).where(line != "")
    by_line = (
        lines.groupBy(file.alias("file"))
        .agg(
            F.bool_and(bracket | (F.try_parse_json(array).isNotNull() & (F.coalesce(F.size(element), F.lit(0)) == 1))).alias("whole_elements"),
            F.count_if(line.startswith("[")).alias("starts"),
            F.count_if(line.endswith("]")).alias("ends"),
            F.count_if(~bracket & ~line.endswith(",")).alias("last"),
        )
        .where("whole_elements AND starts = 1 AND ends = 1 AND last = 1")
    )
    names = [r.file for r in by_line.select("file").collect()]

    doc = F.trim(F.col("value"))
    broken = F.raise_error(F.concat(F.lit("not a JSON array: "), F.input_file_name())).cast("array<string>")
    parsed = F.when(F.try_parse_json(doc).isNull(), broken).otherwise(F.from_json(doc, "array<string>"))
    elements = F.when(doc.startswith("["), parsed).otherwise(F.array(doc))
    # The condition on the file's name keeps the others from being opened.
    whole = spark.read.text(path, wholetext=True).where(~file.isin(names)).select(F.explode(elements).alias("record"))
    return lines.where(file.isin(names) & ~bracket).select(element[0].alias("record")).unionByName(whole)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).json(path)


def write_parquet(df: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite") -> None:
    """Parquet; one file only when asked (that funnels the write through one task)."""
    (df.coalesce(1) if single_file else df).write.mode(mode).parquet(path)


def write_partitioned(df: DataFrame, path: str, keys: Sequence[str], mode: str = "overwrite") -> None:
    """Parquet in ``key=value`` folders, clustered first so each folder gets few files.

    On a mounted file system Hadoop may start a process for each file and folder, only to set
    its mode. There the tasks write plain columns with Arrow, to the same layout.
    """
    keys = list(keys)
    root = _mounted_path(df.sparkSession, path)
    types = {f.name: f.dataType.typeName() for f in df.schema.fields}
    plain = set(types.values()) <= _PLAIN_TYPES and all(types.get(k) in _FOLDER_TYPES for k in keys) and len(types) > len(keys)
    static = df.sparkSession.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"
    if root and plain and (mode == "append" or (mode == "overwrite" and static)):
        _write_folders(clustered(df, keys), path, root, keys, mode)
    else:
        clustered(df, keys).write.mode(mode).partitionBy(*keys).parquet(path)


def _mounted_path(spark: SparkSession, path: str) -> str | None:
    """The path as the operating system knows it; None on other stores."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.makeQualified(target).toUri().getPath() if store.getUri().getScheme() == "file" else None


def _write_folders(df: DataFrame, path: str, root: str, keys: list[str], mode: str) -> None:
    """Write each task's rows to one file per folder.

    A file appears when it is whole, and a task that runs again replaces its own files.
    The table is marked as finished at the end.
    """
    columns = [c for c in df.columns if c not in keys]
    none = df.sparkSession.createDataFrame([], df.schema).write.partitionBy(*keys)
    none.mode(mode).option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
    names = [F.concat(F.lit(f"{k}="), F.coalesce(F.col(k).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))) for k in keys]
    run = uuid.uuid4().hex

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"part-{task.partitionId():05d}-{run}.snappy.parquet"
        for folder, tables in _by_folder(batches):
            os.makedirs(f"{root}/{folder}", exist_ok=True)
            hidden = f"{root}/{folder}/.{name}.{task.taskAttemptId()}"
            first = next(tables)
            with pq.ParquetWriter(hidden, first.schema, compression="snappy", store_schema=False) as writer:
                writer.write_table(first)
                for table in tables:
                    writer.write_table(table)
            os.replace(hidden, f"{root}/{folder}/{name}")
        yield from ()

    rows = df.select(*columns, F.concat_ws("/", *names).alias("__folder")).sortWithinPartitions("__folder")
    rows.mapInArrow(write, "done boolean").collect()
    none.mode("append").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(path)


def _by_folder(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, Iterator[pa.Table]]]:
    """Rows sorted by their last column, the folder: each folder once, with its rows in tables of bounded size."""

    def runs() -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            folders = pc.run_end_encode(batch.column(batch.num_columns - 1))
            rows = batch.select(range(batch.num_columns - 1))
            start = 0
            for folder, end in zip(folders.values.to_pylist(), folders.run_ends.to_pylist()):
                yield folder, rows.slice(start, end - start)
                start = end

    def tables(group: Iterator[tuple[str, pa.RecordBatch]]) -> Iterator[pa.Table]:
        held, size = [], 0
        for _, rows in group:
            held.append(rows)
            size += rows.nbytes
            if size >= _ROW_GROUP_BYTES:
                yield pa.Table.from_batches(held).combine_chunks()
                held, size = [], 0
        if held:
            yield pa.Table.from_batches(held)

    for folder, group in groupby(runs(), key=itemgetter(0)):
        yield folder, tables(group)


def read_partition(spark: SparkSession, base: str, schema: StructType | None = None, **keys) -> DataFrame:
    """Read one ``key=value`` partition, keeping the partition columns; a missing one has no rows.

    With a schema and whole-number keys, given in the order of the folders, only that
    partition's folder is listed. Otherwise Spark lists all of them and prunes by a filter.
    """
    if schema is not None and all(type(v) is int for v in keys.values()):
        folder = "/".join([base.rstrip("/"), *[f"{k}={v}" for k, v in keys.items()]])
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", base).parquet(folder)
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(base)
    for k, v in keys.items():
        df = df.filter(F.col(k) == F.lit(v))
    return df


def write_avro(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").format(AVRO_FORMAT).save(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).load(path)


def publish_tables(tables: Mapping[str, DataFrame], folder: str) -> None:
    """Write tables that belong together as ``folder/<name>/``, all of which appear at once.

    ``folder`` must not exist yet. The tables are written beside it and moved there by one
    rename, so that no reader sees some of them without the others. On stores that copy
    instead of renaming, readers should wait for the job to end.
    """
    spark = next(iter(tables.values())).sparkSession
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(target):
        raise FileExistsError(folder)
    part = f"{folder.rstrip('/')}.{uuid.uuid4().hex[:12]}"
    run_together(*[(lambda df=df, name=name: df.write.parquet(f"{part}/{name}")) for name, df in tables.items()])
    if not files.rename(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(part), target):
        raise OSError(f"could not publish {folder}")
