"""The landing job from raw files: users, transactions and clicks as they land.

Files of all three datasets land below one root, their dataset and landing
day in the path: ``raw/users/``, ``raw/transactions/`` and click files below
``raw/clickstream/`` or ``raw/yyyy/MM/dd/HH/``. A run takes exactly the files
that no earlier run took; a file stream's checkpoint remembers them.

A run takes its files in deliveries of bounded number, so the lists of paths
that the readers need stay small. Each delivery adds its own ``delivery=<id>``
folder to its run day. A later one replaces nothing, and one repeated after a
failure overwrites only what it left itself:

* ``<dataset>/<run day>/``: valid rows, typed, as Parquet;
* ``error/<dataset>/<run day>/``: each file's distinct rejects as headed CSV;
* ``summary/<run day>/``: valid and rejected rows per dataset as headed CSV;
* ``files/``: both counts for every file taken.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from shoplake.datasets import ALL, CLICKS, TRANSACTIONS, USERS, Dataset
from shoplake.sinks.files import CSV_OPTIONS, day_folder
from shoplake.sources.files import read_csv, read_indexed_tsv, read_json_lines
from shoplake.streaming.common import file_stream, with_trigger

LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
FILES_SCHEMA = "source_file string, dataset string, landed_on date, valid_count long, invalid_count long"


def _path() -> Column:
    """The full path of a row's file, with the URL escapes of the metadata column undone."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def _source_file(spark: SparkSession, path: Column, landing_root: str) -> Column:
    """``path`` below the landing root."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(landing_root).toUri().getPath()
    return F.substring_index(path, f"{root.rstrip('/')}/", -1)


def _dataset_name() -> Column:
    return (F.when(F.col("source_file").startswith("raw/users/"), USERS.name)
            .when(F.col("source_file").startswith("raw/transactions/"), TRANSACTIONS.name)
            .otherwise(CLICKS.name))


def landing_day() -> Column:
    """The day in the path of a landed file, ``source_file``."""
    day = F.regexp_extract("source_file", r"(\d{4}[-/]\d{2}[-/]\d{2})", 1)
    return F.try_to_timestamp(F.translate(day, "/", "-"), F.lit("yyyy-MM-dd")).cast("date")


def tabbed_files(spark: SparkSession, paths: list[str]) -> set[str]:
    """Those of ``paths`` whose header line holds a tab."""
    lines = (spark.read.text(paths).where("_metadata.file_block_start = 0")
             .select(_path().alias("path"), F.col("value").contains("\t").alias("tabbed"),
                     F.monotonically_increasing_id().alias("place")))
    headers = lines.groupBy("path").agg(F.min_by("tabbed", "place").alias("tabbed"))
    return {r["path"] for r in headers.where("tabbed").collect()}


def read_landed(spark: SparkSession, dataset: Dataset, paths: list[str]) -> DataFrame:
    """The rows of landed files of one dataset, with the ``path`` they came from.

    Click files are JSON Lines. A delimited file with a tab in its header is
    tab-separated with a row index first; any other is comma-separated.
    """
    if dataset is CLICKS:
        parts = [read_json_lines(spark, paths)]
    else:
        tabbed = tabbed_files(spark, paths)
        layouts = ((read_indexed_tsv, [p for p in paths if p in tabbed]),
                   (read_csv, [p for p in paths if p not in tabbed]))
        parts = [read(spark, chosen, dataset.schema) for read, chosen in layouts if chosen]
    rows = [part.select(*dataset.columns, _path().alias("path")) for part in parts]
    return rows[0] if len(rows) == 1 else rows[0].unionByName(rows[1])


def _land_dataset(rows: DataFrame, dataset: Dataset, out_root: str, run_ts: dt.datetime, delivery: str) -> DataFrame:
    """Write one delivery's valid rows and rejects; return both counts per file."""
    spark = rows.sparkSession
    valid_path = f"{day_folder(f'{out_root}/{dataset.name}', run_ts)}/{delivery}"
    reject_path = f"{day_folder(f'{out_root}/error/{dataset.name}', run_ts)}/{delivery}"
    valid = dataset.conform(rows.where(dataset.keeps()))
    valid.write.mode("overwrite").parquet(valid_path)
    rows.where(~dataset.passes()).distinct().write.mode("overwrite").options(**CSV_OPTIONS).csv(reject_path)
    reject_schema = StructType([*dataset.schema.fields, StructField("source_file", StringType())])
    kept = spark.read.schema(valid.schema).parquet(valid_path).select("source_file", F.lit(1).alias("ok"))
    gone = (spark.read.schema(reject_schema).options(**CSV_OPTIONS).csv(reject_path)
            .select("source_file", F.lit(0).alias("ok")))
    return kept.unionByName(gone).groupBy("source_file").agg(
        F.sum("ok").alias("valid_count"), F.sum(1 - F.col("ok")).alias("invalid_count"))


def land_files(listing: DataFrame, landing_root: str, out_root: str, run_ts: dt.datetime, delivery: str) -> None:
    """Land the files of ``listing`` (a ``path`` column) as one delivery of the run day."""
    spark = listing.sparkSession
    named = listing.select("path", _source_file(spark, F.col("path"), landing_root).alias("source_file"))
    found = named.withColumn("dataset", _dataset_name()).collect()
    counts = []
    for dataset in ALL:
        paths = [r["path"] for r in found if r["dataset"] == dataset.name]
        if paths:
            rows = read_landed(spark, dataset, paths)
            rows = rows.select(*dataset.columns, _source_file(spark, F.col("path"), landing_root).alias("source_file"))
            counts.append(_land_dataset(rows, dataset, out_root, run_ts, delivery))
    files = spark.createDataFrame([(r["source_file"], r["dataset"]) for r in found],
                                  "source_file string, dataset string")
    counted = counts[0]
    for more in counts[1:]:
        counted = counted.unionByName(more)
    zero = {"valid_count": 0, "invalid_count": 0}
    taken = files.withColumn("landed_on", landing_day()).join(counted, "source_file", "left").fillna(zero)
    taken.write.mode("overwrite").parquet(f"{out_root}/files/{delivery}")
    summary = (spark.read.schema(FILES_SCHEMA).parquet(f"{out_root}/files/{delivery}").groupBy("dataset")
               .agg(F.sum("valid_count").alias("valid_count"), F.sum("invalid_count").alias("invalid_count")))
    (summary.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS)
     .csv(f"{day_folder(f'{out_root}/summary', run_ts)}/{delivery}"))


def _first_run_ts(spark: SparkSession, out_root: str, delivery: str, run_ts: dt.datetime) -> dt.datetime:
    """The run time under which a delivery was first tried, so that repeating
    it on a later day overwrites the same folders."""
    path = f"{out_root}/runs/{delivery}"
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    if not marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker):
        spark.createDataFrame([(run_ts.isoformat(),)], "run_ts string").write.mode("overwrite").json(path)
    return dt.datetime.fromisoformat(spark.read.schema("run_ts string").json(path).first()["run_ts"])


def start_landing_run(spark: SparkSession, landing_root: str, out_root: str, checkpoint: str,
                      run_ts: dt.datetime, files_at_once: int = 10_000) -> StreamingQuery:
    """Land every file below ``landing_root``/raw that no earlier run with this
    checkpoint took, ``files_at_once`` in a delivery, then stop. Without new
    files nothing is written."""
    root = out_root.rstrip("/")

    def land(batch: DataFrame, batch_id: int) -> None:
        delivery = f"delivery={batch_id}"
        land_files(batch, landing_root, root, _first_run_ts(batch.sparkSession, root, delivery, run_ts), delivery)

    # Only paths are selected, so no file's content is read for the listing.
    listing = file_stream(spark, f"{landing_root.rstrip('/')}/raw", LISTING_SCHEMA, fmt="binaryFile",
                          max_files_per_trigger=files_at_once, options={"recursiveFileLookup": "true"})
    writer = (listing.select(_path().alias("path")).writeStream.foreachBatch(land)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, None).start()


def read_landed_files(spark: SparkSession, out_root: str) -> DataFrame:
    """One row per file taken so far: source_file, dataset, landed_on (the day
    in its path), valid_count (repeats kept) and invalid_count (distinct)."""
    return spark.read.schema(FILES_SCHEMA).parquet(f"{out_root.rstrip('/')}/files").drop("delivery")
