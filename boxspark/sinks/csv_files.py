"""CSV sinks, partitioned by league season or hash-bucketed for single-key lookups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boxspark.functions.labels import SPANISH
from boxspark.sinks.layouts import Layout
from boxspark.sinks.tables import build_overwrite_writer
from boxspark.storage import exists, publish_marker, read_marker

BUCKET_ROWS = 500_000

# Escape quotes by doubling them, as spreadsheets expect, and preserve whitespace in names.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    rows: DataFrame,
    path: str,
    layout: Layout,
    lang: str = SPANISH,
    folders: tuple[str, ...] = (),
    *,
    keep_others: bool = False,
    in_place: bool = False,
) -> None:
    """Write ``rows`` as CSV, partitioned by the ``folders`` columns.

    The sort uses range partitioning, so a large league spans several files, ordered by file name.
    It also scans ``rows`` twice, so pass a materialized DataFrame. With ``keep_others``, only the
    partitions present in ``rows`` are overwritten. If each output folder's rows are already in one
    Spark partition, pass ``in_place`` to scan them once and avoid the shuffle.
    """
    writer = build_overwrite_writer(
        layout.render(rows, lang, folders, in_place), path, folders, keep_others
    )
    writer.csv(path, sep=layout.separator, **_CSV_OPTIONS)


def write_headers(
    partitions_df: DataFrame,
    path: str,
    layout: Layout,
    lang: str,
    folders: tuple[str, ...],
) -> None:
    """Overwrite each partition listed in ``partitions_df`` with a header-only file."""
    headers = (F.lit(layout.header(name, lang)).alias(name) for name in layout.columns)
    writer = build_overwrite_writer(
        partitions_df.select(*headers, *folders), path, folders, keep_others=True
    )
    writer.csv(path, sep=layout.separator, **_CSV_OPTIONS | {"header": False})


def read_written_csv(
    rows: DataFrame,
    path: str,
    layout: Layout,
    lang: str = SPANISH,
    folders: tuple[str, ...] = (),
) -> DataFrame:
    """Read back the ``write_csv`` output for the same arguments, using the layout's column names."""
    schema = layout.stored_schema(rows, lang, folders)
    stored_df = rows.sparkSession.read.csv(
        path, schema, sep=layout.separator, **_CSV_OPTIONS
    )
    return stored_df.toDF(*layout.columns, *folders)


def write_keyed_csv(
    rows: DataFrame,
    path: str,
    layout: Layout,
    key: str,
    lang: str = SPANISH,
    partitions: int | None = None,
) -> DataFrame:
    """Write CSV bucketed by ``key`` for cheap ``fetch_csv`` lookups and return the stored rows.

    Partitioning by key would create millions of small files. Keys are hashed into buckets of
    bounded size instead, so a lookup reads a single bucket.

    If ``rows`` is already repartitioned by ``key``, pass the partition count as ``partitions`` to
    write each partition as a bucket without a shuffle. Otherwise ``rows`` is scanned three times
    and should be materialized.
    """
    buckets = partitions or rows.count() // BUCKET_ROWS + 1
    partition_type = rows.schema[key].dataType.simpleString() if partitions else None
    bucketed_df = rows.withColumn(
        "bucket", _compute_bucket(F.col(key), buckets, partition_type)
    )
    write_csv(
        bucketed_df,
        path,
        layout.led_by(key),
        lang,
        ("bucket",),
        in_place=bool(partitions),
    )
    stored_df = read_written_csv(bucketed_df, path, layout, lang, ("bucket",)).drop(
        "bucket"
    )
    headers = [layout.header(name, lang) for name in layout.columns]
    index = {
        "buckets": buckets,
        "partition_type": partition_type,
        "key": layout.header(key, lang),
        "separator": layout.separator,
        "schema": stored_df.toDF(*headers).schema.jsonValue(),
    }
    publish_marker(rows.sparkSession, f"{path}/_index.json", index)
    return stored_df


def read_written_keys(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read the integer key in the first column of every data row under ``path``.

    Uses the text reader because the CSV reader would scan every field, even unselected ones.
    """
    first_field = F.substring_index("value", layout.separator, 1)
    lines_df = spark.read.text(path, lineSep=_CSV_OPTIONS["lineSep"])
    key = first_field.try_cast("bigint")
    return lines_df.filter(key.isNotNull() | (first_field == "")).select(
        key.alias(layout.columns[0])
    )


def fetch_csv(spark: SparkSession, path: str, key: int | str) -> DataFrame:
    """Look up the rows for ``key`` in a ``write_keyed_csv`` output, with headers as column names."""
    index = read_marker(spark, f"{path}/_index.json")
    schema = StructType.fromJson(index["schema"])
    bucket = _compute_bucket(F.lit(key), index["buckets"], index.get("partition_type"))
    bucket_path = f"{path}/bucket={spark.range(1).select(bucket).first()[0]}"
    if not exists(spark, bucket_path):
        return spark.createDataFrame([], schema)
    bucket_df = spark.read.csv(
        bucket_path, schema, sep=index["separator"], **_CSV_OPTIONS
    )
    return bucket_df.filter(bucket_df[index["key"]] == key)


def _compute_bucket(key: Column, buckets: int, partition_type: str | None) -> Column:
    """Hash ``key`` to a bucket. Given ``partition_type``, cast to it and match ``repartition``."""
    key_hash = (
        F.hash(key.cast(partition_type))
        if partition_type
        else F.xxhash64(key.cast("string"))
    )
    return F.pmod(key_hash, F.lit(buckets))
