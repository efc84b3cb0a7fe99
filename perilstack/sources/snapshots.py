"""Readers for the stored nightly snapshot tables and for CSV / JSON files on disk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import ENDORSEMENTS, ENTITIES, Entity
from .documents import add_typed_doc
from .fields import rows_where
from .landing import load_entity


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def typed_docs(docs: DataFrame) -> DataFrame:
    """Endorsement docs typed by the JSON field rules; docs that cannot be typed are skipped."""
    keep = [c for c in docs.columns if c != "doc"]
    typed = add_typed_doc(docs, "doc", reason="_bad")
    return rows_where(typed, F.col("_bad").isNull(), [*ENDORSEMENTS.columns, *keep])


def read_snapshots(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    """One entity's snapshot rows: typed business columns plus ``snapshot_at``."""
    df = read_table(spark, folder, entity.snapshot_table)
    if entity is ENDORSEMENTS:
        df = typed_docs(df)
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in entity.fields], "snapshot_at")


def read_lines(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return read_table(spark, folder, table).select("file_name", "line_no", "line")


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_lines(spark, folder, "landing_files")


def read_text_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Lines of CSV or JSON-array files on disk, shaped like the landing table.

    ``line_no`` is only used to spot a CSV header, which is the line equal to the header
    text of the entity; files are named after their entity.
    """
    lines = spark.read.text(paths).select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))
    headers = [",".join(e.columns) for e in ENTITIES if e is not ENDORSEMENTS]
    return lines.select(
        "file_name",
        F.when(F.col("line").isin(*headers), F.lit(1)).otherwise(F.lit(2)).cast("bigint").alias("line_no"),
        "line",
    )


def read_json_arrays(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The objects of JSON files that hold one array each, in any layout, shaped like the landing table."""
    return split_arrays(spark.read.text(paths, wholetext=True).select(F.col("_metadata.file_name").alias("file_name"), "value"))


def split_arrays(files: DataFrame) -> DataFrame:
    """The objects of each file's JSON array; ``value`` is the file's whole text.

    Elements that are no objects are left out, and so are files that are not one valid array.
    """
    files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first value. With a 0 behind it, text that follows the array is noticed.
    parsed = F.call_function("try_parse_json", F.concat(F.lit("["), "value", F.lit(",0]")))
    pair = files.select("file_name", "value", F.call_function("try_variant_get", parsed, F.lit("$"), F.lit("array<variant>")).alias("pair"))
    elements = pair.where(F.size("pair") == 2).select(
        "file_name", F.from_json("value", "array<string>").alias("line"),
        F.call_function("try_variant_get", F.col("pair")[0], F.lit("$"), F.lit("array<variant>")).alias("parsed"),
    )
    objects = elements.select("file_name", F.posexplode(F.arrays_zip("line", "parsed")).alias("place", "element"))
    return objects.where(F.call_function("schema_of_variant", F.col("element.parsed")).startswith("OBJECT")).select(
        "file_name", (F.col("place") + 1).cast("bigint").alias("line_no"), F.col("element.line").alias("line")
    )


def read_delivered_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """The objects of the delivered endorsement files, whose lines are stored one per row.

    The source splits a night into files of a few thousand objects, so a file's text fits one row.
    """
    lines = read_table(spark, folder, "delivered_files").where(F.col("file_name").endswith("/endorsements.json"))
    ordered = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    return split_arrays(lines.groupBy("file_name").agg(F.array_join(ordered["line"], "\n").alias("value")))


def read_files(spark: SparkSession, paths: list[str], entity: Entity) -> DataFrame:
    """Typed raw rows of one entity from its CSV or JSON files, skipping lines that fail to load."""
    read = read_json_arrays if entity is ENDORSEMENTS else read_text_files
    return load_entity(read(spark, paths), entity)
