"""Landed text files as tables: element feeds and CSV files with named columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all feed files in ``folder``: line_no, feed (the file's name) and text.

    Line numbers grow down a file but have gaps: a large file is read in blocks, and the lines of each are numbered
    from the block's first byte, so no task holds a whole file. A feed that is listed elsewhere but has no
    file gives no lines.
    """
    lines = spark.read.text(folder).select(
        F.col("_metadata.file_name").alias("feed"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_at"), F.col("value").alias("text"))
    number = F.row_number().over(Window.partitionBy("feed", "_start").orderBy("_at"))
    return lines.select((F.col("_start") + number).alias("line_no"), "feed", "text")


def _typed(name: str, kind: T.DataType):
    # Whole numbers may be written with a decimal point, as tools do where a column has gaps.
    column = F.col(f"`{name}`")
    return (column.cast("decimal(20,0)") if isinstance(kind, T.IntegralType) else column).cast(kind)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, labels: dict[str, str] | None = None) -> DataFrame:
    """Read a CSV file or folder with a header, taking its columns by name in any order and letter case.

    The result has those columns of ``schema`` that the file has. ``labels`` gives other headings for a column, as
    heading to name. A malformed row or value raises an error.
    """
    raw = (spark.read.option("header", True).option("quote", '"').option("escape", '"').option("multiLine", True)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("mode", "FAILFAST").csv(path))
    names = {heading.lower(): name for heading, name in (labels or {}).items()}
    found = {names.get(c.strip().lower(), c.strip().lower()): c for c in raw.columns}
    return raw.select(*[_typed(found[f.name], f.dataType).alias(f.name) for f in schema if f.name in found])
