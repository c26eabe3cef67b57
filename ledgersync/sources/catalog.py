"""Read and write the article catalogue as text: one file or a directory of numbered part files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, monotonically_increasing_id

from ledgersync.operators.articles import parse_articles
from ledgersync.operators.ordered import with_row_number
from ledgersync.sources.files import HadoopStorage


def write_catalog_text(lines: DataFrame, path: str) -> None:
    """Write ``(line_no, line)`` rows to a new directory of text part files, preserving order."""
    lines.orderBy("line_no").select("line").write.text(path, lineSep="\n")


def read_text_lines(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Read text in parallel as ``(line_no, line)``, numbered from 1 in file order."""
    if not HadoopStorage(spark, path).exists(path):
        raise FileNotFoundError(f"The article catalogue {path} does not exist")
    sort_keys = {
        # Sort by file name length first so that part 100000 follows part 99999.
        "name_length": length("_metadata.file_name"),
        "file_name": col("_metadata.file_name"),
        "split_start": col("_metadata.file_block_start"),
        "read_order": monotonically_increasing_id(),
    }
    lines = spark.read.text(path, lineSep=line_sep).withColumns(sort_keys)
    numbered_lines = with_row_number(lines, list(sort_keys), "line_no")
    return numbered_lines.select("line_no", col("value").alias("line"))


def read_article_catalog(
    spark: SparkSession, path: str, sep: str = ";", line_sep: str = "\n"
) -> DataFrame:
    """Read and parse an article catalogue; see ``parse_articles`` for the output schema."""
    return parse_articles(read_text_lines(spark, path, line_sep), sep, header=lit(1))
