"""Reading text files as lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def source_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (column ``value``) of a file or folder of text files.

    Only ``\\n`` ends a line, so a carriage return stays in the line's text.
    """
    return spark.read.option("lineSep", "\n").text(path)
