"""Reading landed files: typed CSV, plain text lines and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medlake.sinks import CSV_OPTIONS


def scan_csv(spark: SparkSession, path: str, schema, bad_cells: str = "null") -> DataFrame:
    """Headed CSV files read with a declared schema, never inferred.

    Every file's header must name the schema's columns in order (ignoring
    case), otherwise the read fails instead of shifting columns.  Quoted
    cells may hold commas, quotes and line breaks.  ``bad_cells="null"``
    turns unparsable cells into NULL; ``"fail"`` stops on the first one.
    """
    mode = "PERMISSIVE" if bad_cells == "null" else "FAILFAST"
    return (spark.read.options(**CSV_OPTIONS).option("enforceSchema", "false")
            .option("multiLine", "true").option("mode", mode).schema(schema).csv(path))


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row (``value``) per line of the text files at ``path``."""
    return spark.read.text(path)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table by plain or qualified name."""
    return spark.table(name)
