"""Raw CSV files: the format the daily export arrives in.

Every column is read as nullable text with names from the header: no schema
inference, because codes such as '03' must keep their exact text.  A UTF-8
byte-order mark before the header is dropped by Spark's reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.sources import files


def read_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a CSV file or folder with a header, all columns as strings.

    ``multi_line`` allows quoted line breaks but makes each file one task, so it
    is off by default to keep large exports splittable.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"raw file not found: {path}")
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "errorifexists") -> None:
    """Write CSV text, failing if the path exists unless another mode is given.

    Values holding a comma, quote or line break are quoted, NULL is an empty
    field, surrounding spaces are kept, and timestamps carry their UTC offset so that reading them back
    gives the same instant.  By default there is no header line, so a reader
    must not use ``header=True`` on the result.
    """
    (
        df.write.mode(mode)
        .option("header", header)
        .option("quoteAll", False)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )
