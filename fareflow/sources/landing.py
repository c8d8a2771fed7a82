"""Loading a landing folder: each CSV file enters the bronze table exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.spec import FARES

# The exports' first header is blank.
TEXT_COLUMNS = ("_c0", *FARES.categorical, *FARES.numeric, FARES.target)
# Old files may arrive late; without this the stream would skip them.
ANY_AGE = "36500d"


def path_below(path: F.Column, folder: str) -> F.Column:
    """The part of a file's URI that stands below ``folder``, decoded."""
    plain = F.url_decode(F.replace(F.regexp_replace(path, "^[^/:]+:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B")))
    return F.substr(plain, F.lit(len(folder.rstrip("/")) + 2))


def load_new_files(spark: SparkSession, folder: str, bronze: str, columns: tuple[str, ...] = TEXT_COLUMNS) -> DataFrame:
    """Append the CSV files below ``folder`` that ``bronze`` doesn't have yet; returns the whole table.

    Files are headered, with every column read as text: white space, quotes,
    commas and line breaks stay as they are, and empty fields are null.
    ``source_file`` is the file's path below ``folder``.

    A file stream keeps the record of loaded files in its checkpoint, and the
    table only shows files of finished batches.  So a run that breaks off
    loads nothing by halves, and the next run takes its files again.  A file
    has to be complete when it appears: write it elsewhere and move it in.
    Changing a loaded file has no effect.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath()
    schema = ", ".join(f"`{c}` string" for c in columns)
    files = (spark.readStream.schema(schema).option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")
             .option("maxFileAge", ANY_AGE).option("header", True).option("multiLine", True).option("escape", '"')
             .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder))
    rows = files.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in columns],
                        path_below(F.col("_metadata.file_path"), root).alias("source_file"))
    query = (rows.writeStream.format("parquet").option("path", bronze)
             .option("checkpointLocation", f"{bronze.rstrip('/')}_loaded").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(f"{schema}, source_file string").parquet(bronze)
