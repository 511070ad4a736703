"""Read and write the leaderboard as a single CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletgrade.storage import files

LEADERBOARD_SCHEMA = "wallet string, score bigint"

# Use standard CSV quoting and disable trimming so wallets are written exactly as stored.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_leaderboard_csv(leaderboard: DataFrame, output: str, top_k: int) -> str:
    """Write the ordered top ``top_k`` rows to ``top_<k>_wallets.csv`` and return its path.

    An existing file is replaced atomically, only after the write completes.
    """
    spark = leaderboard.sparkSession
    target = f"{output.rstrip('/')}/top_{top_k}_wallets.csv"
    temp_folder = files.PrivateFolder(spark, output, "_draft")
    try:
        leaderboard.select("wallet", "score").limit(top_k).write.csv(
            temp_folder.path, **CSV_OPTIONS
        )
        (part_file,) = files.list_names(spark, temp_folder.path, "part-*.csv")
        files.publish_file_atomically(spark, f"{temp_folder.path}/{part_file}", target)
    finally:
        temp_folder.remove()
    return target


def read_leaderboard_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a leaderboard CSV file, preserving row order."""
    rows = spark.read.csv(path, LEADERBOARD_SCHEMA, multiLine=True, **CSV_OPTIONS)
    return rows.fillna({"wallet": ""})
