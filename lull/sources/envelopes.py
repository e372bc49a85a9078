"""Read put-item envelopes from files, with a sort key that preserves write order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_extract, struct, zeroifnull

from lull.folders import Folder, escape_glob
from lull.operators.items import ENVELOPE_SCHEMA
from lull.session import create_small_dataframe
from lull.sources.files import row_position

_ENTRY_NO_TYPE = (
    "struct<run_no: int, place: struct<file_path: string, block: bigint, line: bigint>>"
)


def read_envelope_files(spark: SparkSession, path: str) -> DataFrame:
    """Read files that each contain one JSON array of envelopes, setting ``run_no`` to 0.

    ``entry_no`` sorts by file name and array position.
    """
    return _with_entry_no(
        spark.read.json(path, ENVELOPE_SCHEMA, multiLine=True), lit(0)
    )


def read_envelope_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the JSON array files directly in ``folder``, followed by the runs appended by a sink."""
    array_glob, batch_glob = (
        f"{escape_glob(folder)}/{pattern}" for pattern in ("*.json", "batch=*")
    )
    dfs = [
        create_small_dataframe(
            spark, [], f"{ENVELOPE_SCHEMA}, run_no int, entry_no {_ENTRY_NO_TYPE}"
        )
    ]
    if Folder(spark, array_glob).matches_anything():
        dfs.append(read_envelope_files(spark, array_glob))
    if Folder(spark, batch_glob).matches_anything():
        batches_df = spark.read.json(
            batch_glob, ENVELOPE_SCHEMA, recursiveFileLookup=True
        )
        run_no = regexp_extract("_metadata.file_path", r"/run_no=(\d+)/[^/]+\z", 1)
        dfs.append(_with_entry_no(batches_df, zeroifnull(run_no.try_cast("int"))))
    return reduce(DataFrame.unionByName, dfs)


def _with_entry_no(envelopes_df: DataFrame, run_no: Column) -> DataFrame:
    entry_no = struct(run_no.alias("run_no"), row_position().alias("place"))
    return envelopes_df.select("*", run_no.alias("run_no"), entry_no.alias("entry_no"))
