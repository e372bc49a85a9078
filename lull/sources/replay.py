"""Replay a recorded log to a streaming job in arrival order."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    format_string,
    lit,
    percentile_approx,
    regexp_extract,
    size,
    unix_micros,
)

from lull.folders import Folder
from lull.functions.instants import epoch_micros
from lull.session import PARQUET_CONF, defaults, scratch_path, spread
from lull.sinks.files import write_files
from lull.sources.files import stream_event_files

# Larger logs are split into more deliveries to keep each micro-batch sized for the cluster.
_ROWS_PER_CORE = 2_000_000
_MIN_ROWS_PER_FILE = 20_000


class Replay:
    """Partitions a log by time into deliveries and moves them one at a time into a watched folder.

    Args:
        log_df: the recorded rows, which are replayed unchanged.
        clock: name of the arrival time column.
        stop_times: timestamps at which :meth:`play` can pause; no delivery spans one.
        deliveries: minimum number of deliveries, before further splitting at ``stop_times``.
    """

    def __init__(
        self,
        log_df: DataFrame,
        clock: str,
        stop_times: Sequence[datetime] = (),
        deliveries: int = 3,
    ) -> None:
        self._spark = log_df.sparkSession
        self._schema = log_df.schema
        self._folder = Folder(self._spark, scratch_path(self._spark, "replay"))
        self._played = 0

        num_cores = self._spark.sparkContext.defaultParallelism
        row_count, boundaries = _compute_time_boundaries(log_df, clock, deliveries)
        num_deliveries = max(
            deliveries, math.ceil(row_count / (_ROWS_PER_CORE * num_cores))
        )
        if num_deliveries > deliveries:
            _, boundaries = _compute_time_boundaries(log_df, clock, num_deliveries)
        self._ends = sorted({*boundaries, *map(epoch_micros, stop_times)})
        self._rows_per_file = max(
            _MIN_ROWS_PER_FILE, row_count // (num_deliveries * num_cores * 2)
        )

        upper_bounds = lit(self._ends).cast("array<bigint>")
        delivery_index = size(
            F.filter(upper_bounds, lambda bound: bound < unix_micros(clock))
        )
        self._stage(
            log_df.withColumn("delivery", delivery_index), f"{self._folder.path}/staged"
        )
        if not Folder(
            self._spark, f"{self._folder.path}/staged/delivery=*"
        ).matches_anything():
            # Stage one delivery even for an empty log, so jobs still create their empty outputs.
            self._folder.touch("staged/delivery=0/empty")
        self._folder.create("watched")
        self._folder.remove_on_exit()

    @property
    def watched_path(self) -> str:
        """The streaming source folder that deliveries are moved into."""
        return f"{self._folder.path}/watched"

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that reads the deliveries."""
        reader = self._spark.readStream.schema(self._schema)
        return reader.parquet(self.watched_path, recursiveFileLookup=True)

    def play(
        self, await_processing: Callable[[], object], until: datetime | None = None
    ) -> None:
        """Replay rows up to and including the stop time ``until``, or all remaining rows.

        ``await_processing`` is called after each delivery and must block until the job has
        processed it. It is typically the query's ``processAllAvailable``.
        """
        last_index = (
            len(self._ends) if until is None else self._ends.index(epoch_micros(until))
        )
        for index in range(self._played, last_index + 1):
            self._played = index + 1
            if self._folder.exists(f"staged/delivery={index}"):
                self._folder.rename(f"staged/delivery={index}", f"watched/{index}")
                await_processing()

    def _stage(self, df: DataFrame, path: str) -> None:
        writer = df.write.partitionBy("delivery").option(
            "maxRecordsPerFile", self._rows_per_file
        )
        with defaults(self._spark, PARQUET_CONF):
            writer.parquet(path)


class FileReplay(Replay):
    """Replays a table of ``file_id``, ``landed_at`` and ``file_text`` as one file per row."""

    def __init__(self, files: DataFrame, deliveries: int = 3) -> None:
        super().__init__(files, "landed_at", deliveries=deliveries)

    def stream(self) -> DataFrame:
        files_df = stream_event_files(self._spark, self.watched_path)
        file_id = regexp_extract("file_path", r"/(-?\d+)\.json\z", 1)
        return files_df.withColumn("file_id", file_id.cast("long"))

    def _stage(self, df: DataFrame, path: str) -> None:
        staging_uri = lit(Folder(self._spark, path).qualified())
        file_path = format_string(
            "%s/delivery=%d/%d.json", staging_uri, "delivery", "file_id"
        )
        write_files(spread(df.select(file_path.alias("file_path"), "file_text")))


def _compute_time_boundaries(
    log_df: DataFrame, time_column: str, num_ranges: int
) -> tuple[int, list[int]]:
    """Return the row count and boundaries (epoch microseconds) that split the rows about evenly."""
    quantiles = [i / num_ranges for i in range(num_ranges)]
    lower_bounds_expr = percentile_approx(
        unix_micros(time_column), quantiles, 10 * num_ranges
    )
    row_count, lower_bounds = log_df.agg(count("*"), lower_bounds_expr).first()
    return row_count, (lower_bounds or [])[1:]
