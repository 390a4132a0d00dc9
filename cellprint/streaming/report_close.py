"""Closing each report a fixed time after its event.

Neighbour rows arrive in the order of ``loaded_at``, up to ``disorder``. A report takes
rows that were loaded within OPEN_MS of its event. Once the stream's clock, the
watermark over ``loaded_at``, has passed that time, the report is written, never to
change again, and its state is dropped: the state holds the reports of about a day,
however long the stream runs. Later rows go to a side table as they came.

The state counts equal neighbours instead of listing them, so copies of a row don't
lengthen it. Reports with an event in the same hour share some states, each a table of
counts, so that Python is called once for many reports. The clock is the time of loading and not that of the events: one phone
whose clock runs ahead would otherwise close the reports of all others early.

When the input ends, ``close`` moves the clock past all reports. It adds a last row to
a small stream of its own that is read along with the measurements.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cellprint.operators.reports import REPORT_KEY, neighbour_entry, with_truncated_position

#: How long a report stays open after its event: 24 hours.
OPEN_MS = 24 * 3600 * 1000
#: Later than any report, and still a time that Arrow and pandas can hold.
END = "2250-01-01"
HOUR_MS = 3600 * 1000
#: States that the reports of one hour are dealt into.
STATES_OF_HOUR = 16
_KEYS = "objid string, scrsrp double, timestamp_ms bigint, s1apid string, lon4 string, lat4 string"
_COUNTS = "ncci array<string>, ncrsrp array<double>, n_copies array<bigint>, has_null boolean"
_COUNTED = pa.schema([
    ("objid", pa.string()), ("scrsrp", pa.float64()), ("timestamp_ms", pa.int64()), ("s1apid", pa.string()),
    ("lon4", pa.string()), ("lat4", pa.string()), ("ncci", pa.string()), ("ncrsrp", pa.float64()),
    ("n_copies", pa.int64()), ("has_null", pa.bool_())])


def loaded_late() -> Column:
    """True for rows loaded after their report has closed."""
    return F.coalesce(F.unix_micros("loaded_at") > (F.col("timestamp_ms") + OPEN_MS) * 1000, F.lit(False))


def _stored(counts: pa.Table) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, counts.schema) as writer:
        writer.write_table(counts)
    return out.getvalue().to_pybytes()


def _count_until_closed(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Counts the neighbours of some reports of one hour in their state; gives each
    report when it closes."""
    if key[0] is None or pd.isna(key[0]):  # the row that ends the input, or one without a time
        return
    counts = [pa.ipc.open_stream(bytes(state.get[0])).read_all()] if state.exists else []
    if state.hasTimedOut:
        over = pc.less(pc.add(counts[0]["timestamp_ms"], OPEN_MS), state.getCurrentWatermarkMs())
        closed = counts[0].filter(over).group_by(REPORT_KEY, use_threads=False).aggregate(
            [("ncci", "list"), ("ncrsrp", "list"), ("n_copies", "list"), ("has_null", "max")])
        names = [*REPORT_KEY, "ncci_list", "ncrsrp_list", "n_copies_list", "has_null_max"]
        yield closed.select(names).rename_columns([*REPORT_KEY, "ncci", "ncrsrp", "n_copies", "has_null"]).to_pandas()
        left = counts[0].filter(pc.invert(over))
    else:
        new = [pa.Table.from_pandas(frame, _COUNTED, preserve_index=False) for frame in frames]
        equal = [*REPORT_KEY, "ncci", "ncrsrp"]
        left = pa.concat_tables(counts + new).group_by(equal, use_threads=False).aggregate(
            [("n_copies", "sum"), ("has_null", "max")]).select([*equal, "n_copies_sum", "has_null_max"]).rename_columns(_COUNTED.names)
    if left.num_rows:
        state.update((_stored(left),))
        state.setTimeoutTimestamp(max(pc.min(left["timestamp_ms"]).as_py() + OPEN_MS, state.getCurrentWatermarkMs() + 1))
    else:
        state.remove()


def closed_reports(rows: DataFrame, disorder: str) -> DataFrame:
    """Streaming reports, each given once when it closes. ``neighbours`` holds each
    distinct (ncci, ncrsrp) with ``n_copies``, the number of its rows."""
    entry = neighbour_entry()
    zero = F.lit(0.0)  # makes -0.0 and 0.0 the same
    keys = [(F.col(c) + zero).alias(c) if c == "scrsrp" else F.col(c) for c in REPORT_KEY]
    counted = (
        with_truncated_position(rows).withWatermark("loaded_at", disorder)
        .select(*keys, "loaded_at", entry["ncci"].alias("ncci"), (entry["ncrsrp"] + zero).alias("ncrsrp"),
                F.lit(1).cast("long").alias("n_copies"), F.coalesce(F.col("ncci").contains("null"), F.lit(False)).alias("has_null"))
        .withColumns({"hour": F.floor(F.col("timestamp_ms") / HOUR_MS),
                      "part": F.pmod(F.xxhash64(*REPORT_KEY), F.lit(STATES_OF_HOUR))})
        .groupBy("hour", "part")
        .applyInPandasWithState(_count_until_closed, f"{_KEYS}, {_COUNTS}", "counts binary", "append",
                                GroupStateTimeout.EventTimeTimeout)
    )
    # Rows without a neighbour count for their report only.
    heard = F.filter(F.arrays_zip("ncci", "ncrsrp", "n_copies"), lambda n: n["ncci"].isNotNull())
    return counted.select(*REPORT_KEY, F.array_sort(heard).alias("neighbours"), "has_null")


class ReportCloser:
    """Stream state under ``work``; closed reports and late rows go to ``output``.
    A run stopped at any point goes on where it was."""

    def __init__(self, spark: SparkSession, work: str, output: str, disorder: str = "1 hour"):
        self.spark = spark
        self.end = os.path.join(work, "end")
        self.checkpoints = os.path.join(work, "checkpoints")
        self.reports_path = os.path.join(output, "reports")
        self.late_path = os.path.join(output, "late")
        self.disorder = disorder

    def _end_marker(self, when: str | None) -> DataFrame:
        return self.spark.range(1 if when else 0).select(F.lit(when).cast("timestamp").alias("loaded_at"))

    def start(self, rows: DataFrame, available_now: bool = True) -> list[StreamingQuery]:
        """Consume a stream of neighbour rows: one query closes reports, the other
        sets late rows aside."""
        self._end_marker(None).write.mode("ignore").parquet(self.end)
        end = self.spark.readStream.schema("loaded_at timestamp").parquet(self.end)
        in_time = rows.where(~loaded_late()).unionByName(end, allowMissingColumns=True)
        trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}

        def write(batch: DataFrame, batch_id: int) -> None:
            # A micro-batch that is replayed replaces what it wrote.
            batch.write.mode("overwrite").parquet(os.path.join(self.reports_path, f"batch={batch_id}"))

        reports = closed_reports(in_time, self.disorder).writeStream.foreachBatch(write)
        late = rows.where(loaded_late()).writeStream.format("parquet").option("path", self.late_path)
        return [query.option("checkpointLocation", os.path.join(self.checkpoints, name)).trigger(**trigger).start()
                for name, query in (("reports", reports), ("late", late))]

    def close(self, rows: DataFrame) -> None:
        """Consume what is left of the stream, then close every open report. The
        input has ended: rows that arrive afterwards are not read."""
        for marker in (None, END):
            if marker:
                self._end_marker(marker).write.mode("append").parquet(self.end)
            for query in self.start(rows):
                query.awaitTermination()

    def reports(self) -> DataFrame:
        """The reports closed so far."""
        return self.spark.read.parquet(self.reports_path).drop("batch")

    def late_rows(self) -> DataFrame:
        """The rows that came after their report had closed."""
        return self.spark.read.parquet(self.late_path)
