"""Incremental averaged fingerprints: merge new batches of training
measurements into a stored state table instead of rebuilding from all history.

The state keeps, per (objid, lon, lat, neighbour id), the row count, the sum
and count of serving strengths and the sum and count of neighbour strengths:
enough to recompute every mean exactly as a full rebuild would, in any merge
order. The state is cut into PARTS by serving cell. A merge writes a new version
of the parts that its batch touches (what is being read is never overwritten)
and then records the batch and these parts in a small log; the other parts stay
in the files they are in. The log names the current version of every part and
lets a batch merged twice be recognised and skipped. A merge interrupted before
its log entry leaves the current state untouched and can simply be rerun.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cellprint.functions.coords import LAT_TEXT_WIDTH, LON_TEXT_WIDTH, truncated_text
from cellprint.operators.fingerprints import kept_training_rows

STATE_KEY = ["objid", "lon", "lat", "ncci"]
SUMS = ["n_rows", "s_sum", "s_cnt", "v_sum", "v_cnt"]
#: Parts of the state; one holds about this share of the cells.
PARTS = 256
_STATE_SCHEMA = (
    "objid string, lon double, lat double, ncci string, n_rows bigint, s_sum double, s_cnt bigint, "
    "v_sum double, v_cnt bigint"
)
_LOG_SCHEMA = "batch_id string, version int, parts array<int>"


def batch_partials(batch: DataFrame) -> DataFrame:
    """Counts and sums of one batch per (objid, lon, lat, neighbour id)."""
    rows = kept_training_rows(batch)
    return rows.groupBy(*STATE_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("scrsrp").alias("s_sum"),
        F.count("scrsrp").alias("s_cnt"),
        F.sum("ncrsrp").alias("v_sum"),
        F.count("ncrsrp").alias("v_cnt"),
    )


def content_id(batch: DataFrame) -> str:
    """An order-independent identity of a batch's rows: row count and the sum
    of 64-bit row hashes (one small aggregate)."""
    h = F.xxhash64(*batch.columns).cast("decimal(38,0)")
    r = batch.agg(F.count(F.lit(1)).alias("n"), F.sum(h).alias("h")).first()
    return f"{r['n']}-{r['h']}"


class FingerprintStore:
    """Merge state of averaged fingerprints in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _log(self) -> list[Row]:
        log_dir = os.path.join(self.path, "batches")
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(log_dir).collect()
        except AnalysisException:
            return []

    def current_version(self) -> int:
        """Version that the last merge wrote (0 = empty)."""
        return max((r["version"] for r in self._log()), default=0)

    def merged_batches(self) -> set[str]:
        return {r["batch_id"] for r in self._log()}

    def _version_path(self, version: int) -> str:
        return os.path.join(self.path, "state", f"v={version}")

    def part_paths(self) -> dict[int, str]:
        """The folder holding the current state of each part written so far."""
        latest = {p: r["version"] for r in sorted(self._log(), key=lambda r: r["version"]) for p in r["parts"]}
        return {p: os.path.join(self._version_path(v), f"part={p}") for p, v in latest.items()}

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], _STATE_SCHEMA)
        return self.spark.read.schema(_STATE_SCHEMA).parquet(*paths)

    def state(self) -> DataFrame:
        """The current state table; empty before the first merge."""
        return self._read(list(self.part_paths().values()))

    def merge(self, batch: DataFrame, batch_id: str | None = None) -> bool:
        """Merge a batch; returns False (and changes nothing) when a batch with
        the same id -- by default its content identity -- was merged before."""
        batch_id = batch_id or content_id(batch)
        if batch_id in self.merged_batches():
            return False
        version = self.current_version() + 1
        part = F.pmod(F.xxhash64("objid"), F.lit(PARTS)).cast("int")
        new = batch_partials(batch).persist()
        try:
            touched = [r["part"] for r in new.select(part.alias("part")).distinct().collect()]
            old = self._read([path for p, path in self.part_paths().items() if p in touched])
            merged = old.unionByName(new).groupBy(*STATE_KEY).agg(*[F.sum(c).alias(c) for c in SUMS])
            # Rebalancing gives a part few files, and a part with a busy cell several tasks.
            merged.withColumn("part", part).hint("rebalance", "part").write.mode("overwrite").partitionBy(
                "part").parquet(self._version_path(version))
        finally:
            new.unpersist()
        entry = self.spark.createDataFrame([(batch_id, version, touched)], _LOG_SCHEMA)
        entry.write.mode("append").parquet(os.path.join(self.path, "batches"))
        return True

    def fingerprints(self) -> DataFrame:
        """Averaged fingerprints from the current state, as a rebuild over all
        merged batches would give them; none before the first merge."""
        value = F.round(F.col("v_sum") / F.col("v_cnt"), 1)
        g = self.state().groupBy("objid", "lon", "lat").agg(
            F.round(F.sum("s_sum") / F.sum("s_cnt"), 1).alias("scrsrp_avg"),
            F.map_from_entries(F.collect_list(F.struct(F.col("ncci"), value.alias("v")))).alias(
                "neighbours"
            ),
        )
        lon4 = truncated_text(F.col("lon"), LON_TEXT_WIDTH)
        lat4 = truncated_text(F.col("lat"), LAT_TEXT_WIDTH)
        return g.select(
            "objid", "lon", "lat", F.concat(lon4, F.lit("-"), lat4).alias("lonlat"),
            "scrsrp_avg", "neighbours",
        )
