"""Running click totals as streaming aggregations.

``running_totals`` keeps a total per day, area, city and ad in Spark's state store. Each micro-batch
gives the totals that changed; late clicks update their own day, with no cut-off.

``closing_totals`` does the same with a lateness limit, so that days can end: clicks that come later
than the limit are dropped, and a timer clears a day's state once the watermark has passed its end.

``first_deliveries`` lets every topic message through once, however often it is delivered. It remembers
the offsets seen as intervals, in blocks of each topic partition. An offset seen once is known for
good: partitions can lag one another by any time, so no age proves that a message has been counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from clickwise.functions.ads import MS_PER_DAY
from clickwise.plans.ads import DEFAULT_RETENTION_MS
from clickwise.schemas import ADS_LOG

KEYS = ["day", "area", "city", "ads_id"]
TOTALS = "day string, area string, city string, ads_id string, clicks long"
BLOCK_OFFSETS = 1_000_000


def running_totals(counts: DataFrame) -> DataFrame:
    """Totals that change, from a stream of counts (day, area, city, ads_id, clicks)."""
    return counts.groupBy(*KEYS).agg(F.sum("clicks").cast("long").alias("clicks"))


class SeenOffsets(StatefulProcessor):
    """The offsets seen in one block of a topic partition, as sorted intervals [start, stop)."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.intervals = handle.getValueState("intervals", "starts array<long>, stops array<long>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        starts, stops = (np.array(side, np.int64) for side in self.intervals.get() or ([], []))
        for messages in rows:
            messages = messages.drop_duplicates("msg_offset")
            offsets = messages["msg_offset"].to_numpy(np.int64)
            before = np.searchsorted(starts, offsets, side="right") - 1
            new = (before < 0) | (offsets >= np.append(stops, 0)[before])
            if new.any():
                starts, stops = self._joined(np.append(starts, offsets[new]), np.append(stops, offsets[new] + 1))
                yield messages[new][ADS_LOG.fieldNames()]
        self.intervals.update((starts.tolist(), stops.tolist()))

    @staticmethod
    def _joined(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same offsets in as few intervals as possible."""
        order = np.argsort(starts)
        starts, stops = starts[order], stops[order]
        apart = starts[1:] > stops[:-1]
        return starts[np.append(True, apart)], stops[np.append(apart, True)]

    def close(self) -> None:
        pass


def first_deliveries(messages: DataFrame) -> DataFrame:
    """The stream's messages without repeated deliveries of the same partition and offset."""
    block = F.call_function("div", "msg_offset", F.lit(BLOCK_OFFSETS))
    return messages.withColumn("block", block).groupBy("topic_partition", "block").transformWithStateInPandas(
        statefulProcessor=SeenOffsets(), outputStructType=ADS_LOG, outputMode="Append", timeMode="None"
    )


class DayTotal(StatefulProcessor):
    """The clicks of one day, area, city and ad, until the day closes."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.clicks = handle.getValueState("clicks", "clicks long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        stored = self.clicks.get()
        total = (stored[0] if stored else 0) + sum(len(clicks) for clicks in rows)
        if not stored:
            self.handle.registerTimer((int(np.datetime64(key[0], "D").astype(int)) + 1) * MS_PER_DAY)
        self.clicks.update((total,))
        yield pd.DataFrame([[*key, total]], columns=[*KEYS, "clicks"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.clicks.clear()
        return iter(())

    def close(self) -> None:
        pass


def closing_totals(clicks: DataFrame, retention_ms: int = DEFAULT_RETENTION_MS) -> DataFrame:
    """Totals that change, from a stream of clicks of which those behind the watermark are dropped.

    The watermark is the latest time among the clicks of earlier batches, less the retention. A click
    at the watermark itself still counts, and times have milliseconds, hence the one added here.
    """
    timed = clicks.where("day IS NOT NULL").select(*KEYS, "ts").withWatermark("ts", f"{retention_ms + 1} milliseconds")
    return timed.groupBy(*KEYS).transformWithStateInPandas(
        statefulProcessor=DayTotal(), outputStructType=TOTALS, outputMode="Update", timeMode="EventTime"
    )


def late_clicks(query: StreamingQuery) -> int:
    """How many clicks a query over ``closing_totals`` has dropped since it started, as far as it remembers."""
    return sum(operator["numRowsDroppedByWatermark"] for progress in query.recentProgress for operator in progress["stateOperators"])
