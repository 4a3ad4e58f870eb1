"""Clicks per ad and minute over the trailing hour, in state that expires by itself.

Each ad's state holds the counts of its 6-second panes. The watermark follows the latest click at the
distance of the window, so a pane that falls behind it has left the window: clicks that come later
than that are not counted, and a timer takes the pane out of the state. An ad gets a new line whenever
its counts change, and an empty one when its last pane has left.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from clickwise.functions.ads import utc_minute_label
from clickwise.functions.formatting import json_pairs
from clickwise.operators.task_sums import sum_within_tasks
from clickwise.plans.ads import HOUR_MS, LAST_HOUR_HASH

MINUTE_MS = 60_000
TREND = "ads_id string, minutes array<struct<minute_ms: bigint, clicks: bigint>>"


class TrailingPanes(StatefulProcessor):
    """One ad's panes within the window."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.panes = handle.getValueState("panes", "starts array<long>, clicks array<long>, timer long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        starts, clicks, timer = self.panes.get() or ([], [], None)
        panes = dict(zip(starts, clicks))
        for row in rows:
            panes[row.pane_ms] = panes.get(row.pane_ms, 0) + row.clicks
        yield self._keep(key, panes, timer, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        starts, clicks, _ = self.panes.get() or ([], [], None)
        yield self._keep(key, dict(zip(starts, clicks)), None, timerValues.getCurrentWatermarkInMs())

    def _keep(self, key, panes: dict[int, int], timer: int | None, watermark: int) -> Row:
        """Store the panes after the watermark and wait for the first of them to leave."""
        panes = {start: panes[start] for start in sorted(panes) if start > watermark}
        if panes:
            first = next(iter(panes))
            if timer != first:
                if timer is not None:
                    self.handle.deleteTimer(timer)
                self.handle.registerTimer(first)
            self.panes.update((list(panes), list(panes.values()), first))
        else:
            if timer is not None:
                self.handle.deleteTimer(timer)
            self.panes.clear()
        minutes = [
            Row("minute_ms", "clicks")(minute, sum(panes[start] for start in group))
            for minute, group in groupby(panes, key=lambda start: start - start % MINUTE_MS)
        ]
        return Row("ads_id", "minutes")(key[0], minutes)

    def close(self) -> None:
        pass


def trailing_minutes(counts: DataFrame, window_ms: int = HOUR_MS) -> DataFrame:
    """(ads_id, minutes) for every ad whose window changed, from a stream of (ads_id, pane_ms, clicks)."""

    def within_window(sums: pa.Table) -> pa.Table:
        # The watermark will pass these panes at the end of the batch, if not before.
        return sums.filter(pc.field("pane_ms") > pc.max(sums["pane_ms"]).as_py() - window_ms) if sums.num_rows else sums

    recent = sum_within_tasks(counts.where("pane_ms IS NOT NULL"), ["ads_id", "pane_ms"], within_window)
    timed = recent.withColumn("pane", F.timestamp_millis("pane_ms"))
    return timed.withWatermark("pane", f"{window_ms} milliseconds").groupBy("ads_id").transformWithState(
        statefulProcessor=TrailingPanes(), outputStructType=TREND, outputMode="Update", timeMode="EventTime"
    )


def trend_changes(trend: DataFrame, hash_key: str = LAST_HOUR_HASH) -> DataFrame:
    """The changed fields of the last-hour hash; an ad without clicks in the window is removed."""
    labelled = F.transform("minutes", lambda m: F.struct(utc_minute_label(m.minute_ms).alias("minute"), m.clicks.alias("clicks")))
    return trend.select(
        F.lit(hash_key).alias("hash_key"), F.col("ads_id").alias("field"),
        F.when(F.size("minutes") > 0, json_pairs(labelled, "minute", "clicks")).alias("value"),
        (F.size("minutes") == 0).alias("removed"),
    )
