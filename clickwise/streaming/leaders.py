"""The top ads of each day and area, kept up to date as totals grow.

Totals only ever grow. So an ad can only enter a ranking in the batch that brings it clicks, and the new
top ads are found among the old ones and the ads of that batch; the other totals are never read.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from clickwise.functions.formatting import json_pairs
from clickwise.operators.task_sums import sum_within_tasks
from clickwise.plans.ads import AREA_TOP3_HASH_PREFIX, TOP_ADS

LEADERS = "day string, area string, top array<struct<ads_id: string, clicks: bigint>>"


class AreaLeaders(StatefulProcessor):
    """The totals of one day and area, by ad, and the best of them."""

    def __init__(self, k: int):
        self.k = k

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.totals = handle.getMapState("totals", "ads_id string", "clicks long")
        self.leaders = handle.getValueState("leaders", "ads_ids array<string>, clicks array<long>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        added: dict[str, int] = {}
        for row in rows:
            added[row.ads_id] = added.get(row.ads_id, 0) + row.clicks
        before = self.leaders.get()
        ranked = dict(zip(*before)) if before else {}
        for ads_id, clicks in added.items():
            old = self.totals.getValue((ads_id,))
            ranked[ads_id] = clicks + (old[0] if old else 0)
            self.totals.updateValue((ads_id,), (ranked[ads_id],))
        top = sorted(ranked.items(), key=lambda ad: (-ad[1], ad[0].encode()))[: self.k]
        if before is None or top != list(zip(*before)):
            self.leaders.update(([ad for ad, _ in top], [clicks for _, clicks in top]))
            yield Row("day", "area", "top")(*key, [Row("ads_id", "clicks")(*ad) for ad in top])

    def close(self) -> None:
        pass


def area_leaders(counts: DataFrame, k: int = TOP_ADS) -> DataFrame:
    """(day, area, top) for every day and area whose k best ads changed, from a stream of counts."""
    return sum_within_tasks(counts, ["day", "area", "ads_id"]).groupBy("day", "area").transformWithState(
        statefulProcessor=AreaLeaders(k), outputStructType=LEADERS, outputMode="Update", timeMode="None"
    )


def leader_changes(leaders: DataFrame, prefix: str = AREA_TOP3_HASH_PREFIX) -> DataFrame:
    """The changed fields of the days' hashes, one per area, with its ads in rank order."""
    return leaders.select(
        F.concat(F.lit(prefix), "day").alias("hash_key"), F.col("area").alias("field"),
        json_pairs(F.col("top"), "ads_id", "clicks").alias("value"), F.lit(False).alias("removed"),
    )
