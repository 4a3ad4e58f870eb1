"""Ban users who click one ad too often, and screen the stream's clicks.

Clicks are first counted within each task, so a busy user costs a few rows per arrival period and not
one per click. Users are dealt into groups by a hash, and the counts of a group meet its state: the
counters per day, user and ad, the period in which one of them crossed the threshold, and the edits of
the stored blacklist. A group's rows are handled together, as columns. Out come the same counts, marked
as accepted or not, with the counters and list memberships that changed.

A ban starts with the arrival period after the one that crossed the threshold, covers every ad and day,
and never lapses. An edit of the stored list holds for every period that starts at its time or later. So
the outcome does not depend on how the topic is cut into micro-batches.

The state lives in Spark's state store, beside the offsets it belongs to: a batch that runs again
after a failure starts from the same state and gives the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from clickwise.functions.ads import floor_to
from clickwise.operators.task_sums import sum_within_tasks
from clickwise.plans.ads import BATCH_SECONDS, DEFAULT_THRESHOLD, PANE_MS, arrival_batch

# What a click is counted by: its user, arrival period, and all that later analyses look at.
COUNT_KEYS = ["user_id", "period", "day", "area", "city", "ads_id", "pane_ms"]
COUNTS = "user_id string, period long, day string, area string, city string, ads_id string, pane_ms long, clicks long"
COUNTER_KEYS = ["day", "user_id", "ads_id"]

CLICKS, COUNTER, MEMBER = "clicks", "counter", "member"
# kind tells what a row is: screened clicks, a counter's new value, or a user who joined or left the list.
SCREENED = f"{COUNTS}, accepted boolean, kind string"
FROM_THE_START = -(2**62)
# Within the groups, these stand for the missing day and pane of a click whose time is no timestamp.
NO_DAY, NO_PANE = "", -(2**62)
USER_GROUPS = 256


def count_within_tasks(clicks: DataFrame, seconds: int = BATCH_SECONDS, pane_ms: int = PANE_MS) -> DataFrame:
    """Clicks counted by COUNT_KEYS within each task; equal keys of different tasks stay apart."""
    keyed = clicks.select(
        "user_id", arrival_batch(seconds=seconds).alias("period"), "day", "area", "city", "ads_id",
        floor_to(F.unix_millis("ts"), pane_ms).alias("pane_ms"), F.lit(1).cast("long").alias("clicks"),
    )
    return sum_within_tasks(keyed, COUNT_KEYS)


def list_edits(edits: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Edits (user_id, at, listed) of the stored list as rows for the users' states.

    An edit without a time holds from the start.
    """
    first_period = -F.call_function("div", floor_to(-F.unix_micros("at"), seconds * 1_000_000), F.lit(seconds * 1_000_000))
    return edits.select("user_id", F.coalesce(first_period, F.lit(FROM_THE_START)).alias("period"), "listed")


class UserScreen(StatefulProcessor):
    """The counters, bans and list edits of one group of users."""

    def __init__(self, threshold: int | None):
        self.threshold = threshold

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.bans = handle.getValueState("bans", "user_ids array<string>, periods array<long>")
        self.edits = handle.getValueState("edits", "user_ids array<string>, periods array<long>, listed array<boolean>")
        self.counters = handle.getMapState("counters", "day string", "user_ids array<string>, ads_ids array<string>, clicks array<long>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        rows = _together(rows)
        banned = self.bans.get() or ([], [])
        bans = pd.Series(banned[1], index=pd.Index(banned[0], dtype=object), dtype="int64")
        edited = rows.loc[rows.clicks == 0, ["user_id", "period", "listed"]].drop_duplicates(["user_id", "period"], keep="last")
        clicks = rows[rows.clicks > 0].sort_values("period")
        clicks["accepted"] = ~self._listed(clicks, edited) & ~(clicks.period > clicks.user_id.map(bans))

        new_bans = pd.Series(dtype="int64")
        if self.threshold is not None and clicks.accepted.any():
            stored = self._stored_counters(clicks.day[clicks.accepted].unique())
            totals = _totals(stored, clicks)
            new_bans = self._new_bans(totals[~totals.user_id.isin(bans.index)], stored, clicks)
            if len(new_bans):
                clicks["accepted"] &= ~(clicks.period > clicks.user_id.map(new_bans))
                totals = _totals(stored, clicks)
                both = pd.concat([bans, new_bans])
                self.bans.update((both.index.tolist(), both.tolist()))
                joined = pd.DataFrame({"user_id": new_bans.index, "period": new_bans.to_numpy()})
                yield _screened(joined, MEMBER, accepted=True, clicks=self.threshold)
            for day, counters in totals.groupby("day"):
                if counters.changed.any():
                    self.counters.updateValue((day,), tuple(counters[name].tolist() for name in ("user_id", "ads_id", "clicks")))
            yield _screened(totals.loc[totals.changed, [*COUNTER_KEYS, "clicks"]], COUNTER)

        # A ban outlasts every later edit.
        if len(edited):
            open_edits = edited[~edited.user_id.isin(bans.index) & ~(edited.period > edited.user_id.map(new_bans))]
            yield _screened(open_edits.rename(columns={"listed": "accepted"}), MEMBER)
        if len(clicks):
            yield _screened(clicks, CLICKS)

    def _listed(self, clicks: pd.DataFrame, edited: pd.DataFrame) -> pd.Series:
        """Whether the latest edit up to each click's period has its user on the stored list; keeps new edits."""
        edits = pd.DataFrame(dict(zip(edited.columns, self.edits.get() or ([], [], []))))
        if len(edited):
            edits = pd.concat([edits, edited] if len(edits) else [edited]).drop_duplicates(["user_id", "period"], keep="last")
            self.edits.update(tuple(edits[name].tolist() for name in edits.columns))
        listed = pd.Series(False, index=clicks.index)
        affected = clicks.loc[clicks.user_id.isin(edits.user_id), ["user_id", "period"]]
        if len(affected):
            latest = pd.merge_asof(affected, edits.sort_values("period"), on="period", by="user_id")
            listed[affected.index] = latest.listed.eq(True).to_numpy()
        return listed

    def _stored_counters(self, days) -> pd.DataFrame:
        """The counters of these days as they were before this batch."""
        found = [pd.DataFrame(columns=[*COUNTER_KEYS, "clicks"])]
        for day in days:
            if stored := self.counters.getValue((day,)):
                found.append(pd.DataFrame({"day": day, "user_id": stored[0], "ads_id": stored[1], "clicks": stored[2]}))
        return pd.concat(found[1:] or found, ignore_index=True)

    def _new_bans(self, totals: pd.DataFrame, stored: pd.DataFrame, clicks: pd.DataFrame) -> pd.Series:
        """By user, the first period in which an accepted click left a counter above the threshold."""
        over = totals.loc[totals.clicks > self.threshold, COUNTER_KEYS]
        if not len(over):
            return pd.Series(dtype="int64")
        parts = [stored.assign(period=FROM_THE_START), clicks.loc[clicks.accepted, [*COUNTER_KEYS, "clicks", "period"]]]
        course = pd.concat([part for part in parts if len(part)]).merge(over, on=COUNTER_KEYS).sort_values("period")
        above = course.groupby(COUNTER_KEYS).clicks.cumsum() > self.threshold
        return course[above & (course.period != FROM_THE_START)].groupby("user_id").period.min()

    def close(self) -> None:
        pass


def _together(rows: Iterator[pd.DataFrame], limit: int = 500_000) -> pd.DataFrame:
    """All rows of a group; those that agree in all but their clicks are added up whenever many have come."""
    parts, size = [], 0
    for part in rows:
        parts.append(part)
        size += len(part)
        if size > limit:
            whole = pd.concat(parts, ignore_index=True)
            names = [name for name in whole.columns if name != "clicks"]
            parts = [whole.groupby(names, sort=False, as_index=False, dropna=False).clicks.sum()]
            size = len(parts[0])
            limit = max(limit, 2 * size)
    return pd.concat(parts, ignore_index=True)


def _totals(stored: pd.DataFrame, clicks: pd.DataFrame) -> pd.DataFrame:
    """The counters with the accepted clicks added, and which of them changed."""
    added = clicks.loc[clicks.accepted, [*COUNTER_KEYS, "clicks"]]
    parts = [part.assign(changed=changed) for part, changed in ((stored, 0), (added, 1)) if len(part)]
    totals = pd.concat(parts).groupby(COUNTER_KEYS, sort=False, as_index=False).sum()
    totals["changed"] = totals.changed > 0
    return totals


def _screened(rows: pd.DataFrame, kind: str, **values) -> pd.DataFrame:
    """The rows with all columns of SCREENED, those that they lack filled with the values given, or null."""
    names = [*COUNT_KEYS, "clicks", "accepted"]
    return pd.DataFrame({name: rows[name] if name in rows else values.get(name) for name in names} | {"kind": kind}, index=rows.index)


def screen_clicks(
    clicks: DataFrame,
    edits: DataFrame | None = None,
    threshold: int | None = DEFAULT_THRESHOLD,
    seconds: int = BATCH_SECONDS,
    user_groups: int = USER_GROUPS,
) -> DataFrame:
    """The stream's clicks as counts marked as accepted or not, with changed counters and list members.

    ``edits`` is a stream of (user_id, at, listed): other systems add users to the stored list and take
    them off. Without a threshold only that list screens the clicks, and nothing is counted. The number
    of user groups must stay the same for as long as the stream's checkpoint is in use.
    """
    rows = count_within_tasks(clicks, seconds).withColumn("listed", F.lit(False))
    if edits is not None:
        # An edit is a row without clicks.
        rows = rows.unionByName(list_edits(edits, seconds).withColumn("clicks", F.lit(0).cast("long")), allowMissingColumns=True)
    rows = rows.fillna({"day": NO_DAY, "area": "", "city": "", "ads_id": "", "pane_ms": NO_PANE})
    group = F.pmod(F.hash("user_id"), F.lit(user_groups))
    screened = rows.withColumn("user_group", group).groupBy("user_group").transformWithStateInPandas(
        statefulProcessor=UserScreen(threshold), outputStructType=SCREENED, outputMode="Append", timeMode="None"
    )
    return screened.withColumns({"day": F.nullif("day", F.lit(NO_DAY)), "pane_ms": F.nullif("pane_ms", F.lit(NO_PANE))})
