"""Incidents on the live stream: one event when a host starts to breach a rule, one when it has stayed quiet.

Spark keeps the open incidents of each series (topic, metric, host and thresholds) as state
in the query's checkpoint, with an event-time timer for the moment an incident may close.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from metricwatch.functions.joins import pin_small
from metricwatch.functions.time import epoch_ms_to_timestamp
from metricwatch.functions.workers import ensure_on_workers
from metricwatch.operators import detect as D
from metricwatch.operators.readings import DEFAULT_WATERMARK, percent_complement
from metricwatch.streaming.jobs import AVAILABLE_NOW, append_to_folder

SERIES = ["topic", "metric", "host", "up_threshold", "down_threshold"]
SERIES_SCHEMA = "topic string, metric string, host string, up_threshold double, down_threshold double"
EVENT_SCHEMA = f"event string, {SERIES_SCHEMA}, opened_at timestamp, event_time timestamp"
DEFAULT_QUIET_S = 1800


def breaches(decoded: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per decoded message and rule it breaches, and one without a series for any other message.

    The rules of a topic meet a message as one array, so only breached metrics become rows.
    No message is filtered out: all of them tell how far the stream has come.
    """
    valid = rules.select("topic", "metric", "up_threshold", "down_threshold").distinct().where(
        ~F.isnan("up_threshold") & ~F.isnan("down_threshold"))
    by_topic = pin_small(valid.groupBy("topic").agg(
        F.collect_list(F.struct("metric", "up_threshold", "down_threshold")).alias("rules")))
    usable = F.col("reason").isNull() & F.col("host").isNotNull() & epoch_ms_to_timestamp("time").isNotNull()
    breached = F.when(usable, F.filter("rules", lambda r: D.label_threshold(
        percent_complement(F.get(F.map_values(F.map_filter("numbers", lambda k, _: k == r["metric"])), F.lit(0))),
        r["up_threshold"]) == D.UP))
    return decoded.join(F.broadcast(by_topic), "topic", "left").select(
        "topic", "host", F.unix_micros("timestamp").alias("at"), F.explode_outer(breached).alias("rule")).select(
        "topic", "rule.metric", "host", "rule.up_threshold", "rule.down_threshold", "at")


def thin_out(batches: Iterable[pd.DataFrame], quiet: int) -> Iterator[pd.DataFrame]:
    """The first and last of the alerts of a series that fall in one stretch of ``quiet`` microseconds.

    No incident can end between them, so a host with many alerts sends few rows through the shuffle.
    One row without a series carries the batch's latest time.
    """
    for rows in batches:
        rows = rows[rows["at"].notna()]
        alerts = rows[rows["metric"].notna()]
        if len(alerts):
            spans = alerts.groupby([*SERIES, alerts["at"] // quiet], dropna=False)["at"].agg(["min", "max"])
            yield spans.rename(columns={"min": "first", "max": "last"}).reset_index(level=SERIES)[[*SERIES, "first", "last"]]
        if len(rows):
            yield pd.DataFrame({**dict.fromkeys(SERIES), "first": [rows["at"].max()], "last": [rows["at"].max()]})


def follow_series(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState, quiet: int) -> Iterator[pd.DataFrame]:
    """Events of one series; ``state`` holds the start and last alert of its incidents that are not closed yet."""
    if key[1] is None:
        return
    opened, last = map(list, state.get) if state.exists else ([], [])
    events = []
    spans = pd.concat([b[["first", "last"]] for b in batches]) if not state.hasTimedOut else pd.DataFrame({"first": [], "last": []})
    for start, end in sorted(zip(spans["first"].tolist(), spans["last"].tolist())):
        if last and start - last[-1] <= quiet:
            last[-1] = max(last[-1], end)
        else:
            opened.append(start)
            last.append(end)
            events.append(("open", start, start))
    watermark = state.getCurrentWatermarkMs()
    closed = sum(end + quiet < watermark * 1000 for end in last)
    events += [("close", start, end + quiet) for start, end in zip(opened[:closed], last[:closed])]
    if closed < len(last):
        state.update((opened[closed:], last[closed:]))
        state.setTimeoutTimestamp(max((last[closed] + quiet) // 1000, watermark + 1))
    elif state.exists:
        state.remove()
    if events:
        event, start, at = zip(*events)
        yield pd.DataFrame({"event": event, **{c: [v] * len(events) for c, v in zip(SERIES, key)}, "opened": start, "at": at})


def alert_lifecycle(decoded: DataFrame, rules: DataFrame, out_path: str, checkpoint: str, *,
                    quiet_s: int = DEFAULT_QUIET_S, trigger: str | None = AVAILABLE_NOW) -> StreamingQuery:
    """Write an ``open`` and a ``close`` event for every incident of a stream of decoded messages.

    An incident is a run of a series' upper threshold alerts with at most ``quiet_s`` seconds
    between the bus times of neighbours.  Its open event is written with its first alert; the
    close event, timed ``quiet_s`` after the last alert, once a message is 20 seconds past that.
    Messages have to arrive in the order of their bus times, give or take 20 seconds between micro-batches.
    Alerts without a host are passed over; repeated messages and rules change nothing.
    """
    ensure_on_workers(decoded.sparkSession)
    quiet = quiet_s * 1_000_000
    spans = breaches(decoded, rules).mapInPandas(partial(thin_out, quiet=quiet), f"{SERIES_SCHEMA}, first long, last long")
    events = spans.withColumn("seen", F.timestamp_micros("last")).withWatermark("seen", DEFAULT_WATERMARK).groupBy(
        *SERIES).applyInPandasWithState(
        partial(follow_series, quiet=quiet), f"event string, {SERIES_SCHEMA}, opened long, at long",
        "opened array<long>, last array<long>", "append", "EventTimeTimeout")
    return append_to_folder(events.select("event", *SERIES, F.timestamp_micros("opened").alias("opened_at"),
                                          F.timestamp_micros("at").alias("event_time")), out_path, checkpoint, trigger)
