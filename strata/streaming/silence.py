"""An alert, as a stream, when a sending site has been quiet for longer than ever before."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from strata.sources.storage import Workspace
from strata.sources.tables import UPLOAD_FILES_SCHEMA
from strata.streaming.common import append_to_table, table_stream, use_disk_state

ALERTS_TABLE = "silence_alerts"
_ALERTS = "site_code string, last_arrival timestamp, silent_from timestamp, resumed_at timestamp"


def _alerts(site: str, found: list[tuple[int, int, int | None]]) -> pd.DataFrame:
    columns = [pd.to_datetime(pd.Series(values, dtype="Int64"), unit="us", utc=True) for values in zip(*found)]
    return pd.DataFrame({"site_code": site, "last_arrival": columns[0], "silent_from": columns[1], "resumed_at": columns[2]})


def _watch(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Remember a site's last arrival and longest pause (microseconds), and when to raise the next alert."""
    last, longest = state.get if state.exists else (None, None)
    if state.hasTimedOut:
        yield _alerts(key[0], [(last, last + longest, None)])
        return
    found = []
    for at in sorted({int(t) for batch in batches for t in batch["at"]}):
        if last is not None:
            if at <= last:
                continue
            if longest is not None and at > last + longest:
                found.append((last, last + longest, at))
            longest = max(longest or 0, at - last)
        last = at
    state.update((last, longest))
    if longest is not None:
        due, now = (last + longest) // 1000, state.getCurrentWatermarkMs()
        if due >= now:
            state.setTimeoutTimestamp(max(due, now + 1))
        else:  # other sites are already past that time
            found.append((last, last + longest, None))
    if found:
        yield _alerts(key[0], found)


def silent_sites(spark: SparkSession, base: str, ws: Workspace | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Each time a site stayed silent for longer than its longest pause so far.

    Deliveries are read in order of landing, and landing times are the clock.  When the clock passes the time by
    which a site should have sent something, an alert is appended to a table; another row follows when the
    site resumes.  The two are shown as one here.  A site's state is two numbers, and a run with the same
    workspace goes on from where the last one stopped.
    """
    ws = ws or Workspace.fresh(spark, "silent-sites")
    use_disk_state(spark)
    arrivals = table_stream(spark, base, "upload_files", UPLOAD_FILES_SCHEMA, max_files_per_trigger)
    arrivals = arrivals.select("site_code", "received_at", F.unix_micros("received_at").alias("at"))
    alerts = arrivals.withWatermark("received_at", "0 seconds").groupBy("site_code").applyInPandasWithState(
        _watch, _ALERTS, "last long, longest long", "append", GroupStateTimeout.EventTimeTimeout)
    raised = append_to_table(alerts, ws, ALERTS_TABLE, "silence_checkpoint")
    return raised.groupBy("site_code", "last_arrival", "silent_from").agg(F.max("resumed_at").alias("resumed_at"))


# A DuckDB statement for the same result.
SILENT_SITES_SQL = """
WITH a AS (SELECT DISTINCT site_code, received_at AS t FROM upload_files),
p AS (SELECT *, lead(t) OVER w AS next, t - lag(t) OVER w AS pause FROM a WINDOW w AS (PARTITION BY site_code ORDER BY t)),
s AS (SELECT *, t + max(pause) OVER (PARTITION BY site_code ORDER BY t) AS silent_from FROM p)
SELECT site_code, t AS last_arrival, silent_from, next AS resumed_at
FROM s WHERE silent_from < coalesce(next, (SELECT max(t) FROM a))
"""
