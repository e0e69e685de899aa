"""A persisted session table maintained through incremental loads."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count_distinct,
    date_from_unix_date,
    explode,
    expr,
    lit,
    pmod,
    posexplode_outer,
    shiftright,
    size,
    xxhash64,
)

from clickloom.functions.text import null_if_missing_id, null_if_empty
from clickloom.functions.times import parse_date, period_index
from clickloom.operators.sequences import SLICE_WIDTH
from clickloom.plans.actions import session_actions
from clickloom.plans.sessions.rollup import (
    merge_session_metrics,
    compute_session_metrics,
    start_and_end_times,
)
from clickloom.sources.pruning import on_days_of, on_values_of
from clickloom.sources.scratch import materialize, resolve_output_folder
from clickloom.sources.tables import read_actions
from clickloom.sources.versioned import VersionedTable

SESSION_BUCKETS = 16

_METRICS_SCHEMA = (
    "session_id string, user_id bigint, start bigint, end bigint, step_length bigint"
)
_PARTIALS_SCHEMA = (
    f"{_METRICS_SCHEMA}, keyword string, category bigint, date string, day date"
)
_SESSIONS_SCHEMA = f"{_METRICS_SCHEMA}, visit_length bigint, keyword_count bigint, category_count bigint, dates array<string>"


class SessionTable:
    """An incrementally merged session table stored under ``folder``.

    A load contains all actions for a set of ``date`` values. Distinct counts are not additive, so each date is stored
    as partial aggregates: rows holding a session's metrics, keywords and categories. Each session row lists its dates,
    which serve as an index into the partials. A merge reads that column from the affected sessions' buckets, then
    reads the partials for those dates only.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._parts = VersionedTable(
            spark, f"{folder}/session_parts", ["day", "date"], _PARTIALS_SCHEMA, "day"
        )
        self._sessions = VersionedTable(
            spark,
            f"{folder}/sessions",
            ["bucket", "session_id"],
            f"{_SESSIONS_SCHEMA}, bucket int",
            "bucket",
        )
        self._ledger = VersionedTable(
            spark,
            f"{folder}/merged_dates",
            ["date"],
            "date string, actions bigint, checksum bigint",
        )

    def merge(self, actions: DataFrame) -> None:
        """Merge a load idempotently. Loads may arrive in any order, overlap or be empty.

        A date is skipped if its actions are one or more exact copies of those already merged. A changed date, such as
        one that was previously incomplete, replaces its earlier actions. If interrupted, merge the same load again.
        """
        incoming_partials = materialize(_build_partial_aggregates(actions))
        totals = (
            incoming_partials.groupBy("date")
            .sum("step_length", "checksum")
            .toDF("date", "actions", "checksum")
        )
        ledger = self._ledger.read().selectExpr(
            "date AS known_date", "actions AS known", "checksum AS known_checksum"
        )
        is_duplicate = "date = known_date AND actions % known = 0 AND checksum = known_checksum * (actions div known)"
        changed_dates = materialize(
            totals.join(ledger, expr(is_duplicate), "left_anti")
        )
        if not changed_dates.isEmpty():
            new_partials = incoming_partials.join(
                changed_dates, "date", "left_semi"
            ).drop("checksum")
            self._revise_sessions(
                new_partials, changed_dates.select("date", _day_partition())
            )
            self._parts.write(new_partials)
            self._ledger.write(changed_dates)
            for table in (self._sessions, self._parts, self._ledger):
                table.compact()

    def read(self, load_starts: Sequence[str] = ()) -> DataFrame:
        """Return one row per session with its first and last load number, using ``load_starts`` as load boundaries."""

        def get_load_number(date: Column) -> Column:
            return sum(((date >= start).cast("int") for start in load_starts), lit(1))

        return self._sessions.read().select(
            "session_id",
            "user_id",
            *start_and_end_times(),
            "visit_length",
            "step_length",
            "keyword_count",
            "category_count",
            get_load_number(array_min("dates")).alias("first_load"),
            get_load_number(array_max("dates")).alias("last_load"),
        )

    def _revise_sessions(
        self, new_partials: DataFrame, changed_dates: DataFrame
    ) -> None:
        """Recompute the sessions that have new or previously stored partials on the changed dates."""
        stale_partials = self._parts.read(
            where=on_days_of(changed_dates, "day"), among=changed_dates
        )
        affected_keys = materialize(
            new_partials.unionByName(stale_partials)
            .select(_session_bucket(), "session_id")
            .distinct()
        )
        existing_sessions = self._sessions.read(
            where=on_values_of(affected_keys, "bucket"), among=affected_keys
        )
        unchanged_dates = existing_sessions.select(
            explode("dates").alias("date")
        ).subtract(changed_dates.select("date"))
        unchanged_dates = materialize(unchanged_dates.select("date", _day_partition()))
        unchanged_partials = self._parts.read(
            where=on_days_of(unchanged_dates, "day"), among=unchanged_dates
        ).join(affected_keys, "session_id", "left_semi")
        sessions = merge_session_metrics(
            new_partials.unionByName(unchanged_partials),
            count_distinct("keyword").alias("keyword_count"),
            # The category tree bounds this set's size. A second distinct count would shuffle each partial three times.
            size(collect_set("category")).cast("bigint").alias("category_count"),
            collect_set("date").alias("dates"),
        )
        self._sessions.write(
            sessions.select("*", _session_bucket()),
            clear=stale_partials.select(_session_bucket(), "session_id").distinct(),
        )


def session_table_incremental_merge(
    spark: SparkSession,
    source: str,
    load_starts: Sequence[str] = ("2019-10-21", "2019-11-01"),
    output: str | None = None,
) -> DataFrame:
    """Merge actions into the persisted session table, starting a new load at each date in ``load_starts``.

    Rerun whenever new actions arrive. The source may contain all dates or only new ones, but must include all actions
    for each date it contains.
    """
    actions = read_actions(spark, source)
    boundaries = sorted(set(load_starts))
    table = SessionTable(spark, resolve_output_folder(spark, output, "sessions"))
    for start, next_start in pairwise(["", *boundaries, None]):
        remaining_actions = actions.filter(col("date") >= start)
        table.merge(
            remaining_actions
            if next_start is None
            else remaining_actions.filter(col("date") < next_start)
        )
    return table.read(boundaries)


def _build_partial_aggregates(actions: DataFrame) -> DataFrame:
    """Aggregate actions by session, date and time slice, then explode the zipped keywords and categories.

    Only the first row of a slice carries its sums. Each slice is shuffled as one row and its exploded rows stay
    adjacent, so they aggregate and compress well downstream.
    """
    term_cols = {
        "keyword": null_if_empty(col("search_keyword")),
        "category": null_if_missing_id(col("click_category_id")),
    }
    # Truncate hashes to 24 bits so that summing a day's actions cannot overflow.
    checksum = F.sum(
        shiftright(xxhash64("session_id", "user_id", "second", *term_cols), 40)
    ).alias("checksum")
    timed_actions = session_actions(actions).withColumns(
        term_cols | {"slice": period_index(col("second"), SLICE_WIDTH)}
    )
    set_aggs = (collect_set(name).alias(name) for name in term_cols)
    slices = compute_session_metrics(
        timed_actions, checksum, *set_aggs, within=["slice", "date"]
    )
    partials = slices.select(
        "*", posexplode_outer(arrays_zip(*term_cols)).alias("place", "terms")
    )
    sum_cols = (
        expr(f"if(place > 0, 0, {name}) AS {name}")
        for name in ("step_length", "checksum")
    )
    return partials.select(
        "session_id",
        "user_id",
        "start",
        "end",
        *sum_cols,
        "terms.*",
        "date",
        _day_partition(),
    )


def _day_partition() -> Column:
    """Derive the ``day`` partition column from ``date``. Values not in ``yyyy-MM-dd`` format map to 1970-01-01."""
    return coalesce(parse_date(col("date")), date_from_unix_date(lit(0))).alias("day")


def _session_bucket() -> Column:
    return pmod(F.hash("session_id"), lit(SESSION_BUCKETS)).alias("bucket")
