"""Event-level conflation: idle timers, the event limit and warnings between consecutive events.

Splitting a burst after every n-th event, or comparing an event with the previous one, requires each
event's exact position in its burst. :func:`trace_events` computes that with windows over a
:class:`~lull.operators.timeline.Timeline`, and :func:`aggregate_records` aggregates the events into
records. Where neither is needed, :mod:`lull.operators.bursts` shuffles far less.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from lull.functions.instants import micros_between, add_micros, to_micros
from lull.operators.bursts import EVENT_TIME, FIRST_EVENT_COLUMNS, LAST_EVENT_COLUMNS
from lull.operators.timeline import (
    Timeline,
    preceding_rows_frame,
    cumulative_frame,
    sum_before,
)
from lull.settings import DEFAULT_INTERVAL, DEFAULTS, Settings

WARNING_COUNTS = ("clock_skew_events", "out_of_order_events")
_PENDING_GROUP_COLUMNS = (
    *FIRST_EVENT_COLUMNS,
    "total_events",
    *WARNING_COUNTS,
    "timer_due",
)
_EVENT_FIELDS = ("at", "seq", "event_ts", "payload")
_WATCHED_EVENT_FIELDS = (
    "at",
    "seq",
    "event_ts",
    "pos",
    "burst_opened_at",
    "previous_at",
)
_NO_LIMIT = 2**62


def conflate_capped(
    events: DataFrame,
    settings: Settings = DEFAULTS,
    clock: str = EVENT_TIME,
    keys: Sequence[str] = ("id",),
) -> DataFrame:
    """Return one record per burst, or per ``max_events_per_id`` events of a longer burst.

    A full group is flushed (``emit_reason`` ``cap``) only if another event arrives within the
    timeout, so a burst of exactly the limit still ends as ``idle``.
    """
    return aggregate_records(build_event_timeline(events, clock, keys), settings)


def conflate_run(
    events: DataFrame,
    started_at: Column,
    settings: Settings = DEFAULTS,
    keys: Sequence[str] = ("id",),
    at_most: int | None = None,
) -> DataFrame:
    """Conflate a batch run, whose events are sorted by event time and ingested all at once.

    No timer can fire between these events, so only the event limit splits groups. Capped records
    are emitted at ``started_at``, the others one interval later. ``started_at`` must be the same
    for all events of a key.
    """
    timeline = build_event_timeline(
        events, EVENT_TIME, keys, at=started_at, at_most=at_most
    )
    return aggregate_records(timeline, settings)


def build_event_lineage(
    events: DataFrame, interval: float = DEFAULT_INTERVAL, clock: str = EVENT_TIME
) -> DataFrame:
    """Annotate each event with its burst's ``record_no``, size, last ``seq`` and emission time."""
    timeline = build_event_timeline(events, clock)
    traced = trace_events(timeline, Settings(interval, None))
    last_event = F.max(struct("pos", "seq", "timer_due"))
    slice_burst_window = Window.partitionBy(*timeline.slice_keys, "record_no")
    annotated = traced.withColumn("ending", last_event.over(slice_burst_window))
    burst_end = col("ending")
    if timeline.is_hot is not None:
        # Only the last burst of a slice can end in a later slice.
        last_bursts = (
            traced.filter(timeline.is_hot)
            .groupBy("id", "slice", "record_no")
            .agg(last_event.alias("ending"))
            .withColumn(
                "ending", F.max("ending").over(Window.partitionBy("id", "record_no"))
            )
            .groupBy("id", "slice")
            .agg(F.max(struct("record_no", "ending")).alias("tail"))
        )
        annotated = timeline.attach(annotated, last_bursts)
        is_last_burst = col("tail.record_no") == col("record_no")
        burst_end = when(is_last_burst, col("tail.ending")).otherwise(burst_end)
    return annotated.select(
        "id",
        *_known_columns(events),
        "record_no",
        "pos",
        burst_end["pos"].alias("total_events"),
        burst_end["seq"].alias("final_seq"),
        burst_end["timer_due"].alias("conflation_timestamp"),
        (col("pos") == burst_end["pos"]).alias("is_final"),
    )


def build_event_timeline(
    events: DataFrame,
    clock: str,
    keys: Sequence[str] = ("id",),
    pending: DataFrame | None = None,
    at: Column | None = None,
    at_most: int | None = None,
) -> Timeline:
    """Order each key's events by ``clock`` and ``seq``, dropping unrecognised columns.

    Args:
        events: may include ``interval_us`` to override the timer interval per event.
        pending: at most one open group per key. It sorts first and is represented by its last
            event, with the remaining group state in the ``held`` struct.
        at: the time at which timers start, overriding ``clock`` for events ingested all at once.
        at_most: an upper bound on the number of events and pending groups, if known.
    """
    timer_clock = col(clock) if at is None else at
    rows = events.select(*keys, *_known_columns(events), timer_clock.alias("at"))
    order_by = ["at" if at is None else clock, "seq"]
    if pending is None:
        return Timeline.of(rows, keys, order_by, at_most)
    event_columns = (
        col(name).alias(field) for name, field in zip(LAST_EVENT_COLUMNS, _EVENT_FIELDS)
    )
    pending_rows = pending.select(
        *keys, *event_columns, struct(*_PENDING_GROUP_COLUMNS).alias("held")
    )
    rows = rows.unionByName(pending_rows, allowMissingColumns=True)
    flagged = rows.withColumn("is_new", col("held").isNull())
    return Timeline.of(flagged, keys, ["is_new", *order_by], at_most)


def trace_events(
    timeline: Timeline,
    settings: Settings = DEFAULTS,
    event_filter: Column | None = None,
    limits: Sequence[int] = (),
    derived_columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Annotate each event from :func:`build_event_timeline` with its group and timer state.

    If ``event_filter`` is given, only events that match it or open a group are returned. ``limits``
    overrides the event limit in ``settings``: burst positions are computed once, and each event is
    returned once per limit, identified by ``max_events``. ``derived_columns`` are computed before
    the groups are numbered, so their inputs can be pruned early. The added columns are:

    ``record_no``, ``pos``
        the event's group number within its key and its position in the group, both 1-based
    ``opens_group``, ``emit_reason``
        whether it is the group's first event; ``idle`` or ``cap`` on the last, otherwise null
    ``timer_due``, ``held_until``
        when its timer is due, and when that timer fires or is reset by the next event
    ``burst_opened_at``
        the clock time at which its burst began
    ``previous_at``, ``previous_event_ts``, ``is_skewed``, ``is_out_of_order``
        the timestamps of the previous event in the group, and warning flags relative to that event
    """
    event_limits = [
        min(size or _NO_LIMIT, _NO_LIMIT)
        for size in limits or [settings.max_events_per_id]
    ]
    rows = timeline.sorted_rows
    window = timeline.window
    if limits and "held" in rows.columns:
        raise ValueError("Pending groups cannot go on under several limits")
    interval = lit(to_micros(settings.conflation_interval))
    if "interval_us" in rows.columns:
        interval = coalesce("interval_us", interval)
    with_timers = rows.withColumns(
        {
            "timer_due": _pending_or_event_value(
                rows, "timer_due", add_micros("at", interval)
            ),
            "opened_at": _pending_or_event_value(rows, "opened_at", col("at")),
            # A pending group that exceeds a lowered limit counts as exactly full.
            "weight": least(
                _pending_or_event_value(rows, "total_events", lit(1)),
                lit(event_limits[0]),
            ),
        }
    )
    positioned = _assign_burst_positions(
        with_timers.withColumn("tail", struct("at", "event_ts", "timer_due")), window
    )
    if timeline.is_hot is None:
        positioned = positioned.withColumn(
            "records_before", lit([0] * len(event_limits))
        )
    else:
        positioned = _adjust_positions_across_slices(timeline, positioned, event_limits)
    limit_index = 0
    limit = lit(event_limits[0])
    limit_columns = ["max_events"] * bool(limits)
    if limits:
        positioned = positioned.select(
            "*", posexplode(lit(event_limits)).alias("index", "max_events")
        )
        limit_index = col("index")
        limit = col("max_events")
        window = Window.partitionBy(*timeline.slice_keys, limit).orderBy("passed")

    opens_group = col("offset") % limit == 0
    pos = col("offset") % limit + col("weight")
    burst_continues = coalesce(col("next_at") <= col("timer_due"), lit(False))
    previous_event = when(~opens_group, col("previous"))
    delta_us = coalesce(micros_between(previous_event["event_ts"], "event_ts"), lit(0))
    traced = positioned.select(
        *rows.columns,
        *limit_columns,
        "passed",
        zeroifnull(col("records_before")[limit_index]).alias("records_before"),
        pos.alias("pos"),
        opens_group.alias("opens_group"),
        when(~burst_continues, "idle").when(pos == limit, "cap").alias("emit_reason"),
        "timer_due",
        least("next_at", "timer_due").alias("held_until"),
        "burst_opened_at",
        previous_event["at"].alias("previous_at"),
        previous_event["event_ts"].alias("previous_event_ts"),
        (F.abs(delta_us) > to_micros(settings.clock_skew_tolerance)).alias("is_skewed"),
        (delta_us < 0).alias("is_out_of_order"),
    )
    if event_filter is not None:
        traced = traced.filter(col("opens_group") | event_filter)
    if derived_columns:
        traced = traced.withColumns(dict(derived_columns))
    record_no = col("records_before") + count_if("opens_group").over(
        cumulative_frame(window)
    )
    return traced.withColumn("record_no", record_no).drop("passed", "records_before")


def aggregate_records(
    timeline: Timeline,
    settings: Settings = DEFAULTS,
    limits: Sequence[int] = (),
    watch: Column | None = None,
) -> DataFrame:
    """Aggregate events into one record per group, with warning counts, emission time and reason.

    ``timeline`` comes from :func:`build_event_timeline`. If ``limits`` is given, groups are
    returned for each event limit, identified by ``max_events``. If ``watch``, a predicate on traced
    events, is given, ``watched`` holds each group's last matching event.
    """
    # A group is fully described by its first and last event and those that raise a warning.
    closes_group = col("emit_reason").isNotNull()
    event_filter = closes_group | col("is_skewed") | col("is_out_of_order")
    derived_columns, extra_columns = {}, []
    if watch is not None:
        event_filter, extra_columns = event_filter | watch, ["watched"]
        is_new = (
            col("is_new") if "is_new" in timeline.order else lit(True).alias("is_new")
        )
        derived_columns["watched"] = when(watch, struct(is_new, *_WATCHED_EVENT_FIELDS))
        # Only the last payload is needed. Null the rest to offset `watched` in the sort by group.
        derived_columns["payload"] = when(closes_group, col("payload"))
    traced = trace_events(timeline, settings, event_filter, limits, derived_columns)
    first_event = struct(
        *(
            _pending_or_event_value(traced, name, col(field)).alias(name)
            for name, field in zip(FIRST_EVENT_COLUMNS, _EVENT_FIELDS)
        )
    )
    last_event = struct(
        *(
            col(field).alias(name)
            for name, field in zip(LAST_EVENT_COLUMNS, _EVENT_FIELDS)
        ),
        col("held_until").alias("conflation_timestamp"),
        "emit_reason",
    )
    overflow_count = _pending_or_event_value(traced, "total_events", col("pos")) - col(
        "pos"
    )
    warning_counts = (
        F.sum(_pending_or_event_value(traced, name, col(flag).cast("int"))).alias(name)
        for name, flag in zip(WARNING_COUNTS, ("is_skewed", "is_out_of_order"))
    )
    keys = [*timeline.keys, *["max_events"] * bool(limits), "record_no"]
    return (
        traced.groupBy(keys)
        .agg(
            F.max(when(col("opens_group"), first_event)).alias("opening"),
            F.max(when(closes_group, last_event)).alias("closing"),
            (F.max("pos") + F.max(overflow_count)).alias("total_events"),
            *warning_counts,
            *(F.max(name).alias(name) for name in extra_columns),
        )
        .select(
            *keys,
            "opening.*",
            "closing.*",
            "total_events",
            *WARNING_COUNTS,
            *extra_columns,
        )
    )


def extract_watched_events(groups: DataFrame) -> DataFrame:
    """Return the events captured by ``watch`` in :func:`aggregate_records`, with their ``id``."""
    return groups.filter(col("watched").isNotNull()).select("id", "watched.*")


def new_events(traced: DataFrame) -> DataFrame:
    """Return the traced rows, excluding those that represent pending groups."""
    events = traced.filter("is_new") if "is_new" in traced.columns else traced
    return events.drop("held", "is_new", "slice", "copy_no")


def add_record_numbers(records: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Add ``record_no``, 1-based per key in emission order, to a stream's stored output."""
    timeline = Timeline.of(records, keys, [get_emission_order_column(records)])
    numbered = timeline.scan(record_no=sum_before(lit(1)))
    return numbered.withColumn("record_no", col("record_no") + 1)


def get_emission_order_column(records: DataFrame) -> str:
    """Return the name of the column that sorts an id's records in emission order.

    The emission time suffices only without an event limit; capped records can share a timestamp.
    """
    candidates = ("record_no", "emit_order", "conflation_timestamp")
    return next(name for name in candidates if name in records.columns)


def _known_columns(events: DataFrame) -> list[str]:
    candidates = ("seq", "event_ts", "arrived_at", "payload", "interval_us")
    return [name for name in candidates if name in events.columns]


def _pending_or_event_value(rows: DataFrame, field: str, event_value: Column) -> Column:
    """Return ``field`` of the row's pending group, falling back to ``event_value``."""
    return (
        coalesce(col("held")[field], event_value)
        if "held" in rows.columns
        else event_value
    )


def _assign_burst_positions(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Compute the burst position of each segment of ``weight`` (one or more) consecutive events.

    A segment begins at ``at`` and ends with the event ``tail``. Within the window, ``burst`` is the
    number of events before the segment's burst and ``offset`` the number of that burst's events
    before the segment.
    """
    with_neighbours = segments.withColumns(
        {
            "previous": lag("tail").over(window),
            "next_at": lead("at").over(window),
            "passed": F.sum("weight").over(cumulative_frame(window)) - col("weight"),
        }
    )
    starts_burst = col("previous").isNull() | (col("at") > col("previous.timer_due"))

    def get_burst_start_value(name: str) -> Column:
        return last(when(starts_burst, col(name)), ignorenulls=True).over(
            cumulative_frame(window)
        )

    with_bursts = with_neighbours.withColumns(
        {
            "burst": get_burst_start_value("passed"),
            "burst_opened_at": get_burst_start_value("opened_at"),
        }
    )
    return with_bursts.withColumn("offset", col("passed") - col("burst"))


def _adjust_positions_across_slices(
    timeline: Timeline, positioned: DataFrame, limits: list[int]
) -> DataFrame:
    """Adjust slice-local burst positions to account for the key's other slices.

    The part of a burst within one slice is itself a segment, so positioning these segments across
    the whole key gives each slice its initial state. ``records_before`` has one entry for each of
    the ``limits``.
    """
    segments = (
        positioned.filter(timeline.is_hot)
        .groupBy(*timeline.slice_keys, col("burst").alias("run"))
        .agg(
            min_by("at", "passed").alias("at"),
            F.min("burst_opened_at").alias("opened_at"),
            F.sum("weight").alias("weight"),
            struct(
                *(
                    max_by(name, "passed").alias(name)
                    for name in ("at", "event_ts", "timer_due")
                )
            ).alias("tail"),
        )
    )
    key_window = Window.partitionBy(*timeline.keys).orderBy("slice", "run")
    new_group_counts = (
        expr(
            f"(offset + weight + {limit - 1}) div {limit} - (offset + {limit - 1}) div {limit}"
        )
        for limit in limits
    )
    prior_group_counts = [
        F.sum(count).over(preceding_rows_frame(key_window))
        for count in new_group_counts
    ]
    initial_state = struct("offset", "burst_opened_at", "previous", "records_before")
    slice_summaries = (
        _assign_burst_positions(segments, key_window)
        .withColumn("records_before", array(prior_group_counts))
        .groupBy(*timeline.slice_keys)
        .agg(
            min_by(initial_state, "run").alias("entry"),
            max_by("next_at", "run").alias("exit_at"),
        )
    )
    inherited_state = when(col("burst") == 0, col("entry"))
    return timeline.attach(positioned, slice_summaries).withColumns(
        {
            "offset": col("offset") + coalesce(inherited_state["offset"], lit(0)),
            "burst_opened_at": coalesce(
                inherited_state["burst_opened_at"], "burst_opened_at"
            ),
            "previous": coalesce("previous", "entry.previous"),
            "next_at": coalesce("next_at", "exit_at"),
            "records_before": col("entry.records_before"),
        }
    )
