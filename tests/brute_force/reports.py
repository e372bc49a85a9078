"""Reference implementations of the reports and deterministic models, named after each job."""

import math
from bisect import bisect_right
from collections import Counter
from operator import itemgetter
from statistics import fmean

import numpy as np

from tests.brute_force.parsing import SECOND, members
from tests.brute_force.timers import (
    DAY,
    END_OF_TRAINING,
    HOUR,
    IDLE,
    LIMIT,
    MINUTE,
    NEVER,
    TOLERANCE,
    to_utc_date,
    floor_timestamp,
    gaps,
    group_by,
    percentile,
    simulate_timers,
    setting,
)

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def _lateness(row):
    return row["arrived_at"] - row["event_ts"]


def _group_duration(group):
    return group.last["event_ts"] - group.first["event_ts"]


def clock_skew_events(t):
    for group in simulate_timers(t.pushed, "arrived_at", limit=LIMIT):
        for previous, row in group.skewed():
            difference = row["event_ts"] - previous["event_ts"]
            yield row | {
                "previous_event_ts": previous["event_ts"],
                "difference_us": difference,
            }


def out_of_order_events(t):
    for group in simulate_timers(t.pushed, "arrived_at", idle=NEVER):
        for previous, row in group.overtaken():
            yield row | {
                "previous_seq": previous["seq"],
                "previous_event_ts": previous["event_ts"],
                "behind_us": previous["event_ts"] - row["event_ts"],
            }


def stale_final_payloads(t):
    for group in simulate_timers(t.pushed, "arrived_at"):
        emitted = group.last
        latest = max(group.rows, key=itemgetter("event_ts", "seq"))
        if emitted["event_ts"] < latest["event_ts"]:
            yield group.record(
                emitted_seq=emitted["seq"],
                emitted_event_ts=emitted["event_ts"],
                newest_seq=latest["seq"],
                newest_event_ts=latest["event_ts"],
                payload_differs=emitted["payload"] != latest["payload"],
            )


def lateness_profile(t):
    groups = simulate_timers(t.pushed, "event_ts")
    for seconds in (1, 5, 30, 300, 3600, 86400):
        late_events = [row for row in t.pushed if _lateness(row) > seconds * SECOND]
        late_flags = [
            [_lateness(row) > seconds * SECOND for row in group.rows]
            for group in groups
        ]
        yield {
            "allowed_seconds": seconds,
            "late_events": len(late_events),
            "late_share": len(late_events) / len(t.pushed) if t.pushed else None,
            "late_ids": len(group_by(late_events, "id")),
            "records_touched": sum(map(any, late_flags)),
            "final_events_lost": sum(group_flags[-1] for group_flags in late_flags),
            "records_lost": sum(map(all, late_flags)),
        }


def producer_clock_offsets(t):
    for key, rows in group_by(t.pushed, "id").items():
        offsets = [-_lateness(row) for row in rows]
        median = percentile(offsets, 50)
        skew_direction = "ahead" if median > 0 else "behind"
        if skewed_count := sum(abs(offset) > TOLERANCE for offset in offsets):
            yield {
                "id": key,
                "events": len(rows),
                "outside_events": skewed_count,
                "min_offset_us": min(offsets),
                "median_offset_us": median,
                "max_offset_us": max(offsets),
                "verdict": skew_direction if abs(median) > TOLERANCE else "occasional",
            }


def run_stats(t):
    groups = simulate_timers(t.pushed, "arrived_at", limit=LIMIT)
    skewed = [row for group in groups for _, row in group.skewed()]
    for as_of in {floor_timestamp(row["arrived_at"], DAY) + DAY for row in t.pushed}:
        arrived = [row for row in t.pushed if row["arrived_at"] < as_of]
        yield {
            "as_of": as_of,
            "total_events_processed": len(arrived),
            "unique_ids": len(group_by(arrived, "id")),
            "total_conflated_records": sum(g.emitted_at < as_of for g in groups),
            "active_timers": sum(
                g.first["arrived_at"] < as_of <= g.emitted_at for g in groups
            ),
            "clock_skew_events": sum(row["arrived_at"] < as_of for row in skewed),
            "events_dropped": 0,
        }


def active_timers_timeline(t):
    groups = simulate_timers(t.pushed, "arrived_at")
    starts = sorted(group.first["arrived_at"] for group in groups)
    ends = sorted(group.emitted_at for group in groups)

    def count_active_timers(timestamp):
        return bisect_right(starts, timestamp) - bisect_right(ends, timestamp)

    starts_by_hour = group_by(starts, lambda start: floor_timestamp(start, HOUR))
    for hour in (
        range(floor_timestamp(starts[0], HOUR), ends[-1], HOUR) if groups else ()
    ):
        peak_at = max([hour, *starts_by_hour[hour]], key=count_active_timers)
        if count_active_timers(peak_at):
            yield {
                "hour_start": hour,
                "peak_active_timers": count_active_timers(peak_at),
                "peak_at": peak_at,
                "active_at_start": count_active_timers(hour),
            }


def throughput_by_minute(t):
    arrivals = group_by(
        t.pushed, lambda row: floor_timestamp(row["arrived_at"], MINUTE)
    )
    emissions = group_by(
        simulate_timers(t.pushed, "arrived_at"),
        lambda g: floor_timestamp(g.emitted_at, MINUTE),
    )
    backlog = 0
    for minute in sorted({*arrivals, *emissions}):
        events_per_second = Counter(
            row["arrived_at"] // SECOND for row in arrivals[minute]
        )
        sizes = [len(group.rows) for group in emissions[minute]]
        backlog += events_per_second.total() - sum(sizes)
        yield {
            "minute_start": minute,
            "events_in": events_per_second.total(),
            "peak_events_per_second": max(events_per_second.values(), default=0),
            "records_out": len(sizes),
            "events_out": sum(sizes),
            "events_per_record": fmean(sizes) if sizes else None,
            "events_waiting": backlog,
        }


def conflation_latency_daily(t):
    groups = simulate_timers(t.pushed, "arrived_at")
    rows = [
        (r["arrived_at"], g.emitted_at - r["arrived_at"])
        for g in groups
        for r in g.rows
    ]
    for day, daily_rows in group_by(rows, lambda row: to_utc_date(row[0])).items():
        latencies = [latency for _, latency in daily_rows]
        yield {
            "arrival_day": day,
            "events": len(latencies),
            "mean_wait_us": fmean(latencies),
            "max_wait_us": max(latencies),
            **{
                f"p{percent}_wait_us": percentile(latencies, percent)
                for percent in (50, 95, 99)
            },
        }


def hot_ids(t):
    counts = Counter(row["id"] for row in t.pushed)
    groups_by_id = group_by(
        simulate_timers(t.pushed, "arrived_at"), lambda group: group.first["id"]
    )
    for rank, key in enumerate(
        sorted(counts, key=lambda k: (-counts[k], k.encode()))[:20], 1
    ):
        yield {
            "id": key,
            "id_rank": rank,
            "total_events": counts[key],
            "event_share": counts[key] / len(t.pushed),
            "records": len(groups_by_id[key]),
            "largest_record": max(len(group.rows) for group in groups_by_id[key]),
            "longest_hold_us": max(
                g.emitted_at - g.first["arrived_at"] for g in groups_by_id[key]
            ),
        }


def burst_size_histogram(t):
    bursts = simulate_timers(t.pushed, "event_ts")
    buckets = group_by(bursts, lambda g: 1 << (len(g.rows).bit_length() - 1))
    cumulative_events = 0
    for size, groups in sorted(buckets.items()):
        event_count = sum(len(group.rows) for group in groups)
        cumulative_events += event_count
        yield {
            "size_from": size,
            "records": len(groups),
            "events": event_count,
            "unique_ids": len({group.first["id"] for group in groups}),
            "mean_span_seconds": fmean(map(_group_duration, groups)) / SECOND,
            "cumulative_event_share": cumulative_events / len(t.pushed),
        }


def payload_field_profile(t):
    occurrences = [
        row | {"name": name, "type": JSON_TYPES[type(value)]}
        for row in t["object_events"]
        for name, value in members(row["payload"]).items()
    ]
    for name, field_rows in group_by(occurrences, "name").items():
        rows_by_type = group_by(field_rows, "type")
        for json_type, rows in rows_by_type.items():
            yield {
                "field_name": name,
                "json_type": json_type,
                "occurrences": len(rows),
                "unique_ids": len({row["id"] for row in rows} - {None}),
                "first_seen": min(row["arrived_at"] for row in rows),
                "last_seen": max(row["arrived_at"] for row in rows),
                "mixed_types": len(rows_by_type.keys() - {"null"}) > 1,
            }


def payload_fields_lost(t):
    present_counts, lost_counts = Counter(), Counter()
    for group in simulate_timers(t.pushed, "event_ts"):
        field_names = {name for row in group.rows for name in members(row["payload"])}
        present_counts.update(field_names)
        lost_counts.update(field_names - members(group.last["payload"]).keys())
    for name, record_count in present_counts.items():
        yield {
            "field_name": name,
            "records_with_field": record_count,
            "records_lost": lost_counts[name],
            "lost_share": lost_counts[name] / record_count,
        }


def compare_configs(t):
    for config in t["run_configs"]:
        idle = round(setting(config, "conflation_interval", 30) * SECOND)
        limit = setting(config, "max_events_per_id", LIMIT)
        tolerance = setting(config, "clock_skew_tolerance", 300) * SECOND
        groups = simulate_timers(t.pushed, "arrived_at", idle, limit)
        latencies = [
            group.emitted_at - row["arrived_at"]
            for group in groups
            for row in group.rows
        ]
        yield config | {
            "total_conflated_records": len(groups),
            "forced_records": sum(group.reason == "cap" for group in groups),
            "clock_skew_events": sum(len(group.skewed(tolerance)) for group in groups),
            "mean_wait_seconds": fmean(latencies) / SECOND if latencies else None,
        }


def interval_sweep(t):
    for seconds in (1, 5, 10, 30, 60, 120, 300, 900, 3600):
        groups = simulate_timers(t.pushed, "event_ts", seconds * SECOND)
        sizes = [len(group.rows) for group in groups]
        yield {
            "interval_seconds": seconds,
            "records": len(groups),
            "single_event_records": sizes.count(1),
            "largest_record": max(sizes, default=None),
            "longest_span_us": max(map(_group_duration, groups), default=None),
            "writes_saved_share": 1 - len(groups) / len(t.pushed) if groups else None,
        }


def interval_for_write_budget(t):
    sorted_gaps = sorted(gap for _, gap in gaps(t.pushed))
    candidates_ms = sorted({0, *(-(-gap // 1000) for gap in sorted_gaps)})
    outcomes = [
        (ms, len(t.pushed) - bisect_right(sorted_gaps, ms * 1000))
        for ms in candidates_ms
    ]
    for percent in (50, 30, 25, 20, 10, 1):
        write_budget = len(t.pushed) * percent // 100
        interval, record_count = next(
            (o for o in outcomes if o[1] <= write_budget), (None, None)
        )
        yield {
            "budget_percent": percent,
            "allowed_records": write_budget,
            "interval_ms": interval,
            "records": record_count,
        }


def fit_gap_mixture(t):
    x = np.log([gap / SECOND for _, gap in gaps(t.pushed) if gap > 0])[:, None]
    if not len(x):
        return
    weight = np.full(2, 0.5)
    mean = np.array([0, math.log(3600)])
    variance = np.full(2, 4.0)
    for _ in range(20):
        density = (
            weight * np.exp(-((x - mean) ** 2) / (2 * variance)) / np.sqrt(variance)
        )
        responsibilities = density / density.sum(axis=1, keepdims=True)
        soft_counts = responsibilities.sum(axis=0)
        weight = soft_counts / len(x)
        mean = (responsibilities * x).sum(axis=0) / soft_counts
        variance = np.maximum(
            (responsibilities * (x - mean) ** 2).sum(axis=0) / soft_counts, 1e-4
        )
    for i, name in enumerate(("within", "between")):
        yield {
            "component": name,
            "weight": float(weight[i]),
            "typical_gap_seconds": math.exp(mean[i]),
            "sd_log_gap": math.sqrt(variance[i]),
            "gaps": len(x),
        }


def learn_interval_per_id(t):
    for key, rows in group_by(t.pushed, "id").items():
        splits = group_by(rows, lambda row: row["arrived_at"] >= END_OF_TRAINING)
        train_gaps = [gap for _, gap in gaps(splits[False]) if 0 < gap <= 300 * SECOND]
        seconds = (
            math.ceil(percentile(train_gaps, 95) / SECOND)
            if len(train_gaps) >= 10
            else 30
        )
        test_gaps = (
            [NEVER] + [gap for _, gap in gaps(splits[True])] if splits[True] else []
        )
        yield {
            "id": key,
            "training_gaps": len(train_gaps),
            "interval_seconds": seconds,
            "test_events": len(test_gaps),
            "records_default": sum(gap > IDLE for gap in test_gaps),
            "records_learned": sum(gap > seconds * SECOND for gap in test_gaps),
        }
