"""Reference implementations of the validation, conflation and storage jobs, named after each job."""

from collections import Counter
from operator import itemgetter

from tests.brute_force import parsing
from tests.brute_force.parsing import (
    NOT_JSON,
    SECOND,
    STORED_TIMESTAMP_PATTERN,
    format_iso,
    judge,
    loads,
    parse_time_if_matches,
)
from tests.brute_force.timers import (
    HOUR,
    IDLE,
    LIMIT,
    MINUTE,
    NEVER,
    RESTART,
    STOP,
    TOLERANCE,
    to_utc_date,
    floor_timestamp,
    group_by,
    sort_by_clock,
    percentile,
    simulate_timers,
    setting,
    valid,
)

ERRORS = {
    "not_object": "Event data must be a dictionary",
    "missing_id": "Event data missing required field: 'id'",
    "missing_timestamp": "Event data missing required field: 'timestamp'",
    "missing_payload": "Event data missing required field: 'payload'",
    "empty_id": "Event ID cannot be empty",
    "bad_timestamp": "Invalid timestamp format",
    "bad_payload": "Event payload must be a dictionary",
}
RECORD_DEDUP_KEY = itemgetter(
    "id",
    "first_event_timestamp",
    "last_event_timestamp",
    "event_count",
    "final_payload",
)


def _records(rows, clock, **options):
    return [group.record() for group in simulate_timers(rows, clock, **options)]


def _drain_at_stop(records):
    drain_fields = {"conflation_timestamp": STOP, "emit_reason": "drain"}
    return [
        r | drain_fields if r["conflation_timestamp"] > STOP else r for r in records
    ]


def _upsert_items(t, puts, *source):
    items = {item["id"]: item | dict.fromkeys(source) for item in t["stored_items"]}
    return list((items | {put["id"]: put for put in puts}).values())


def validate_feed(t):
    return t.messages


def ingest_event_files(t):
    return t.elements


def parse_event_timestamps(t):
    for message in t.messages:
        body = loads(message["body"])
        if isinstance(body, dict) and "timestamp" in body:
            status, event_ts = parsing.parse_time(body["timestamp"])
            yield message | {"status": status, "event_ts": event_ts}


def feed_dead_letters(t):
    for message in t.messages:
        if message["outcome"] != "valid":
            body = loads(message["body"])
            raw_id = body.get("id") if isinstance(body, dict) else None
            is_loggable = isinstance(raw_id, str) or (
                type(raw_id) is int and raw_id != 0
            )
            yield message | {
                "event_data": message["body"],
                "error": "Failed to process event data: " + ERRORS[message["outcome"]],
                "logged_id": str(raw_id) if is_loggable else "unknown",
                "failed_at": message["received_at"],
            }


def redrive_dead_letters(t):
    for message in t.messages:
        if message["outcome"] != "valid":
            revalidated = judge(parsing.repair_event(loads(message["body"])))
            outcomes = {
                "outcome_before": message["outcome"],
                "outcome_after": revalidated["outcome"],
            }
            yield message | revalidated | outcomes


def ingest_summary(t):
    for day, daily_messages in group_by(
        t.messages, lambda m: to_utc_date(m["received_at"])
    ).items():
        for outcome, messages in group_by(daily_messages, "outcome").items():
            yield {
                "received_day": day,
                "outcome": outcome,
                "messages": len(messages),
                "share": len(messages) / len(daily_messages),
                "first_received_at": min(m["received_at"] for m in messages),
                "last_received_at": max(m["received_at"] for m in messages),
            }


def input_file_audit(t):
    elements_by_file = group_by(t.elements, "file_id")
    first_file_by_text = {}
    for file in sorted(t["input_files"], key=itemgetter("landed_at", "file_id")):
        text = file["file_text"]
        elements = elements_by_file[file["file_id"]]
        root, events = loads(text), valid(elements)
        error_status = "invalid_json" if root is NOT_JSON else "not_a_list"
        yield {
            "file_id": file["file_id"],
            "status": (
                "missing"
                if text is None
                else "ok" if isinstance(root, list) else error_status
            ),
            "successful": len(events),
            "failed": len(elements) - len(events),
            "unique_ids": len(group_by(events, "id")),
            "earliest_event": min((e["event_ts"] for e in events), default=None),
            "latest_event": max((e["event_ts"] for e in events), default=None),
            "copy_of": first_file_by_text.get(text) if elements else None,
        }
        first_file_by_text.setdefault(text, file["file_id"])


def id_spelling_collisions(t):
    for key, messages in group_by(valid(t.messages), "id").items():
        raw_ids = [loads(m["body"])["id"] for m in messages]
        if len(spellings := set(map(repr, raw_ids))) > 1:
            yield {
                "id": key,
                "spellings": len(spellings),
                "messages": len(raw_ids),
                "padded_messages": sum(
                    isinstance(raw, str) and raw != key for raw in raw_ids
                ),
                "non_string_messages": sum(not isinstance(raw, str) for raw in raw_ids),
            }


def file_run_to_put_item_log(t):
    group_key = itemgetter("file_id", "id")
    for group in simulate_timers(
        valid(t.elements), "event_ts", NEVER, LIMIT, group_key
    ):
        last = group.last
        group.emitted_at = last["landed_at"] + (IDLE if group.reason == "idle" else 0)
        yield group.texts(
            file_id=last["file_id"], final_pos=last["pos"], at=last["landed_at"]
        )


def file_run_to_keyed_table(t):
    puts = sorted(
        file_run_to_put_item_log(t), key=itemgetter("at", "file_id", "record_no")
    )
    return _upsert_items(t, puts, "file_id", "final_pos")


def configured_runs(t):
    envelope_sinks = dict.fromkeys(("file", "dynamodb_simulation"), "envelope_folder")
    for config in t["run_configs"]:
        input_path = (
            "input.json" if config["input_file"] is None else config["input_file"]
        )
        files, elements = (
            [row for row in rows if f"{row['file_path']}/".startswith(f"{input_path}/")]
            for rows in (t["input_files"], t.elements)
        )
        events = valid(elements)
        groups = simulate_timers(
            events, "event_ts", NEVER, setting(config, "max_events_per_id", LIMIT)
        )
        tolerance = setting(config, "clock_skew_tolerance", 300) * SECOND
        yield config | {
            "sink": {**envelope_sinks, "dynamodb": "keyed_table"}.get(
                config["sink_type"], "log"
            ),
            "files": len(files),
            "total_events_processed": len(events),
            "malformed_events": len(elements) - len(events),
            "unique_ids": len(group_by(events, "id")),
            "records_written": len(groups),
            "clock_skew_events": sum(len(group.skewed(tolerance)) for group in groups),
        }


def conflate_event_time(t):
    return _records(t.pushed, "event_ts")


def conflate_arrival_time(t):
    return [
        g.record(opened_at=g.first["arrived_at"])
        for g in simulate_timers(t.pushed, "arrived_at")
    ]


def conflate_replay(t):
    return _records(t.pushed, "event_ts", idle=NEVER)


def conflate_replay_arrival(t):
    return _records(t.pushed, "arrived_at", idle=NEVER)


def conflate_typed_table(t):
    events = [
        {
            "id": str(row["user_id"]),
            "event_ts": row["ts"],
            "payload": row["props"],
            "seq": (
                row["event_id"],
                row["props"] is not None,
                (row["props"] or "").encode(),
            ),
        }
        for row in t["events"]
        if None not in (row["user_id"], row["ts"])
    ]
    return _records(events, "event_ts", idle=6 * HOUR)


def conflate_capped(t):
    for limit in (LIMIT, 100):
        for group in simulate_timers(t.pushed, "event_ts", limit=limit):
            yield group.record(max_events=limit)


def conflate_drop_late(t):
    on_time = [
        row for row in t.pushed if row["arrived_at"] - row["event_ts"] <= TOLERANCE
    ]
    return _records(on_time, "event_ts")


def conflate_deduplicated(t):
    duplicate_groups = group_by(
        t.pushed, itemgetter("id", "event_ts", "payload")
    ).values()
    deduplicated = [
        min(rows, key=itemgetter("seq")) | {"copies": len(rows) - 1}
        for rows in duplicate_groups
    ]
    for group in simulate_timers(deduplicated, "event_ts"):
        yield group.record(duplicates_removed=sum(row["copies"] for row in group.rows))


def conflate_by_id_and_action(t):
    rows = [row | {"action": parsing.action_of(row) or ""} for row in t.pushed]
    for group in simulate_timers(rows, "event_ts", key=itemgetter("id", "action")):
        yield group.record(action=group.first["action"])


def conflate_all_sources(t):
    sources = {"file": valid(t.elements), "feed": valid(t.messages), "push": t.pushed}
    all_events = [
        row | {"source": name, "seq": (rank, row["seq"])}
        for rank, (name, rows) in enumerate(sources.items())
        for row in rows
    ]
    for group in simulate_timers(all_events, "event_ts"):
        counts = Counter(row["source"] for row in group.rows)
        source_counts = {f"{name}_events": counts[name] for name in sources}
        yield group.record(final_source=group.last["source"], **source_counts)


def feed_backfill(t):
    return _records(valid(t.messages), "event_ts")


def _pending(t, clock):
    for record in _records([row for row in t.pushed if row[clock] <= STOP], clock):
        if (due_at := record["conflation_timestamp"]) > STOP:
            yield record | {
                "timer_due": due_at,
                "pending_events": record["total_events"],
            }


def active_ids_as_of(t):
    return _pending(t, "event_ts")


def stream_pending_state(t):
    return _pending(t, "arrived_at")


def drain_as_of(t):
    return _drain_at_stop(
        _records([row for row in t.pushed if row["event_ts"] <= STOP], "event_ts")
    )


def event_lineage(t):
    for group in simulate_timers(t.pushed, "event_ts"):
        record = group.record(final_seq=group.last["seq"])
        for pos, row in enumerate(group.rows, 1):
            yield record | row | {"pos": pos, "is_final": pos == len(group.rows)}


def incremental_daily_conflation(t):
    for group in simulate_timers(t.pushed, "arrived_at"):
        day = to_utc_date(group.emitted_at)
        yield group.record(
            run_day=day, carried_over=to_utc_date(group.first["arrived_at"]) < day
        )


def late_event_corrections(t):
    def index_emitted_records(rows):
        records = (
            r for r in _records(rows, "event_ts") if r["conflation_timestamp"] <= STOP
        )
        return {(r["id"], r["first_event_timestamp"]): r for r in records}

    old = index_emitted_records(row for row in t.pushed if row["arrived_at"] <= STOP)
    new = index_emitted_records(t.pushed)
    for key in old | new:
        before, after = old.get(key, {}), new.get(key, {})
        if before.get("total_events") != after.get("total_events"):
            yield {
                "id": key[0],
                "first_event_timestamp": key[1],
                "change_type": (
                    "update" if before and after else "insert" if after else "delete"
                ),
                "old_total_events": before.get("total_events"),
                "new_total_events": after.get("total_events"),
                "last_event_timestamp": after.get("last_event_timestamp"),
                "final_payload": after.get("final_payload"),
            }


def resume_from_pending_state(t):
    state_by_id = {}
    for entry in sorted(t["pending_state"], key=itemgetter("saved_at", "state_no")):
        state_by_id[entry["id"]] = entry | {
            "total_events": entry["event_count"],
            "final_payload": entry["payload"],
            "conflation_timestamp": max(entry["timer_due"] or RESTART, RESTART),
            "origin": "restored",
        }
    for group in simulate_timers(t.pushed, "arrived_at"):
        entry = state_by_id.get(group.first["id"]) if group.record_no == 1 else None
        if entry and group.first["arrived_at"] <= entry["conflation_timestamp"]:
            del state_by_id[entry["id"]]
            yield group.record(
                origin="continued",
                first_event_timestamp=entry["first_event_timestamp"],
                total_events=entry["event_count"] + len(group.rows),
            )
        else:
            yield group.record(origin="new")
    yield from state_by_id.values()


def overwrite_put_item_output(t):
    return [group.texts() for group in simulate_timers(t.pushed, "event_ts")]


def upsert_change_feed(t):
    items = {item["id"]: item for item in t["stored_items"]}
    for group in simulate_timers(t.pushed, "arrived_at"):
        put = group.texts(put_no=group.record_no)
        old_item, items[put["id"]] = items.get(put["id"], {}), put
        old_image = {f"old_{name}": old_item.get(name) for name in put}
        yield put | old_image | {"change_type": "replace" if old_item else "insert"}


def decode_put_item_log(t):
    return map(parsing.decode, t["put_item_log"])


def compact_put_item_log(t):
    for entries in group_by(t.entries, "id").values():
        yield max(entries, key=itemgetter("entry_no")) | {"puts": len(entries)}


def merge_log_into_keyed_table(t):
    items = {
        item["id"]: item | {"merge_action": "untouched"} for item in t["stored_items"]
    }
    for key, entries in group_by(t.entries, "id").items():
        entry = max(entries, key=itemgetter("last_event_timestamp", "entry_no"))
        stored_ts = parse_time_if_matches(
            items.get(key, {}).get("last_event_timestamp"), STORED_TIMESTAMP_PATTERN
        )
        if stored_ts is not None and stored_ts >= entry["last_event_timestamp"]:
            items[key]["merge_action"] = "kept"
            continue
        items[key] = {
            "id": key,
            "merge_action": "updated" if key in items else "inserted",
            "last_event_timestamp": format_iso(entry["last_event_timestamp"]),
            "total_events": str(entry["event_count"]),
            "conflation_timestamp": format_iso(entry["conflation_timestamp"]),
            "payload": entry["final_payload"],
        }
    return items.values()


def item_version_history(t):
    for entries in group_by(t.entries, "id").values():
        versions = sorted(entries, key=itemgetter("conflation_timestamp", "entry_no"))
        start_times = [v["conflation_timestamp"] for v in versions] + [None]
        max_event_ts = -NEVER
        for version_no, version in enumerate(versions, 1):
            yield version | {
                "version_no": version_no,
                "valid_from": start_times[version_no - 1],
                "valid_to": start_times[version_no],
                "went_back": version["last_event_timestamp"] < max_event_ts,
            }
            max_event_ts = max(max_event_ts, version["last_event_timestamp"])


def repeated_emissions(t):
    for duplicates in group_by(t.entries, RECORD_DEDUP_KEY).values():
        if len(duplicates) > 1:
            yield duplicates[0] | {
                "first_entry_no": min(entry["entry_no"] for entry in duplicates),
                "last_entry_no": max(entry["entry_no"] for entry in duplicates),
                "copies": len(duplicates),
                "runs": len(group_by(duplicates, "conflation_timestamp")),
                "overcounted_events": duplicates[0]["event_count"]
                * (len(duplicates) - 1),
            }


def reconflate_logged_records(t):
    def get_time_range(entry):
        return sorted((entry["first_event_timestamp"], entry["last_event_timestamp"]))

    duplicate_groups = group_by(t.entries, RECORD_DEDUP_KEY).values()
    deduplicated = [
        min(duplicates, key=itemgetter("entry_no")) for duplicates in duplicate_groups
    ]
    for key, entries in group_by(deduplicated, "id").items():
        sessions, session_end = [], -NEVER
        for entry in sorted(entries, key=get_time_range):
            if get_time_range(entry)[0] > session_end:
                sessions.append([])
            sessions[-1].append(entry)
            session_end = max(session_end, get_time_range(entry)[1] + IDLE)
        for session in sessions:
            latest = max(
                session, key=lambda entry: (get_time_range(entry)[1], entry["entry_no"])
            )
            yield {
                "id": key,
                "first_event_timestamp": get_time_range(session[0])[0],
                "last_event_timestamp": get_time_range(latest)[1],
                "total_events": sum(entry["event_count"] for entry in session),
                "final_payload": latest["final_payload"],
                "conflation_timestamp": get_time_range(latest)[1] + IDLE,
                "merged_records": len(session),
            }


def emit_write_delay(t):
    delays_by_offset = {}
    for entry in t.entries:
        written_ts = parse_time_if_matches(
            f"{entry['written_local']}+00:00", STORED_TIMESTAMP_PATTERN
        )
        if written_ts is not None:
            quarter_hours, delay = divmod(
                written_ts - entry["conflation_timestamp"], 15 * MINUTE
            )
            delays_by_offset.setdefault(15 * quarter_hours, []).append(delay)
    for offset, values in delays_by_offset.items():
        yield {
            "utc_offset_minutes": offset,
            "entries": len(values),
            "held_entries": sum(value > SECOND for value in values),
            "median_delay_us": percentile(values, 50),
            "max_delay_us": max(values),
        }


def live_push_conflation(t):
    for g in simulate_timers(t.pushed, "arrived_at", limit=LIMIT):
        yield g.record(
            clock_skew_events=len(g.skewed()), out_of_order_events=len(g.overtaken())
        )


def shutdown_and_restart(t):
    for run_no, rows in group_by(
        t.pushed, lambda row: 1 + (row["arrived_at"] > STOP)
    ).items():
        records = [
            g.record(run_no=run_no)
            for g in simulate_timers(rows, "arrived_at", limit=LIMIT)
        ]
        yield from _drain_at_stop(records) if run_no == 1 else records


def crash_recovery(t):
    for g in simulate_timers(t.pushed, "arrived_at", limit=LIMIT):
        yield g.record(
            spans_restart=g.first["arrived_at"] <= STOP < g.last["arrived_at"]
        )


def stream_setting_reload(t):
    changes = sorted(
        t["setting_changes"], key=itemgetter("changed_at", "revision"), reverse=True
    )

    def get_effective_settings(row):
        change = next((c for c in changes if c["changed_at"] <= row["arrived_at"]), {})
        idle = round(setting(change, "conflation_interval", 30) * SECOND)
        return idle, setting(change, "max_events_per_id", LIMIT)

    return _records(t.pushed, "arrived_at", settings_of=get_effective_settings)


def stream_hourly_metrics(t):
    groups = simulate_timers(t.pushed, "arrived_at")
    skipped = [
        row for row in t["object_events"] if None in (row["id"], row["event_ts"])
    ]
    metric_times = {
        "events_processed": [row["arrived_at"] for row in t.pushed],
        "skipped_events": [row["arrived_at"] for row in skipped],
        "conflated_records": [group.emitted_at for group in groups],
        "clock_skew_events": [
            row["arrived_at"] for g in groups for _, row in g.skewed()
        ],
        "out_of_order_events": [
            row["arrived_at"] for g in groups for _, row in g.overtaken()
        ],
    }
    counts = {
        name: Counter(floor_timestamp(ts, HOUR) for ts in times)
        for name, times in metric_times.items()
    }
    for hour in set().union(*counts.values()):
        yield {"hour_start": hour} | {
            name: count[hour] for name, count in counts.items()
        }


def stream_never_idle_alerts(t):
    for group in simulate_timers(t.pushed, "arrived_at"):
        opened_at = group.first["arrived_at"]
        for pos, row in enumerate(group.rows, 1):
            if row["arrived_at"] - opened_at > 300 * SECOND:
                alert = {"alerted_at": row["arrived_at"], "alert_seq": row["seq"]}
                yield group.record(opened_at=opened_at, pending_events=pos, **alert)
                break


def stream_wall_clock_timers(t):
    return conflate_replay_arrival(t)


def feed_service_to_put_item_log(t):
    return [
        group.texts()
        for group in simulate_timers(valid(t.messages), "arrived_at", limit=LIMIT)
    ]


def feed_service_to_keyed_table(t):
    return _upsert_items(t, feed_service_to_put_item_log(t), "final_msg_no")


def stream_drop_redeliveries(t):
    last_seen, deduplicated = {}, []
    for message in sort_by_clock(valid(t.messages), "arrived_at"):
        if (
            message["arrived_at"] - last_seen.get(message["body"], -NEVER)
            > 300 * SECOND
        ):
            deduplicated.append(message)
        last_seen[message["body"]] = message["arrived_at"]
    return _records(deduplicated, "arrived_at")


def stream_validate_split(t):
    for hour, messages in group_by(
        t.messages, lambda m: floor_timestamp(m["received_at"], HOUR)
    ).items():
        errors = Counter(m["outcome"] for m in messages if m["outcome"] != "valid")
        yield {
            "hour_start": hour,
            "successful": len(messages) - errors.total(),
            "failed": errors.total(),
            "top_error": max(sorted(errors), key=errors.get, default=None),
            "alert": errors.total() * 5 > len(messages),
        }


def stream_file_drops(t):
    for group in simulate_timers(valid(t.elements), "event_ts", idle=NEVER):
        file_id, pos = group.last["seq"]
        file_count = len(group_by(group.rows, "file_id"))
        yield group.record(files=file_count, final_file_id=file_id, final_pos=pos)


def stream_event_time_sessions(t):
    within_tolerance = [
        row for row in t.pushed if abs(row["arrived_at"] - row["event_ts"]) <= TOLERANCE
    ]
    return _records(within_tolerance, "event_ts")


def stream_keep_late_events(t):
    for group in simulate_timers(t.pushed, "event_ts"):
        yield group.record(settled_at=max(row["arrived_at"] for row in group.rows))


def stream_emit_retries(t):
    for group in simulate_timers(t.pushed, "arrived_at"):
        payload = group.last["payload"]
        is_deliverable = payload is not None and len(payload.encode()) <= 4096
        yield group.record(status="delivered" if is_deliverable else "refused")
