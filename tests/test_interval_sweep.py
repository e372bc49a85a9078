"""Test that the interval sweep partitions by id and day without splitting bursts at midnight."""

import random
import re
from itertools import accumulate

import pytest

from lull.analysis.tuning import sweep_intervals
from tests.support import START, make_events_df, collect_tuples

DAY = 86_400
SECONDS_TO_MIDNIGHT = DAY - START.hour * 3_600 - START.minute * 60
INTERVALS = (1, 5, 60, 3_600, 3 * DAY)


def bursts(times, interval):
    groups = []
    for time in sorted(times):
        if not groups or time - groups[-1][-1] > interval:
            groups.append([])
        groups[-1].append(time)
    return groups


def test_bursts_are_merged_across_days(spark):
    gaps = random.Random(3).choices([0, 0.5, 1, 5, 6, 60, 3_600, 3_601, 2 * DAY], k=400)
    times_by_id = {
        "never idle": [SECONDS_TO_MIDNIGHT + 3_600 * hour for hour in range(-30, 60)],
        "up to midnight": [SECONDS_TO_MIDNIGHT - 5, SECONDS_TO_MIDNIGHT],
        "just too far": [
            SECONDS_TO_MIDNIGHT - 0.5,
            SECONDS_TO_MIDNIGHT + 5,
            SECONDS_TO_MIDNIGHT + 5,
        ],
        "days apart": [0, 3 * DAY, 6 * DAY + 1],
        "irregular": list(accumulate(gaps)),
    }
    events = [(key, time) for key in times_by_id for time in times_by_id[key]]
    expected = []
    for interval in INTERVALS:
        all_bursts = [
            burst for times in times_by_id.values() for burst in bursts(times, interval)
        ]
        sizes = [*map(len, all_bursts)]
        max_span = max(burst[-1] - burst[0] for burst in all_bursts)
        reduction_ratio = pytest.approx(1 - len(all_bursts) / len(events))
        expected.append(
            (
                interval,
                len(all_bursts),
                sizes.count(1),
                max(sizes),
                max_span * 10**6,
                reduction_ratio,
            )
        )
    assert (
        collect_tuples(sweep_intervals(make_events_df(spark, *events), INTERVALS))
        == expected
    )


def test_shuffles_by_id_and_day_never_by_id_alone(spark, capsys):
    sweep_intervals(make_events_df(spark, ("a", 0), ("a", DAY)), INTERVALS).explain()
    shuffles = re.findall(r"hashpartitioning\(([^)]*)\)", capsys.readouterr().out)
    partition_keys = [set(re.findall(r"(\w+)#", shuffle)) for shuffle in shuffles]
    assert {"id", "day"} in partition_keys and {"id"} not in partition_keys
