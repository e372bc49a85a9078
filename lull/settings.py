"""Conflation settings, with validation and parsing from raw configuration."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, fields
from typing import Any

DEFAULT_INTERVAL = 30.0
DEFAULT_MAX_EVENTS = 10_000
DEFAULT_SKEW_TOLERANCE = 300.0


@dataclass(frozen=True)
class Settings:
    """Settings that control how events are grouped into records.

    Attributes:
        conflation_interval: seconds an id must stay idle before its record is emitted.
        max_events_per_id: maximum number of events per record; ``None`` means no limit.
        clock_skew_tolerance: seconds by which consecutive timestamps of a pending group may differ
            before the later event counts as a clock-skew warning.
    """

    conflation_interval: float = DEFAULT_INTERVAL
    max_events_per_id: int | None = DEFAULT_MAX_EVENTS
    clock_skew_tolerance: float = DEFAULT_SKEW_TOLERANCE

    def __post_init__(self) -> None:
        if not (
            _is_positive(self.conflation_interval)
            and _is_positive(self.clock_skew_tolerance)
        ):
            raise ValueError(
                f"The interval and the tolerance must be positive and finite: {self}"
            )
        limit = self.max_events_per_id
        if limit is not None and not (isinstance(limit, int) and _is_positive(limit)):
            raise ValueError(
                f"max_events_per_id must be a positive integer or None: {limit!r}"
            )

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> Settings:
        """Parse ``config``, using the default for any value that is not a positive finite number."""
        overrides = {
            f.name: config[f.name]
            for f in fields(cls)
            if _is_positive(config.get(f.name))
        }
        if "max_events_per_id" in overrides:
            overrides["max_events_per_id"] = math.ceil(overrides["max_events_per_id"])
        return cls(**overrides)


def _is_positive(value: Any) -> bool:
    return (
        isinstance(value, int | float)
        and not isinstance(value, bool)
        and 0 < value < math.inf
    )


DEFAULTS = Settings()
