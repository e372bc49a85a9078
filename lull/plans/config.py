"""Run configuration."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from lull.folders import encode_path_segment
from lull.operators.items import DEFAULT_TABLE_NAME
from lull.settings import DEFAULTS, Settings
from lull.sinks.emitters import Emitter, EnvelopeFolder, ItemTable, LogEmitter

DEFAULT_INPUT = "input.json"

ENVELOPE_FOLDER = "envelope_folder"
KEYED_TABLE = "keyed_table"
LOG = "log"

# Maps each configured type to its sink; unknown types fall back to the log sink.
_SINK_BY_TYPE = {
    "dynamodb_simulation": ENVELOPE_FOLDER,
    "file": ENVELOPE_FOLDER,
    "dynamodb": KEYED_TABLE,
}
_EMITTERS = {ENVELOPE_FOLDER: EnvelopeFolder, KEYED_TABLE: ItemTable, LOG: LogEmitter}


@dataclass(frozen=True)
class RunConfig:
    """The input path, conflation settings and sink for a run.

    Attributes:
        input_file: one JSON array file, or a folder of them.
        sink: ``envelope_folder``, ``keyed_table`` or ``log``.
        sink_target: the name of the output within the run's output folder.
    """

    input_file: str = DEFAULT_INPUT
    settings: Settings = DEFAULTS
    sink: str = LOG
    sink_target: str = DEFAULT_TABLE_NAME

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> RunConfig:
        """Build a config from a table row or a JSON document, using defaults for missing values.

        The sink is set either by ``sink_type`` and ``sink_target`` or by a ``downstream`` object
        with ``type`` and, depending on the type, ``table_name`` or ``output_file``.
        """
        downstream = values.get("downstream") or {}
        sink = _SINK_BY_TYPE.get(values.get("sink_type") or downstream.get("type"), LOG)
        downstream_target = downstream.get(
            "table_name" if sink == KEYED_TABLE else "output_file"
        )
        input_file = values.get("input_file")
        return cls(
            input_file=DEFAULT_INPUT if input_file is None else input_file,
            settings=Settings.from_mapping(values),
            sink=sink,
            sink_target=values.get("sink_target")
            or downstream_target
            or DEFAULT_TABLE_NAME,
        )

    def emitter(self, spark: SparkSession, output_dir: str) -> Emitter:
        """Create the configured emitter, which writes to ``<output_dir>/<sink>/<sink_target>``."""
        path = f"{output_dir}/{self.sink}/{encode_path_segment(self.sink_target)}"
        return _EMITTERS[self.sink](spark, path)
