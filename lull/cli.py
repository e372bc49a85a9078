"""Command-line interface: ``lull run`` for batch input and ``lull serve`` for streaming input."""

from __future__ import annotations

import argparse
import json
import logging
import signal
import threading
from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

from lull.plans.config import RunConfig
from lull.plans.file_runs import run
from lull.plans.live import serve
from lull.session import build_session, is_local
from lull.sources.files import read_event_files, stream_event_lines

log = logging.getLogger(__name__)


def load_config(path: str) -> dict[str, Any]:
    """Load a JSON config file. If it is missing or unreadable, log a warning and use defaults."""
    try:
        raw_config = json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as exc:
        log.warning("Using the default configuration: %s", exc)
        return {}
    return raw_config if isinstance(raw_config, dict) else {}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the chosen command and print its statistics as one line of JSON."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    raw_config = load_config(args.config)
    logging.getLogger("lull").setLevel(
        str(raw_config.get("log_level") or "INFO").upper()
    )
    config = RunConfig.from_mapping(raw_config)
    spark = build_session()
    if args.output is None and not is_local(spark):
        parser.error(
            "on a cluster, --output must name a folder that every executor can reach"
        )
    output_dir = args.output or "output"

    if args.command == "run":
        files = read_event_files(spark, config.input_file)
        stats = run(config, files, output_dir, datetime.now(UTC))
    else:
        stop_event = threading.Event()
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: stop_event.set())
        stats = serve(
            config, stream_event_lines(spark, config.input_file), output_dir, stop_event
        )
    print(json.dumps(asdict(stats)))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lull", description="Conflate bursts of events."
    )
    parser.add_argument(
        "command",
        choices=("run", "serve"),
        help="run: conflate the JSON array files at input_file once; "
        "serve: watch the folder input_file for files with one event per line until terminated",
    )
    parser.add_argument(
        "--config", default="config.json", help="the JSON configuration"
    )
    parser.add_argument(
        "--output", help="the folder for all that is written; locally ./output"
    )
    return parser
