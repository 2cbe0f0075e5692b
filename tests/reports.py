"""Helpers for inspecting job output without Spark."""

import json
from pathlib import Path

from tillhouse.sources.lake import REPORTS, Lake


def local_path(uri: str) -> Path:
    """Convert a test lake's `file:` URI to a local path."""
    return Path(uri.removeprefix("file:"))


def read_report(lake: Lake, name: str) -> dict:
    """Read a report stored as a single JSON document."""
    part_files = local_path(lake.path(REPORTS, f"{name}.json")).glob("part-*")
    return json.loads(
        "".join(part_file.read_text(encoding="utf-8") for part_file in part_files)
    )
