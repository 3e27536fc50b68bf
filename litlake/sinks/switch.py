"""Folders of a table that are replaced whole.

New data is first written in full to a staging folder.  A switch then moves
each old folder to ``_retired`` beside it and the new one to its place.  Names
that begin with an underscore are skipped by every Parquet or text reader, so
a plain read of the table never sees two versions of a folder.

The moves are written down before they start.  If a switch is stopped half-way,
`settle` completes it; the readers and writers of this library call it first.
A table has one writer at a time.  Retired folders can be expired by the
storage's own rules.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

from litlake.storage import list_names, move, path_exists, read_first_line, write_line

PLANS = "_switches"


def staged_folder(place: str) -> str:
    """A new hidden folder inside ``place`` for data that is to replace some of its folders."""
    return f"{place}/_staged/{uuid.uuid4().hex[:12]}"


def replace_folders(spark: SparkSession, place: str, new: dict[str, str], emptied: list[str] | None = None) -> None:
    """Put the folders ``new`` names (place in the table: where it was written) in use, and retire those ``emptied``."""
    if not new and not emptied:
        return
    settle(spark, place)
    number = sum(name.endswith(".json") for name in list_names(spark, f"{place}/{PLANS}")) + 1
    plan = {"version": uuid.uuid4().hex[:12], "new": new, "emptied": emptied or []}
    write_line(spark, f"{place}/{PLANS}/{number:010d}.json", json.dumps(plan, sort_keys=True))
    settle(spark, place)


def settle(spark: SparkSession, place: str) -> None:
    """Complete the last switch in ``place`` if it was stopped half-way."""
    names = sorted(list_names(spark, f"{place}/{PLANS}"))
    plans = [name for name in names if name.endswith(".json")]
    if not plans or plans[-1].replace(".json", ".done") in names:
        return
    plan = json.loads(read_first_line(spark, f"{place}/{PLANS}/{plans[-1]}", "UTF-8"))
    for folder in [*plan["new"], *plan["emptied"]]:
        staged = plan["new"].get(folder)
        if staged and not path_exists(spark, staged):
            continue  # this one had been moved already
        if path_exists(spark, f"{place}/{folder}"):
            move(spark, f"{place}/{folder}", f"{place}/_retired/{plan['version']}/{folder}")
        if staged:
            move(spark, staged, f"{place}/{folder}")
    write_line(spark, f"{place}/{PLANS}/{plans[-1].replace('.json', '.done')}", "done")
