"""Writes small gzip CSV shard files for tests, in the layout the readers expect."""

from __future__ import annotations

import csv
import gzip
import math
import os


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else repr(v)
    if hasattr(v, "strftime"):
        return v.strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z"
    return str(v)


def write_shard(root: str, name: str, shard: int, header: list[str], rows: list[tuple], mtime: int | None = None) -> str:
    folder = os.path.join(root, name)
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{name}_{shard}.csv.gz")
    with gzip.open(path, "wt", encoding="utf-8", newline="") as f:
        w = csv.writer(f, quoting=csv.QUOTE_NOTNULL, lineterminator="\n")
        w.writerow(header)
        for r in rows:
            w.writerow([_text(v) for v in r])
    if mtime is not None:
        os.utime(path, (mtime, mtime))
    return path
