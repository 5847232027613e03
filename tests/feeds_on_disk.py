"""Staging a feed table as a folder of part files, as a landing folder receives them."""

from __future__ import annotations

import os

import pyarrow.parquet as pq


def stage_parts(
    tables: str, name: str, target: str, parts: int, upto: int | None = None, arrival_sorted: bool = True
) -> str:
    """Copy ``name`` into ``target/<name>.parquet/`` as ``parts`` files.

    Rows are put in arrival order ``(received_at, line_id)`` first, as a
    landing folder receives them (or kept in file order when
    ``arrival_sorted`` is false).  Only the first ``upto`` parts are written
    (all by default); calling again with a larger ``upto`` adds the next
    parts, as new files landing.  Modification times increase with the part
    number.
    """
    table = pq.read_table(os.path.join(tables, f"{name}.parquet"))
    if arrival_sorted:
        table = table.sort_by([("received_at", "ascending"), ("line_id", "ascending")])
    folder = os.path.join(target, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    for i in range(parts if upto is None else upto):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        if os.path.exists(path):
            continue
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return target
