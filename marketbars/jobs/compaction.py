"""Compact the small files produced by daily loads and streams."""

from __future__ import annotations

import datetime as dt
import logging
from collections import Counter

from marketbars.sources.table import Table

log = logging.getLogger(__name__)


def compact_table(table: Table, max_writes: int = 1) -> set[dt.date | None]:
    """Rewrite and return the partitions that contain rows from more than `max_writes` writes.

    The data is unchanged. Each file of a sorted table then covers one sort key range, so that, for
    example, a company's history is read from one file per partition instead of one per load.
    """
    spec = table.spec
    write_counts = Counter(part.partition for part in table.parts())
    fragmented = {
        partition for partition, count in write_counts.items() if count > max_writes
    }
    if fragmented:
        df = table.read(fragmented)
        if spec.sort_by:
            compacted = df.repartitionByRange(*spec.partition_columns, *spec.sort_by)
        else:
            compacted = df.hint("rebalance", *spec.partition_columns)
        table.rewrite(compacted, "compaction")
        log.info(
            "compacted %d of %d partitions of %s",
            len(fragmented),
            len(write_counts),
            spec.name,
        )
    return fragmented
