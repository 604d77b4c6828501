"""Roll back the loads since a cutoff timestamp so that their trading days can be reloaded."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import functions as F

from marketbars.operators.keys import id_in
from marketbars.operators.rows import distinct_dates
from marketbars.schemas import FACTS, TableSpec
from marketbars.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REMOVED_FACTS = TableSpec(
    "removed_facts", FACTS.columns, bookkeeping={"source": "string"}
)


def roll_back(warehouse: Warehouse, cutoff: dt.datetime) -> dt.date | None:
    """Move the facts loaded at or after `cutoff` to `removed_facts` and return the new watermark.

    A fact with no load timestamp is removed if its trading day is on or after the cutoff date. The
    archive table is written first, then a single write replaces the affected partitions, so a crash
    in between loses no data. A corrected fact is removed entirely, since its old values are not kept.
    """
    table, (dates, _) = warehouse.facts, warehouse.dimensions()
    dates_since_cutoff = (
        dates.filter(F.col("date") >= cutoff.date()).select("date_id").collect()
    )
    date_fallback = F.isnull("loaded_at") & id_in(
        "date_id", (row.date_id for row in dates_since_cutoff)
    )
    should_remove = F.expr(f"loaded_at >= TIMESTAMP_NTZ '{cutoff}'") | date_fallback

    if affected_partitions := distinct_dates(
        table.read().filter(should_remove), table.period.column
    ):
        facts = table.read(affected_partitions)
        archive_table = warehouse.table(REMOVED_FACTS)
        removed = facts.filter(should_remove).select(*REMOVED_FACTS.stored_columns)
        archive_table.append(removed.subtract(archive_table.read()), "rollback")
        table.rewrite(
            facts.filter(~should_remove.eqNullSafe(True)),
            "rollback",
            affected_partitions,
        )
    watermark = table.marks(dates).last_date
    log.info(
        "rolled back to %s in %d partitions; the mark is %s",
        cutoff,
        len(affected_partitions),
        watermark,
    )
    return watermark
