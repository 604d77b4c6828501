"""Recovery drill: interrupt a load mid-write to test crash recovery.

Run it on a copy of the warehouse when migrating to new storage or a different output committer.
"""

from __future__ import annotations

import contextlib
import logging
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.jobs.load import load_pending_runs
from marketbars.sources.fact_table import FactTable
from marketbars.sources.table import SUCCESS_MARKER_KEY, TableWrite
from marketbars.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def simulate_interrupted_load(warehouse: Warehouse) -> None:
    """Load the pending runs, but abort during the first write that has more than one row.

    This leaves the same state as an application crash during file commit: a directory with some
    of the run's rows and no success marker.
    """
    with contextlib.suppress(_SimulatedCrash):
        load_pending_runs(_CrashingWarehouse(warehouse.spark, warehouse.root))


class _SimulatedCrash(Exception):
    pass


class _CrashingFactTable(FactTable):
    def _write(self, df: DataFrame, write: TableWrite) -> TableWrite:
        min_id, max_id = df.agg(F.min("price_id"), F.max("price_id")).first()
        if min_id == max_id:
            return super()._write(df, write)
        partial_output = df.filter(F.col("price_id") <= (min_id + max_id) // 2)
        self._writer(partial_output).option(SUCCESS_MARKER_KEY, "false").save(
            self.path_of(write)
        )
        log.warning("stopped on purpose while writing %s", self.path_of(write))
        raise _SimulatedCrash


class _CrashingWarehouse(Warehouse):
    @cached_property
    def facts(self) -> FactTable:
        return _CrashingFactTable(self.spark, self.root, self._period)
