"""A fault injection drill that verifies a failed pipeline run recovers when rerun."""

from collections.abc import Callable, Collection

from listinglake.plans.runs import run_steps
from listinglake.plans.settings import RunSettings, StepReport, log
from listinglake.warehouse import Warehouse
from listinglake.warehouse.folders import AppendOnlyFolder
from listinglake.warehouse.schemas import TableSchema
from listinglake.warehouse.table import Table


class SimulatedOutage(OSError):
    """A write failure injected during a recovery drill."""


def run_recovery_drill(
    warehouse: Warehouse,
    settings: RunSettings,
    steps: Collection[str],
    failing: Collection[TableSchema],
) -> dict[str, StepReport]:
    """Run `steps` until a write to a `failing` table raises, then rerun and return the reports.

    The stored tables are the only state shared between the two runs.
    """
    try:
        run_steps(FaultInjectingWarehouse(warehouse, failing), settings, steps)
    except SimulatedOutage as exc:
        log.info("The first attempt failed as planned: %s", exc)
    else:
        raise ValueError(f"The steps {list(steps)} wrote to none of the failing tables")
    return run_steps(warehouse, settings, steps)


class FaultInjectingWarehouse(Warehouse):
    """A warehouse over existing tables where writes to `failing` ones raise `SimulatedOutage`."""

    def __init__(self, warehouse: Warehouse, failing: Collection[TableSchema]):
        super().__init__(
            warehouse.spark, warehouse.root, warehouse.catalog, warehouse.origins
        )
        self._failing = failing

    def table(self, schema: TableSchema) -> Table:
        table = super().table(schema)
        if schema in self._failing:
            table.folder = _FailingFolder(self.spark, table.folder.path)
        return table


class _FailingFolder(AppendOnlyFolder):
    def publish(self, name: str, write: Callable[[str], object]) -> None:
        raise SimulatedOutage(f"cannot write {self / name}")
