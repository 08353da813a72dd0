"""Pipeline orchestration: run any subset of the steps in a fixed order.

Steps share state only through tables and each write is atomic, so a failed run can be recovered
by rerunning it.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame

from listinglake.plans import gold, loading, modelling
from listinglake.plans.settings import RunSettings, StepReport, report
from listinglake.sources.topics import Topic
from listinglake.warehouse import Warehouse

STEPS = ("setup", "publish", "bronze", "silver", "gold", "model", "alerts")
ANALYTICS_STEPS = ("silver", "gold", "model", "alerts")


def run_steps(
    warehouse: Warehouse,
    settings: RunSettings,
    steps: Collection[str] = STEPS,
    documents: DataFrame | None = None,
    topic: Topic | None = None,
) -> dict[str, StepReport]:
    """Run the named steps and return their reports. The first error propagates and aborts the run.

    'publish' requires `documents` and `topic`, and 'bronze' requires `topic`.
    """
    if unknown := set(steps) - set(STEPS):
        raise ValueError(
            f"Unknown steps {sorted(unknown)}; choose from {', '.join(STEPS)}"
        )
    if "publish" in steps and documents is None:
        raise ValueError("The step 'publish' needs a document source")
    if {"publish", "bronze"} & set(steps) and topic is None:
        raise ValueError("The steps 'publish' and 'bronze' need a topic")

    def run_setup() -> StepReport:
        warehouse.setup()
        return report("setup", {})

    actions = {
        "setup": run_setup,
        "publish": lambda: loading.publish_documents(
            documents, topic, warehouse, settings
        ),
        "bronze": lambda: loading.drain_topic(topic, warehouse, settings),
        "silver": lambda: loading.append_silver(warehouse, settings),
        "gold": lambda: gold.refresh_gold(warehouse, settings),
        "model": lambda: modelling.retrain(warehouse, settings),
        "alerts": lambda: modelling.detect_anomalies(warehouse, settings),
    }
    return {name: actions[name]() for name in STEPS if name in steps}


def load_and_refresh(
    warehouse: Warehouse,
    settings: RunSettings,
    topic: Topic,
    documents: DataFrame | None = None,
    skip_publishing: bool = False,
) -> dict[str, StepReport]:
    """Run the full pipeline from the document source, or from the topic with `skip_publishing`."""
    steps = [name for name in STEPS if not (skip_publishing and name == "publish")]
    return run_steps(warehouse, settings, steps, documents, topic)


def refresh_analytics(
    warehouse: Warehouse, settings: RunSettings
) -> dict[str, StepReport]:
    """Refresh everything downstream of Bronze. No document source or topic is required."""
    return run_steps(warehouse, settings, ANALYTICS_STEPS)
