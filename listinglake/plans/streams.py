"""Run streaming jobs by name, reading from either the topic or Silver."""

from listinglake.plans.settings import RunSettings, log
from listinglake.sources.topics import Topic
from listinglake.streaming import landing, scoring, upserts
from listinglake.streaming.runner import StreamRunResult, StreamLimits
from listinglake.warehouse import Warehouse

TOPIC_STREAMS = ("silver", "monitor", "alerts", "estimates")
SILVER_STREAMS = ("best-rows", "market", "trends")
STREAMS = (*TOPIC_STREAMS, *SILVER_STREAMS)


def run_stream(
    name: str, warehouse: Warehouse, settings: RunSettings, topic: Topic | None = None
) -> StreamRunResult:
    """Run the named streaming job on the data that has arrived since its last run."""
    if name not in STREAMS:
        raise ValueError(f"Unknown stream {name!r}; choose from {', '.join(STREAMS)}")
    if name in TOPIC_STREAMS and topic is None:
        raise ValueError(f"The stream {name!r} needs a topic")
    if name == "estimates" and not settings.model_path:
        raise ValueError("The stream 'estimates' needs the path of a saved model")
    job, *job_args = {
        "silver": (landing.load_bronze_and_silver, settings.run_ts),
        "monitor": (landing.monitor_ingest,),
        "alerts": (scoring.alert_on_arrival, settings.run_ts),
        "estimates": (scoring.estimate_on_arrival, settings.model_path),
        "best-rows": (upserts.keep_best_rows_current,),
        "market": (upserts.keep_market_current, settings.run_ts),
        "trends": (upserts.keep_trends_current, settings.run_ts),
    }[name]
    options = {"limits": StreamLimits(seconds=settings.drain_seconds)}
    if name in SILVER_STREAMS:
        options["generation"] = warehouse.silver.generation
        source = warehouse.silver.stream(options["generation"])
    else:
        source = topic.stream()
    result = job(source, warehouse, *job_args, **options)
    if not result.caught_up:
        log.warning(
            "The stream %s is incomplete: it ran out of time with rows waiting", name
        )
    return result
