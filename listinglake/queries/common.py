"""Shared run settings for jobs that read an export."""

from datetime import datetime

from listinglake.plans.settings import RunSettings

RUN_TIME = datetime(2026, 1, 1)
SETTINGS = RunSettings(run_ts=RUN_TIME)
