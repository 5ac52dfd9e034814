"""Jobs that read the hourly layer several times work it out from the events once."""

import pytest

from wardflow.plans import breaches, jobs, upkeep
from wardflow.plans.layers import Layers


def from_events(df) -> bool:
    return any("adt_events" in file for file in df.inputFiles())


def test_alert_feed_reads_stored_hours(spark, sf_small):
    assert from_events(Layers(spark, sf_small).hourly)
    assert not from_events(breaches.alert_feed(spark, sf_small))


@pytest.mark.parametrize("query, step, hourly", [
    (jobs.sla_monitoring_run, "run_sla_monitor", lambda spark, hours, *rest: hours),
    (jobs.breach_explanation_run, "run_breach_explanations", lambda spark, L, *rest: L.hourly),
    (upkeep.breach_register, "run_breach_explanations", lambda spark, L, *rest: L.hourly),
])
def test_breach_jobs_read_stored_hours(spark, sf_small, monkeypatch, query, step, hourly):
    work, read = getattr(jobs, step), []

    def watched(*args):
        read.append(from_events(hourly(*args)))
        return work(*args)

    monkeypatch.setattr(jobs, step, watched)
    query(spark, sf_small)
    assert read and not any(read)
