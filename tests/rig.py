"""Test harness for running streaming jobs on small landing directories, with simulated stops, restarts and failures."""

from fleetmeter.sinks.warehouse import Warehouse
from fleetmeter.sources.tables import Landing
from fleetmeter.streaming.runtime import StreamOptions
from tests.builders import write_input_tables


class StreamHarness:
    """Manage a landing directory and checkpoint. Each ``run`` restarts the job and processes all available input."""

    def __init__(self, spark, base_dir):
        self.folder = base_dir / "landing"
        self.output = str(base_dir / "output")
        self.landing = Landing(spark, str(self.folder))
        self.options = StreamOptions(
            str(base_dir / "checkpoint"), period_seconds=None, disorder_seconds=0
        )
        self.warehouse = Warehouse.under(spark, str(base_dir / "warehouse"))

    def stream(self, table):
        return self.landing.stream(table)

    def run(self, start_query, **tables):
        write_input_tables(self.folder, **tables)
        query = start_query()
        query.awaitTermination()
        return query


def inject_failure_after(monkeypatch, target, method_name: str) -> None:
    """Patch a method to raise after it completes, simulating a crash before the job commits its progress."""
    original_method = getattr(target, method_name)

    def call_then_raise(*args):
        original_method(*args)
        raise OSError("simulated failure")

    monkeypatch.setattr(target, method_name, call_then_raise)


def simulate_restart(monkeypatch) -> None:
    """Change the run ID so that all data written so far is treated as belonging to a previous run."""
    monkeypatch.setattr("fleetmeter.folders._THIS_RUN", "anotherrun")
