"""Capture executed plans and metrics from the Spark event log, including writes and streams."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

# Session config key used to distinguish the plans of concurrent jobs.
LABEL_SETTING = "spark.barflow.tests.label"

_EXPENSIVE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@dataclass
class ExecutionSummary:
    """Physical plans with their session labels, the job count and aggregated task metrics."""

    plans: list[tuple[str | None, dict]] = field(default_factory=list)
    jobs: int = 0
    rows_read: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0
    bytes_written: int = 0
    most_rows_fetched: int = 0

    def add_task(self, metrics: dict) -> None:
        self.rows_read += metrics["Input Metrics"]["Records Read"]
        self.rows_shuffled += metrics["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
        self.bytes_shuffled += metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        self.bytes_written += metrics["Output Metrics"]["Bytes Written"]
        shuffle_rows_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
        self.most_rows_fetched = max(self.most_rows_fetched, shuffle_rows_read)

    def unscalable_steps(self, label: str | None = None) -> list[str]:
        """List cross and nested-loop joins, per-row Python UDFs and single-partition shuffles.

        Single-partition shuffles that directly follow an aggregate or limit are excluded.
        """
        return [
            node["simpleString"]
            for node in self._steps(label)
            if node["nodeName"] in _EXPENSIVE_OPERATORS or _gathers_unreduced_rows(node)
        ]

    def python_steps(self) -> list[str]:
        names = [node["nodeName"] for node in self._steps(None)]
        return [
            name
            for name in names
            if any(keyword in name for keyword in ("Python", "Pandas", "Arrow"))
        ]

    def _steps(self, label: str | None) -> Iterator[dict]:
        stack = [plan for plan_label, plan in self.plans if plan_label == label]
        assert stack, "no plan was executed"
        while stack:
            yield (node := stack.pop())
            stack += node["children"]


@contextmanager
def logged(spark: SparkSession, folder: Path) -> Iterator[ExecutionSummary]:
    """Log Spark events to `folder` within the block and populate the yielded summary on exit."""
    sc, jvm = spark._jsc.sc(), spark._jvm
    conf = sc.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    summary = ExecutionSummary()
    listener.start()
    sc.listenerBus().addToEventLogQueue(listener)
    try:
        yield summary
    finally:
        sc.listenerBus().waitUntilEmpty(120_000)
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open(encoding="utf-8") as log_file:
        for line in log_file:
            event_type = line[: line.find(",")]
            summary.jobs += event_type.endswith('JobStart"')
            if event_type.endswith('SQLExecutionStart"'):
                event = json.loads(line, object_hook=_without_metrics)
                label = event["modifiedConfigs"].get(LABEL_SETTING)
                summary.plans.append((label, event["sparkPlanInfo"]))
            elif event_type.endswith('TaskEnd"') and (
                metrics := json.loads(line).get("Task Metrics")
            ):
                summary.add_task(metrics)


def _without_metrics(part: dict) -> dict:
    return {
        name: value
        for name, value in part.items()
        if name not in ("metrics", "metadata")
    }


def _gathers_unreduced_rows(node: dict) -> bool:
    if not node["simpleString"].startswith("Exchange SinglePartition"):
        return False
    (child,) = node["children"]
    while child["nodeName"].startswith("WholeStageCodegen"):
        (child,) = child["children"]
    return "Aggregate" not in child["nodeName"] and "Limit" not in child["nodeName"]
