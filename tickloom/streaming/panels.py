"""Incrementally maintained tables of the latest N rows for a dashboard.

A dashboard refreshes every few seconds and cannot scan the full history each time. A table's latest rows
are always among the latest rows of its batches, so each new row only needs to be processed once.
"""

import json
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.serving import newest_events, newest_revisions
from tickloom.schemas import (
    ALERT_SCHEMA,
    LONG,
    METRIC_SCHEMA,
    TICK_SCHEMA,
    build_schema,
)
from tickloom.sources.answers import Depths, TableAnswers
from tickloom.sources.folders import Folder
from tickloom.sources.versioned import LoadId, VersionedTable
from tickloom.streaming.runner import Output


class DashboardPanels:
    """Serving tables for the latest ticks, the latest alerts, and each symbol's latest metric revisions.

    Args:
        depths: The number of rows to retain. These limits are persisted when the tables are first populated and
            cannot change afterwards, because evicted rows are not restored.
    """

    def __init__(self, spark: SparkSession, path: str, depths: Depths | None = None):
        self._folder = Folder(spark, path)
        self._ticks = VersionedTable(
            spark, f"{path}/ticks", build_schema(TICK_SCHEMA, id=LONG)
        )
        self._metrics = VersionedTable(
            spark, f"{path}/metrics", build_schema(METRIC_SCHEMA, id=LONG)
        )
        self._alerts = VersionedTable(
            spark, f"{path}/alerts", build_schema(ALERT_SCHEMA, id=LONG)
        )
        settings_dir = self._folder / "settings"
        saved_depths = (
            Depths(**json.loads(settings_dir.read_note("depths.json")))
            if settings_dir.exists()
            else None
        )
        self.depths = saved_depths or depths or Depths()
        if depths not in (None, self.depths):
            raise ValueError(
                f"The panels at {path} were made with {self.depths}. Choose another folder."
            )
        if min(self.depths) < 1:
            raise ValueError("Every depth must be at least 1.")

    def outputs(
        self, ticks: DataFrame, revisions: DataFrame, alerts: DataFrame
    ) -> list[Output]:
        """Return the outputs that update the panels from the tick, revision and alert streams."""
        if not (settings_dir := self._folder / "settings").exists():
            with self._folder.draft() as staging_dir:
                staging_dir.write_note("depths.json", json.dumps(self.depths._asdict()))
                staging_dir.publish_as(settings_dir)
        return [
            _latest_rows_output(
                "panel_ticks",
                ticks,
                self._ticks,
                partial(newest_events, limit=self.depths.ticks),
            ),
            _latest_rows_output(
                "panel_metrics",
                revisions,
                self._metrics,
                partial(newest_revisions, limit=self.depths.revisions),
            ),
            _latest_rows_output(
                "panel_alerts",
                alerts,
                self._alerts,
                partial(newest_events, limit=self.depths.alerts),
            ),
        ]

    def serving_tables(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the retained ticks, metrics and alerts."""
        return self._ticks.read(), self._metrics.read(), self._alerts.read()

    def answers(self) -> TableAnswers:
        """Return a query interface whose results match the full tables. Limits above ``depths`` are rejected."""
        return TableAnswers(*self.serving_tables(), self.depths)


def _latest_rows_output(
    name: str,
    df: DataFrame,
    table: VersionedTable,
    get_latest: Callable[[DataFrame], DataFrame],
) -> Output:
    columns = table.schema.names

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        latest = get_latest(batch).select(*columns)
        table.merge(
            latest,
            lambda existing, updates: get_latest(existing.unionByName(updates)),
            LoadId(name, batch_id),
        )

    return Output(name, df.select(*columns), write_batch, [table], single_pass=True)
