"""How fast a stream runs, measured from the progress it reports for each micro-batch."""

from __future__ import annotations

import threading
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryListener


@dataclass
class Progress:
    """Rows read and milliseconds spent per micro-batch that read any."""

    rows: dict[int, int] = field(default_factory=dict)
    millis: dict[int, int] = field(default_factory=dict)

    @property
    def n_records(self) -> int:
        return sum(self.rows.values())

    @property
    def seconds(self) -> float:
        return sum(self.millis.values()) / 1000


class _Recorder(StreamingQueryListener):
    def __init__(self) -> None:
        self.queries: dict[str, Progress] = {}
        self.ended: dict[str, threading.Event] = {}

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        batch = event.progress
        if batch.numInputRows:
            seen = self.queries.setdefault(str(batch.runId), Progress())
            seen.rows[batch.batchId] = batch.numInputRows
            seen.millis[batch.batchId] = batch.durationMs["triggerExecution"]

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.ended.setdefault(str(event.runId), threading.Event()).set()


class Stopwatch:
    """Records the progress of the streams started within a ``with`` block."""

    def __init__(self, spark: SparkSession) -> None:
        self.streams, self.recorder = spark.streams, _Recorder()

    def __enter__(self) -> Stopwatch:
        self.streams.addListener(self.recorder)
        return self

    def __exit__(self, *error) -> None:
        self.streams.removeListener(self.recorder)

    def finish(self, query: StreamingQuery, patience: float = 60.0) -> Progress:
        """Let ``query`` process all there is, end it, and return its complete progress.

        Progress is reported after the fact; the report that the query ended comes last.
        """
        run = str(query.runId)
        if query.isActive:
            query.processAllAvailable()
            query.stop()
        query.awaitTermination()
        if not self.recorder.ended.setdefault(run, threading.Event()).wait(patience):
            raise TimeoutError("the stream ended without reporting it")
        return self.recorder.queries.get(run, Progress())
