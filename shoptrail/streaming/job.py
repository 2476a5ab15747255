"""Base class for streaming jobs: working directory, triggers and query lifecycle."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptrail.session import SHUFFLE_SETTING, overridden, get_shuffle_partitions
from shoptrail.sources.scratch import make_scratch_path
from shoptrail.sources.warehouse import Warehouse

Trigger = Mapping[str, str | bool]

EVERY_TWO_SECONDS: Trigger = {"processingTime": "2 seconds"}
CONTINUOUS_MICRO_BATCHES: Trigger = {"processingTime": "0 seconds"}
AVAILABLE_NOW: Trigger = {"availableNow": True}


class StreamJob(ABC):
    """A streaming job that stores its checkpoints and tables under `work_dir`.

    Reusing a previous job's `work_dir` resumes from its checkpoints. If `work_dir` is omitted, the
    job starts with empty state in the cluster's shared folder.
    """

    def __init__(self, spark: SparkSession, work_dir: str | None = None) -> None:
        self.spark = spark
        self.work_dir = work_dir or make_scratch_path(spark, type(self).__name__)

    @abstractmethod
    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by name, without starting them."""

    def create_views(self, warehouse: Warehouse) -> None:
        """Create views over any tables that the job exposes to downstream consumers."""

    def folder(self, name: str) -> str:
        """Return the path of a subdirectory of `work_dir`."""
        return f"{self.work_dir}/{name}"

    @contextmanager
    def running(
        self, *streams: DataFrame, trigger: Trigger = EVERY_TWO_SECONDS
    ) -> Iterator[list[StreamingQuery]]:
        """Start and yield the job's queries, stopping them when the context exits."""
        with ExitStack() as stack:
            queries = []
            for name, writer in self.writers(*streams).items():
                queries.append(self._start(name, writer.trigger(**trigger)))
                stack.callback(queries[-1].stop)
            yield queries

    @contextmanager
    def kept_running(self, *streams: DataFrame) -> Iterator[Callable[[], None]]:
        """Run micro-batches back to back until the context exits.

        Yields a function that blocks until all available input has been processed.
        """
        with self.running(*streams, trigger=CONTINUOUS_MICRO_BATCHES) as queries:

            def process_all_available() -> None:
                for query in queries:
                    query.processAllAvailable()

            yield process_all_available

    def catch_up(self, *streams: DataFrame) -> None:
        """Process everything that has arrived since the last run, then stop."""
        with self.running(*streams, trigger=AVAILABLE_NOW) as queries:
            for query in queries:
                query.awaitTermination()

    def run_forever(
        self, *streams: DataFrame, trigger: Trigger = EVERY_TWO_SECONDS
    ) -> None:
        """Run until one of the queries is stopped or fails."""
        with self.running(*streams, trigger=trigger) as queries:
            while not any(query.awaitTermination(1) for query in queries):
                continue

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        # The number of state partitions is fixed when a query first starts.
        with overridden(
            self.spark, {SHUFFLE_SETTING: str(get_shuffle_partitions(self.spark))}
        ):
            return writer.start(checkpointLocation=self.folder(f"checkpoints/{name}"))
