"""Test helpers for feeding a streaming job one batch at a time."""

from contextlib import contextmanager
from pathlib import Path

from shoptrail.sources.topics import FolderTopic


def feed_with_restarts(job, batches):
    """Run a job once per input batch, as a scheduler would, resuming from its checkpoint."""
    input_dir = job.folder("inbox")
    for batch_df in batches:
        batch_df.write.mode("append").parquet(input_dir)
        job.catch_up(job.spark.readStream.schema(batch_df.schema).parquet(input_dir))


@contextmanager
def live_feed(job):
    """Keep a job running and yield a function that publishes messages and awaits processing."""
    topic = FolderTopic(job.spark, job.folder("topic"))
    with job.kept_running(topic.subscribe(job.work_dir)) as process_available:

        def feed(messages_df):
            topic.deliver(messages_df)
            process_available()

        yield feed


def delete_last_commits(work_dir):
    """Delete each checkpoint's latest commit to simulate a crash between batch write and commit."""
    for commits_dir in Path(work_dir).glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
