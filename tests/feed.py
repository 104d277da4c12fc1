"""Test harness for feeding streaming jobs incrementally."""

import os
from pathlib import Path

import pyarrow.parquet as pq

from forecourt.schemas import MESSAGE_SCHEMA
from forecourt.sources.topics import FolderTopic
from forecourt.streaming.runs import StreamRun
from tests.builders import write_parquet


class StreamHarness:
    """Two file-backed input topics that tests populate incrementally, plus an output directory and a checkpoint."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.output = str(folder / "output")
        self.run = StreamRun(str(folder / "checkpoint"))
        self.topic = FolderTopic(spark, self.output)
        self.deliveries = 0

    def stream(self, market="us"):
        return FolderTopic(self.spark, str(self.folder / market)).subscribe()

    def file_by_file(self):
        return FolderTopic(
            self.spark, str(self.folder / "us"), {"maxFilesPerTrigger": "1"}
        ).subscribe()

    def deliver(self, rows, market="us"):
        self.deliveries += 1
        path = self.folder / market / f"{self.deliveries}.parquet"
        write_parquet(path, MESSAGE_SCHEMA, rows)
        os.utime(path, (self.deliveries, self.deliveries))

    def forget_last_commit(self):
        """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
        for commits_dir in Path(self.run.checkpoint).rglob("commits"):
            last_batch_id = max(int(entry.name) for entry in commits_dir.glob("[0-9]*"))
            for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
                (commits_dir / name).unlink(missing_ok=True)

    def with_stops(self, data_dir, start_job):
        """Process the messages in two halves with a simulated crash in between, and return the job's final result."""
        for half in (0, 1):
            for market in ("us", "eu"):
                rows = (
                    pq.read_table(f"{data_dir}/{market}_ad_messages.parquet")
                    .sort_by("msg_offset")
                    .to_pylist()
                )
                self.deliver(
                    [rows[: len(rows) // 2], rows[len(rows) // 2 :]][half], market
                )
            self.forget_last_commit()
            result = start_job(self).finish()
        return result
