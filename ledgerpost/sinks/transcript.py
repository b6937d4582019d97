"""A short text log that shows operators the progress and outcome of an unattended job."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import SparkSession

from ledgerpost import filesystem
from ledgerpost.errors import format_error

RUN_TRANSCRIPT = "transcript.txt"
DISPATCH_TRANSCRIPT = "dispatch_transcript.txt"

TranscriptWriter = Callable[..., None]


@contextmanager
def transcript(
    spark: SparkSession, path: str, secrets: Iterable[str | None] = ()
) -> Iterator[TranscriptWriter]:
    """Yield a writer for a new transcript. Entries are saved immediately, so they persist if the job is killed.

    An exception raised in the block is logged with credentials redacted, then re-raised.
    """
    lines = []

    def log(*messages: str) -> None:
        lines.extend(
            f"{datetime.now():%Y-%m-%d %H:%M:%S} {message}\n" for message in messages
        )
        filesystem.write_text(spark, path, "".join(lines))

    try:
        yield log
    except Exception as error:
        log(f"Error: {format_error(error, secrets)}")
        raise
