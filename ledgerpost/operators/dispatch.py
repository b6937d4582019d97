"""Send messages from long-running Spark tasks that incrementally write the replies to a shared folder."""

import time
from collections.abc import Iterator
from contextlib import ExitStack, closing, suppress
from datetime import UTC, datetime
from hashlib import blake2b
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerpost import filesystem
from ledgerpost.errors import TransportError, format_error, mask
from ledgerpost.schemas import TIME
from ledgerpost.sinks.transports import SendResult, Message, SendFunction, Transport

_REPLY_SCHEMA = pa.schema(
    {
        "message_id": pa.string(),
        "reply_id": pa.int64(),
        "cu_id": pa.string(),
        "email": pa.string(),
        "replied_at": pa.timestamp("us", "UTC"),
        "status_code": pa.int32(),
        "error": pa.string(),
        "refused": pa.string(),
    }
)

# Maximum time a reply stays buffered while messages are being sent.
_FLUSH_INTERVAL_SECONDS = 30


def send_messages(
    messages: DataFrame,
    transport: Transport,
    folder: str,
    max_sessions: int,
    mails_per_session: int,
    first_reply_id: int,
) -> None:
    """Send outbox messages from at most ``max_sessions`` tasks of one Spark job, and record each reply in ``folder``.

    A retried task skips messages whose replies it has already recorded. A service-wide failure stops
    sending and raises ``TransportError``, without counting as a delivery attempt for any message.
    """
    uri = filesystem.full_uri(messages.sparkSession, folder)

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        reply_writer = _TaskReplyWriter(
            f"{uri}/task-{partition_id}",
            first_reply_id + partition_id,
            max_sessions,
            mails_per_session,
        )
        with closing(reply_writer), closing(
            _ReconnectingSession(transport, mails_per_session)
        ) as connection:
            try:
                for batch in batches:
                    for fields in zip(*batch.columns):
                        message = Message(*(field.as_py() for field in fields))
                        if not reply_writer.has_answer(message):
                            reply_writer.add(message, connection.send(message))
            except TransportError as exc:
                yield pa.record_batch({"fault": [str(exc)]})

    failures = (
        messages.select(*Message._fields)
        .coalesce(max_sessions)
        .mapInArrow(send_partition, "fault string")
        .collect()
    )
    if failures:
        raise TransportError(failures[0].fault)


def read_recorded_replies(spark: SparkSession, *folders: str) -> DataFrame:
    """Read the replies that ``send_messages`` wrote to ``folders``, with timestamps in the session time zone."""
    reader = spark.read.schema(from_arrow_schema(_REPLY_SCHEMA)).option(
        "recursiveFileLookup", True
    )
    replies = reader.parquet(*map(filesystem.literal_pattern, folders))
    return replies.withColumn("replied_at", F.col("replied_at").cast(TIME))


def check_connection(transport: Transport) -> None:
    """Raise a ``TransportError`` if a session cannot be opened."""
    with closing(_ReconnectingSession(transport, mails_per_session=1)) as connection:
        connection.open()


class _ReconnectingSession:
    """A session that connects lazily and reconnects after reaching its message limit or failing."""

    def __init__(self, transport: Transport, mails_per_session: int) -> None:
        self._transport = transport
        self._mails_per_session = mails_per_session
        self._session, self._mails_left = ExitStack(), 0
        self._send: SendFunction | None = None

    def open(self) -> None:
        self.close()
        try:
            self._send = self._session.enter_context(self._transport.session())
        except Exception as exc:
            raise TransportError(
                f"Cannot reach the mail service: {format_error(exc, self._transport.secrets)}"
            ) from None
        self._mails_left = self._mails_per_session

    def send(self, message: Message) -> SendResult:
        """Send a message and return the result. A session failure returns an error result so sending can continue."""
        secrets = self._transport.secrets
        if not self._mails_left:
            self.open()
        self._mails_left -= 1
        try:
            status_code, error, refused = self._send(message)
        except TransportError as exc:
            raise TransportError(format_error(exc, secrets)) from None
        except Exception as exc:
            self.close()
            return SendResult(None, format_error(exc, secrets))
        return SendResult(
            status_code,
            error and mask(error, secrets),
            refused and mask(refused, secrets),
        )

    def close(self) -> None:
        self._mails_left = 0
        # An error while closing the session must not fail the task.
        with suppress(Exception):
            self._session.close()


class _TaskReplyWriter:
    """Buffers one task's replies and writes them to a per-task folder. Reply ids increment by ``id_step``."""

    def __init__(
        self, uri: str, first_id: int, id_step: int, max_buffered: int
    ) -> None:
        self._system, self._folder = filesystem.resolve_arrow_path(uri)
        # Create only the leaf directory, so this fails if the shared folder is not visible from this executor.
        self._system.create_dir(self._folder, recursive=False)
        self._earlier = np.sort(
            np.fromiter(map(_hash_message_id, self._recorded_ids()), "S24")
        )
        self._next_id = first_id + id_step * len(self._earlier)
        self._id_step = id_step
        self._unrecorded = []
        self._most_unrecorded = max_buffered
        self._recorded_at = time.monotonic()

    def has_answer(self, message: Message) -> bool:
        digest = _hash_message_id(message.message_id)
        return self._earlier.searchsorted(digest) < self._earlier.searchsorted(
            digest, side="right"
        )

    def add(self, message: Message, result: SendResult) -> None:
        metadata = {
            "message_id": message.message_id,
            "cu_id": message.account,
            "email": message.recipient,
        }
        self._unrecorded.append(
            metadata
            | {"reply_id": self._next_id, "replied_at": datetime.now(UTC)}
            | result._asdict()
        )
        self._next_id += self._id_step
        is_flush_due = time.monotonic() - self._recorded_at > _FLUSH_INTERVAL_SECONDS
        if is_flush_due or len(self._unrecorded) >= self._most_unrecorded:
            self._record()

    def close(self) -> None:
        if self._unrecorded:
            self._record()

    def _record(self) -> None:
        file_name = f"{uuid4().hex}.parquet"
        replies = pa.Table.from_pylist(self._unrecorded, _REPLY_SCHEMA)
        pq.write_table(replies, f"{self._folder}/_{file_name}", filesystem=self._system)
        self._system.move(f"{self._folder}/_{file_name}", f"{self._folder}/{file_name}")
        self._unrecorded, self._recorded_at = [], time.monotonic()

    def _recorded_ids(self) -> Iterator[str]:
        for file in self._system.get_file_info(fs.FileSelector(self._folder)):
            if not file.base_name.startswith("_"):
                with self._system.open_input_file(file.path) as stream:
                    yield from pq.ParquetFile(stream).read(["message_id"])[
                        "message_id"
                    ].to_pylist()


def _hash_message_id(message_id: str) -> bytes:
    return blake2b(message_id.encode(), digest_size=12).hexdigest().encode()
