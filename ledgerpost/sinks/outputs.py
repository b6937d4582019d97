"""The layout of the output directory."""

import logging
from dataclasses import dataclass
from datetime import datetime
from typing import Self
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerpost.functions.log_lines import LOG_NAME_TEMPLATE
from ledgerpost.operators.replies import is_accepted
from ledgerpost.schemas import (
    GROUP_MESSAGE_SCHEMA,
    LOG_LINE_SCHEMA,
    MESSAGE_SCHEMA,
    DISPATCH_REPLY_SCHEMA,
)
from ledgerpost.settings import Settings
from ledgerpost.sinks.day_log import DailyLog
from ledgerpost.sinks.journal import Journal
from ledgerpost.sinks.numbered_log import NumberedLog
from ledgerpost.sinks.outbox import (
    DECISION_SCHEMA,
    VERSION_KEY,
    WITHDRAWAL_SCHEMA,
    Outbox,
)
from ledgerpost.sinks.tables import BatchTable, GroupedTable, KeyedTable, Table
from ledgerpost.workspace import new_folder_path, stage

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outputs:
    """Read and write access to all job outputs."""

    spark: SparkSession
    settings: Settings
    folder: str

    @classmethod
    def of(cls, spark: SparkSession, settings: Settings) -> Self:
        """Resolve a job's outputs. Call once per job: without ``out_dir``, each call uses a new directory."""
        output_dir = (
            settings.out_dir.rstrip("/")
            if settings.out_dir
            else new_folder_path(spark, "results")
        )
        logger.info("Outputs go to %s", output_dir)
        return cls(spark, settings, output_dir)

    def outbox(self, name: str) -> Outbox:
        """Return the named outbox for the run date. All messages include the ``schemas.MESSAGE_SCHEMA`` columns."""
        run_date = self.settings.run_date
        return Outbox(
            Journal(self.spark, f"{self.folder}/outbox/{name}", VERSION_KEY),
            run_date,
            GroupedTable(
                self.spark,
                f"{self.folder}/withdrawals/{name}/run_date={run_date}",
                WITHDRAWAL_SCHEMA,
            ),
            GroupedTable(
                self.spark,
                f"{self.folder}/decisions/{name}/run_date={run_date}",
                DECISION_SCHEMA,
            ),
        )

    def group_outbox(self) -> GroupedTable:
        """Return the monthly outbox for all billing groups. Each group can be overwritten independently."""
        return GroupedTable(
            self.spark,
            f"{self.folder}/outbox/groups/{self.settings.run_date:%Y-%m}",
            GROUP_MESSAGE_SCHEMA,
        )

    def messages(self, outbox_name: str) -> DataFrame:
        """Return the messages eligible for dispatch on the run date from any outbox, including ``groups``."""
        return (
            self.all_messages(outbox_name)
            if outbox_name == "groups"
            else self.outbox(outbox_name).released()
        )

    def all_messages(self, outbox_name: str) -> DataFrame:
        """Return an outbox's messages for the run date, including withdrawn and held ones."""
        if outbox_name != "groups":
            return self.outbox(outbox_name).stored()
        return (
            self.group_outbox()
            .read()
            .where(F.col("send_date") == self.settings.run_date)
            .select(*MESSAGE_SCHEMA.names)
        )

    def reply_journal(self) -> Journal:
        return self.journal("send_replies", "reply_id")

    def own_replies(self) -> DataFrame:
        """Return the replies stored by dispatch for the run date."""
        return self.reply_journal().read_day(
            DISPATCH_REPLY_SCHEMA, self.settings.run_date
        )

    def sent_ids(self) -> DataFrame:
        """Return the ``message_id`` of every message known to have been accepted for the run date."""
        recorded_ids = self.journal("sent_elsewhere").read_day(
            "message_id string", self.settings.run_date
        )
        return (
            self.own_replies()
            .where(is_accepted())
            .select("message_id")
            .union(recorded_ids)
        )

    def note_sent(self, messages: DataFrame) -> None:
        """Record messages as accepted, regardless of how they were sent, so that dispatch skips them."""
        journal = self.journal("sent_elsewhere", "message_id")
        run_date = self.settings.run_date
        new_ids = stage(journal.unseen(messages.select("message_id"), run_date))
        if new_ids.count:
            journal.append_day(new_ids.rows, run_date)

    def log_lines(self) -> KeyedTable:
        return self.keyed_table(
            "log_lines", "log_file", "line_no", schema=LOG_LINE_SCHEMA
        )

    def numbered_log(self, started_at: datetime) -> NumberedLog:
        """Return the part of the office's daily log for the run that began at ``started_at``."""
        log_file = f"logs/{self.settings.office}/" + LOG_NAME_TEMPLATE.format(
            day=f"{self.settings.run_date:%Y%m%d}"
        )
        return NumberedLog(
            self.log_lines(), log_file, started_at, self.settings.group_code
        )

    def day_log(self) -> DailyLog:
        return DailyLog(Journal(self.spark, f"{self.folder}/logs", ["reply_id"]))

    def journal(self, name: str, *key_columns: str) -> Journal:
        return Journal(self.spark, f"{self.folder}/journals/{name}", key_columns)

    def report(self, name: str) -> Table:
        """Return a report's table for the run date. A rerun overwrites only that partition."""
        return Table(
            self.spark,
            f"{self.folder}/reports/{name}/run_date={self.settings.run_date}",
        )

    def group_report(self, name: str) -> Table:
        """Return a report's table for the run date and billing group."""
        return Table(self.spark, f"{self.folder}/reports/{name}/{self.run_path}")

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/tables/{name}")

    def keyed_table(
        self, name: str, *key_columns: str, schema: StructType | None = None
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/tables/{name}", key_columns, schema
        )

    def batch_table(self, name: str) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/tables/{name}")

    def checkpoint(self, name: str) -> str:
        """Return a stream's checkpoint location."""
        return f"{self.folder}/checkpoints/{name}"

    def new_model_folder(self, name: str) -> str:
        """Return a unique path for a newly trained model, preserving earlier versions."""
        return f"{self.folder}/models/{name}/{datetime.now():%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"

    @property
    def progress(self) -> str:
        """The directory where dispatch tasks record replies until they are appended to the journal."""
        return f"{self.folder}/progress/{self.settings.run_date}"

    @property
    def group_path(self) -> str:
        """The relative partition path for the billing group."""
        return f"group={quote(self.settings.group_code, safe='')}"

    @property
    def run_path(self) -> str:
        """The relative partition path for the run date and billing group."""
        return f"run_date={self.settings.run_date}/{self.group_path}"
