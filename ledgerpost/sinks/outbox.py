"""Messages queued for sending, with their withdrawals and release decisions."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerpost.schemas import MESSAGE_SCHEMA, TEXT, struct_of
from ledgerpost.sinks.journal import Journal
from ledgerpost.sinks.tables import GroupedTable
from ledgerpost.workspace import StagedTable, stage

# The message ID is stable across corrections; the version identifies the content.
VERSION_KEY = ["message_id", "version"]

WITHDRAWAL_SCHEMA = struct_of(
    message_id=TEXT, version=TEXT, p_grp_code=TEXT, reason=TEXT
)
DECISION_SCHEMA = struct_of(
    message_id=TEXT, version=TEXT, p_grp_code=TEXT, decision=TEXT
)
RELEASE = "release"


@dataclass(frozen=True)
class Outbox:
    """An append-only store for one message type and run date.

    An outdated message is recorded in ``withdrawals`` before a new version is added, so at most
    one version of a message is current. The release gate stores its ``decisions`` here.
    """

    journal: Journal
    run_date: date
    withdrawals: GroupedTable
    decisions: GroupedTable

    @property
    def exists(self) -> bool:
        return self.journal.has_day(self.run_date)

    def stored(self, schema: StructType = MESSAGE_SCHEMA) -> DataFrame:
        """Return every version of every message."""
        return self.journal.read_day(schema, self.run_date)

    def current(self, schema: StructType = MESSAGE_SCHEMA) -> DataFrame:
        """Return the messages that are not withdrawn."""
        return self._not_withdrawn(self.stored(schema))

    def released(self) -> DataFrame:
        """Return the current messages eligible for sending. Groups checked by the gate need a release decision."""
        current_messages = self.current()
        gated_groups = self.decisions.groups
        if not gated_groups:
            return current_messages
        with_decisions = current_messages.join(
            self.decisions.read().drop("p_grp_code"), VERSION_KEY, "left"
        )
        return with_decisions.where(
            ~F.col("p_grp_code").isin(gated_groups) | (F.col("decision") == RELEASE)
        ).select(*MESSAGE_SCHEMA.names)

    def lacking(self, due: StagedTable) -> StagedTable:
        """Return the rows of ``due`` that have no current message and whose version has not been withdrawn.

        If ``due`` is small, unrelated message IDs are filtered out during the scan.
        """
        if not self.exists:
            return due
        existing_ids = (
            self.current()
            .join(due.join_side(), "message_id", "left_semi")
            .select("message_id")
        )
        missing_rows = due.rows.join(
            due.narrowed(existing_ids).join_side(), "message_id", "left_anti"
        )
        return due.narrowed(self._not_withdrawn(missing_rows))

    def add(self, messages: DataFrame) -> None:
        """Append the messages built for the rows returned by ``lacking``."""
        self.journal.append_day(messages, self.run_date)

    def keep_only(self, due: DataFrame, sent_ids: DataFrame, group_code: str) -> None:
        """Withdraw the group's messages whose version is not in ``due``, and restore those that are due again.

        Messages whose ``message_id`` is in ``sent_ids`` keep the version that was sent.
        """
        in_group = F.col("p_grp_code") == group_code
        sent_versions = (
            self.current()
            .where(in_group)
            .join(sent_ids, "message_id", "left_semi")
            .select(*VERSION_KEY)
        )
        retained_versions = sent_versions.unionByName(
            due.select(*VERSION_KEY).join(sent_versions, "message_id", "left_anti")
        ).toDF("message_id", "kept")
        outdated_messages = (
            self.stored()
            .where(in_group)
            .join(retained_versions, "message_id", "left")
            .where("NOT kept <=> version")
        )
        reason = (
            F.when(F.col("kept").isNull(), "withdrawn")
            .otherwise("superseded")
            .alias("reason")
        )
        staged_withdrawals = stage(
            outdated_messages.select(*VERSION_KEY, "p_grp_code", reason)
        )
        existing_withdrawals = self.withdrawals.read().where(in_group)
        if (
            staged_withdrawals.count != existing_withdrawals.count()
            or not staged_withdrawals.rows.exceptAll(existing_withdrawals).isEmpty()
        ):
            self.withdrawals.replace_groups(staged_withdrawals.rows, [group_code])

    def _not_withdrawn(self, df: DataFrame) -> DataFrame:
        if not self.withdrawals.exists:
            return df
        return df.join(self.withdrawals.read(), VERSION_KEY, "left_anti").select(
            *df.columns
        )
