"""An offline fake mail service and synthetic customers to use with it."""

import os
import sys
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from uuid import uuid4

from pyspark import cloudpickle

from ledgerpost.errors import TransportError
from ledgerpost.sinks.transports import SendResult
from tests.support import account, invoice, statement

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Dummy credential used only in tests.
SECRET = "made-up-secret"


@dataclass(frozen=True)
class RecordingService:
    """Fake transport that responds based on the recipient's name and logs each session's recipients to a file.

    It can enforce a send ``quota``, or kill its process once, on the first message of session ``dies_in_session``.
    """

    folder: Path
    quota: int | None = None
    dies_in_session: int | None = None
    forms = ("raw", "json")
    secrets = (SECRET,)

    @contextmanager
    def session(self):
        with open(self.folder / f"session-{uuid4().hex}", "w") as session_log:

            def send(message):
                if len(self.mailed()) == self.quota:
                    raise TransportError(f"the quota of {SECRET} is used up")
                should_crash = (
                    not session_log.tell()
                    and len(self.sessions()) + 1 == self.dies_in_session
                )
                if should_crash and not (self.folder / "died").exists():
                    (self.folder / "died").touch()
                    os._exit(1)
                print(message.recipient, file=session_log, flush=True)
                if message.recipient.startswith("broken"):
                    raise ConnectionError(f"lost the session of {SECRET}")
                return (
                    SendResult(550, "No such user")
                    if message.recipient.startswith("refused")
                    else SendResult(202)
                )

            yield send

    def sessions(self):
        return [
            recipients
            for path in self.folder.glob("session-*")
            if (recipients := path.read_text().split())
        ]

    def mailed(self):
        """Return the sorted local parts of all recipient addresses recorded so far."""
        return sorted(
            recipient.partition("@")[0]
            for session in self.sessions()
            for recipient in session
        )


def make_customers(*names):
    """Build rows for accounts that each owe 10, have a statement, and use their id as the email local part."""
    return {
        "accounts": [account(name, f"{name}@mail.example") for name in names],
        "inv_head": [invoice(name) for name in names],
        "statement_files": [statement(name) for name in names],
    }
