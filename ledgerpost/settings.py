"""Job settings that vary by firm or billing month."""

from dataclasses import dataclass
from datetime import date

# Capped because a trial run lists each account holder individually in its query plan.
_MAX_TRIAL_SIZE = 1000


@dataclass(frozen=True)
class Settings:
    """Parameters shared by all jobs. The defaults describe the example firm, Acme.

    out_dir: root directory for tables, outboxes and logs. Reruns and restarts resume from the output
        stored there. If unset, each call gets a new directory under ``spark.checkpoint.dir``.
    run_date: the date the run started, used to partition outboxes and logs.
    group_code: the billing group to process.
    office: the office whose numbered daily log records the run.
    firm: the company name used in emails.
    sender, reply_to: the From and Reply-To addresses.
    statement_dir: the directory containing the PDFs, as it appears in ``statement_files.path``.
    statement_date: the date shown in subject lines; defaults to the run date.
    trial_address, trial_size: the recipient address and number of accounts for a trial run.
    loose_keys: whether runs and the reports on billed accounts ignore case and trailing spaces
        when matching IDs and group codes, as many databases do.
    any_case_files: whether single-group runs match statement file names regardless of case,
        as they would on a case-insensitive file system.
    escape_html: whether to escape the greeting in HTML emails to prevent markup injection.
    follow_every: trigger interval, such as ``"1 minute"``. If set, streams keep running and poll for input.
    """

    out_dir: str | None = None
    run_date: date = date(2025, 5, 5)
    group_code: str = "ECRE"
    office: str = "main"
    firm: str = "Acme"
    sender: str = "billing@acme.example"
    reply_to: str = "replies@acme.example"
    statement_dir: str = "invoices"
    statement_date: date | None = None
    trial_address: str = "trial@acme.example"
    trial_size: int = 3
    loose_keys: bool = False
    any_case_files: bool = False
    escape_html: bool = False
    follow_every: str | None = None

    def __post_init__(self) -> None:
        for name in ("sender", "reply_to", "trial_address"):
            address = getattr(self, name)
            if not (address.isascii() and address.isprintable() and "@" in address):
                raise ValueError(
                    f"{name} must be a mail address in printable ASCII, not {address!r}"
                )
        if not 1 <= self.trial_size <= _MAX_TRIAL_SIZE:
            raise ValueError(
                f"trial_size must be at least 1 and at most {_MAX_TRIAL_SIZE}"
            )
        if not self.office or "/" in self.office:
            raise ValueError("office must be a name without a slash")


DEFAULTS = Settings()
