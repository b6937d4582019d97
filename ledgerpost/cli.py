"""Command-line interface: ``ledgerpost <job> [options]``.

Every option can also be set as an environment variable, e.g. ``LEDGERPOST_OUT_DIR`` for ``--out-dir``.
Passwords and tokens are read only from the environment, so they never appear in a process list. The
exit code is 0 on success, 1 if the job failed, and 2 if a setting is missing or invalid.
"""

import inspect
import os
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import date, time
from typing import Any, NoReturn, get_args, get_origin

from pyspark.sql import DataFrame

from ledgerpost.errors import format_error
from ledgerpost.jobs import JOBS, MAILING_JOBS, TRANSCRIPTS
from ledgerpost.operators.messages import MAIL_FORMATS, MailFormat
from ledgerpost.schemas import SCHEMAS
from ledgerpost.session import build_session
from ledgerpost.settings import Settings
from ledgerpost.sinks.transcript import transcript
from ledgerpost.sinks.transports import HttpService, SmtpRelay, Transport
from ledgerpost.sources import (
    Catalog,
    Database,
    LogFolder,
    Parquet,
    Source,
    StatementFolder,
    Stored,
)

DB_PASSWORD = "LEDGERPOST_DB_PASSWORD"
SMTP_PASSWORD = "LEDGERPOST_SMTP_PASSWORD"
SERVICE_TOKEN = "LEDGERPOST_SERVICE_TOKEN"

# Converts an option's raw string to its typed value.
Convert = Callable[[str], Any]


class _RaisingArgumentParser(ArgumentParser):
    """Parser that raises on errors instead of exiting, so they can be logged to the transcript."""

    def error(self, message: str) -> NoReturn:
        raise ValueError(message)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code."""
    parser = _build_parser()
    secrets = [
        os.environ.get(name) for name in (DB_PASSWORD, SMTP_PASSWORD, SERVICE_TOKEN)
    ]
    try:
        options = parser.parse_args(argv)
        job = JOBS[options.job]
        job_kwargs = {
            "settings": _build_settings(options),
            **_build_job_inputs(options),
        }
    except ValueError as error:
        print(f"{parser.prog}: {format_error(error, secrets)}", file=sys.stderr)
        _log_startup_failure(argv, format_error(error, secrets))
        parser.exit(2)

    try:
        job_options = _get_provided_options(
            options, [parameter.name for parameter in _get_keyword_only_params(job)]
        )
        result = job(build_session(options.master), **job_kwargs, **job_options)
        if options.save:
            result.write.parquet(options.save)
        else:
            result.show()
    except Exception as error:
        print(f"{options.job} failed: {format_error(error, secrets)}", file=sys.stderr)
        return 1
    return 0


def _log_startup_failure(argv: Sequence[str] | None, error_message: str) -> None:
    """Overwrite the job's transcript with the startup error, if it has one and the output directory is known."""
    lenient_parser = _RaisingArgumentParser(add_help=False, allow_abbrev=False)
    for name in ("out_dir", "master"):
        lenient_parser.add_argument(
            _flag_name(name), nargs="?", default=os.environ.get(_env_var_name(name))
        )
    options, remaining_args = lenient_parser.parse_known_args(argv)
    if (
        options.out_dir
        and remaining_args
        and (name := TRANSCRIPTS.get(JOBS.get(remaining_args[0])))
    ):
        with transcript(
            build_session(options.master), f"{options.out_dir}/{name}"
        ) as log:
            log(f"Error: {remaining_args[0]} did not start: {error_message}")


def _build_settings(options: Namespace) -> Settings:
    _require_options(options, "out_dir")
    if JOBS[options.job] in MAILING_JOBS:
        _require_options(options, "sender", "reply_to", "firm", "group_code")
    return Settings(
        **{
            "run_date": date.today(),
            **_get_provided_options(
                options, [field.name for field in fields(Settings)]
            ),
        }
    )


def _build_job_inputs(options: Namespace) -> dict[str, Source | Transport]:
    """Build whichever of ``transport``, ``database`` and ``source`` the job's signature declares."""
    parameters = inspect.signature(JOBS[options.job]).parameters
    factories = {
        "transport": _transport,
        "database": _build_database,
        "source": _build_source,
    }
    return {
        name: factory(options)
        for name, factory in factories.items()
        if name in parameters
    }


def _build_source(options: Namespace) -> Source:
    source = {"*": options.tables}
    source |= {name: Parquet(path) for name, path in options.parquet.items()}
    source |= {
        name: Stored(f"{options.out_dir}/tables/{table}")
        for name, table in options.stored.items()
    }
    source |= {name: Catalog(options.catalog) for name in options.catalog}
    source |= {name: _build_database(options) for name in options.db_tables}
    if options.statement_folder:
        source["statement_files"] = StatementFolder(
            options.statement_folder, _build_settings(options).statement_dir
        )
    if options.log_folder:
        source["mail_log"] = source["log_files"] = LogFolder(options.log_folder)
    return source


def _build_database(options: Namespace) -> Database:
    _require_options(options, "db_url")
    credentials = (options.db_user, os.environ.get(DB_PASSWORD))
    return Database(
        options.db_url,
        options.db_tables,
        *credentials,
        options.db_connections,
        conditions=options.db_where,
    )


def _transport(options: Namespace) -> Transport:
    if options.service_url:
        return HttpService(options.service_url, _get_secret(SERVICE_TOKEN))
    _require_options(options, "smtp_host")
    password = _get_secret(SMTP_PASSWORD) if options.smtp_user else None
    return SmtpRelay(options.smtp_host, options.smtp_port, options.smtp_user, password)


def _get_secret(env_var: str) -> str:
    if not os.environ.get(env_var):
        raise ValueError(f"Set {env_var}")
    return os.environ[env_var]


def _require_options(options: Namespace, *names: str) -> None:
    for name in names:
        if not getattr(options, name):
            raise ValueError(f"Give {_flag_name(name)} or set {_env_var_name(name)}")


def _get_provided_options(options: Namespace, names: Sequence[str]) -> dict[str, Any]:
    return {
        name: value for name in names if (value := getattr(options, name)) is not None
    }


def _build_parser() -> ArgumentParser:
    parser = _RaisingArgumentParser(
        prog="ledgerpost", description=__doc__.partition("\n\n")[2]
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    common = _build_common_parser()
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            parents=[common],
            help=docstring.partition("\n")[0],
            description=docstring,
        )
        for parameter in _get_keyword_only_params(job):
            default = getattr(parameter.default, "name", parameter.default)
            _add_option(
                subparser,
                parameter.name,
                f"default: {default}",
                _get_converter(parameter.annotation),
            )
    return parser


def _build_common_parser() -> ArgumentParser:
    common = ArgumentParser(add_help=False)
    _add_option(common, "master", "the Spark master, if spark-submit does not set it")
    _add_option(
        common,
        "save",
        "a new folder for the whole result as Parquet; without it the first rows are shown",
    )

    inputs = common.add_argument_group(
        "inputs", f"The inputs are {', '.join(SCHEMAS)}."
    )
    _add_option(
        inputs,
        "tables",
        "the folder that holds every input not named below as <input>.parquet",
    )
    _add_option(inputs, "parquet", "input=path,...", _parse_per_input_option, {})
    _add_option(
        inputs,
        "stored",
        "input=table,... of those that other jobs have written to the output folder",
        _parse_per_input_option,
        {},
    )
    _add_option(
        inputs, "catalog", "input=catalog.schema.table,...", _parse_per_input_option, {}
    )
    _add_option(inputs, "statement_folder", "a folder of real statement files")
    _add_option(inputs, "log_folder", "a folder of day logs in plain text")
    _add_option(
        inputs,
        "db_tables",
        "input=qualified name in the database,...",
        _parse_per_input_option,
        {},
    )
    _add_option(
        inputs,
        "db_where",
        "input=SQL condition,... for the database to apply before it sends rows",
        _parse_per_input_option,
        {},
    )
    _add_option(inputs, "db_url", "the database's JDBC URL")
    _add_option(inputs, "db_user", f"logs in with the password in {DB_PASSWORD}")
    _add_option(
        inputs,
        "db_connections",
        "how many ranges of a table are read at once",
        int,
        Database.connections,
    )

    settings = common.add_argument_group(
        "settings", "Jobs that write mails require the group, firm and both addresses."
    )
    parse_bool = _make_choice_converter({"yes": True, "no": False})
    _add_option(
        settings, "out_dir", "where outboxes, logs, reports and tables go; required"
    )
    _add_option(
        settings, "run_date", "the day of the run; default: today", date.fromisoformat
    )
    _add_option(
        settings,
        "statement_date",
        "the date printed in subjects; default: the run date",
        date.fromisoformat,
    )
    _add_option(settings, "group_code", "the billing group")
    _add_option(settings, "office", "in whose numbered day log the run is recorded")
    _add_option(settings, "firm", "the name under which mails are written")
    _add_option(settings, "sender", "the From address")
    _add_option(settings, "reply_to", "the address for answers")
    _add_option(
        settings,
        "statement_dir",
        "the folder that holds the PDFs, as it appears in their listed paths",
    )
    _add_option(settings, "trial_address", "where a trial run sends its mails")
    _add_option(settings, "trial_size", "how many accounts a trial run takes", int)
    _add_option(
        settings,
        "loose_keys",
        "yes: match ids regardless of case and trailing spaces",
        parse_bool,
    )
    _add_option(
        settings,
        "any_case_files",
        "yes: take statements whose names differ only in case",
        parse_bool,
    )
    _add_option(
        settings, "escape_html", "yes: escape greetings in HTML mails", parse_bool
    )
    _add_option(
        settings,
        "follow_every",
        "keep a stream running and look for input this often, such as '1 minute'",
    )

    service = common.add_argument_group(
        "mail service", "For bill_and_send and outbox_dispatch."
    )
    _add_option(
        service,
        "service_url",
        f"an HTTPS endpoint, called with the bearer token in {SERVICE_TOKEN}",
    )
    _add_option(service, "smtp_host", "a relay that takes STARTTLS")
    _add_option(service, "smtp_port", f"default: {SmtpRelay.port}", int, SmtpRelay.port)
    _add_option(service, "smtp_user", f"logs in with the password in {SMTP_PASSWORD}")
    return common


def _add_option(
    parser: ArgumentParser,
    name: str,
    text: str,
    converter: Convert = str,
    default: Any = None,
) -> None:
    parser.add_argument(
        _flag_name(name),
        help=text,
        type=converter,
        default=os.environ.get(_env_var_name(name)) or default,
    )


def _flag_name(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _env_var_name(name: str) -> str:
    return f"LEDGERPOST_{name.upper()}"


def _get_keyword_only_params(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _get_converter(annotation: type) -> Convert:
    """Return the converter for a job parameter's type annotation. Lists are comma-separated."""
    if get_origin(annotation) is Sequence:
        return lambda text: [get_args(annotation)[0](item) for item in text.split(",")]
    return {
        MailFormat: _make_choice_converter(MAIL_FORMATS),
        time: time.fromisoformat,
    }.get(annotation, annotation)


def _make_choice_converter(choices: Mapping[str, Any]) -> Convert:
    def parse_choice(text: str) -> Any:
        if text not in choices:
            raise ArgumentTypeError(f"choose from {', '.join(choices)}")
        return choices[text]

    return parse_choice


def _parse_per_input_option(text: str) -> dict[str, str]:
    values_by_input = dict(item.partition("=")[::2] for item in text.split(","))
    if not all(name in SCHEMAS and value for name, value in values_by_input.items()):
        raise ArgumentTypeError(f"write input=value for any of {', '.join(SCHEMAS)}")
    return values_by_input
