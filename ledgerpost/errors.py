"""Fatal job errors, and error formatting that redacts credentials."""

import re
from collections.abc import Iterable

_CREDENTIALS = re.compile(
    r"(?i)((?:password|pwd|secret|token|api_?key)=)(?:\{[^}]*\}|[^;&\s]*)|(://)[^/@\s]+(?=@)"
)


class SourceError(RuntimeError):
    """An input cannot be read or does not match its declared schema."""


class TransportError(RuntimeError):
    """The mail transport is currently unavailable; the failure is not specific to one message."""


def mask(text: str, secrets: Iterable[str | None]) -> str:
    for secret in filter(None, secrets):
        text = text.replace(secret, "***")
    return text


def redact(text: str, secrets: Iterable[str | None] = ()) -> str:
    """Mask the given secrets and anything that looks like a credential in a connection string."""
    return _CREDENTIALS.sub(r"\1\2***", mask(text, secrets))


def format_error(error: BaseException, secrets: Iterable[str | None] = ()) -> str:
    """Format the error message as a single line, without JVM stack frames or credentials."""
    lines = redact(str(error), secrets).splitlines()
    message_lines = [
        line.strip() for line in lines if line.strip() and not line.startswith("\t")
    ]
    return " ".join(dict.fromkeys(message_lines)) or type(error).__name__
