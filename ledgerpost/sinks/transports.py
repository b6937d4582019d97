"""Transports for sending messages to a mail service. Each task opens one session and reuses it across messages."""

import http.client
import smtplib
import ssl
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, closing, contextmanager
from dataclasses import dataclass, field
from email.utils import getaddresses
from functools import partial
from typing import ClassVar, NamedTuple, Protocol
from urllib.parse import urlsplit

from ledgerpost.errors import TransportError

# Status codes for authentication, quota or service-wide failures, as opposed to per-message errors.
_RELAY_ERROR_CODES = (421, 454, 530, 535)
_SERVICE_ERROR_CODES = (401, 403, 429)


class Message(NamedTuple):
    message_id: str
    sender: str
    recipient: str
    payload: str
    account: str | None = None


class SendResult(NamedTuple):
    """The result of one send attempt.

    ``error`` is None if and only if the message was accepted. ``status_code`` is None if there was no response.
    If only some recipients were accepted, ``refused`` lists the others with the reason for each.
    """

    status_code: int | None
    error: str | None = None
    refused: str | None = None


SendFunction = Callable[[Message], SendResult]


class Transport(Protocol):
    """Interface to a mail service. Sending a message returns the service's response.

    Sending raises ``TransportError`` for failures that would affect every message. Any other exception
    indicates a broken session.
    """

    forms: ClassVar[tuple[str, ...]]

    @property
    def secrets(self) -> tuple[str | None, ...]: ...

    def session(self) -> AbstractContextManager[SendFunction]: ...


@dataclass(frozen=True)
class SmtpRelay:
    """An SMTP transport that sends multipart emails using STARTTLS."""

    forms: ClassVar = ("mime",)

    host: str
    port: int = 587
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    timeout: float = 60

    @property
    def secrets(self) -> tuple[str | None, ...]:
        return (self.password,)

    @contextmanager
    def session(self) -> Iterator[SendFunction]:
        with smtplib.SMTP(self.host, self.port, timeout=self.timeout) as relay:
            relay.starttls(context=ssl.create_default_context())
            if self.user:
                relay.login(self.user, self.password)
            yield partial(self._send, relay)

    @staticmethod
    def _send(relay: smtplib.SMTP, message: Message) -> SendResult:
        recipients = [
            address
            for _, address in getaddresses([message.recipient.replace(";", ",")])
            if address
        ]
        if not recipients:
            return SendResult(550, "No usable recipient")
        try:
            refused = relay.sendmail(message.sender, recipients, message.payload)
        except smtplib.SMTPRecipientsRefused as error:
            code, text = list(error.recipients.values())[-1]
        except smtplib.SMTPResponseException as error:
            code, text = error.smtp_code, error.smtp_error
        else:
            reasons = [
                f"{address}: {code} {text.decode(errors='replace')}"
                for address, (code, text) in refused.items()
            ]
            return SendResult(250, refused="; ".join(reasons) or None)
        if code in _RELAY_ERROR_CODES:
            raise TransportError(
                f"The relay takes no mail: {code} {text.decode(errors='replace')}"
            )
        return SendResult(code, text.decode(errors="replace"))


@dataclass(frozen=True)
class HttpService:
    """An HTTPS transport that posts emails as JSON with bearer token authentication."""

    forms: ClassVar = ("raw", "json")

    url: str
    token: str = field(repr=False)
    timeout: float = 60

    def __post_init__(self) -> None:
        if urlsplit(self.url).scheme != "https":
            raise ValueError("The mail service's URL must start with https://")

    @property
    def secrets(self) -> tuple[str | None, ...]:
        return (self.token,)

    @contextmanager
    def session(self) -> Iterator[SendFunction]:
        with closing(
            http.client.HTTPSConnection(urlsplit(self.url).netloc, timeout=self.timeout)
        ) as connection:
            connection.connect()
            yield partial(self._send, connection)

    def _send(
        self, connection: http.client.HTTPSConnection, message: Message
    ) -> SendResult:
        headers = {
            "Authorization": f"Bearer {self.token}",
            "Content-Type": "application/json",
            "Idempotency-Key": message.message_id,
        }
        target = urlsplit(self.url)._replace(scheme="", netloc="").geturl()
        connection.request("POST", target, message.payload.encode(), headers)
        response = connection.getresponse()
        text = response.read().decode(errors="replace")
        if response.status in _SERVICE_ERROR_CODES:
            raise TransportError(
                f"The mail service takes no mail: {response.status} {text or response.reason}"
            )
        return SendResult(
            response.status, None if response.status < 300 else text or response.reason
        )
