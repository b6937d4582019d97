"""Synthetic tables in which nearly every row is an edge case and only the declared keys are reliable.

Values are drawn from small pools, so duplicates, ties and near matches are common.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

IDS = [
    *[
        "7",
        " 7",
        "  7",
        "7 ",
        "10",
        " 9",
        "a1",
        "A1",
        "é5",
        "É5",
        "",
        " ",
        "5%20",
        "5+5",
        "\u00a05",
        "1 2",
    ],
    *["x/y", 'q"1', "\t3", "4: 4", "6*", "😀", "\uff21"],
    *(f"{number:>6}" for number in range(100, 130)),
]
EMAILS = [
    *[
        None,
        "",
        " ",
        "none",
        "a@@b.example",
        "zoé@mail.example",
        "@",
        "ann@mail",
        "ann@mail..example",
    ],
    *[
        "ann@mail.example",
        " ANN@mail.example ",
        "o'neil+x@mail.example",
        "trial@acme.example",
        "TRIAL@acme.example",
    ],
    *[
        "bo@post.example,cy@post.example",
        "cy@post.example; di@web.example",
        "eve@mail.example\nBcc: x@y.example",
    ],
    *[
        "fay@mail.example\n",
        "gus@mail.example\x7f",
        "hal@mails.example",
        "hal@mäil.example",
        "ida@mail.exampl",
    ],
    *(f"joe@host{number}.example" for number in range(12)),
]
GREETINGS = [
    *[
        None,
        "",
        "Ann",
        "Zoé 😀",
        '<b>&amp; "O\'Neil"</b>',
        "{account} {balance} %s $1 \\",
    ],
    *["two\n\nlines", "cr\rlf\r\n", "long " * 400, "owes 12.3456", "None"],
]
GROUPS = ["ECRE"] * 8 + ["ecre", "ECRE ", " ECRE", None, "", "ECOM", "A/B=%", "LOST"]
AMOUNTS = [
    None,
    "0",
    "0",
    "0",
    "0.0001",
    "0.005",
    "0.015",
    "0.125",
    "10",
    "10",
    "10.5",
    "-5",
    "1000",
]
HUGE = "999999999999999.9999"

# Includes a time in New York's DST gap, and the boundaries of the run date and ageing buckets.
TIMES = [
    *[
        datetime(1969, 12, 31, 23, 58),
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 5, 3),
        datetime(2025, 5, 6),
    ],
    *[
        datetime(2025, 5, 5, 23, 59, 59, 999999),
        datetime(2025, 4, 30, 23, 59, 59, 500),
        datetime(2031, 1, 1),
    ],
    *(
        datetime(2025, 5, 5, 12) - timedelta(days=days)
        for days in (30, 31, 60, 61, 90, 91)
    ),
]
ERRORS = [
    "",
    " 550 No such user ",
    "Timeout after 30 s\nretry 2",
    "Timeout after 45 s",
    "a: b for cu_id 1",
    "٣ 12.5",
]
LOG_FILES = [
    *[
        "logs/a/email_log_20240305.txt",
        "logs/B/email_log_20240305.txt",
        "logs/é/email_log_20240405.txt",
    ],
    *["logs/a/email_log_20240230.txt", "logs/a/email_log_20240505.txt.bak", ""],
]


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    accounts = _with_duplicates(rng, [_random_account(rng) for _ in range(260)])
    return {
        "accounts": accounts,
        "inv_head": [_random_invoice(rng, inv_id) for inv_id in range(-5, 700)],
        "inv_changes": _with_duplicates(
            rng, [_random_change(rng, change_id) for change_id in range(-3, 400)]
        ),
        "statement_files": _random_statement_files(rng),
        "mail_log": _with_duplicates(
            rng, [line for path in LOG_FILES for line in _random_log_lines(rng, path)]
        ),
        "send_replies": _with_duplicates(
            rng, [_random_reply(rng, reply_id, accounts) for reply_id in range(500)]
        ),
        "group_settings": [
            _make_group(
                "ECRE",
                5,
                "100% due: {balance}",
                "{greeting}/{greeting} {{account}} {office} %s $1 \\",
            ),
            _make_group("ECOM", 31, "Relevé {account}", ""),
            _make_group("A/B=%", 40, "", "{balance}"),
            _make_group("", 1, "{Balance}", "{greeting"),
            _make_group("NONE", 2, "a", "b"),
        ],
        "log_files": _random_log_files(rng),
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _skewed_choice(rng: Random, hot_value, other_values: list):
    return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)


def _random_account(rng: Random) -> dict:
    return {
        "cu_id": _skewed_choice(rng, " 7", IDS),
        "num": rng.choice([None, -1, 1, 2**62]),
        "bill_name": rng.choice([None, "", "Ann Ash"]),
        "greeting": rng.choice(GREETINGS),
        "email": _skewed_choice(rng, "ann@mail.example", EMAILS),
        "p_grp_code": rng.choice(GROUPS),
    }


def _random_invoice(rng: Random, inv_id: int) -> dict:
    total = HUGE if rng.random() < 0.01 else rng.choice(AMOUNTS)
    paid = rng.choice(AMOUNTS)
    return {
        "inv_id": inv_id,
        "inv_cu_id": _skewed_choice(
            rng, " 7", [None, "unknown", "100", "A1 ", " a1 ", *IDS[:-4]]
        ),
        "inv_date": rng.choice([None, *TIMES]),
        "inv_total": total and Decimal(total),
        "inv_paid": paid and Decimal(paid),
    }


def _random_change(rng: Random, change_id: int) -> dict:
    changed_at = datetime(2025, 5, 20) + timedelta(
        days=rng.randint(-15, 14), microseconds=rng.randint(-1, 0)
    )
    invoice = _random_invoice(rng, _skewed_choice(rng, 1, range(400, 800)))
    return {
        "change_id": change_id,
        "changed_at": changed_at,
        "op": rng.choice("IUUDd?"),
        **invoice,
    }


def _random_statement_files(rng: Random) -> list[dict]:
    account_numbers = sorted({cu_id.lstrip(" ") for cu_id in IDS} | {"404", " 8"})
    templates = {
        "invoices/os_{}.pdf": 0.85,
        "invoices/OS_{}.pdf": 0.3,
        "invoices/os_{}.PDF": 0.3,
        "old/os_{}.pdf": 0.1,
    }
    files = {
        "stray.txt": b"",
        "invoices/os_7.pdf": b"%PDF-\xff\xfe\xfb\xef/Title (Statement 7)%%EOF",
    }
    for account_number in account_numbers:
        for template, probability in templates.items():
            if rng.random() < probability:
                files.setdefault(
                    template.format(account_number),
                    _random_file_content(rng, account_number),
                )
    return [
        {
            "path": path,
            "modification_time": rng.choice(TIMES[:4]),
            "length": rng.choice([len(content or b""), -1, 57, 58, 370_128, 370_129]),
            "content": content,
        }
        for path, content in files.items()
    ]


def _random_file_content(rng: Random, account_number: str) -> bytes | None:
    """Generate statement file content that is usually corrupt and occasionally valid."""
    title = rng.choice(
        [account_number.encode(), "é5".encode(), b"", b"nobody", b"\xff", b"a\nb"]
    )
    padding = rng.randbytes(rng.choice([0, 1019, 1020]))
    pdf = (
        b"%PDF-\xf0\xe2/Title (Statement "
        + title
        + b") /Title (Statement 7)%%EOF"
        + padding
    )
    return rng.choice(
        [
            None,
            b"",
            b"<html>",
            b"%PDF-/Title (Statement 7",
            bytes(57),
            bytes(58),
            *[pdf] * 7,
        ]
    )


def _random_log_lines(rng: Random, log_file: str) -> list[dict]:
    line_numbers = rng.sample(range(-2, 150), 120)
    return [
        {"log_file": log_file, "line_no": line_no, "line": _random_log_text(rng)}
        for line_no in line_numbers
    ]


def _random_log_files(rng: Random) -> list[dict]:
    """Generate malformed log files with valid and nearly valid names."""
    bom = b"\xef\xbb\xbf"
    fragments = [
        b"\n",
        b"\r",
        b"\r\n",
        bom,
        b"\xc3\xa9",
        b"\xe9",
        b"\x80\x81\x9d",
        b"\x00\x85",
        b"\xed\xa0\x80",
        b"a ",
    ]
    files = {
        f"logs/{office}/email_log_20230105.txt": data
        for office, data in enumerate([None, b"", bom, b"\n"])
    }
    paths = [
        f"logs/{office}/email_log_20230205.txt" for office in ("", "a/b", *range(20))
    ]
    for log_path in [*LOG_FILES, *paths, "logs/a/email_log_٢0240305.txt"]:
        files[log_path] = b"".join(rng.choices(fragments, k=rng.randint(1, 40)))
    return [
        {"path": path, "modification_time": TIMES[0], "length": 0, "content": data}
        for path, data in files.items()
    ]


def _random_log_text(rng: Random) -> str:
    account = _skewed_choice(rng, "7", IDS[:20])
    error = rng.choice(ERRORS)
    email = rng.choice(
        [
            "None",
            "",
            "ann@mail.example",
            " ANN@mail.example",
            "trial@acme.example",
            "a for cu_id b",
        ]
    )
    path = rng.choice(
        ["D:\\bills\\os_7.pdf", "bills/os_é.pdf", "a\\b/c - d: e", "bills/", ""]
    )
    message = rng.choice(
        [
            *[
                "Mail service initialized successfully",
                "Mail service initialized successfully ",
            ],
            *[
                "Successfully retrieved customer data from database",
                f"Database connection error: {error}",
            ],
            *[
                f"Attached PDF: {path}",
                f"Failed to send email to {email} for cu_id {account}: {error}",
            ]
            * 2,
            *[
                f"PDF not found for cu_id {account}: {path}",
                f"Email sent to {email} for cu_id {account}",
            ]
            * 5,
            *[
                "",
                "Email sent to nobody",
                "Failed to send email to a: b for cu_id 7",
                " Attached PDF: x",
            ],
        ]
    )
    month = rng.choice(["2023-12", "2024-01", "2024-02", "2024-03", "2024-05"])
    timestamp = f"{month}-10 02:30:0{rng.randint(0, 1)},007"
    if rng.random() < 0.1:
        timestamp = rng.choice(
            [
                "2024-02-30 08:00:00,000",
                "2024-02-10 24:00:00,000",
                "2024-02-10 08:00:60,000",
                "",
                "x",
            ]
        )
    return f"{timestamp} - {rng.choice(['INFO', 'WARNING', 'ERROR'] * 5 + ['DEBUG'])} - {message}"


def _random_reply(rng: Random, reply_id: int, accounts: list[dict]) -> dict:
    holder = rng.choice(accounts) | rng.choice(
        [*[{}] * 18, {"cu_id": "404"}, {"email": "stranger@web.example"}]
    )
    return {
        "reply_id": reply_id,
        "run_date": rng.choice([date(2025, 3, 31), date(2025, 4, 5), date(2025, 5, 5)]),
        "cu_id": holder["cu_id"].lstrip(" "),
        "email": holder["email"] or "",
        "replied_at": rng.choice(TIMES) + timedelta(minutes=rng.choice([0, 0, 5, 7])),
        "status_code": rng.choice([None, 202, 400, 550, 550, 503]),
        "error": rng.choice([None, None, *ERRORS]),
    }


def _make_group(code: str, send_day: int, subject: str, body: str) -> dict:
    templates = {"subject_template": subject, "body_template": body}
    return {
        "p_grp_code": code,
        "send_day": send_day,
        "sender": "groups@acme.example",
        **templates,
    }
