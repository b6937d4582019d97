"""Schemas for the input tables and for outputs shared by several jobs."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TIME = TimestampNTZType()
AMOUNT = DecimalType(19, 4)
MONEY = DecimalType(28, 4)


def struct_of(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_FILES_SCHEMA = struct_of(
    path=TEXT, modification_time=TIME, length=LongType(), content=BinaryType()
)

SCHEMAS = {
    "accounts": struct_of(
        cu_id=TEXT,
        num=LongType(),
        bill_name=TEXT,
        greeting=TEXT,
        email=TEXT,
        p_grp_code=TEXT,
    ),
    "inv_head": struct_of(
        inv_id=LongType(),
        inv_cu_id=TEXT,
        inv_date=TIME,
        inv_total=AMOUNT,
        inv_paid=AMOUNT,
    ),
    "inv_changes": struct_of(
        change_id=LongType(),
        changed_at=TIME,
        op=TEXT,
        inv_id=LongType(),
        inv_cu_id=TEXT,
        inv_date=TIME,
        inv_total=AMOUNT,
        inv_paid=AMOUNT,
    ),
    "statement_files": _FILES_SCHEMA,
    "log_files": _FILES_SCHEMA,
    "mail_log": struct_of(log_file=TEXT, line_no=IntegerType(), line=TEXT),
    "send_replies": struct_of(
        reply_id=LongType(),
        run_date=DateType(),
        cu_id=TEXT,
        email=TEXT,
        replied_at=TIME,
        status_code=IntegerType(),
        error=TEXT,
    ),
    "group_settings": struct_of(
        p_grp_code=TEXT,
        send_day=IntegerType(),
        sender=TEXT,
        subject_template=TEXT,
        body_template=TEXT,
    ),
}

# Columns common to every outbox; jobs may add their own. `path` is set only for single-statement emails.
MESSAGE_SCHEMA = struct_of(
    message_id=TEXT,
    version=TEXT,
    form=TEXT,
    p_grp_code=TEXT,
    account=TEXT,
    balance_due=MONEY,
    path=TEXT,
    sender=TEXT,
    recipient=TEXT,
    payload=TEXT,
)

# A message with one account holder's statement attached.
STATEMENT_MESSAGE_SCHEMA = struct_of(
    **{field.name: field.dataType for field in [*MESSAGE_SCHEMA, *SCHEMAS["accounts"]]},
    subject=TEXT,
    body=TEXT,
    modification_time=TIME,
    length=LongType(),
    attachment_sha256=TEXT,
)

# A statement message plus the two partition columns of the all-groups outbox.
GROUP_MESSAGE_SCHEMA = StructType(
    [*STATEMENT_MESSAGE_SCHEMA, *struct_of(send_date=DateType(), billing_group=TEXT)]
)

# A reply as stored by dispatch in its run date partition. An accepted email may still have refused recipients.
DISPATCH_REPLY_SCHEMA = struct_of(
    message_id=TEXT,
    **{
        field.name: field.dataType
        for field in SCHEMAS["send_replies"]
        if field.name != "run_date"
    },
    refused=TEXT,
)

# A stored log line. Lines written by this library also record their run and the related reply.
LOG_LINE_SCHEMA = StructType(
    [*SCHEMAS["mail_log"], *struct_of(run_id=TEXT, reply_id=LongType())]
)
