"""Fixed schemas of every stored table; nothing is ever inferred."""

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One row per fetched message: the folder, the IMAP UID, the server's
# delivery time and the whole RFC 5322 message.
RAW_MAIL = _struct(
    ("mailbox", StringType()),
    ("uid", LongType()),
    ("internal_ts", TimestampType()),
    ("content", BinaryType()),
)

# The message table: raw header values plus the decoded text body.
STORED_MESSAGES = _struct(
    ("uid", LongType()),
    ("to_raw", StringType()),
    ("from_raw", StringType()),
    ("subject", StringType()),
    ("cc_raw", StringType()),
    ("sent", StringType()),
    ("received", StringType()),
    ("mailbox", StringType()),
    ("body", StringType()),
)

# What a sync appends: the stored columns, key first, plus the parsed send time.
SYNCED_MESSAGES = _struct(
    ("uid", LongType()),
    ("mailbox", StringType()),
    ("to_raw", StringType()),
    ("from_raw", StringType()),
    ("subject", StringType()),
    ("cc_raw", StringType()),
    ("sent", StringType()),
    ("received", StringType()),
    ("body", StringType()),
    ("sent_ts", TimestampType()),
)

# One row per address match in a To, From or CC header.
MAIL_ADDRESSES = _struct(
    ("source_uid", LongType()),
    ("source_field", StringType()),
    ("email_address", StringType()),
    ("name", StringType()),
    ("host_name", StringType()),
    ("mailbox", StringType()),
    ("pos", IntegerType()),
)

MAIL_HOSTS = _struct(("host_name", StringType()), ("category", StringType()))

REJECT_LOG = _struct(
    ("mailbox", StringType()),
    ("uid", LongType()),
    ("error", StringType()),
    ("rejected_at", TimestampType()),
)

HOST_LABEL_EDITS = _struct(
    ("host_name", StringType()),
    ("category", StringType()),
    ("edited_at", TimestampType()),
    ("editor", StringType()),
)

MAILBOX_LISTING = _struct(("entry_no", IntegerType()), ("entry", StringType()))

# Output of the MIME parse: stored columns, send time and an error reason.
PARSED_MESSAGES = _struct(
    *[(f.name, f.dataType) for f in SYNCED_MESSAGES.fields],
    ("error", StringType()),
)

REJECTS = _struct(("mailbox", StringType()), ("uid", LongType()), ("error", StringType()))

# The UIDs of stored messages, as runs without a gap.
UID_RANGES = _struct(("mailbox", StringType()), ("first_uid", LongType()), ("last_uid", LongType()))

# What batches add to the mail counted per sender host: From address rows per host,
# rows that wait for their message, and the latest label edit per host.
SENDER_COUNTS = _struct(("host_name", StringType()), ("n_rows", LongType()))
SENDERS = _struct(
    ("mailbox", StringType()), ("source_uid", LongType()), ("pos", IntegerType()), ("host_name", StringType())
)
LABEL_CHANGES = _struct(("host_name", StringType()), ("category", StringType()), ("edited_at", TimestampType()))

# Messages that waited too long for an answer.
MAIL_ALERTS = _struct(
    ("mailbox", StringType()),
    ("uid", LongType()),
    ("subject", StringType()),
    ("delivered_at", TimestampType()),
    ("due_at", TimestampType()),
)

# Which messages each regular listing of all folders found, and where.
FOLDER_LISTINGS = _struct(
    ("synced_at", TimestampType()), ("mailbox", StringType()), ("uid", LongType()), ("message_id", StringType())
)

# The attached files, each distinct content once.
ATTACHMENT_FILES = _struct(("sha256", StringType()), ("size_bytes", LongType()), ("content", BinaryType()))

TABLES: dict[str, StructType] = {
    "raw_mail": RAW_MAIL,
    "stored_messages": STORED_MESSAGES,
    "mail_addresses": MAIL_ADDRESSES,
    "mail_hosts": MAIL_HOSTS,
    "reject_log": REJECT_LOG,
    "host_label_edits": HOST_LABEL_EDITS,
    "mailbox_listing": MAILBOX_LISTING,
    "reply_mail": RAW_MAIL,
    "folder_listings": FOLDER_LISTINGS,
}

__all__ = [
    "RAW_MAIL",
    "STORED_MESSAGES",
    "SYNCED_MESSAGES",
    "MAIL_ADDRESSES",
    "MAIL_HOSTS",
    "REJECT_LOG",
    "HOST_LABEL_EDITS",
    "MAILBOX_LISTING",
    "FOLDER_LISTINGS",
    "ATTACHMENT_FILES",
    "PARSED_MESSAGES",
    "REJECTS",
    "UID_RANGES",
    "SENDER_COUNTS",
    "SENDERS",
    "LABEL_CHANGES",
    "MAIL_ALERTS",
    "TABLES",
]
