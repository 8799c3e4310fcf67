"""Per-message MIME reading: the small Python helper behind the parse job.

Spark has no MIME parser or legacy charset codecs, so this one step runs in
Python on the executors, one Arrow batch at a time (see
``mailyard.operators.parse``).  It uses the standard-library ``email``
package with its default (compat32) policy.

Header values are looked up ignoring case, first occurrence wins, and are
kept as they are: folding stays, encoded words are not decoded.  Raw 8-bit
bytes in a header are read as UTF-8 with undecodable bytes dropped.

The body is the first ``text/plain`` part, in depth-first order and into
attached messages, whose Content-Disposition text lacks the case-sensitive
substring ``attachment``; a multipart message without one has body ``''``; a
single-part message gives its payload whatever its type.  Transfer encoding
is undone and the bytes are decoded with the declared charset, else UTF-8,
dropping undecodable bytes.
"""

from __future__ import annotations

import codecs
import email
import email.parser
import hashlib
import re
from email.message import Message

EMPTY_MESSAGE = "empty message"
UNKNOWN_CHARSET = "unknown charset"
UNREADABLE_MESSAGE = "unreadable message"

HEADER_FIELDS = {
    "to_raw": "to",
    "from_raw": "from",
    "subject": "subject",
    "cc_raw": "cc",
    "sent": "date",
    "received": "received",
}


class UnknownCharset(Exception):
    """The chosen text part declares a charset Python cannot decode with."""


def _as_text(value: object) -> str:
    text = str(value)
    try:
        text.encode("ascii")
        return text
    except UnicodeEncodeError:
        return text.encode("ascii", "surrogateescape").decode("utf-8", "ignore")


def header_values(msg: Message, names: dict[str, str]) -> dict[str, str | None]:
    """First value of each wanted header (lower-case names), as stored."""
    wanted = {header: key for key, header in names.items()}
    found: dict[str, str | None] = {key: None for key in names}
    for name, value in msg.raw_items():
        key = wanted.get(name.lower())
        if key is not None and found[key] is None:
            found[key] = _as_text(value)
    return found


def _decode_part(part: Message) -> str:
    payload = part.get_payload(decode=True)
    if not isinstance(payload, bytes):
        payload = b""
    charset = part.get_content_charset()
    if not charset:
        return payload.decode("utf-8", "ignore")
    try:
        codecs.lookup(charset)
        return payload.decode(charset, "ignore")
    except (LookupError, UnicodeError, ValueError, TypeError) as exc:
        raise UnknownCharset(charset) from exc


def message_body(msg: Message) -> str:
    """The stored text body of a parsed message (see the module docstring)."""
    if msg.is_multipart():
        for part in msg.walk():
            disposition = str(part.get("Content-Disposition"))
            if part.get_content_type() == "text/plain" and "attachment" not in disposition:
                return _decode_part(part)
        return ""
    return _decode_part(msg)


def parse_message(content: bytes | None, with_body: bool = True) -> dict[str, str | None]:
    """Stored columns of one raw message, or an ``error`` with them all NULL.

    With ``with_body=False`` only the top-level headers are parsed and the
    body is left NULL, so no charset can make the message a reject; an
    empty message is still one.
    """
    result: dict[str, str | None] = {key: None for key in HEADER_FIELDS}
    result["body"] = None
    result["error"] = None
    if not content:
        result["error"] = EMPTY_MESSAGE
        return result
    try:
        if with_body:
            msg = email.message_from_bytes(content)
        else:
            msg = email.parser.BytesParser().parsebytes(content, headersonly=True)
        values = header_values(msg, HEADER_FIELDS)
        body = message_body(msg) if with_body else None
    except UnknownCharset:
        result["error"] = UNKNOWN_CHARSET
        return result
    except Exception:
        result["error"] = UNREADABLE_MESSAGE
        return result
    result.update(values)
    if result["to_raw"] is None:
        result["to_raw"] = ""
    result["body"] = body
    return result


# One parameter of a header value: its name, then a quoted or a plain value.
_PARAMETER = re.compile(r';\s*([^\s=;]+)\s*=\s*("(?:\\.|[^"\\])*"|[^;]*)', re.DOTALL)


def _file_name(disposition: str) -> str | None:
    """The plain ``filename`` parameter without its quotes; nothing in it is decoded."""
    for name, value in _PARAMETER.findall(disposition):
        if name.lower() == "filename":
            value = value.strip()
            return value[1:-1] if len(value) > 1 and value[0] == value[-1] == '"' else value
    return None


def attachments(content: bytes | None) -> list[dict]:
    """The attached files of one raw message, depth-first, with their bytes.

    An attachment is a part without parts of its own whose Content-Disposition
    holds the text ``attachment``: the parts that ``message_body`` passes over.
    """
    found = []
    for part in email.message_from_bytes(content or b"").walk():
        disposition = _as_text(part.get("Content-Disposition", ""))
        if part.is_multipart() or "attachment" not in disposition:
            continue
        data = part.get_payload(decode=True) or b""
        found.append(
            {
                "part": len(found),
                "file_name": _file_name(disposition),
                "content_type": part.get_content_type(),
                "size_bytes": len(data),
                "sha256": hashlib.sha256(data).hexdigest(),
                "content": data,
            }
        )
    return found
