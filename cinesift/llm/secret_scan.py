"""Credentials in texts: patterns, and keys and tokens confirmed by their structure.

Patterns alone find named values, access ids and long hexadecimal strings. For private keys
and signed tokens a pattern only names a candidate. It is decoded, and reported if what is
inside holds together: lengths nested in lengths that fill the data exactly, with the fields
of a key, or a token header that names its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

KINDS = ("assign", "access", "hex", "token", "key")
BASE_KINDS = KINDS[:3]

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])ey[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
# in JSON and source code, line breaks, slashes and equals signs can be escaped, also more than once
_ESCAPED = re.compile(r"\\+(?:[nrt]|u003[dD])?")
_ARMOUR = re.compile(r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----((?:[A-Za-z0-9+/=\s]|\\+(?:[nrt/\s]|u003[dD]))+)-----END \1-----")
# keys without armour: base64 of a sequence or of an OpenSSH key, or hexadecimal of a sequence
_BARE_KEY = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nrt]))(?:M[A-P]|b3BlbnNzaC1rZXkt)[A-Za-z0-9+/]{38,}={0,2}|(?<![0-9A-Fa-f])30(?:[0-9A-Fa-f]{2}){30,}")

_OPENSSH = b"openssh-key-v1\0"
_SEQUENCE, _INTEGER, _OCTETS, _OBJECT_ID = 0x30, 0x02, 0x04, 0x06


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of the encoded elements that fill ``data`` exactly, else null."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length = data[at], data[at + 1]
        at += 2
        if length >= 0x80:
            size = length & 0x7F
            length = int.from_bytes(data[at:at + size], "big")
            at += size
            if not 1 <= size <= 4:
                return None
        if at + length > len(data):
            return None
        found.append((tag, data[at:at + length]))
        at += length
    return found


def is_private_key(data: bytes) -> bool:
    """Whether bytes are a private key: RSA, DSA, elliptic curve, PKCS #8 (plain or encrypted), or OpenSSH."""
    if data.startswith(_OPENSSH):
        # three names or options, the number of keys, and the public key, each after its length
        at = len(_OPENSSH)
        for part in range(5):
            if part == 3:
                at += 4
                continue
            at += 4 + int.from_bytes(data[at:at + 4], "big")
            if at > len(data):
                return False
        return at < len(data)
    outer = _elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != _SEQUENCE:
        return False
    fields = _elements(outer[0][1]) or []
    tags = [tag for tag, _ in fields]
    if (len(tags) == 6 or len(tags) >= 9) and set(tags) == {_INTEGER}:  # DSA has six, RSA nine or more
        return True
    if tags[:2] == [_INTEGER, _OCTETS]:
        return fields[0][1] == b"\1" and len(fields[1][1]) >= 16
    algorithm = next((content for tag, content in fields[:2] if tag == _SEQUENCE), None)
    named = algorithm is not None and [tag for tag, _ in _elements(algorithm) or []][:1] == [_OBJECT_ID]
    return named and tags[:3] in ([_INTEGER, _SEQUENCE, _OCTETS], [_SEQUENCE, _OCTETS])


def is_signed_token(text: str) -> bool:
    """Whether the first part of a dotted token is a header that names its algorithm."""
    head = text.split(".", 1)[0]
    try:
        header = json.loads(base64.urlsafe_b64decode(head + "=" * (-len(head) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _decoded(text: str) -> bytes:
    body = "".join(text.split())
    try:
        return bytes.fromhex(body) if body.startswith("30") else base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
    except (ValueError, binascii.Error):
        return b""


def _spans(text: str) -> Iterator[Span]:
    for m in _ASSIGN.finditer(text):
        if m.end(1) - m.start(1) >= 6:
            yield Span("assign", m.start(), m.end())
    for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
        for m in pattern.finditer(text):
            yield Span(kind, m.start(), m.end())
    for m in _TOKEN.finditer(text):
        if is_signed_token(m[0]):
            yield Span("token", m.start(), m.end())
    armoured = []
    for m in _ARMOUR.finditer(text):
        if is_private_key(_decoded(_ESCAPED.sub("", m[2]))):
            armoured.append(m.span())
            yield Span("key", m.start(), m.end())
    for m in _BARE_KEY.finditer(text):
        inside = any(start <= m.start() < end for start, end in armoured)
        if not inside and is_private_key(_decoded(m[0])):
            yield Span("key", m.start(), m.end())


def find_secrets(text: str | None) -> list[Span]:
    """All spans of a text in code points, by start and then kind; none for a null text."""
    return sorted(_spans(text or ""), key=lambda s: (s.start, KINDS.index(s.kind)))


_SPAN = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])


@F.pandas_udf(ArrayType(_SPAN))
def _found(texts: pd.Series) -> pd.Series:
    return pd.Series([[s._asdict() for s in find_secrets(x)] for x in texts], dtype=object)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets`` of every row: kind, start and end (exclusive) in code points.

    Rows without secrets have an empty array, and repeated rows each come back.
    """
    return docs.select("doc_id", _found("text").alias("secrets"))


def summarize_secrets(found: DataFrame) -> DataFrame:
    """Counts by pattern, all spans as text, and a digest of the spans that patterns alone give."""
    def joined(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    base = f"filter(secrets, s -> s.kind IN {BASE_KINDS})"
    return found.selectExpr(
        "doc_id", *(f"CAST(size(filter(secrets, s -> s.kind = '{k}')) AS BIGINT) AS n_{k}" for k in BASE_KINDS),
        f"sha2({joined(base)}, 256) AS base_sha256", f"{joined('secrets')} AS spans")
