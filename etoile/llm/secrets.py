"""Secrets in texts: fixed patterns, and strings that are new to a primed compressor.

Patterns find assigned passwords and tokens, access keys and long hexadecimal
strings.  Other credentials have no fixed form, but they are random.  So a string
that follows a sensitive word is compressed together with the plain text around it,
by a compressor primed with that kind of text and with common identifiers: names
and words cost few bytes more than the surroundings alone, a random key costs
almost its full length.  Strings joined by line ends or dots, as in private keys and
web tokens, are one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache, partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

#: Kinds of findings, in the order in which those that start together are listed.
KINDS = ("assign", "access", "hex", "novel")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

#: Shorter strings carry too little to tell a key from an abbreviation.
NOVEL_LENGTH = 16
#: Text before and after a candidate that it is compressed with.
SURROUNDINGS = 80
#: Compressed bytes per character from which a candidate counts as random; strings without any known part take one.
NOVEL_SHARE = 0.85
#: Longer strings are measured in pieces: in one piece, a compressor would learn a key's alphabet and write it shorter.
PIECE_LENGTH = 40

# An equals sign belongs to a candidate only as padding at its end; elsewhere it parts a name from its value.
_STRING = r"[A-Za-z0-9+/_-]{%d,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?" % NOVEL_LENGTH
# Lines of a key block, whose last one may be short, and the parts of a web token.
_CANDIDATE = re.compile(rf"{_STRING}(?:(?:\.|\r?\n[ \t]*){_STRING})*(?:\r?\n[ \t]*[A-Za-z0-9+/]{{1,{NOVEL_LENGTH - 1}}}={{0,2}}(?=\s*-----END))?")
_ASSIGNED = re.compile(r"""[:=]\s*["']?$""")
# Where a word starts or ends: beside anything but a letter, and at the capitals of secretKey and AWSSecret.
_EDGE = r"(?:(?<![A-Za-z])|(?![A-Za-z])|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z]))"
_SENSITIVE = re.compile(
    _EDGE + r"(?i:auth|authorization|bearer|credentials?|key|passphrase|password|passwd|private|pwd|secret|session|signature|token)" + _EDGE,
    re.ASCII)

#: Identifiers that often stand next to sensitive words in code and configuration without being secret.
IDENTIFIERS = """
access_token refresh_token client_secret client_id api_key apiKey private_key public_key secret_key session_id
authorization Authorization: Bearer authentication authenticate credentials password_hash passwordResetToken
get_password set_password validate_token token_expiry_seconds max_tokens tokenizer_config keyboard_interrupt
PRIMARY KEY FOREIGN KEY REFERENCES constraint_name configuration environment production development
https://www.example.com/ localhost application/json content-type user_name username email_address
AbstractFactory SingletonBean ProxyManager ServiceController RequestHandler ResponseListener DefaultProvider
ContextAdapter DataSource MessageBuilder EventListener ConnectionPool TransactionRepository ApplicationModule
import from return function class public static void const self this None null true false default
BEGIN PRIVATE KEY END PUBLIC KEY CERTIFICATE abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789
"""


@cache
def _compressor() -> zstandard.ZstdCompressor:
    primer = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=19, dict_data=primer, write_content_size=False, write_checksum=False, write_dict_id=False)


def marginal_bytes(text: str, start: int, end: int) -> int:
    """The compressed bytes that text[start:end] adds to the plain text around it, which leaves out other long strings."""
    around = text[max(0, start - SURROUNDINGS):start] + " " + text[end:end + SURROUNDINGS]
    around = _CANDIDATE.sub("", around).encode(errors="replace")
    compress = _compressor().compress
    alone = len(compress(around))
    pieces = -(-(end - start) // PIECE_LENGTH)
    cuts = [start + (end - start) * k // pieces for k in range(pieces + 1)]
    return sum(len(compress(around + text[a:b].encode())) - alone for a, b in zip(cuts, cuts[1:]))


def _is_mixed(word: str) -> bool:
    """Whether a string mixes letters with digits or changes case inside, as random keys do."""
    return not word.isalpha() and any(map(str.isdigit, word)) and any(map(str.isalpha, word)) or (
        any(map(str.isupper, word[1:])) and any(map(str.islower, word)))


def _is_unspeakable(word: str) -> bool:
    """Whether letters have too few vowels among them for words; half of all random strings do."""
    return word.isalpha() and 4 * sum(c in "aeiouyAEIOUY" for c in word) < len(word)


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """All findings as (start, end, kind), by start and then by the order of KINDS."""
    found = []
    if ":" in text or "=" in text:
        found = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    known = list(found)
    for m in _CANDIDATE.finditer(text):
        start, end = m.span()
        context = start
        for a, b, _ in known:  # a pattern may have found the first line of a key
            if a <= start < b < end:
                start = b + len(text[b:end]) - len(text[b:end].lstrip(".=\r\n\t "))
        if (end - start >= NOVEL_LENGTH and not any(a < end and start < b for a, b, _ in known)
                and (_is_mixed(text[start:end]) or _is_unspeakable(text[start:end]) and _ASSIGNED.search(text, max(0, start - 4), start))
                and _SENSITIVE.search(text, max(0, context - SURROUNDINGS), context)
                and marginal_bytes(text, start, end) >= NOVEL_SHARE * (end - start)):
            found.append((start, end, "novel"))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2]), x[1]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        spans = [[{"kind": k, "start": a, "end": b} for a, b, k in find_secrets(t.as_py() or "")] for t in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], ["doc_id", "secrets"])


def scan_secrets(documents: DataFrame) -> DataFrame:
    """The secrets in each text of ``documents(doc_id, text)``: doc_id, secrets.

    ``secrets`` is an array of (kind, start, end) with positions in code points, the
    end exclusive, sorted by start and then kind; findings of different kinds may
    overlap.  A null or empty text has none.  Every row gets a result, also where a
    doc_id is null or repeats; other columns are ignored.
    """
    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        _scan, "doc_id long, secrets array<struct<kind string, start long, end long>>")


def _redact(batches: Iterator[pa.RecordBatch], replacement: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text in batch["text"].to_pylist():
            parts, at = [], 0
            for start, end, _ in find_secrets(text or ""):
                if start >= at:
                    parts += [text[at:start], replacement]
                at = max(at, end)
            texts.append("".join([*parts, text[at:]]) if parts else text)
        column = batch.schema.get_field_index("text")
        yield batch.set_column(column, batch.schema.field(column), pa.array(texts, batch.schema.field(column).type))


def redact_secrets(documents: DataFrame, replacement: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced; findings that overlap are replaced as one."""
    return documents.mapInArrow(partial(_redact, replacement=replacement), documents.schema)
