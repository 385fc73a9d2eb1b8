"""Finding secrets in text by fixed patterns and by how little a compressor can predict them.

Three kinds have a form of their own: assignments of passwords, tokens and keys,
cloud access keys, and long hexadecimal strings. Other secrets have no fixed form,
but they are random, and stand near words that speak of them. So every long
unbroken string that follows such a word is measured: a zstandard compressor is
primed with a dictionary of common identifiers and code and with the text around
the string, and compresses the context with and without it. A name or a path costs
few extra bytes then, a random key almost as many as it holds. Strings whose extra
bytes stay above ``novelty`` times their length are reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.llm.text import whole_text

KINDS = ("assign", "access", "hex", "novel")
MIN_VALUE = 8
REPLACEMENT = "[secret]"

_ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

# Words that announce a secret, and how far before a string they may stand. The
# string itself, or another one in between, does not count towards the reach.
_SENSITIVE = re.compile(r"(?ai)(?:passw|secret|token|api.?key|private.?key|credential|bearer|authori[sz]ation|signature)")
_STRING = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
SHORTEST = 20
REACH = 60
# The last line of a key in PEM form, which may be shorter than that.
_LAST_LINE = re.compile(r"(?:\s|\\[rn])+[A-Za-z0-9+/=]{1,19}(?=(?:\s|\\[rn])+-----END)")

# Extra compressed bytes per character: base64 of random bytes needs about 0.75,
# random hexadecimal digits 0.5, words and identifiers less than 0.4.
NOVELTY = 0.6
CONTEXT = 400

# Identifiers, names and code that surround secrets without being secret.
_COMMON = """
import os sys json requests from config settings environment variables default value none null true false
def get_client(self, user_name, account_id): return self.session.get(url, headers=headers, timeout=timeout)
const response = await fetch(endpoint, { method: 'POST', headers: { 'Content-Type': 'application/json' } });
export DATABASE_URL=postgres://localhost:5432/database AWS_ACCESS_KEY_ID AWS_SECRET_ACCESS_KEY AWS_DEFAULT_REGION
client_id client_secret access_token refresh_token api_key private_key public_key certificate authorization bearer
username password_hash password_reset_token authentication_handler validate_credentials example placeholder changeme
/usr/local/lib/python/site-packages /home/user/projects/src/main/java/resources/application.properties
https://www.example.com/path/to/document/index.html?query=string&page=number abcdefghijklmnopqrstuvwxyz
ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 0123456789abcdef xxxxxxxxxxxxxxxxxxxxxxxx ------------------------ ========
""".encode()


def _novel(text: str, start: int, end: int, novelty: float) -> bool:
    """Whether a string costs a compressor that knows its surroundings ``novelty`` bytes a character or more."""
    import zstandard as zstd

    # A copy of the string nearby would make it look known, so copies are taken out first.
    value = text[start:end]
    copy, wide = value.strip("+/_=-") or value, CONTEXT + len(value)
    before = text[max(0, start - wide):start].replace(copy, " ")[-CONTEXT:]
    after = text[end:end + wide].replace(copy, " ")[:CONTEXT]
    primed = zstd.ZstdCompressor(level=19, dict_data=zstd.ZstdCompressionDict(
        _COMMON + f"{before} {after}".encode(), dict_type=zstd.DICT_TYPE_RAWCONTENT))
    lead = before[-40:].encode()
    return len(primed.compress(lead + value.encode())) - len(primed.compress(lead)) >= novelty * len(value)


def find_secrets(text: str, novelty: float = NOVELTY) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, in characters, by start and then kind.

    Matches of one kind don't overlap; a string already found by its form is not
    measured again.
    """
    found = [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    covered: list[list[int]] = []
    for a, b in sorted(s[1:] for s in found):
        if covered and a <= covered[-1][1]:
            covered[-1][1] = max(b, covered[-1][1])
        else:
            covered.append([a, b])
    # Strings are looked at from left to right, so those covered before them are passed once.
    passed, last = 0, 0
    for word in _SENSITIVE.finditer(text):
        at, reach = max(word.end(), last), word.end() + REACH
        while near := _STRING.search(text, at, reach + SHORTEST):
            start, end = _STRING.match(text, near.start()).span()
            at = last = end
            while passed < len(covered) and covered[passed][1] <= start:
                passed += 1
            known = passed < len(covered) and covered[passed][0] < end
            if known or _novel(text, start, end, novelty):
                # Keys go on in further lines, and signed tokens behind dots.
                start = end if known else start
                if rest := _LAST_LINE.match(text, end):
                    at = last = end = rest.end()
                reach = end + REACH
                if start < end:
                    found.append(("novel", start, end))
            else:
                reach += end - start
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(docs: DataFrame, novelty: float = NOVELTY) -> DataFrame:
    """(doc_id, spans) for every document; spans are structs of kind, start and end in characters.

    Null and empty texts have no spans; repeated rows have the same ones.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t.as_py(), novelty)] for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), whole_text()).mapInArrow(
        run, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def redact(text: str, novelty: float = NOVELTY) -> str:
    """The text with every secret replaced; overlapping ones become one replacement."""
    parts, at = [], 0
    for _, start, end in find_secrets(text, novelty):
        if start >= at:
            parts += [text[at:start], REPLACEMENT]
        at = max(at, end)
    return "".join(parts) + text[at:]


def redact_secrets(docs: DataFrame, novelty: float = NOVELTY) -> DataFrame:
    """``docs`` with secrets in ``text`` replaced, and ``n_chars`` counted anew where it changed.

    All rows and columns stay; null texts stay null.
    """
    at = docs.columns.index("text")
    count_at = docs.columns.index("n_chars") if "n_chars" in docs.columns else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old = batch.column(at)
            new = [None if not t.is_valid else redact(t.as_py(), novelty) for t in old]
            columns = list(batch.columns)
            columns[at] = pa.array(new, old.type)
            if count_at is not None:
                columns[count_at] = pa.array([n if t is None or t == o.as_py() else len(t) for t, o, n in zip(
                    new, old, columns[count_at].to_pylist())], columns[count_at].type)
            yield pa.record_batch(columns, batch.schema.names)

    return docs.mapInArrow(run, docs.schema)
