"""Secrets in texts, also behind layers of encoding.

Three kinds are looked for: assignments to names like ``password`` or ``api_key``, access keys, and long
hexadecimal strings. Each text starts a worklist. A layer taken from it is scanned; then its URL escapes,
Unicode escapes and base64 runs (with what is compressed in them) are unwrapped to new layers, until none
is new. Every character of a layer knows the span of the original text it comes from, so a secret found
in any depth gets a span of the text itself.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.workers import share_code

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"\\u\{([0-9A-Fa-f]{1,6})\}|\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})|&#x([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});")
#: Lines of base64 that only their breaks separate; the last, if short, may as well be a word that follows.
_BASE64 = re.compile(
    r"([A-Za-z0-9+/_-]{16,}+(?:[\x20\t]*\r?\n[\x20\t]*[A-Za-z0-9+/_-]{16,}+)*+)(?:[\x20\t]*\r?\n[\x20\t]*([A-Za-z0-9+/_-]{1,15}+))?(={0,2})"
)
#: Bytes written as escapes, with those between that need none; a zlib head may begin with such a one.
_RAW_URL = re.compile(r"([(8HXhx]?%[0-9A-Fa-f]{2}(?:%[0-9A-Fa-f]{2}|[!-$&-~])*+)")
_RAW_HEX = re.compile(r"""([(8HXhx]?\\(?:x|u00)[0-9A-Fa-f]{2}(?:\\(?:x|u00)[0-9A-Fa-f]{2}|\\[abfnrtv0'"\\]|[\x20-\[\]-~])*+)""")
_BYTE = re.compile(r"(?:%|\\x|\\u00)([0-9A-Fa-f]{2})|\\(.)|(.)")
_NAMED = dict(zip("abfnrtv0", b"\a\b\f\n\r\t\v\0", strict=True))
_STANDARD = bytes.maketrans(b"-_", b"+/")
#: How gzip and zlib data begin.
_PACKED = re.compile(rb"\x1f\x8b\x08|[\x08\x18\x28\x38\x48\x58\x68\x78][\x00-\xff]")
#: Bytes that decoding could not use, and ASCII characters of two bytes each.
_ESCAPED = re.compile("[\ud800-\udfff]")
_WIDE = re.compile(rb"(?:[\x01-\x7f]\x00){6,}[\x01-\x7f]?")

#: Texts without a match of this have nothing to find or unwrap. It runs over whole columns in Arrow.
_ANY = (
    r"(?i:password|passwd|secret|token|api_?key)|AKIA|[0-9a-f]{24}|%[0-9A-Fa-f]{2}|\\[ux]|&#|[A-Za-z0-9+/_-]{16}"
)

_LIKELY = re.compile(_ANY)

#: Compressed data is unwrapped in windows of about this many bytes, each with the end of the one before, and
#: fed in steps.
WINDOW, OVERLAP, STEP = 1 << 24, 1 << 16, 1 << 12


@dataclass
class Layer:
    """A text and, for each character, where its source begins and ends in the original; none for the
    original itself."""

    text: str
    begin: np.ndarray | None = None
    end: np.ndarray | None = None

    def span(self, a: int, b: int) -> tuple[int, int]:
        if self.begin is None:
            return a, b
        return int(self.begin[a]), int(self.end[b - 1])

    def source(self, a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        if self.begin is None:
            return np.arange(a, b), np.arange(a + 1, b + 1)
        return self.begin[a:b], self.end[a:b]


def find_plain(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the secrets that stand openly in a text: matches of each kind from the
    left, without overlap. A value assigned must have 6 characters or more."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


def _replaced(layer: Layer, pieces: list[tuple[int, int, str]]) -> Layer:
    """The layer with spans replaced by decoded text, whose characters all stand for the whole span."""
    text, begins, ends, at = [], [], [], 0
    for a, b, new in [*pieces, (len(layer.text), len(layer.text), "")]:
        begin, end = layer.source(at, a)
        text += [layer.text[at:a], new]
        begins.append(begin)
        ends.append(end)
        if new:
            first, last = layer.span(a, b)
            begins.append(np.full(len(new), first))
            ends.append(np.full(len(new), last))
        at = b
    return Layer("".join(text), np.concatenate(begins), np.concatenate(ends))


def _url(layer: Layer) -> Iterator[Layer]:
    pieces = []
    for run in _URL.finditer(layer.text):
        raw, at = bytes.fromhex(run[0].replace("%", "")), run.start()
        # One character at a time keeps spans narrow.
        for char in raw.decode("utf-8", "surrogateescape"):
            size = 3 * len(char.encode("utf-8", "surrogateescape"))
            pieces.append((at, at + size, "\ufffd" if "\ud800" <= char <= "\udfff" else char))
            at += size
    if pieces:
        yield _replaced(layer, pieces)


def _unicode(layer: Layer) -> Iterator[Layer]:
    pieces = []
    for m in _UNICODE.finditer(layer.text):
        code = int(m[5]) if m[5] else int(m[1] or m[2] or m[3] or m[4], 16)
        valid = code < 0x110000 and not 0xD800 <= code < 0xE000
        pieces.append((*m.span(), chr(code) if valid else "\ufffd"))
    if pieces:
        yield _replaced(layer, pieces)


def _decoded(raw: bytes, begin: np.ndarray, end: np.ndarray, sure: int | None = None) -> Iterator[Layer]:
    """The texts that bytes may hold, given where each byte comes from: UTF-8 with a mark for each byte that
    is none, and what ``_inside`` finds. Whether a text is worth anything is left to the search for
    secrets. Only the first ``sure`` bytes count as text."""
    plain = raw[:sure]
    chars = plain.decode("utf-8", "surrogateescape")
    sizes = 1 if len(chars) == len(plain) else [len(c.encode("utf-8", "surrogateescape")) for c in chars]
    last = np.cumsum(np.broadcast_to(sizes, len(chars)), dtype=np.int64) - 1
    first = np.concatenate([[0], last + 1])[:-1].astype(np.int64)
    yield Layer(_ESCAPED.sub("\ufffd", chars), begin[first], end[last])
    yield from _inside(raw, begin, end, sure)


def _inside(raw: bytes, begin: np.ndarray, end: np.ndarray, sure: int | None = None) -> Iterator[Layer]:
    """UTF-16 text, where every other byte is NUL, and what is compressed."""
    for run in _WIDE.finditer(raw[:sure]):
        # All that secrets and encodings consist of is ASCII, so such runs have them whole in either byte order.
        yield Layer(run[0][::2].decode("latin-1"), begin[run.start() : run.end() : 2], end[run.start() : run.end() : 2])
    for start, stop, window in _inflated(raw):
        for text in (window.decode("utf-8", "replace"), *(run[0][::2].decode("latin-1") for run in _WIDE.finditer(window))):
            yield Layer(text, np.broadcast_to(begin[start], len(text)), np.broadcast_to(end[stop - 1], len(text)))


def _unpacked(raw: bytes, at: int) -> Iterator[tuple[int, bytes]]:
    """What the gzip or zlib data at a place holds, piece by piece, with the place after each; gzip members
    that follow belong to it. Of damaged data, what comes before the damage."""
    unpack, step = zlib.decompressobj(47), STEP
    while at < len(raw):
        before = unpack.copy()
        try:
            piece = unpack.decompress(raw[at : at + step])
        except zlib.error:
            if step == 1:
                return
            unpack, step = before, 1
            continue
        at = min(at + step, len(raw)) - len(unpack.unused_data)
        yield at, piece
        if unpack.eof:
            if raw[at : at + 2] != b"\x1f\x8b":
                return
            unpack, step = zlib.decompressobj(47), STEP


def _inflated(raw: bytes) -> Iterator[tuple[int, int, bytes]]:
    """(start, end, window) of all gzip and zlib data among bytes, wherever it begins."""
    at = 0
    while head := _PACKED.search(raw, at):
        start, at = head.start(), head.start() + 1
        if len(head[0]) == 2 and (head[0][0] << 8 | head[0][1]) % 31:
            continue
        window, fresh, stop = bytearray(), 0, start
        for stop, piece in _unpacked(raw, start):
            window += piece
            fresh += len(piece)
            if fresh >= WINDOW:
                yield start, stop, bytes(window)
                del window[:-OVERLAP]
                fresh = 0
        if fresh:
            yield start, stop, bytes(window)
            # What noise gives before it fails is short, and real data may begin inside it.
            at = stop if fresh > 64 or len(head[0]) == 3 else at


def _escaped_bytes(layer: Layer) -> Iterator[Layer]:
    """What escapes write that is not text as it stands."""
    for runs, sign, plus in ((_RAW_URL, "%", 32), (_RAW_HEX, "\\", 43)):
        for run in runs.finditer(layer.text) if sign in layer.text else ():
            tokens = list(_BYTE.finditer(run[0]))
            raw = bytes(
                int(m[1], 16) if m[1] else _NAMED.get(m[2], ord(m[2])) if m[2] else plus if m[3] == "+" else ord(m[3]) for m in tokens
            )
            begin, end = layer.source(*run.span())
            yield from _inside(raw, begin[[m.start() for m in tokens]], end[[m.end() - 1 for m in tokens]])


def _base64(layer: Layer) -> Iterator[Layer]:
    """Each run from all four alignments, because other characters of the alphabet may stand before it."""
    for run in _BASE64.finditer(layer.text):
        a, b = run.start(), run.end(2) if run[2] else run.end(1)
        data = np.frombuffer(layer.text[a:b].encode(), np.uint8)
        place = np.flatnonzero(data > 32)
        begin, end = (x[place] for x in layer.source(a, b))
        if run[3]:
            end[-1] = layer.span(a, run.end())[1]
        coded = data[place].tobytes().translate(_STANDARD)
        for skip in range(4):
            part = coded[skip : len(coded) - ((len(coded) - skip) % 4 == 1)]
            raw = base64.b64decode(part + b"=" * (-len(part) % 4))
            sure = len(raw)
            if run[2] and not run[3]:
                certain = (len(coded) - len(run[2]) - skip) * 3 // 4
                if len(part) % 4 or not raw[certain:].isascii():
                    sure = certain
            byte = np.arange(len(raw))
            yield from _decoded(raw, begin[skip + byte * 4 // 3], end[skip + (byte * 4 + 6) // 3 - 1], sure)


def find_secrets(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """(plain, hidden) secrets of a text. Hidden ones appear in decoded layers only; those with the kind
    and span of a plain one are left out."""
    plain = find_plain(text)
    hidden: set[tuple[str, int, int]] = set()
    seen, work = {(text, 0, len(text))}, [Layer(text)]
    while work:
        layer = work.pop()
        if layer.begin is not None:
            hidden.update((kind, *layer.span(a, b)) for kind, a, b in find_plain(layer.text))
        for unwrap in (_url, _unicode, _escaped_bytes, _base64):
            for inner in unwrap(layer):
                # Copies of an encoded text stand at different places, and each is looked through.
                known = (inner.text, *inner.span(0, len(inner.text)))
                if known not in seen and _LIKELY.search(inner.text):
                    seen.add(known)
                    work.append(inner)
    return plain, sorted(hidden.difference(plain))


def _ordered(found: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _scan(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("hidden", pa.bool_())]))
    for batch in batches:
        texts = batch.column(column)
        likely = pc.fill_null(pc.match_substring_regex(texts, _ANY), False).to_pylist()
        rows = []
        for text, look in zip(texts, likely, strict=True):
            plain, hidden = find_secrets(text.as_py()) if look else ([], [])
            known = set(hidden)
            rows.append([{"kind": s[0], "start": s[1], "end": s[2], "hidden": s in known} for s in _ordered(plain + hidden)])
        kept = [batch.column(i) for i in range(batch.num_columns) if i != column]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(rows, kind)], [str(i) for i in range(len(kept) + 1)])


def scan(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row with ``secrets``: an array of (kind, start, end, hidden), by start,
    in characters, the end exclusive. Null texts count as empty and have none."""
    share_code(docs.sparkSession)
    rows = docs.select(*keep, F.col(text))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[: len(keep)])
    return rows.mapInArrow(
        lambda b: _scan(b, len(keep)), f"{fields}, secrets array<struct<kind: string, start: long, end: long, hidden: boolean>>"
    )


def redacted(text: str, mark: str = "[SECRET]") -> str:
    """The text with every secret, plain or hidden, replaced; secrets that overlap become one mark."""
    plain, hidden = find_secrets(text)
    out, at = [], 0
    for _, a, b in _ordered(plain + hidden):
        if a >= at:
            out += [text[at:a], mark]
        at = max(at, b)
    return "".join([*out, text[at:]])


def redact(docs: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """``docs`` with all rows and columns, secrets in its texts replaced by a mark. A column ``length``, if
    there is one, follows the new text; null texts stay null."""
    share_code(docs.sparkSession)
    column = docs.columns.index(text)
    size = docs.columns.index(length) if length in docs.columns else None

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(column)
            likely = pc.fill_null(pc.match_substring_regex(texts, _ANY), False).to_pylist()
            new = pa.array([redacted(t.as_py()) if look else t.as_py() for t, look in zip(texts, likely, strict=True)], texts.type)
            columns = list(batch.columns)
            columns[column] = new
            if size is not None:
                changed = pc.fill_null(pc.not_equal(new, texts), False)
                columns[size] = pc.if_else(changed, pc.utf8_length(new).cast(columns[size].type), columns[size])
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(clean, docs.schema)
