"""Finding secrets in texts, also where they are encoded, and blanking them.

A worklist holds the layers of a text still to be read. Each layer is scanned, and every
stretch of it that decodes (percent signs, Unicode escapes, base64, and gzip or zlib data
inside base64) joins the list as a layer of its own. Layers already seen don't return, so
the work ends also where decoding runs in circles. A secret found inside an encoded stretch
is reported at that stretch's place in the original text; of base64 wrapped into lines, at
the lines that hold it.
"""

from __future__ import annotations

import base64
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame

#: Kinds in the order in which they are listed.
KINDS = ("assign", "access", "hex")

_KEYWORDS = ("passw", "secret", "token", "api")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

#: Codes with what follows them, up to white space or a sign that begins no code.
_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2}[^\s%]*)+")
_BYTES = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_ESCAPES = re.compile(r"(?:\\(?:u[0-9A-Fa-f]{4}|x[0-9A-Fa-f]{2})[^\s\\]*)+")
_PERCENT_EDGE, _ESCAPES_EDGE = re.compile(r"[\s%]"), re.compile(r"[\s\\]")
_ESCAPE = re.compile(r"\\(?:u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2}))")
_PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")
_LINE = re.compile(r"([A-Za-z0-9+/_-]+)={0,2}")
#: A long run of base64 letters, with the runs that line breaks alone part from it.
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]++[ \t]*\r?\n[ \t]*)?[A-Za-z0-9+/_-]{16,}+"
                     r"(?:[ \t]*\r?\n[ \t]*[A-Za-z0-9+/_-]++)*+={0,2}")


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the secrets that stand in the text as it is, in order."""
    found = []
    lower = text.lower()
    if any(k in lower for k in _KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


class _Layer:
    """What the stretch from `start` to `end` of another layer, or of the text itself, decodes to.

    `kept` lists what stands there unencoded: start and end in `text`, and start in the other layer.
    `lines` finds the part of a wrapped stretch that holds some of the characters.
    """

    def __init__(self, text: str, start: int, end: int, kept: list[tuple[int, int, int]] | None = None,
                 lines: Callable[[int, int], tuple[int, int]] | None = None):
        self.text, self.start, self.end, self.kept, self.lines = text, start, end, kept or [], lines
        self.outer: _Layer | None = None

    def within(self, outer: _Layer) -> _Layer:
        self.outer = outer
        self.place = outer.place_of(self.start, self.end)
        return self

    def place_of(self, start: int, end: int) -> tuple[int, int]:
        """The stretch of the original text to report for these characters."""
        if self.outer:
            return self.place
        return self.lines(start, end) if self.lines else (self.start, self.end)

    def source_of(self, start: int, end: int) -> tuple[int, int] | None:
        """Where these characters stand in the original text, or None if any of them is encoded there."""
        layer = self
        while layer:
            i = bisect_right(layer.kept, start, key=lambda piece: piece[0]) - 1
            if i < 0 or end > layer.kept[i][1]:
                return None
            shift = layer.kept[i][2] - layer.kept[i][0]
            start, end, layer = start + shift, end + shift, layer.outer
        return start, end


def _character(m: re.Match) -> str:
    return chr(int(m[1] or m[2], 16))


def _decoded(text: str, start: int, end: int, codes: re.Pattern, decode: Callable[[re.Match], str]) -> _Layer:
    out, kept, length, done = [], [], 0, start
    for m in codes.finditer(text, start, end):
        plain, new = text[done:m.start()], decode(m)
        kept.append((length, length + len(plain), done))
        out += [plain, new]
        length, done = length + len(plain) + len(new), m.end()
    plain = text[done:end]
    return _Layer("".join([*out, plain]), start, end, [*kept, (length, length + len(plain), done)])


def _coded(text: str, stretches: re.Pattern, edge: re.Pattern) -> Iterator[tuple[int, int]]:
    """Start and end of the stretches with codes, each widened to the last edge before it.

    What lies between two stretches is looked at once, so long texts without white space take no longer than others.
    """
    done = 0
    for m in stretches.finditer(text):
        yield m.start() - len(edge.split(text[done:m.start()])[-1]), m.end()
        done = m.end()


def _inflated(data: memoryview) -> tuple[bytes, int, bool]:
    """What gzip or zlib data at the start holds, as far as it is sound, how many bytes it takes, and if it is whole."""
    stream = zlib.decompressobj(zlib.MAX_WBITS | 32)
    try:
        return stream.decompress(data), len(data) - len(stream.unused_data), stream.eof
    except zlib.error:
        stream, out = zlib.decompressobj(zlib.MAX_WBITS | 32), []
    for i in range(len(data)):
        try:
            out.append(stream.decompress(data[i:i + 1]))
        except zlib.error:
            return b"".join(out), i + 1, False
    return b"".join(out), len(data), False


def _contents(data: bytes) -> Iterator[tuple[int, int, str]]:
    """The data and all that is compressed in it, at any depth, as text, with start and end in the data.

    Each byte becomes one character: secrets are ASCII, so what is around them may be of any encoding or none.
    """
    work, seen = [(0, len(data), data)], set()
    while work:
        start, end, part = work.pop()
        if part in seen:
            continue
        seen.add(part)
        yield start, end, part.decode("latin-1")
        at = 0
        while m := _PACKED.search(part, at):
            inner, length, whole = _inflated(memoryview(part)[m.start():])
            at = m.start() + (length if whole else 1)
            if inner:
                work.append((m.start(), m.start() + length, inner) if part is data else (start, end, inner))


def _unpacked(lines: list[re.Match]) -> Iterator[_Layer]:
    """The texts inside a base64 string that is wrapped into these lines.

    It may begin at any letter, as after a path or a hyphen. Four letters make three bytes, so
    four ways to read the lines cover all beginnings; what comes before turns into noise.
    """
    letters = "".join(m[1] for m in lines).translate({ord("-"): "+", ord("_"): "/"})
    ends = list(accumulate(len(m[1]) for m in lines))
    for skipped in range(4):
        body = letters[skipped:]
        body = body[:len(body) - (len(body) % 4 == 1)]

        def place(start: int, end: int, skipped: int = skipped) -> tuple[int, int]:
            first = bisect_right(ends, skipped + start * 4 // 3)
            last = bisect_left(ends, min(ends[-1], skipped - (-end * 4 // 3)))
            return lines[min(first, last)].start(), lines[last].end()

        # the data itself comes first; only there do characters have lines of their own
        for n, (start, end, text) in enumerate(_contents(base64.b64decode(body + "=" * (-len(body) % 4)))):
            yield _Layer(text, *place(start, end), lines=None if n else place)


def _layers(text: str) -> Iterator[_Layer]:
    """The stretches of a text that decode, with what they decode to."""
    if "%" in text:
        yield from (_decoded(text, *at, _BYTES, lambda code: unquote(code[0])) for at in _coded(text, _PERCENT, _PERCENT_EDGE))
    if "\\" in text:
        yield from (_decoded(text, *at, _ESCAPE, _character) for at in _coded(text, _ESCAPES, _ESCAPES_EDGE))
    for m in _BASE64.finditer(text):
        lines = list(_LINE.finditer(text, *m.span()))
        yield from _unpacked(lines)
        if len(lines) > 1:  # a line may also end a string of its own
            for line in lines:
                if len(line[1]) >= 16:
                    yield from _unpacked([line])


def all_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """The base spans, and those together with what encoded layers add.

    A layer adds a span unless the secret is one of the base spans, passed on unencoded.
    """
    base = base_spans(text)
    spans, known, seen = set(base), set(base), set()
    work = list(_layers(text))
    while work:
        layer = work.pop()
        state = (layer.place_of(0, len(layer.text)), layer.text)
        if state in seen:
            continue
        seen.add(state)
        for a, kind, b in base_spans(layer.text):
            source = layer.source_of(a, b) if known else None
            if source is None or (source[0], kind, source[1]) not in known:
                start, end = layer.place_of(a, b)
                spans.add((start, kind, end))
        work += [inner.within(layer) for inner in _layers(layer.text)]
    return base, sorted(spans)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id`, `base` and `spans`: secrets that stand in each whole text, and those with decoded ones.

    Both are arrays of `kind`, `start` and `end` (code points, end exclusive) ordered by start, then
    kind. A null text counts as empty. There is one row for each row of `docs`, repeated or not; ids
    may be null and other columns are ignored.
    """
    texts = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [all_spans(t.as_py() or "") for t in batch.column("text")]
            columns = [pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in f[i]] for f in found], span)
                       for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "base", "spans"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    spans = "array<struct<kind: string, start: long, end: long>>"
    return texts.mapInArrow(run, f"doc_id {kind}, base {spans}, spans {spans}")


def blank(text: str, mark: str) -> str:
    """The text with each secret, or run of overlapping secrets, replaced by the mark."""
    out, done = [], 0
    for start, _, end in all_spans(text)[1]:
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join(out) + text[done:] if out else text


def blank_secrets(docs: DataFrame, mark: str = "[secret]", text_col: str = "text") -> DataFrame:
    """The same rows and columns with every secret in `text_col` replaced by `mark`; null texts stay null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if t is None else blank(t, mark) for t in (x.as_py() for x in batch.column(text_col))]
            i = batch.schema.get_field_index(text_col)
            yield batch.set_column(i, batch.schema.field(i), pa.array(texts, batch.schema.field(i).type))

    return docs.mapInArrow(run, docs.schema)
