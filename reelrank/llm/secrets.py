"""Finding credentials in text, also below layers of encoding.

Every text is a first layer.  Escaped (URL, Unicode), base64 and compressed
stretches of a layer are unwrapped into further layers, which wait in a worklist
and are searched in the same way until nothing is left to unwrap.  An escape is
unwrapped together with those nested in it, so their number doesn't matter.  Layers
are made when their turn comes: no more than one for each depth is held.  A layer
knows which stretches of the one above it comes from, so every finding has a place
in the text.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which findings at one place are listed.
KINDS = ["assign", "access", "hex"]
_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
_HEX = re.compile("[0-9a-f]{24,}")

_ESCAPE = re.compile(r"%[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}")
_AFTER = {"%": re.compile("[0-9A-Fa-f]{2}"), "\\": re.compile("u[0-9A-Fa-f]{4}")}
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_BREAK = re.compile(r"[ \t]*\r?\n[ \t]*")
_LAST_LINE = re.compile(r"[ \t]*\r?\n[ \t]*([A-Za-z0-9+/_-]{1,15}={0,2})(?![^\s\"'<,;)])")
# Compressed content is searched in windows of this many bytes, so its size doesn't matter;
# each window repeats the end of the one before it.
_WINDOW, _OVERLAP = 1 << 20, 1 << 12


# How compressed content starts, and what reads it.
_OPENERS = {b"\x1f\x8b": lambda: zlib.decompressobj(zlib.MAX_WBITS | 32), b"\x78": zlib.decompressobj,
            b"BZh": bz2.BZ2Decompressor, b"\xfd7zXZ": lzma.LZMADecompressor}


def _expanded(parts: Iterator[bytes], opener: Callable) -> Iterator[bytes]:
    """The decompressed content, as far as the data is sound."""
    stream = opener()
    try:
        for data in parts:
            while data or not getattr(stream, "needs_input", True):
                if out := stream.decompress(data, _WINDOW):
                    yield out
                if stream.eof:  # another stream may follow
                    data, stream = stream.unused_data, opener()
                else:
                    data = getattr(stream, "unconsumed_tail", b"")
        if hasattr(stream, "flush") and (out := stream.flush()):
            yield out
    except (zlib.error, lzma.LZMAError, OSError, EOFError):
        return


def findings(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of what looks like a credential in one layer."""
    for m in _ASSIGN.finditer(text):
        if len(m[1]) >= 6:
            yield "assign", m.start(), m.end()
    for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
        for m in pattern.finditer(text):
            yield kind, m.start(), m.end()


class Layer:
    """A text with the stretches of the layer above that it comes from.

    From character ``at[i]`` on, characters come one by one from ``start[i]`` on if
    ``end[i]`` is None, else each comes from the whole of ``start[i]:end[i]``.
    """

    def __init__(self, text: str, above: Layer | None = None, stretches: Iterable[tuple[int, int, int | None]] = ()):
        self.text, self.above = text, above
        self.depth = 0 if above is None else above.depth + 1
        self.at, self.start, self.end = zip(*stretches) if above else ((0,), (0,), (None,))

    def place(self, first: int, last: int) -> tuple[int, int]:
        """Where the characters ``first`` to ``last`` come from in the original text, end exclusive."""
        layer = self
        while layer is not None:
            i, j = bisect_right(layer.at, first) - 1, bisect_right(layer.at, last) - 1
            first = layer.start[i] + (first - layer.at[i] if layer.end[i] is None else 0)
            last = layer.start[j] + last - layer.at[j] if layer.end[j] is None else layer.end[j] - 1
            layer = layer.above
        return first, last + 1


def _escapes(text: str) -> Iterator[tuple[str, int, int, int]]:
    """(sign, value, start, end) of each escape, with all that are nested in it.

    What an escape gives can begin another one, as in %2541.
    """
    m = _ESCAPE.search(text)
    while m:
        sign, end = m[0][0], m.start() + 1
        while following := _AFTER[sign].match(text, end):
            value, kind, end = int(following[0].lstrip("u"), 16), sign, following.end()
            if chr(value) not in _AFTER:
                break
            sign = chr(value)
        yield kind, value, m.start(), end
        m = _ESCAPE.search(text, end)


def _unescaped(layer: Layer) -> Layer | None:
    """The layer without escapes; None if it has none."""
    out, stretches, length, last = [], [], 0, 0
    run: list[tuple[str, int, int, int]] = []

    def add(text: str, start: int, end: int | None) -> None:
        nonlocal length
        if text:
            out.append(text)
            stretches.append((length, start, end))
            length += len(text)

    def close() -> None:
        """Adds neighbouring escapes: several can make up one character."""
        nonlocal last
        if not run:
            return
        size = 1 if run[0][0] == "%" else 2
        data = b"".join(value.to_bytes(size, "little") for _, value, _, _ in run)
        text = data.decode("utf-8" if size == 1 else "utf-16-le", "replace")
        if len(text) == len(run):
            for c, (_, _, start, end) in zip(text, run):
                add(c, start, end)
        else:
            add(text, run[0][2], run[-1][3])
        last = run[-1][3]
        run.clear()

    for escape in _escapes(layer.text):
        if run and (escape[2] != run[-1][3] or escape[0] != run[-1][0]):
            close()
        if not run:
            add(layer.text[last:escape[2]], last, None)
        run.append(escape)
    if not run:
        return None
    close()
    add(layer.text[last:], last, None)
    return Layer("".join(out), layer, stretches)


def _windows(parts: Iterator[bytes]) -> Iterator[str]:
    tail = b""
    for part in parts:
        yield (tail + part).decode("utf-8", "replace")
        tail = (tail + part)[-_OVERLAP:]


def _unpacked(content: Callable[[], Iterator[bytes]], above: tuple[bytes, ...] = ()) -> Iterator[str]:
    """The texts below compressed ``content``, which each call reads from its start."""
    first = next(content(), b"")
    for magic, opener in _OPENERS.items():
        if first.startswith(magic) and first not in above:  # content can hold itself
            def inner(opener=opener) -> Iterator[bytes]:
                return _expanded(content(), opener)
            yield from _windows(inner())
            yield from _unpacked(inner, (*above, first))


def _wrapped(layer: str, runs: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Base64 runs on neighbouring lines that belong together: lines of one width and a shorter last one.

    The first may have another width, as a name can stand before it.
    """
    groups: list[list[tuple[int, int]]] = []
    for run in runs:
        last = groups[-1][-1][1] if groups else 0
        if groups and layer[last - 1] != "=" and _BREAK.fullmatch(layer, last, run[0]):
            groups[-1].append(run)
        else:
            groups.append([run])
    for lines in groups:
        short = _LAST_LINE.match(layer, lines[-1][1])
        if short and layer[lines[-1][1] - 1] != "=":
            lines.append(short.span(1))
        width = [end - start for start, end in lines]
        for i in range(len(lines) - 1):
            if i == 0 or width[i] != width[i - 1]:
                end = i + 2
                while end < len(lines) and width[end] == width[i + 1]:
                    end += 1
                yield lines[i:end + (end < len(lines) and width[end] < width[i + 1])]


def _decoded(layer: Layer, lines: list[tuple[int, int]]) -> Iterator[Layer]:
    """What a base64 run over one or more lines holds, with the lines that each character comes from."""
    run = "".join(layer.text[a:b] for a, b in lines).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        data = base64.b64decode(run[:len(run) - (len(run) % 4 == 1)] + "=" * (-len(run) % 4 % 3))
    except (binascii.Error, ValueError):
        return
    for text in _unpacked(lambda: iter([data])):
        yield Layer(text, layer, [(0, lines[0][0], lines[-1][1])])
    text = data.decode("utf-8", "surrogateescape")  # each byte that is no text stays one character
    stretches, at, end = [(0, *lines[0])], 0, lines[0][1] - lines[0][0]
    for i, c in enumerate(text if len(lines) > 1 else ""):
        while at * 4 // 3 >= end and len(stretches) < len(lines):
            line = lines[len(stretches)]
            stretches.append((i, *line))
            end += line[1] - line[0]
        at += 1 if "\udc80" <= c <= "\udcff" else len(c.encode())
    yield Layer(text, layer, stretches)


def _below(layer: Layer) -> Iterator[Layer]:
    """The layers that the escaped, base64 and compressed stretches of a layer hold, one after another."""
    if plain := _unescaped(layer):
        yield plain
    runs = [m.span() for m in _BASE64.finditer(layer.text)]
    for lines in [*_wrapped(layer.text, runs), *([run] for run in runs)]:
        yield from _decoded(layer, lines)


def secret_spans(text: str) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, depth) of all credentials, with depth 0 for those that stand in the text itself.

    A place found again in a deeper layer is listed once.  Time grows with the length of
    the text and of what it holds compressed; memory with the text alone.
    """
    found: dict[tuple[str, int, int], int] = {}
    work, seen = [iter([Layer(text)])], set()
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        if not layer.text:
            continue
        at = (hash(layer.text), len(layer.text), *layer.place(0, len(layer.text) - 1))
        if layer.depth and at in seen:  # a layer that returns at its place would be unwrapped for ever
            continue
        seen.add(at)
        for kind, start, end in findings(layer.text):
            place = (kind, *layer.place(start, end - 1))
            found[place] = min(found.get(place, layer.depth), layer.depth)
        work.append(_below(layer))
    return sorted(((k, a, b, d) for (k, a, b), d in found.items()), key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


_SPANS = "array<struct<kind:string,start:bigint,end:bigint,depth:bigint>>"


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of (kind, start, end, depth), for each row of ``docs``.

    Places are in code points, with the end exclusive.  A null text counts as empty.
    """
    entry = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("depth", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end", "depth"), s)) for s in secret_spans(t.as_py() or "")]
                     for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, pa.list_(entry))], ["doc_id", "secrets"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(search, f"doc_id bigint, secrets {_SPANS}")


def document_secrets(spark, base_dir: str) -> DataFrame:
    """How many credentials of each kind every document shows openly, and where all of them are."""
    found = find_secrets(spark.read.parquet(f"{base_dir}/documents.parquet"))
    shown = F.filter("secrets", lambda s: s["depth"] == 0)

    def listing(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter(shown, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(kind) for kind in KINDS],
        F.sha2(listing(shown), 256).alias("base_sha256"), listing(F.col("secrets")).alias("spans"))
