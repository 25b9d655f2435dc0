"""Secret scans that also look inside encodings.

A text is the first layer on a worklist. Each layer is scanned for secrets, then unwrapped:
URL and Unicode escapes give the same text in plain, and each base64 run gives what
it holds, unpacked if that is compressed. New layers go on the worklist until none is left; a layer
that the same place has given before is not taken again, so data that unpacks into
itself comes to an end. Every secret is reported where it stands in the original text.

Texts stay in their partition: scanning needs no shuffle.
"""

from __future__ import annotations

import binascii
import bz2
import lzma
import re
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwise.llm.texts import PIECE, pieces
from bookwise.sources.tables import table_path

# Kinds of secrets: pattern, the group whose length counts, and the least length.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}

# Layers inside each other. Only data made to unpack into ever new data goes deeper.
DEEPEST = 64

_ESCAPED = re.compile(r"(?:%[0-9a-fA-F]{2})+|(?:\\(?:u[0-9a-fA-F]{4}|U[0-9a-fA-F]{8}|u\{[0-9a-fA-F]{1,6}\}|x[0-9a-fA-F]{2}))+"
                      r"|(?:&#(?:[xX][0-9a-fA-F]{1,6}|[0-9]{1,7});)+")
_CODE = re.compile(r"[0-9a-fA-F]+")
_RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:\r?\n[A-Za-z0-9+/_-]+)*={0,2}")
_PART = re.compile(r"[^/\r\n]+")
_CONTROL = re.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f\x7f]")
_LINE = re.compile(r"[\r\n\x00]")
_PACKED = {b"\x1f\x8b": ("gzip", lambda: zlib.decompressobj(31)), b"\x78": ("zlib", zlib.decompressobj),
           b"BZh": ("bzip2", bz2.BZ2Decompressor), b"\xfd7zXZ": ("xz", lzma.LZMADecompressor)}

#: Where a stretch of a layer stands in the original text.
Origin = Callable[[int, int], tuple[int, int]]


def secrets_of(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of the secrets that stand in a text as it is, leftmost first for each kind."""
    for kind, (pattern, group, least) in KINDS.items():
        for match in pattern.finditer(text):
            if len(match[group]) >= least:
                yield kind, match.start(), match.end()


def _plain(escaped: str) -> str:
    """The text that a run of escapes of one sort stands for."""
    codes = _CODE.findall(escaped) if escaped[0] != "&" else [c[1:] if c[0] in "xX" else f"{int(c):x}" for c in escaped[2:-1].split(";&#")]
    if escaped[0] == "%":
        return bytes.fromhex("".join(codes)).decode(errors="replace")
    known = "".join(chr(code) if (code := int(c, 16)) < 0x110000 else "�" for c in codes)
    return known.encode("utf-16", "surrogatepass").decode("utf-16", "replace")  # joins pairs of surrogates


def unescape(text: str, origin: Origin) -> tuple[str, Origin] | None:
    """The text without its URL and Unicode escapes, and where its stretches come from; None if it has none."""
    if not any(mark in text for mark in ("%", "\\", "&#")):
        return None
    out, starts, edits, last, size = [], [], [], 0, 0
    for match in _ESCAPED.finditer(text):
        plain = _plain(match[0])
        size += match.start() - last
        starts.append(size)
        edits.append((size + len(plain), match.start(), match.end()))
        out += text[last:match.start()], plain
        size, last = size + len(plain), match.end()
    if not starts:
        return None

    def place(at: int) -> tuple[int, int]:
        """The stretch of ``text`` that gave the character at ``at``."""
        edit = bisect_right(starts, at) - 1
        if edit < 0:
            return at, at + 1
        end, source, source_end = edits[edit]
        return (source, source_end) if at < end else (source_end + at - end, source_end + at - end + 1)

    return "".join((*out, text[last:])), lambda start, end: origin(place(start)[0], place(end - 1)[1])


def _unpacked(data: bytes) -> Iterator[tuple[str, bytes]]:
    """What the data holds, with the name of its compression; a large content comes in pieces that end with a line."""
    for magic, (name, reader) in _PACKED.items():
        if data.startswith(magic):
            try:
                unpack, held, rest = reader(), b"", data
                while not unpack.eof:
                    more = unpack.decompress(rest, PIECE)
                    rest = getattr(unpack, "unconsumed_tail", b"")
                    held += more
                    *lines, tail = re.split(rb"(?<=[\r\n\x00])", held) if len(held) >= PIECE else (held,)
                    if lines:
                        yield name, b"".join(lines)
                        held = tail
                    if not more and not rest:
                        break
                if held:
                    yield name, held
                return
            except (zlib.error, OSError, EOFError, lzma.LZMAError):
                continue  # ordinary data that begins like a compressed one
    yield "", data


def _readable(data: bytes) -> str | None:
    """The data as text, or None if it is none."""
    wide = len(data) > 3 and len(data) % 2 == 0 and data.count(0) * 3 > len(data)
    try:
        text = data.decode("utf-16-le" if wide else "utf-8")
    except UnicodeDecodeError:
        return None
    return None if _CONTROL.search(text) else text


def _decoded(run: str) -> list[tuple[str, str]]:
    """The texts that one base64 run holds, each with the encodings taken off."""
    letters = re.sub(r"\s", "", run).rstrip("=").replace("-", "+").replace("_", "/")
    if len(letters) < 16 or len(letters) % 4 == 1:
        return []
    data = binascii.a2b_base64(letters + "=" * (-len(letters) % 4))
    return [(f"base64>{name}".rstrip(">"), text) for name, content in _unpacked(data) if (text := _readable(content))]


def decode_run(run: str) -> Iterator[tuple[int, int, str, str]]:
    """Start, end, encodings and text of what a base64 run holds.

    It may be wrapped into lines or use the URL alphabet. A run that holds no text as a whole
    may be several lines or parts of a path; each is then tried alone.
    """
    if whole := _decoded(run):
        yield from ((0, len(run), *found) for found in whole)
    else:
        for part in _PART.finditer(run):
            yield from ((part.start(), part.end(), *found) for found in _decoded(part[0]))


def find_spans(text: str) -> list[tuple[str, int, int, str]]:
    """Every secret of a text: kind, start, end and the encodings around it ('' for none), by start.

    A secret inside base64 takes the span of the whole run. One found both as it stands and
    inside an encoding is reported once.
    """
    found: dict[tuple[str, int, int], str] = {}
    seen: set[tuple[bytes, tuple[int, int]]] = set()
    work: deque[tuple[str, Origin, tuple[str, ...]]] = deque([(text, lambda start, end: (start, end), ())])
    while work:
        layer, origin, path = work.popleft()
        for kind, start, end in secrets_of(layer):
            found.setdefault((kind, *origin(start, end)), ">".join(path))
        if len(path) == DEEPEST:
            continue
        inner = []
        if plain := unescape(layer, origin):
            inner.append((*plain, (*path, "escapes")))
        for run in _RUN.finditer(layer):
            for start, end, names, held in decode_run(run[0]):
                place = origin(run.start() + start, run.start() + end)
                inner.append((held, lambda start, end, place=place: place, (*path, names)))
        for item in inner:
            key = blake2b(item[0].encode(errors="surrogatepass"), digest_size=16).digest(), item[1](0, max(1, len(item[0])))
            if key not in seen:
                seen.add(key)
                work.append(item)
    kinds = list(KINDS)
    return sorted(((*key, path) for key, path in found.items()), key=lambda s: (s[1], kinds.index(s[0]), s[2]))


def secret_spans(text: Column) -> Column:
    """The secrets of each whole text: an array of kind, start, end and layers, as ``find_spans`` gives them.

    Positions count code points. A null text has none.
    """
    names = "kind", "start", "end", "layers"

    @F.pandas_udf("array<struct<kind string, start long, end long, layers string>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(names, span, strict=True)) for span in find_spans(text or "")] for text in texts], dtype=object)

    return find(text)


def listed(spans: Column) -> Column:
    """Spans as text: kind, start and end joined by colons, one after the other."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every document's secrets: how many of each kind stand there in plain, a digest of these, and all spans."""
    docs = spark.read.parquet(table_path(root, "documents"))
    spans = docs.select("doc_id", secret_spans(F.col("text")).alias("spans"))
    plain = F.filter("spans", lambda s: s["layers"] == "")
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(kind).__eq__)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return spans.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
