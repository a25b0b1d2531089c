"""Find secrets in texts, also those hidden below layers of URL, Unicode, base64 or compressed encoding."""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from quillspark.llm import corpus
from quillspark.llm.wordbytes import SPACES, byte_set, slices

KINDS = ("assign", "access", "hex", "unread")
#: Keyword and value of an assignment, in ASCII letters of either case.
ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{24,}+")
LEAST_VALUE, LEAST_ACCESS = 6, 20
KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"api_key", b"apikey")

#: An escape whose own mark may be escaped again, any number of times (%252541); all levels are read at once.
URL = re.compile(rb"%(?:25)*([0-9A-Fa-f]{2})")
#: A surrogate pair or a single escape; here too the backslash may be escaped again.
UNICODE = re.compile(rb"\\(?:u005[Cc])*u([Dd][89ABab][0-9A-Fa-f]{2})\\(?:u005[Cc])*u([Dd][C-Fc-f][0-9A-Fa-f]{2})|\\(?:u005[Cc])*u([0-9A-Fa-f]{4})")
BASE64_RUN = re.compile(rb"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{16,}+|[A-Za-z0-9+/_-]++(?=[\x20\t]*+\r?\n[\x20\t]*+[A-Za-z0-9+/_-]{16}))")
NEXT_LINE = re.compile(rb"[\x20\t]*+\r?\n[\x20\t]*+([A-Za-z0-9+/_-]++)")
#: How gzip and zlib data begin.
PACKED = re.compile(rb"\x1f\x8b\x08|x[\x01\x5e\x9c\xda]")

PIECE_BYTES = 1 << 20
PIECE_OVERLAP = 1 << 14
BASE64_END = re.compile(rb"[A-Za-z0-9+/_-]*\Z")

MASK = "[secret]"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("layers", pa.string())]))


def plain_spans(data: bytes) -> Iterator[tuple[str, int, int]]:
    """Secrets that stand in the data itself, leftmost first and without overlap within a kind."""
    low = data.lower()
    if any(word in low for word in KEYWORDS):
        yield from (("assign", *m.span()) for m in ASSIGN.finditer(data) if len(m[2]) >= LEAST_VALUE)
    yield from (("access", *m.span()) for m in ACCESS.finditer(data) if len(m[0]) >= LEAST_ACCESS)
    yield from (("hex", *m.span()) for m in HEX.finditer(data))


class Layer:
    """Data and, for each of its bytes, where it comes from in the document.

    Secrets are ASCII, so they are found among any other bytes, readable or not. ``cut`` says that the data goes on in another layer.
    """

    def __init__(self, data: bytes, begins: np.ndarray, ends: np.ndarray, path: str = "", cut: bool = False):
        self.data, self.begins, self.ends, self.path, self.cut = data, begins, ends, path, cut


def _url_byte(m: re.Match) -> bytes:
    return bytes([int(m[1], 16)])


def _unicode_character(m: re.Match) -> bytes:
    if m[1]:
        return chr(0x10000 + ((int(m[1], 16) - 0xD800) << 10) + int(m[2], 16) - 0xDC00).encode()
    return chr(int(m[3], 16)).encode("utf-8", "replace")


def _unescaped(layer: Layer, escape: re.Pattern, value: Callable[[re.Match], bytes], path: str) -> Iterator[Layer]:
    """The whole layer with its escapes replaced, so that a secret keeps the text around it."""
    pieces, kept, at = [], [], 0
    begins, ends = layer.begins.copy(), layer.ends.copy()
    for m in escape.finditer(layer.data):
        start, piece = m.start(), value(m)
        pieces += [layer.data[at:start], piece]
        kept += [np.arange(at, start + len(piece))]
        begins[start : start + len(piece)] = layer.begins[start]
        ends[start : start + len(piece)] = layer.ends[m.end() - 1]
        at = m.end()
    if pieces:
        place = np.concatenate([*kept, np.arange(at, len(layer.data))])
        yield Layer(b"".join([*pieces, layer.data[at:]]), begins[place], ends[place], layer.path + path, layer.cut)


def _from_base64(layer: Layer, lines: list[tuple[int, int]]) -> Layer:
    body = b"".join(layer.data[a:b] for a, b in lines).replace(b"-", b"+").replace(b"_", b"/")
    where = np.concatenate([np.arange(a, b) for a, b in lines])
    if len(body) % 4 == 1:
        body = body[:-1]
    data = base64.b64decode(body + b"=" * (-len(body) % 4))
    place = np.arange(len(data)) * 4
    first, last = where[place // 3], where[np.minimum((place + 4 + 2) // 3, len(body)) - 1]
    return Layer(data, layer.begins[first], layer.ends[last], layer.path + "/base64")


def _base64_layers(layer: Layer) -> Iterator[Layer]:
    """Decode each run, and runs on consecutive lines as one.

    Wrapped data has lines of one width and a shorter last one. Its first line may have another width, as
    other text can stand before it; so each change of width starts a new attempt.
    """
    inside, read = set(), set()
    for m in BASE64_RUN.finditer(layer.data):
        lines = [m.span()]
        if m.start() not in inside:
            width = 0
            while following := NEXT_LINE.match(layer.data, lines[-1][1]):
                size = len(following[1])
                width = width or size
                if size > width:
                    break
                if size == lines[-1][1] - lines[-1][0]:
                    inside.add(following.start(1))
                lines.append(following.span(1))
                if size < width:
                    break
        if len(lines) > 1:
            yield _from_base64(layer, lines)
            at = 0
            for a, b in lines:
                if at % 4 == 0 and ((b - a) % 4 == 0 or b == lines[-1][1]):
                    read.add(a)
                at += b - a
        if m.start() not in read and len(m[0]) >= 16:
            yield _from_base64(layer, [m.span()])


def _unpacked(data: memoryview) -> Iterator[tuple[bytes, int, bool]]:
    """What compressed data holds, in pieces of bounded size, with the bytes read so far and whether they end a member.

    Members that follow one another directly are one text.
    """
    rest = data
    while PACKED.match(rest):
        reader = zlib.decompressobj(47)
        while not reader.eof:
            try:
                piece = reader.decompress(rest, PIECE_BYTES)
            except zlib.error:
                return
            rest = reader.unused_data if reader.eof else reader.unconsumed_tail
            yield piece, len(data) - len(rest), reader.eof
            if not piece and not rest:
                return


def _carried(text: bytes) -> bytes:
    """The end of a piece, which the next piece repeats. A base64 run is cut at a multiple of four, so that it is decoded in step."""
    cut = max(0, len(text) - PIECE_OVERLAP)
    run = cut
    while run and (match := BASE64_END.search(text, max(0, run - PIECE_BYTES // 256), run)).group():
        run = match.start()
    return text[cut - (cut - run) % 4 :]


def _compressed_layers(layer: Layer) -> Iterator[Layer | tuple[int, int]]:
    """Unpack compressed data wherever it begins; a bare span stands for data that goes on elsewhere."""
    at = 0
    while m := PACKED.search(layer.data, at):
        start, at = m.start(), m.start() + 1
        data, size, used, ended = memoryview(layer.data)[start:], 0, 0, True
        for piece, used, ended in _unpacked(data):
            size += len(piece)
        if not size:
            continue
        at = start + used
        begin, end = layer.begins[start], layer.ends[at - 1]
        if layer.cut and not ended:
            yield begin, end
        tail = b""
        for piece, _, _ in _unpacked(data):
            text = tail + piece
            yield Layer(text, np.broadcast_to(begin, len(text)), np.broadcast_to(end, len(text)), layer.path + "/compressed",
                        len(piece) == PIECE_BYTES)
            tail = _carried(text)


def _inner_layers(layer: Layer) -> Iterator[Layer | tuple[int, int]]:
    """The layers one step below; a bare span stands for data that cannot be read whole."""
    if layer.path:
        yield from _compressed_layers(layer)
    yield from _base64_layers(layer)
    if b"%" in layer.data:
        yield from _unescaped(layer, URL, _url_byte, "/url")
    if b"\\u" in layer.data:
        yield from _unescaped(layer, UNICODE, _unicode_character, "/unicode")


def find_secrets(text: str) -> list[dict]:
    """All secrets of a text, by start and kind, with spans in characters of the text itself.

    A worklist holds the layers still to be read, the text first. Each is searched, then what it encodes
    is decoded and goes first, until nothing new turns up. Layers are decoded one at a time, when their turn comes, so large data needs little memory.
    A layer that was read before for the same place
    is skipped, so data that decodes to itself ends. ``layers`` names the encodings around a secret, the fewest if there are several ways to it.
    """
    found: dict[tuple[int, int, int], str] = {}
    data = text.encode()
    place = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
    work, seen = [iter([Layer(data, place - 1, place)])], set()

    def add(start: int, kind: str, end: int, path: str) -> None:
        span = (int(start), KINDS.index(kind), int(end))
        if span not in found or path.count("/") < found[span].count("/"):
            found[span] = path

    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
        elif not isinstance(layer, Layer):
            add(layer[0], "unread", layer[1], "/compressed")
        elif layer.data:
            key = (hash(layer.data), layer.begins[0], layer.ends[-1])
            if key not in seen:
                seen.add(key)
                for kind, start, end in plain_spans(layer.data):
                    add(layer.begins[start], kind, layer.ends[end - 1], layer.path)
                work.append(_inner_layers(layer))
    return [{"kind": KINDS[kind], "start": start, "end": end, "layers": found[start, kind, end]}
            for start, kind, end in sorted(found)]


def _all_secrets(texts: pa.Array) -> Iterator[tuple[str, list[dict]]]:
    """Each text, null as empty, with its secrets.

    Only texts that hold a keyword, an escape or a word long enough for a key or encoded data are read closely.
    """
    for _, run in slices(texts):
        starts, ends, first = run.words(byte_set(SPACES))
        long_ones = np.concatenate([[0], np.cumsum(ends - starts >= 16)])
        has_long = long_ones[first[1:]] > long_ones[first[:-1]]
        whole = run.data.tobytes()
        for i, (a, b) in enumerate(zip(run.offsets[:-1].tolist(), run.offsets[1:].tolist())):
            data = whole[a:b]
            close = has_long[i] or b"%" in data or b"\\u" in data or any(word in data.lower() for word in KEYWORDS)
            text = data.decode()
            yield text, find_secrets(text) if close else []


@F.arrow_udf(from_arrow_type(_SPANS))
def secret_spans(texts: pa.Array) -> pa.Array:
    """A text's secrets as an array of structs; empty for null."""
    return pa.array([found for _, found in _all_secrets(texts)], _SPANS)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """List the secrets of every document; ``base_sha256`` covers those that stand in plain text.

    One row per row of the table, repeated rows included; an empty table gives none. A null text counts as empty.
    """
    found = corpus.documents(spark, folder).select("doc_id", secret_spans("text").alias("found"))
    plain = F.filter("found", lambda s: s["layers"] == "")
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(_joined(plain).cast("binary"), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"),
                        F.size(F.filter("found", lambda s: s["layers"] != "")).alias("n_hidden"))


def masked(text: str, found: list[dict]) -> str:
    """A text with each of its secrets replaced by a marker; overlapping spans share one."""
    kept, at = [], 0
    for span in found:
        if span["start"] >= at:
            kept += [text[at : span["start"]], MASK]
        at = max(at, span["end"])
    return "".join([*kept, text[at:]])


@F.arrow_udf(T.StringType())
def masked_text(texts: pa.Array) -> pa.Array:
    """Texts without their secrets; null stays null."""
    clean = (masked(text, found) for text, found in _all_secrets(texts))
    return pa.array([text if there else None for text, there in zip(clean, texts.is_valid().to_pylist())], pa.string())


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The same documents without their secrets; a null text stays null."""
    return docs.withColumn("text", masked_text("text"))
