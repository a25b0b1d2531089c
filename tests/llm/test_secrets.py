import base64
import gzip
import random
import re
import urllib.parse
import zlib

from pyspark.sql import functions as F

from quillspark.llm import secrets
from quillspark.llm.secrets import find_secrets, mask_secrets, scan_documents
from tests.llm.helpers import documents, stored

# All credentials below are made up for these tests.
PLAIN = "password=hunter2hunter2"
RULES = {"assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
         "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24)}


def plain(text):
    found = [(m.start(), k, m.end()) for k, (p, ok) in RULES.items()
             for m in re.finditer(p, text, re.I | re.A if k == "assign" else 0) if ok(m)]
    return sorted(found, key=lambda f: (f[0], list(RULES).index(f[1])))


def test_plain_secrets_match_the_patterns():
    for text in ["", "Token: 'abcdef' secret = x secret: token: abcdefg", "AKIAAKIA" + "X" * 14 + " akia", "é" * 3 + "a1" * 13 + "G",
                 "API_KEY=\"12345\" apikey:1234567", "paſsword=abcdefgh", "token=" + "0a" * 15]:
        assert [(f["start"], f["kind"], f["end"]) for f in find_secrets(text) if not f["layers"]] == plain(text)


def hidden(text):
    return [(f["kind"], f["layers"], text[f["start"] : f["end"]]) for f in find_secrets(text) if f["layers"]]


def test_layers_are_unwrapped_and_mapped_back():
    url = "".join(f"%{ord(c):02X}" for c in PLAIN)
    assert hidden(f"go é {url} end") == [("assign", "/url", url)]
    escaped = "".join(f"\\u{ord(c):04x}" for c in PLAIN)
    assert hidden(f"x {escaped}") == [("assign", "/unicode", escaped)]
    coded = base64.b64encode(f"user=me {PLAIN} ok".encode()).decode()
    kind, layers, where = hidden(f"data {coded}")[0]
    at = coded.index(where) // 4 * 4
    assert (kind, layers) == ("assign", "/base64") and PLAIN.encode() in base64.b64decode(coded[at : at + len(where) + 8])
    for pack in (gzip.compress, zlib.compress):
        twice = urllib.parse.quote(base64.b64encode(pack(PLAIN.encode())).decode(), safe="").replace("A", "%41")
        assert ("assign", "/url/base64/compressed") in [found[:2] for found in hidden(f"see {twice}.")]


def kinds(text):
    return {found[:2] for found in hidden(text)}


def test_unreadable_bytes_hide_no_secret():
    for noise in ("\xa0", "\ufeff", "\u200d", "\u3000", "\f"):
        assert ("assign", "/base64") in kinds(base64.b64encode(f"a{noise}b {PLAIN} ok".encode()).decode())
    assert ("assign", "/url") in kinds("q=%E9&password%3Dhunter2hunter2")
    assert ("assign", "/base64/compressed") in kinds(base64.b64encode(gzip.compress(b"\xff\x00 " + PLAIN.encode())).decode())


def test_secrets_keep_the_text_around_their_encoded_part():
    for text, layer in (('"password": "\\u0068unter2222"', "/unicode"), ("password = %68unter2222", "/url")):
        assert hidden(text) == [("assign", layer, text.strip('"') if layer == "/url" else text[1:-1])]
    for packed, layer in ((lambda b: b, "/base64"), (gzip.compress, "/base64/compressed")):
        for before in range(30, 60):
            data = packed(" ".join(str(i * i) for i in range(before)).encode() + b" " + PLAIN.encode() + b" end" * 30)
            for head in ("", "file\n", "see this\n", "data: "):
                text = head + base64.encodebytes(data).decode()
                spans = [f for f in find_secrets(text) if f["layers"] == layer]
                assert spans and max(f["end"] - f["start"] for f in spans) >= len(PLAIN) * 4 // 3


def test_compressed_data_is_unpacked_at_every_depth():
    inner = gzip.compress(PLAIN.encode())
    assert ("assign", "/base64/compressed/compressed") in kinds(base64.b64encode(gzip.compress(inner)).decode())
    assert ("assign", "/url/compressed") in kinds("see " + "".join(f"%{b:02x}" for b in inner) + " end")
    members = gzip.compress(b"first ") + gzip.compress(PLAIN[:12].encode()) + gzip.compress(PLAIN[12:].encode())
    text = base64.b64encode(members).decode()
    assert ("assign", "/base64/compressed") in kinds(text)


def test_data_of_any_size_is_read_to_its_end():
    far = base64.b64encode(zlib.compress(b"a " * (6 << 20) + PLAIN.encode())).decode()
    assert [f["kind"] for f in find_secrets(far)] == ["assign"]
    assert find_secrets("%25" * 50 + "%zz" * 20) == [] and find_secrets("plain words only " * 50) == []


def test_encoded_runs_across_pieces_of_unpacked_data_are_read_in_step():
    rng = random.Random(4)
    # An encoded run longer than two pieces, in one line or wrapped, with made-up secrets all along, also at the borders.
    data = b" ".join(b"%d password=hunter%06d ," % (rng.randrange(10**9), i) for i in range(60_000))
    for wrap in (base64.b64encode, base64.encodebytes):
        for before in (1, 2):
            packed = zlib.compress(b"x" * before + b" " + wrap(data))
            texts = {m for layer in layers_of(base64.b64encode(packed).decode()) for m in re.findall(rb"hunter\d{6} ", layer)}
            assert {b"hunter%06d " % i for i in range(60_000)} <= texts


def layers_of(text):
    """The data of all layers that the scan reads."""
    read, plain_spans = [], secrets.plain_spans
    secrets.plain_spans = lambda data: read.append(data) or iter(())
    try:
        find_secrets(text)
    finally:
        secrets.plain_spans = plain_spans
    return read


def test_escapes_of_escapes_take_time_in_proportion():
    for nested in ("%" + "25" * 200_000 + "68", "\\" + "u005c" * 100_000 + "u0068"):
        text = f"password = {nested}unter2222"
        assert [(f["kind"], f["start"], f["end"]) for f in find_secrets(text) if f["layers"]] == [("assign", 0, len(text))]


def test_scan_and_mask_whole_tables(spark, workdir):
    texts = [None, "", f"a {PLAIN} b", "w " * 50_000 + PLAIN, "clean text", PLAIN]
    docs = documents(spark, texts).withColumn("secret_spans", F.lit("mine"))
    got = scan_documents(spark, stored(docs, workdir)).orderBy("doc_id").collect()
    assert [r["n_assign"] for r in got] == [0, 0, 1, 1, 0, 1] and got[2]["spans"] == "assign:2:25"
    masked = {r["doc_id"]: r for r in mask_secrets(docs).collect()}
    assert masked[0]["text"] is None and masked[2]["text"] == "a [secret] b" and masked[4]["text"] == "clean text"
    assert masked[5]["secret_spans"] == "mine"
    assert scan_documents(spark, stored(documents(spark, []), workdir)).count() == 0
