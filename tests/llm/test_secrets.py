import base64
import bz2
import gzip
import hashlib
import lzma
import re
import tracemalloc
import zlib
from urllib.parse import quote

from reelrank.llm.secrets import document_secrets, find_secrets, secret_spans
from tests.conftest import data_root

# Made up for the test; no such key exists.
KEY = "AKIA" + "ABCDEFGH12345678"


def test_open_secrets():
    text = f'é api-key x PASSWORD = "hunter22", token:abc {KEY} {"0f" * 12} AKIA123 {"0f" * 11}'
    assert [(k, text[a:b]) for k, a, b, _ in secret_spans(text)] == [
        ("assign", 'PASSWORD = "hunter22'), ("access", KEY), ("hex", "0f" * 12)]


def test_secrets_below_layers_are_placed_at_their_source():
    packed = base64.b64encode(gzip.compress(f"password={KEY}".encode())).decode()
    twice = base64.b64encode(base64.b64encode(KEY.encode())).decode()
    escaped = "".join(f"%{ord(c):02X}" for c in KEY)
    unicode_ = "".join(f"\\u{ord(c):04x}" for c in KEY)
    for hidden in (packed, twice, escaped, unicode_, quote(quote(" token=")) + "abcdefgh"):
        text = f"see {hidden} there"
        spans = [s for s in secret_spans(text) if s[3] > 0]
        assert spans and all(4 <= a < b <= 4 + len(hidden) for _, a, b, _ in spans)


def test_compressed_text_of_any_size_is_searched():
    packed = base64.b64encode(gzip.compress(b"x " * 3_000_000 + KEY.encode())).decode()
    assert any(k == "access" for k, *_ in secret_spans(packed))


def test_equal_layers_are_reported_at_each_place():
    for packed in (base64.b64encode(KEY.encode()), base64.b64encode(gzip.compress(KEY.encode()))):
        hidden = packed.decode()
        text = f"{hidden} and {hidden}"
        places = [(a, b) for k, a, b, _ in secret_spans(text) if k == "access"]
        assert places == [(0, len(hidden)), (len(hidden) + 5, len(text))]


def test_layers_in_any_language_and_within_compressed_data():
    for data in (f"Schlüssel für später: {KEY}".encode(), f"clé {KEY}".encode("latin-1"),
                 gzip.compress(bz2.compress(KEY.encode())), zlib.compress(gzip.compress(lzma.compress(KEY.encode())))):
        hidden = base64.b64encode(data).decode()
        assert [s[:3] for s in secret_spans(f"see {hidden}")] == [("access", 4, 4 + len(hidden))]


def test_base64_over_several_lines():
    noise = "".join(hashlib.sha256(bytes([i])).hexdigest()[:20] + " " for i in range(40))
    packed = base64.encodebytes(gzip.compress(f"{noise}{KEY}".encode())).decode().strip()
    for before in ("", "data: ", "-----BEGIN-----\n"):
        assert ("access", len(before), len(before + packed)) in [s[:3] for s in secret_spans(before + packed)]
    lines = base64.encodebytes(f"{'x ' * 24}{KEY}{' y' * 40}".encode()).decode().strip()
    assert [s[:3] for s in secret_spans(lines)] == [("access", 0, lines.index("\n", 77))]


def test_broken_layers_are_left_alone(odd_docs, make_docs):
    assert secret_spans("%ZZ %E9 H4sIAAAAAAAAAAAAAAAA== \\ud800 " + "A" * 17) == []
    assert find_secrets(odd_docs).count() == odd_docs.count()
    assert find_secrets(make_docs([])).count() == 0


def test_nested_escapes_take_time_in_proportion():
    """Made-up nests of 400,000 characters; a step for each level would take hours."""
    for nest, last in (("25", "41"), ("5Cu0025", "41"), ("255C" + "u005c" * 3 + "u0025", "41")):
        text = "%" + nest * (400_000 // len(nest)) + last + KEY[1:]
        assert ("access", 0, len(text), 1) in secret_spans(text)


def test_memory_does_not_follow_compressed_content():
    peaks = []
    for size in (4_000_000, 32_000_000):
        text = base64.b64encode(gzip.compress(b"x " * (size // 2) + KEY.encode())).decode()
        tracemalloc.start()
        assert any(k == "access" for k, *_ in secret_spans(text))
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.3 * peaks[0]


def open_secrets(text):
    """The credentials of a text by plain searches, least length last."""
    found = []
    for kind, pattern, least in (("assign", r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 6),
                                 ("access", r"(AKIA[A-Z0-9]+)", 20), ("hex", r"([0-9a-f]+)", 24)):
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if len(m[1]) >= least]
    order = ["assign", "access", "hex"]
    return [f"{k}:{a}:{b}" for a, k, b in sorted(found, key=lambda f: (f[0], order.index(f[1])))]


def test_digest_of_open_secrets(spark):
    base = data_root() + "/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(base + "/documents.parquet").collect()}
    rows = document_secrets(spark, base).collect()
    assert len(rows) == len(texts) and any(r.n_hex for r in rows)
    for r in rows:
        shown = open_secrets(texts[r.doc_id] or "")
        assert r.base_sha256 == hashlib.sha256(",".join(shown).encode()).hexdigest()
        assert set(shown) <= set(r.spans.split(","))
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s.startswith(k) for s in shown) for k in ("assign", "access", "hex"))
