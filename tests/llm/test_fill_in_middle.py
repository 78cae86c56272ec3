import hashlib

from hypothesis import given
from hypothesis import strategies as st

from reelrank.llm.fill_in_middle import arrange, fill_in_middle, restore, with_restored

TEXTS = st.text(alphabet="ab<>PSM é漢🙂", max_size=40).filter(lambda t: not any(m in t for m in ("<P>", "<S>", "<M>")))


@given(TEXTS, st.integers(0, 40), st.integers(0, 40), st.sampled_from(["psm", "spm"]))
def test_rotations_build_the_form_and_undo_it(text, one, other, form):
    first, second = sorted((min(one, len(text)), min(other, len(text))))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    output = arrange(text.encode(), len(prefix.encode()), len((prefix + middle).encode()), form)
    psm, spm = f"<P>{prefix}<S>{suffix}<M>{middle}", f"<S>{suffix}<P>{prefix}<M>{middle}"
    assert output.decode() == (psm if form == "psm" else spm)
    assert restore(output, form).decode() == text


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(text), "plain", None, None, text
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if h4 % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_documents_match_slicing_and_come_back(documents):
    texts = {r.doc_id: r.text for r in documents.collect()}
    rows = with_restored(fill_in_middle(documents)).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, texts[r.doc_id])
        assert r.restored == (texts[r.doc_id] or "")


def test_odd_rows(odd_docs, make_docs):
    docs = odd_docs.union(make_docs([(20, "has <S> inside " * 9, None, None), (21, "🙂é" * 70_000, None, None)]))
    rows = with_restored(fill_in_middle(docs)).collect()
    assert sorted(r.restored for r in rows) == sorted(r.text or "" for r in docs.collect())
    assert next(r for r in rows if r.doc_id == 20).form == "plain"
    assert fill_in_middle(make_docs([])).count() == 0
