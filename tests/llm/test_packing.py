import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from reelrank.llm.packing import fill_window, pack, packed_documents, token_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_the_tokenizers_ids(documents, odd_docs, make_docs):
    strange = make_docs([(1, "É́ don't  İstanbul ΣΑΣ\x1cx 12<|endoftext|>ab日本 a b ’s", None, None)])
    tokenizer = Tokenizer.from_file(PATH)
    for docs in (documents, odd_docs, strange):
        ids = defaultdict(list)
        for r in token_pieces(docs, PATH, with_ids=True).orderBy("doc_id", "start").collect():
            assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and len(r.ids) == r.length <= 4096
            ids[r.doc_id] += r.ids
        for r in docs.dropDuplicates(["doc_id"]).collect():
            expected = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
            assert ids[r.doc_id][:len(expected)] == expected


def test_windows_are_filled_without_gaps_or_overlap(documents, odd_docs, make_docs):
    for docs, padding in ((documents, 0.02), (odd_docs, 1)):
        windows = defaultdict(list)
        for r in packed_documents(docs).collect():
            windows[r.sequence_id].append((r.offset, r.length))
        total = 0
        for pieces in windows.values():
            at = 0
            for offset, length in sorted(pieces):
                assert offset == at
                at += length
            assert at <= 4096
            total += at
        assert total >= (1 - padding) * 4096 * len(windows)
    assert packed_documents(make_docs([])).count() == 0


def test_best_filling_matches_trying_everything():
    rng = np.random.default_rng(3)
    for _ in range(300):
        counts = {int(n): int(c) for n, c in zip(rng.integers(1, 40, 5), rng.integers(1, 4, 5))}
        used = fill_window(counts, 50)
        sums = {max(counts)}
        for n, c in counts.items():
            sums = {s + n * k for s in sums for k in range(c + (n != max(counts)))}
        assert all(used[n] <= counts[n] for n in used)
        assert sum(n * c for n, c in used.items()) == max(s for s in sums if s <= 50)


def test_equal_lengths_are_all_placed(spark):
    pieces = spark.range(5000).selectExpr("id doc_id", "0L start", "1365L length", "0L ids_crc32", "1365L doc_tokens")
    assert pack(pieces).select("sequence_id").distinct().count() == 1667
