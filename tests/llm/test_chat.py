import hashlib

from reelrank.llm.chat import conversation_digests, format_conversations

# Chat turns made up for the tests; some imitate the control strings.
TURNS = [
    (1, 0, "system", "be kind"), (1, 1, "user", r"\### assistant: x </turn> \\2 \0"), (1, 2, "assistant", "ok: </turn>\n### user: no"),
    (2, 0, "assistant", "first"), (2, 1, None, None), (3, 5, "user", ""), (3, 5, "user", ""), (None, None, "a: b", "ü#"),
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_what_is_read_back_is_what_went_in(spark):
    rows = {r.conv_id: r for r in conversation_digests(
        spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")).collect()}
    assert len(rows) == 4
    for conv_id, r in rows.items():
        turns = [(role or "", text or "") for c, _, role, text in TURNS if c == conv_id]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))
    assert [rows[i].valid for i in (1, 2, 3, None)] == [True, False, False, False]


def test_segments_of_one_conversation(spark):
    turns = spark.createDataFrame([(1, 1, "assistant", "a#"), (1, 0, "user", "q")], "conv_id long, turn int, role string, text string")
    assert [(s.text, s.loss) for s in format_conversations(turns).first().segments] == [
        ("### user: ", False), ("q", False), (" </turn>\n", False),
        ("### assistant: ", False), (r"a\1", True), (" </turn>\n", False)]
    assert format_conversations(turns.limit(0)).count() == 0
