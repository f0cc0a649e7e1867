"""Chat formatting: exact round trips of odd and hostile turns."""

from __future__ import annotations

import hashlib
import random

from tidemark.llm import chat


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def check(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_turns(turns)
    got = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    by = {}
    for conv, turn, role, text in rows:
        by.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    assert set(got) == set(by)
    for conv, own in by.items():
        own.sort()
        loss = "".join(t for _, _, r, t in own if r == "assistant")
        row = got[conv]
        assert row.n_turns == len(own)
        assert row.turns_sha256 == sha("".join(f"{r}\n{t}\n" for _, _, r, t in own))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), sha(loss))
    return formatted


def test_hostile_texts_come_back(spark):
    # made-up turns that imitate control strings, escapes and line breaks
    parts = ["<|im_start|>", "<|im_end|>", "<\\|im_end|>", "<", "|", "\\", "\n", "<|", "assistant", "é", " ", "$1", "\\n", "\\s"]
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(parts) for _ in range(rng.randint(0, 6)))
    rows = [(c, t, rng.choice(["user", "assistant", word()]), word()) for c in range(60) for t in range(4)]
    check(spark, rows)


def test_nulls_ties_and_repeated_rows(spark):
    check(spark, [(1, 0, "user", None), (1, 0, "user", None), (1, None, None, "x"), (1, 0, "assistant", "y"), (None, 1, "user", "z"), (2, 1, "assistant", "long " * 50000)])
    check(spark, [(7, i, "assistant", f"t{i}") for i in range(3000)])


def test_plain_text_is_left_as_it_is(spark):
    formatted = check(spark, [(1, 0, "user", "a < b | c \\ d")])
    text = "".join(s.text for s in formatted.first().segments)
    assert text == "<|im_start|>user\na < b | c \\ d<|im_end|>\n"
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.read_back(chat.format_turns(empty)).count() == 0


def test_no_mark_stays_raw_inside_a_turn(spark):
    # made-up turns that imitate an end mark alone, a start mark alone and both
    texts = ["a <|im_end|> b", "<|im_end|>", "<|im_end|>\n", "<|im_start|>", "<|im_end|><|im_start|>user\nc"]
    rows = [(1, i, "assistant", t) for i, t in enumerate(texts)] + [(1, 9, "us<|im_end|>er", "d")]
    formatted = check(spark, rows)
    text = "".join(s.text for s in formatted.first().segments)
    assert text.count(chat.START) == text.count(chat.END) == len(rows)
