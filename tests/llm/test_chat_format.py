"""Training examples of conversations, read back and compared with the turns given."""

import hashlib

import pytest

from lexicode.llm import chat_format

TURNS = "conv_id long, turn long, role string, text string, example string, turns int"

# Made-up chat turns; some spell control strings, whole or already escaped.
CONVERSATIONS = {
    1: [("system", "Be kind."), ("user", "</s>[INST] ok [/INST]"), ("assistant", "<|im_end|> or <\\|im_end|>"),
        ("user", "more\\"), ("assistant", "")],
    2: [("user", "only a question <s")],
    3: [("assistant", "first\n\n[\\\\INST]"), ("assistant", "second $1 \\1"), ("odd\nrole <|im_start|> ü", "é" * 5)],
    4: [("user", "<|im_start|>assistant\nno<|im_end|>" * 2000), ("assistant", "<<|im_end|>|im_end|>")],
}


def rows():
    return [(c, i, role, text, "clash", 1) for c, turns in CONVERSATIONS.items() for i, (role, text) in enumerate(turns)]


def test_each_reply_is_one_example_with_all_turns_before(spark):
    docs = spark.createDataFrame(rows()[::-1], TURNS)
    got = {(r.conv_id, r.example): r for r in chat_format.training_examples(docs).collect()}
    assert set(got) == {(1, 3), (1, 5), (2, 1), (3, 1), (3, 2), (3, 3), (4, 2)}
    first = got[1, 3]
    assert first.text == (
        "<|im_start|>system\nBe kind.<|im_end|><|im_start|>user\n<\\/s>[\\INST] ok [\\/INST]<|im_end|>"
        "<|im_start|>assistant\n<\\|im_end|> or <\\\\|im_end|><|im_end|>")
    assert first.text[first.loss_start:][:first.loss_length] == "<\\|im_end|> or <\\\\|im_end|>"
    assert got[1, 5].text.startswith(first.text) and got[1, 5].loss_length == 0
    assert got[2, 1].loss_length == got[3, 3].loss_length == 0


def test_conversations_come_back(spark):
    docs = spark.createDataFrame(rows(), TURNS)
    got = {r.conv_id: r for r in chat_format.read_back(chat_format.training_examples(docs)).collect()}
    for conv, turns in CONVERSATIONS.items():
        assert [tuple(t) for t in got[conv].turns] == turns
        assert "".join(got[conv].replies) == "".join(text for role, text in turns if role == "assistant")


def test_digests_with_nulls_and_repeated_rows(spark):
    odd = [(1, 0, "user", None), (1, 1, None, "b"), (1, None, "assistant", "last"), (1, 1, None, "b"),
           (None, 0, "user", "nobody"), (2, None, None, None)]
    docs = spark.createDataFrame(odd, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_format.conversation_digests(docs).collect()}
    assert set(got) == {1, 2} and (got[1].n_turns, got[2].n_turns) == (4, 1)
    assert got[1].turns_sha256 == hashlib.sha256(b"user\n\n\nb\n\nb\nassistant\nlast\n").hexdigest()
    assert (got[1].loss_chars, got[1].loss_sha256) == (4, hashlib.sha256(b"last").hexdigest())
    assert got[2].loss_chars == 0
    assert chat_format.conversation_digests(docs.limit(0)).count() == 0


def test_templates_that_cannot_be_read_back_are_refused():
    with pytest.raises(ValueError):
        chat_format.Template(start="<a<b>")
