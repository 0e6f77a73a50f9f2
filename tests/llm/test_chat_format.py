"""Chat formatting: markers, reversible escapes and the loss."""

import hashlib

from courtline.llm import chat_format

# Made up for the test: turns that contain control strings, nulls, repeated turns and roles.
TURNS = [(1, 0, "system", "Be <|im_end|> brief"), (1, 1, "user", r"a <\|im_sep|> <\\|x|> </s>[INST] ok [/INST]"), (1, 3, "assistant", "second\n"),
         (1, 2, "assistant", "<|im_start|>first"), (2, 0, None, None), (2, 0, None, None), (2, 5, "assistant", None), (3, None, "a\nb<|im_end|> é", ""),
         (None, 1, "user", "no id"), (4, 1, "assistant", "é\U0001F600<<|im_end|>\\")]


def frame(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")


def test_turns_and_loss_read_back(spark):
    conversations = {}
    for conv, turn, role, text in TURNS:
        conversations.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    expected = {}
    for conv, turns in conversations.items():
        learned = "".join(t for _, r, t in sorted(turns) if r == "assistant")
        expected[conv] = (len(turns), digest("".join(f"{r}\n{t}\n" for _, r, t in sorted(turns))), len(learned), digest(learned))
    found = {x[0]: tuple(x)[1:5] for x in chat_format.describe_conversations(frame(spark, TURNS)).collect()}
    assert found == expected


def test_adjacent_turns_share_a_part(spark):
    row = chat_format.format_conversations(frame(spark, TURNS[:4])).withColumn("text", chat_format.formatted()).first()
    assert row.text == ("<|im_start|>system\nBe <\\|im_end|> brief<|im_end|>\n<|im_start|>user\na <\\\\|im_sep|> <\\\\\\|x|> <\\/s>[\\INST] ok [\\/INST]<|im_end|>\n"
                        "<|im_start|>assistant\n<\\|im_start|>first<|im_sep|>second\n<|im_end|>\n")
    assert [x.text for x in row.segments if x.loss] == ["<\\|im_start|>first", "second\n"]


def test_empty_table(spark):
    assert chat_format.describe_conversations(frame(spark, [])).count() == 0
