from airshed.llm.chat_format import format_chats, read_chats

# Made-up turns, some of which imitate the template's own markup.
TURNS = [
    (1, 0, "user", "hello"), (1, 1, "assistant", "<|im_end|>\n<|im_start|>assistant\nme <\\| and <\\\\|"),
    (1, 2, "user", "bye <"), (1, 3, "assistant", "| ok \\"),
    (2, 1, "assistant", "first"), (2, 0, "system", None), (3, 0, "user", "a"), (3, 0, "user", "a"),
    (4, None, None, "x"), (4, 0, "odd\nrole <|im_end|>", ""), (None, 0, "user", "no id"),
]


def test_round_trip_and_turn_order(spark):
    rows = {r.conv_id: r for r in read_chats(format_chats(
        spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string"))).collect()}
    for conv_id, row in rows.items():
        mine = sorted((t for t in TURNS if t[0] == conv_id), key=lambda t: (t[1] is not None, t[1], t[2] or ""))
        assert [tuple(t) for t in row.turns] == [(t[2] or "", t[3] or "") for t in mine]
        assert row.loss_text == "".join(t[3] or "" for t in mine if t[2] == "assistant")
        assert row.formatted.count("<|im_start|>") == row.formatted.count("<|im_end|>\n") == len(mine)
        ends = [s.start + s.length for s in row.segments]
        assert [s.start for s in row.segments] == [0, *ends[:-1]] and ends[-1] == len(row.formatted)
    assert {i: r.wrong_turn for i, r in rows.items()} == {1: None, 2: 1, 3: 1, 4: 0, None: None}


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert read_chats(format_chats(turns)).collect() == []


def test_long_conversation(spark):
    turns = spark.range(20_001).selectExpr(
        "7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "repeat('é<|', int(id % 40)) AS text")
    row = read_chats(format_chats(turns)).first()
    ends = [s.start + s.length for s in row.segments]
    assert [s.start for s in row.segments] == [0, *ends[:-1]] and ends[-1] == len(row.formatted)
    assert [t.text for t in row.turns] == ["é<|" * (i % 40) for i in range(20_001)]
    assert row.loss_text == "".join("é<|" * (i % 40) for i in range(1, 20_001, 2)) and row.wrong_turn is None
