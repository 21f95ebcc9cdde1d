import random

from orderly.llm import chat
from orderly.llm.chat import Model, format_chats, roles_of_lines, turns_of


def talks(seed, n=200):
    """Invented conversations: short questions and long answers, some with a system message."""
    rng = random.Random(seed)
    text = lambda a, b: " ".join(rng.choice("alpha beta gamma delta".split()) for _ in range(rng.randint(a, b)))
    return [([("system", text(10, 20))] if rng.random() < 0.2 else []) + [t for _ in range(rng.randint(1, 4)) for t in
            (("user", text(3, 30) + rng.choice(["?", "."])), ("assistant", text(40, 150)))] for _ in range(n)]


def test_roles_are_recovered_without_labels():
    model, right, total = Model(talks(1)), 0, 0
    for talk in talks(2):
        got = roles_of_lines(model, [(True, None, text) for _, text in talk])
        right += sum(("system", "user", "assistant")[g] == role for g, (role, _) in zip(got, talk, strict=True))
        total += len(talk)
    assert right / total > 0.97


def test_markers_take_a_message_apart():
    raw = "Human: how are you?\nand the cat?\nAssistant: fine\n**User**: good"  # made up for the test
    assert turns_of(Model(talks(1)), [(None, raw)]) == [("user", "how are you?\nand the cat?"), ("assistant", "fine"), ("user", "good")]


def test_table(spark):
    # Invented messages, with missing roles, texts and turns.
    rows = [(1, 0, "human", "hi?"), (1, 1, None, "long answer " * 30), (1, 1, None, "long answer " * 30), (1, 2, "USER", None), (None, None, "user", "who?"), (2, 700, "user", "late?"),
            (3, 0, "user", "so?"), (3, 1, "assistant", "long answer " * 30)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = sorted((r["conv_id"] or 0, r["part"], r["position"], r["role"], r["text"][:4]) for r in format_chats(table).collect())
    assert got == [(0, -1, 0, "user", "who?"), (1, 0, 0, "user", "hi?"), (1, 0, 1, "assistant", "long"), (2, 1, 0, "user", "late"),
                   (3, 0, 0, "user", "so?"), (3, 0, 1, "assistant", "long")]
    assert format_chats(table.where("false")).collect() == []
    assert format_chats(table).where("conv_id = 2").first()["rendered"] == "<|user|>\nlate?\n<|end|>"


def test_messages_without_a_conversation_are_read_alone(spark, monkeypatch):
    monkeypatch.setattr(chat, "LOOSE", 50)
    rows = [(None, k, "user" if k % 2 else "assistant", f"note {k}") for k in range(300)]  # invented messages
    got = format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted(r["text"] for r in got) == sorted(r[3] for r in rows)
    assert len({r["part"] for r in got}) > 3 and all(r["part"] < 0 for r in got)


def test_later_parts_and_lone_messages_do_not_begin_a_conversation(spark):
    order = ["user", "assistant"] * 650
    rows = [(1, k, None if k % 512 == 0 else role, f"so {k}") for k, role in enumerate(order, 1)]  # invented messages
    rows += [(2 + k, t, role, "so 1") for k in range(400) for t, role in enumerate(("user", "assistant"))]
    rows += [(None, k, "assistant", f"so {k}") for k in range(20)]
    got = format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).where("conv_id = 1 or conv_id is null").collect()
    assert [r["role"] for r in sorted((r for r in got if r["conv_id"]), key=lambda r: (r["part"], r["position"]))] == order
    assert [r["role"] for r in got if r["conv_id"] is None] == ["assistant"] * 20


def test_parts_give_the_roles_of_the_whole_conversation():
    model, talk = Model(talks(1)), [(None, text) for t in talks(3, 30) for _, text in t]
    parts = [talk[a : a + 7] for a in range(0, len(talk), 7)]
    last = chat.roles_at_ends([chat.ways_through(model, p) for p in parts])
    starts = [None, *(model.after[r] for r in last)]
    got = [r for p, start, end in zip(parts, starts, last, strict=False) for r in roles_of_lines(model, chat.lines_of(p), start, end)]
    assert got == roles_of_lines(model, chat.lines_of(talk))
