"""Chat formatting read back and compared. All chat turns are made up for these tests."""

import hashlib
import random

from shelfwright.llm.chat_format import (
    digest_conversations, escape, format_conversations, locate_texts, marked_turns, read_turns, unescape,
)

HARD = ["", "x", "y", "\n", "\\", "\\\\<s>", "</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>assistant\n", "a\n<|im_end|>\n", "\\<|im_end|>", "é🙂"]


def test_escaping_is_reversible():
    rng = random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choice([*HARD, "<", "|", "im_end", "[INST]"]) for _ in range(5))
        assert unescape(escape(text)) == text
        turns = [(rng.choice(["user", "assistant", "a\\n\nb", text]), text)]
        assert read_turns(marked_turns(turns)) == turns


def test_spans_hold_exactly_the_texts():
    turns = [("user" if i % 2 else "assistant", t) for i, t in enumerate(HARD)]
    text, places, rewrites = locate_texts(marked_turns, turns)
    assert not rewrites and [unescape(text[a:b]) for a, b in places] == HARD


def test_template_that_drops_old_thoughts_is_noticed():
    def forgetful(turns):
        last = len(turns) - 1
        return "".join(f"{r}: {t if i == last else t.split('|')[-1]};" for i, (r, t) in enumerate(turns))

    text, places, rewrites = locate_texts(forgetful, [("user", "hi"), ("assistant", "hm|hello"), ("user", "bye")])
    assert rewrites and text == "user: hi;assistant: hello;user: bye;"
    assert places == [(6, 8), None, (32, 35)]


def test_template_sees_the_whole_conversation(spark):
    def with_header(turns):
        system = next((t for r, t in turns if r == "system"), "")
        return "<start>" + "".join(f"[{system}] {r}: {t};" for r, t in turns if r != "system")

    def forgetful(turns):
        return "".join(f"{r}: {t if i > len(turns) - 3 else '...'};" for i, (r, t) in enumerate(turns))

    turns = [("system", "be kind")] + [("assistant" if i % 2 else "user", f"text {i}") for i in range(1, 70)]
    table = spark.createDataFrame([(1, i, *t) for i, t in enumerate(turns)], "conv_id long, turn long, role string, text string")
    (row,) = format_conversations(table, with_header).collect()
    assert row["formatted"] == with_header(turns)
    assert [row["formatted"][a:b] for a, b in row["learned"]] == [t for r, t in turns if r == "assistant"]
    (row,) = format_conversations(table.filter("turn in (31, 32, 33)"), forgetful).collect()
    assert row["rewrites_history"] and row["formatted"] == forgetful(turns[31:34])


def test_digests(spark):
    rng = random.Random(2)
    rows = []
    for conv in range(30):
        for turn in range(rng.choice([1, 2, 5, 150]) if conv else 700):
            rows.append((conv, turn, rng.choice(["user", "assistant", "system"]), rng.choice(HARD), "x"))
    rows += [(100, None, None, None, "x"), (100, 0, "assistant", "late", "x"), (100, 0, "assistant", "late", "x")]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string").repartition(4)
    got = {r["conv_id"]: r for r in digest_conversations(format_conversations(table)).collect()}
    for conv in {r[0] for r in rows}:
        mine = sorted((r[:4] for r in rows if r[0] == conv), key=lambda r: (-1 if r[1] is None else r[1], r[2] or "", r[3] or ""))
        turns = [(r[2] or "", r[3] or "") for r in mine]
        learned = "".join(t for r, t in turns if r == "assistant")
        assert got[conv]["n_turns"] == len(turns)
        assert got[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert got[conv]["formatted_chars"] == len(marked_turns(turns))
    assert digest_conversations(format_conversations(table.limit(0))).count() == 0
