"""Chat formatting with any template, and the text spans that a model should learn.

A template is a function from turns to one string; nothing else about it is
known. It is rendered on successively longer prefixes of a conversation. What a
turn adds to the previous output is the turn's span, and where two renderings
that differ in one letter part is where its text begins. If a longer prefix
changes what was already written, the template rewrites history: this is
reported, and turns written before the change no longer count as located.

A template may look at the whole conversation, so conversations are rendered whole.
Only a template declared ``concatenating``, which writes every turn without regard
to the others, is rendered in windows of at most ``WINDOW`` turn numbers. That keeps
the work linear in a conversation's length and spreads a conversation that holds a
large part of all rows over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from os.path import commonprefix

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 32
LEARNED_ROLE = "assistant"

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

#: Strings that tokenizers and templates commonly treat as control tokens.
CONTROL = ["<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]"]
_MARKS = "|".join(map(regex.escape, CONTROL))
_PLAIN = regex.compile(rf"(\\*)({_MARKS})")
_ESCAPED = regex.compile(rf"\\(\\*)({_MARKS})")
_TURN = regex.compile(r"<\|im_start\|>([^\n]*)\n(.*?)\n<\|im_end\|>\n", regex.DOTALL)


def escape(text: str) -> str:
    """Put a backslash before every control string; ``unescape`` takes exactly these away."""
    return _PLAIN.sub(r"\\\1\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def concatenating(template: Template) -> Template:
    """Declare that ``template`` of some turns is always the joined output for each turn alone."""
    template.concatenating = True
    return template


@concatenating
def marked_turns(turns: list[Turn]) -> str:
    """The default template: every turn between marks, control strings inside escaped."""
    return "".join(f"<|im_start|>{_role_line(role)}\n{escape(text)}\n<|im_end|>\n" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns written by ``marked_turns``."""
    return [(_role_of(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _role_line(role: str) -> str:
    """A role on one line, whatever it holds."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role_of(line: str) -> str:
    return regex.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


def locate_texts(template: Template, turns: list[Turn]) -> tuple[str, list[tuple[int, int] | None], bool]:
    """The rendered conversation, where each turn's text stands in it, and whether history was rewritten.

    A turn has no place if its text was changed later or cannot be told from its surroundings.
    """
    written, places, rewrites = template([]), [], False
    for i, (role, text) in enumerate(turns):
        longer = template(turns[: i + 1])
        if not longer.startswith(written):
            rewrites = True
            same = len(commonprefix([written, longer]))
            places = [p if p and p[1] <= same else None for p in places]
        probes = [template([*turns[:i], (role, letter)]) for letter in "xy"]
        start = len(commonprefix(probes))
        tail = probes[0][start + 1 :]
        end = len(longer) - len(tail)
        found = start <= end and longer[:start] == probes[0][:start] and longer.endswith(tail)
        places.append((start, end) if found and probes[0] != probes[1] else None)
        written = longer
    return written, places, rewrites


def format_conversations(turns: DataFrame, template: Template = marked_turns) -> DataFrame:
    """Render ``turns`` (conv_id, turn, role, text) and mark what the model should learn.

    One row per conversation, or per window of it if the template is declared
    ``concatenating``: ``conv_id``, ``part`` (in order),
    ``formatted``, ``learned`` (spans of the assistant's texts in ``formatted``,
    in code points) and ``rewrites_history``. Turns come by number, null numbers
    first; ties by role, then text. Null roles and texts count as empty.
    """
    most = WINDOW if getattr(template, "concatenating", False) else None
    window = F.coalesce(F.floor(F.col("turn") / most), F.lit(-(1 << 62))) if most else F.lit(0)
    plain = turns.select(
        "conv_id",
        window.cast("long").alias("window"),
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    return (
        plain.repartition("conv_id", "window")
        .sortWithinPartitions("conv_id", "window", "turn", "role", "text")
        .mapInArrow(
            lambda it: _render(it, template, most),
            "conv_id long, part struct<window: long, piece: long>, formatted string, "
            "learned array<struct<start: int, end: int>>, rewrites_history boolean",
        )
    )


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Read conversations back from ``format_conversations`` with its default template.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text,
    line feed per turn), ``loss_chars`` and ``loss_sha256`` (all learned text,
    unescaped) and ``formatted_chars``. The digest of a conversation runs over its
    parts in order, one part in memory at a time.
    """
    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .select("conv_id", "formatted", "learned")
        .mapInArrow(
            _digest,
            "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
        )
    )


_FORMATTED = pa.schema([
    ("conv_id", pa.int64()),
    ("part", pa.struct([("window", pa.int64()), ("piece", pa.int64())])),
    ("formatted", pa.string()),
    ("learned", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ("rewrites_history", pa.bool_()),
])


def _render(batches: Iterator[pa.RecordBatch], template: Template, most: int | None) -> Iterator[pa.RecordBatch]:
    """Render every window, in pieces of ``most`` turns if that is given."""
    group, piece, turns = None, 0, []

    def rendered() -> pa.RecordBatch:
        text, places, rewrites = locate_texts(template, turns)
        learned = [{"start": p[0], "end": p[1]} for p, (role, _) in zip(places, turns) if p and role == LEARNED_ROLE]
        part = {"window": group[1], "piece": piece}
        row = {"conv_id": group[0], "part": part, "formatted": text, "learned": learned, "rewrites_history": rewrites}
        return pa.RecordBatch.from_pylist([row], schema=_FORMATTED)

    for batch in batches:
        for row in batch.to_pylist():
            here = (row["conv_id"], row["window"])
            if turns and (here != group or len(turns) == most):
                yield rendered()
                piece, turns = piece + 1 if here == group else 0, []
            group = here
            turns.append((row["role"], row["text"]))
    if turns:
        yield rendered()


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    done, conv, state = [], None, None

    def finish() -> None:
        if state:
            n_turns, turns, loss_chars, loss, chars = state
            done.append((conv, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))

    def told() -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = list(zip(*done)) or [()] * len(names)
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    for batch in batches:
        for row in batch.to_pylist():
            if state is None or row["conv_id"] != conv:
                finish()
                conv, state = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            text = row["formatted"]
            for role, said in read_turns(text):
                state[0] += 1
                state[1].update(f"{role}\n{said}\n".encode())
            for span in row["learned"]:
                learned = unescape(text[span["start"] : span["end"]])
                state[2] += len(learned)
                state[3].update(learned.encode())
            state[4] += len(text)
        yield told()
        done.clear()
    finish()
    yield told()
