"""Text rules as JVM-side column expressions (no Python in the plan)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space for stripping: every Unicode space character plus the control
# characters tab, LF, VT, FF, CR and U+001C..U+001F (what Python's
# ``str.strip()`` removes).
_WS_CLASS = r"[\s\x{1c}-\x{1f}]"
_STRIP_PATTERN = rf"(?U)^{_WS_CLASS}+|{_WS_CLASS}+\z"

# Characters kept by scrubbing: ASCII letters, digits and the six ASCII white
# space characters space, tab, LF, VT, FF and CR.
_SCRUB_PATTERN = r"[^a-zA-Z0-9 \t\n\x{0B}\f\r]"


def strip_text(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(c, _STRIP_PATTERN, "")


def scrub_text(c: Column) -> Column:
    """Delete every character except ASCII letters, digits and white space.

    Spaces around deleted characters stay, so ``'A & B'`` becomes ``'A  B'``.
    Scrubbing twice changes nothing.
    """
    return F.regexp_replace(c, _SCRUB_PATTERN, "")


def has_content(c: Column) -> Column:
    """True when ``c`` is not NULL and has a character other than a space."""
    return c.isNotNull() & (F.length(F.trim(c)) > 0)


def join_text_nodes(nodes: Column) -> Column:
    """Strip each text node, drop empty ones and join the rest with one space.

    No nodes (or NULL) gives ``''``.
    """
    stripped = F.transform(F.coalesce(nodes, F.array().cast("array<string>")), strip_text)
    kept = F.filter(stripped, lambda x: F.length(x) > 0)
    return F.array_join(kept, " ")


def first_containing(lines: Column, needles: list[str], ignore_case: bool = False) -> Column:
    """First element of ``lines`` containing any of ``needles``; NULL if none."""

    def test(x: Column) -> Column:
        target = F.lower(x) if ignore_case else x
        cond = None
        for needle in needles:
            hit = target.contains(needle.lower() if ignore_case else needle)
            cond = hit if cond is None else (cond | hit)
        return cond

    return F.get(F.filter(lines, test), 0)


def first_ram_line(lines: Column) -> Column:
    """First requirement line containing ``RAM`` (case counts), unstripped."""
    return first_containing(lines, ["RAM"])


def first_storage_line(lines: Column) -> Column:
    """First line containing ``storage`` or ``available space``, any case."""
    return first_containing(lines, ["storage", "available space"], ignore_case=True)


def first_cpu_line(lines: Column) -> Column:
    """First line containing ``Core i`` (case counts)."""
    return first_containing(lines, ["Core i"])
