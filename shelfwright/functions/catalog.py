"""Field rules of the catalogue: prices, CPU tier, review label, dates, sizes.

Every rule is a native Spark expression, so the cleaning plan stays inside
whole-stage code generation and never calls into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwright.functions.text import strip_text

# Review labels folded into 'Mixed': the placeholder 'Mix' the crawler writes
# when a page has no label, and review counts one to nine.
SMALL_REVIEW_LABELS = ["Mix"] + [f"{n} user reviews" for n in range(1, 10)]
MIXED_LABEL = "Mixed"

# CPU tiers, tested in this order; the first one contained wins.
CPU_TIERS = ["i3", "i5", "i7", "i9"]
DEFAULT_CPU_TIER = "Intel Core i5"

# Deleted from CPU text, leftmost match first, alternatives in this order of
# preference: a shortest parenthesised span on one line, 'or better',
# 'or over', 'or', comma, slash and backslash.
_CPU_NOISE = r"\([^)\n]*?\)|or better|or over|or|,|/|\\"

# Release text shape: day, month abbreviation, comma, four-digit year.
RELEASE_TEXT_SHAPE = r"^[0-9]{1,2} [A-Za-z]{3}, [0-9]{4}\z"
RELEASE_TEXT_FORMAT = "d MMM, yyyy"
RELEASE_DATE_FORMAT = "dd/MM/yyyy"

# Catalogue bounds on minimum requirements, in the catalogue's own units.
MAX_STORAGE_GB = 500
MAX_RAM_GB = 16


def parse_price(c: Column, decimal_mark: str = ",") -> Column:
    """Read a listing price the way the crawler did.

    Keep ASCII digits, ``.`` and ``,``; nothing left gives NULL. Then every
    thousands mark is deleted and the decimal mark becomes the decimal point.
    With the default decimal mark ``,``: ``'1.250.000₫'`` is 1250000,
    ``'19,99€'`` is 19.99 and ``'$19.99'`` is 1999. Text that is still not a
    number (``'1,2,3'``) gives NULL.
    """
    thousands = "." if decimal_mark == "," else ","
    kept = F.regexp_replace(c, r"[^0-9.,]", "")
    normalised = F.translate(F.replace(kept, F.lit(thousands), F.lit("")), decimal_mark, ".")
    return F.when(F.length(kept) > 0, normalised.try_cast("double"))


def clean_cpu_text(c: Column) -> Column:
    """Drop parenthesised notes, 'or ...' phrases, commas and slashes; trim spaces."""
    return F.trim(F.regexp_replace(F.coalesce(c, F.lit("")), _CPU_NOISE, ""))


def cpu_tier(cpu_text: Column) -> Column:
    """``'Intel Core iN'`` for the first of i3, i5, i7, i9 the text contains."""
    lowered = F.lower(cpu_text)
    expr = None
    for tier in CPU_TIERS:
        hit = lowered.contains(tier)
        label = F.lit(f"Intel Core {tier}")
        expr = F.when(hit, label) if expr is None else expr.when(hit, label)
    return expr.otherwise(F.lit(DEFAULT_CPU_TIER))


def review_bucket(c: Column) -> Column:
    """Fold 'Mix' and one-to-nine user review labels into 'Mixed'."""
    return F.when(c.isin(SMALL_REVIEW_LABELS), F.lit(MIXED_LABEL)).otherwise(c)


def parse_release_day(c: Column) -> Column:
    """Date of a ``'5 Mar, 2020'`` style text; any other text gives NULL."""
    return F.when(
        c.rlike(RELEASE_TEXT_SHAPE), F.try_to_date(c, RELEASE_TEXT_FORMAT)
    )


def format_release_date(day: Column) -> Column:
    """Render a date as ``dd/MM/yyyy``."""
    return F.date_format(day, RELEASE_DATE_FORMAT)


def first_number(c: Column) -> Column:
    """First run of ASCII digits as a float, whatever unit follows it."""
    return F.regexp_extract(c, r"([0-9]+)", 1).try_cast("float")


def true_gigabytes(c: Column) -> Column:
    """The first number with a unit of MB, GB or TB, in gigabytes; NULL if there is none or it is malformed."""
    sized = r"(?iU)(?<![0-9.,])([0-9.,]++)[\s\x{1c}-\x{1f}]*(MB|GB|TB)(?![A-Za-z0-9])"
    number, unit = F.regexp_extract(c, sized, 1), F.upper(F.regexp_extract(c, sized, 2))
    factor = F.when(unit == "MB", 1 / 1024).when(unit == "TB", 1024.0).otherwise(1.0)
    return F.when(number.rlike(r"^[0-9]+(\.[0-9]+)?\z"), number.try_cast("double") * factor)


def within_bounds(ram_gb: Column, rom_gb: Column) -> Column:
    """True when both sizes are known and inside the catalogue's bounds."""
    return F.coalesce(
        ram_gb.isNotNull()
        & rom_gb.isNotNull()
        & (rom_gb <= MAX_STORAGE_GB)
        & (ram_gb <= MAX_RAM_GB),
        F.lit(False),
    )


def sequence_id(text: Column, seq: Column, width: int = 10) -> Column:
    """Last ``width`` characters of the first two characters of ``text`` and ``seq``.

    A NULL text gives NULL.
    """
    joined = F.concat(F.substring(text, 1, 2), seq.cast("string"))
    return F.substring(joined, -width, width)


def fill_original_price(original: Column, final: Column) -> Column:
    """A missing original price takes the charged price; never the reverse."""
    return F.coalesce(original, final)


def default_review(c: Column, placeholder: str = "Mix") -> Column:
    """A missing review label becomes the crawler's placeholder."""
    return F.coalesce(c, F.lit(placeholder))


# Currency of each sign, with its thousands mark and its decimal mark.
CURRENCIES = {"$": ("USD", ",", "."), "€": ("EUR", ".", ","), "₫": ("VND", ".", ",")}


def true_price(c: Column) -> Column:
    """A price text as ``(amount, currency)``, read by the marks of its currency.

    One sign stands before or after the number, which is plain or grouped in threes and
    may end in one or two decimals: ``'$12,599.99'`` is 12599.99 USD and ``'1.250.000₫'``
    is 1250000 VND. A free text is an amount of 0 without currency. Any other text, and
    NULL, gives NULL for both.
    """
    space = r"[\s\x{1c}-\x{1f}]*"
    text = strip_text(c)
    amount, currency = F.when(is_free(c), F.lit(0.0)), F.lit(None).cast("string")
    for sign, (code, thousands, decimal) in CURRENCIES.items():
        number = rf"(?:[0-9]{{1,3}}(?:\{thousands}[0-9]{{3}})+|[0-9]+)(?:\{decimal}[0-9]{{1,2}})?"
        fits = text.rlike(rf"(?U)^(?:\{sign}{space}{number}|{number}{space}\{sign})\z")
        digits = F.translate(F.regexp_replace(text, rf"[^0-9\{decimal}]", ""), decimal, ".")
        amount = F.when(fits, digits.try_cast("double")).otherwise(amount)
        currency = F.when(fits, F.lit(code)).otherwise(currency)
    return F.struct(amount.alias("amount"), currency.alias("currency"))


def is_free(c: Column) -> Column:
    """Whether a price text reads ``free``, in any case, alone or before words without digits (``Free To Play``)."""
    return strip_text(c).rlike(r"(?iU)^free([\s\x{1c}-\x{1f}][^0-9]*)?\z")
