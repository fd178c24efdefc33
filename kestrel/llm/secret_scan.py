"""Finding credentials in texts: known patterns, and strings too random to be words.

Random strings are found by the Shannon entropy of a sliding window. As the window
moves, only the counts of the character that enters and the one that leaves change,
and with them two terms of the sum. Each character class has its own threshold, and an
allow-list suppresses harmless strings of high entropy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds of known patterns in their order: name, pattern, group that must have a length, that length.
KNOWN = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
WINDOW = 20
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}"
# Character classes of candidates and the bits per character from which a window is random; the first that
# matches counts. Strings without letters belong to none: they are numbers.
CLASSES = ((r"^(?=.*[0-9])[0-9A-Fa-f]+$", 2.8), (r"^[A-Za-z+/_=-]+$", 3.7), (r"^[A-Za-z0-9+/_=-]+$", 3.6))
# A word in one case, or several written as one with capitals between them.
_WORD = r"([A-Z]?[a-z]{1,19}|[A-Z]{1,19}|[a-z]{0,19}([A-Z][a-z]{2,19})+|[0-9]+)"
# UUIDs, and words or numbers joined by dashes, underscores or slashes.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    rf"^[-_/=+]*{_WORD}([-_/=+]+{_WORD})*[-_/=+]*$",
)
_FIRST, _LAST = ord("+"), ord("z")


def _matches(text: Column, pattern: str, kind: int, group: int) -> Column:
    """All leftmost matches: start and end in code points, the kind's number, and the group's text."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    checked = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    # The text between matches gives their places.
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"), checked.alias("value"))

    def place(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(part["match"].isNull(), state["spans"]).otherwise(F.array_append(state["spans"], span)).alias("spans"))

    empty = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    spans = F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("spans")), place, lambda s: s["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(empty)


def _long_enough(matches: Column, length: int) -> Column:
    return F.filter(matches, lambda m: F.length(m["value"]) >= length)


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """Highest entropy, in bits per character, of any ``window`` characters of a candidate string."""

    def term(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)

    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c) - _FIRST)
    chars = F.arrays_zip(codes.alias("enter"), F.concat(F.array_repeat(F.lit(-1), window), codes).alias("leave"))

    def slide(state: Column, char: Column) -> Column:
        entering, leaving = char["enter"], char["leave"]
        counts = F.transform(
            state["counts"], lambda n, i: n + F.when(i == entering, 1).otherwise(0) - F.when(i == leaving, 1).otherwise(0)
        )
        added = F.get(state["counts"], entering)
        gone = F.get(state["counts"], F.greatest(leaving, F.lit(0)))
        changed = (
            state["sum"]
            + F.when(entering == leaving, 0.0).otherwise(
                term(added + 1) - term(added) + F.when(leaving < 0, 0.0).otherwise(term(gone - 1) - term(gone))
            )
        )
        seen = state["seen"] + 1
        least = F.when(seen >= window, F.least(state["least"], changed)).otherwise(state["least"])
        return F.struct(counts.alias("counts"), changed.alias("sum"), least.alias("least"), seen.alias("seen"))

    start = F.struct(
        F.array_repeat(F.lit(0), _LAST - _FIRST + 1).alias("counts"),
        F.lit(0.0).alias("sum"),
        term(F.lit(window)).alias("least"),
        F.lit(0).alias("seen"),
    )
    real = F.filter(chars, lambda c: c["enter"].isNotNull())
    return F.aggregate(real, start, slide, lambda s: F.log2(F.lit(float(window))) - s["least"] / window)


def find_secrets(documents: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Add ``secrets`` to ``documents``: every span that looks like a credential.

    ``secrets`` is an array of (start, kind, end, value), sorted: places in code points,
    the end exclusive, and kind 0 to 2 for the patterns of ``KNOWN``, 3 for random strings. A
    random string is left out where a known pattern covers it, or where an expression
    of ``allowed`` matches it. Null, empty and harmless texts have an empty array. All
    rows and other columns stay as they are.
    """
    text = F.coalesce("text", F.lit(""))
    known = [_long_enough(_matches(text, pattern, i, group), length) for i, (_, pattern, group, length) in enumerate(KNOWN)]

    def random(m: Column) -> Column:
        value = m["value"]
        lettered = F.regexp_like(value, F.lit("[A-Za-z]"))
        harmless = F.lit(False)
        for expression in allowed:
            harmless = harmless | F.regexp_like(value, F.lit(expression))
        limit = F.coalesce(*[F.when(F.regexp_like(value, F.lit(members)), bits) for members, bits in CLASSES])
        return F.when(lettered & ~harmless, window_entropy(value) >= limit).otherwise(False)

    own = [c for c in documents.columns if c != "secrets"]
    found = documents.select(*own, F.concat(*known).alias("__known"), _matches(text, CANDIDATE, len(KNOWN), 0).alias("__candidates"))
    more = F.filter(
        "__candidates", lambda m: ~F.exists("__known", lambda k: (k["start"] <= m["start"]) & (m["end"] <= k["end"])) & random(m)
    )
    return found.select(*own, F.array_sort(F.concat("__known", more)).alias("secrets"))
