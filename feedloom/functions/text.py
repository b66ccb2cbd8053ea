"""Text rules for post cleaning, sentence and word splitting, hashtags and mentions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine cleaning steps, in the order they are applied: (name, Java regex,
# replacement).  Steps 1-5 turn every removed span into one space.
CLEAN_STEPS: tuple[tuple[str, str, str], ...] = (
    ("retweet_marker", r"(^|[ \t])(RT:?([ \t]+|\z))+", " "),
    ("html", r"</?[A-Za-z!][^>]*>|&#?[A-Za-z0-9]+;", " "),
    ("urls", r"(?i)(https?://|www\.)[^ \t\r\n]*", " "),
    ("mentions", r"@[A-Za-z0-9_]+", " "),
    ("hashtags", r"#[\p{L}\p{N}_]+", " "),
    ("tabs", r"[\t\r]", " "),
    ("dots", r"\.+", "."),
    ("symbols", r"[^A-Za-z0-9 .]", ""),
    ("spaces", r" +", " "),
)
# The symbols step for text in any script: keeps the letters and digits of all of them, with the marks that follow them.
ANY_SCRIPT_SYMBOLS = r"[^\p{L}\p{M}\p{N} .]\p{M}*|(?<![\p{L}\p{M}\p{N}])\p{M}+"
STEP_NAMES: tuple[str, ...] = tuple(name for name, _, _ in CLEAN_STEPS)

# A standalone upper-case retweet marker: RT or RT: at the start or after a
# space or tab, followed by a space, a tab or the end of the text.
RETWEET_MARKER = r"(^|[ \t])RT:?([ \t]|\z)"

# A mention: @ followed by ASCII letters, digits and underscores, taken whole.
MENTION = r"@([A-Za-z0-9_]+)"

# Separators of the joined hashtag field: runs of space, double quote, comma,
# parentheses and asterisk.
TAG_SEPARATORS = r'[ ",()*]+'


def line_feeds_to_spaces(c: Column) -> Column:
    """Replace every line feed with a space; other characters are kept."""
    return F.translate(c, "\n", " ")


def clean_text_col(c: Column, steps: Sequence[str] | None = None, any_script: bool = False) -> Column:
    """Apply the chosen cleaning steps in their fixed order.

    Line feeds become spaces first.  The last step also trims the result,
    and an empty result becomes null.  The symbols step keeps ASCII letters
    and digits only, unless ``any_script`` is set.
    """
    chosen = set(STEP_NAMES if steps is None else steps)
    unknown = chosen - set(STEP_NAMES)
    if unknown:
        raise ValueError(f"unknown cleaning steps: {sorted(unknown)}")
    out = line_feeds_to_spaces(c)
    for name, pattern, replacement in CLEAN_STEPS:
        if name == "symbols" and any_script:
            pattern = ANY_SCRIPT_SYMBOLS
        if name in chosen:
            out = F.regexp_replace(out, pattern, replacement)
    if "spaces" in chosen:
        out = F.trim(out)
    return F.nullif(out, F.lit(""))


def sentences_col(clean: Column) -> Column:
    """Lower-case the cleaned text and split it at dots into trimmed, non-empty pieces."""
    pieces = F.transform(F.split(F.lower(clean), r"\."), lambda s: F.trim(s))
    return F.filter(pieces, lambda s: s != F.lit(""))


def words_col(sentence: Column) -> Column:
    """Split a sentence at spaces, dropping empty pieces."""
    return F.filter(F.split(sentence, " "), lambda w: w != F.lit(""))


def trigrams_col(words: Column) -> Column:
    """All runs of three consecutive words as structs (start_no, first, second, last).

    Sentences under three words give an empty array.  ``sequence`` counts down
    when its end lies before its start, hence the size guard.
    """
    n = F.size(words)
    starts = F.when(n >= 3, F.sequence(F.lit(1), n - 2)).otherwise(
        F.array().cast("array<int>")
    )
    return F.transform(
        starts,
        lambda i: F.struct(
            i.alias("start_no"),
            F.element_at(words, i).alias("first"),
            F.element_at(words, i + 1).alias("second"),
            F.element_at(words, i + 2).alias("last"),
        ),
    )


def split_tags_col(hashtags: Column) -> Column:
    """Split the joined hashtag field into tags, case kept, empty pieces dropped."""
    return F.filter(F.split(hashtags, TAG_SEPARATORS), lambda t: t != F.lit(""))


def mentions_col(text: Column) -> Column:
    """Every mentioned account name in the text, in order, repeats kept."""
    return F.regexp_extract_all(text, F.lit(MENTION), 1)


def has_retweet_marker(text: Column) -> Column:
    """True when the text holds a standalone upper-case RT or RT: token."""
    return F.coalesce(F.regexp_like(text, F.lit(RETWEET_MARKER)), F.lit(False))
