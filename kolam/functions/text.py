"""Text cleaning, tokenizing and stop-word removal as built-in expressions.

The rules are Unicode-aware regular expressions evaluated by the JVM, so
cleaning a corpus is a narrow, shuffle-free projection that scales with the
number of partitions.  Whole texts are processed, never prefixes.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of characters that are neither Unicode letters nor digits.
NON_WORD_RUN = r"[^\p{L}\p{N}]+"

# Stop words removed from review text: common English and Indonesian function words.
REVIEW_STOPWORDS = (
    "a", "an", "and", "at", "for", "from", "is", "it", "of", "on", "the", "this", "to", "was",
    "we", "with", "they", "dan", "di", "ini", "juga", "kami", "ke", "saya", "sudah", "untuk", "yang",
)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_text(col: Column | str) -> Column:
    """Lower-case, turn every run of non-letters/digits into one space, trim.

    NULL stays NULL; the result has no upper-case letters and no leading,
    trailing or doubled spaces, and cleaning it again changes nothing.
    """
    return F.trim(F.regexp_replace(F.lower(_c(col)), NON_WORD_RUN, " "))


def tokenize(clean: Column | str) -> Column:
    """The space-separated words of a cleaned text, in order; '' gives []."""
    c = _c(clean)
    return F.when(c.isNull(), F.lit(None)).when(c == "", F.array().cast("array<string>")).otherwise(
        F.split(c, " ")
    )


def remove_stopwords(tokens: Column | str, words: Iterable[str] = REVIEW_STOPWORDS) -> Column:
    """Drop stop words from a token array, keeping order and repeats."""
    stop = F.array(*[F.lit(w) for w in sorted(set(words))])
    return F.filter(_c(tokens), lambda t: ~F.array_contains(stop, t))


def name_key(col: Column | str) -> Column:
    """Matching key for names: case, spacing and punctuation do not matter; accents do."""
    return clean_text(col)
