"""Text column functions: tokens, whitespace words, sentences, lexicon sentiment.

All are SQL expressions (regex split, higher-order array functions), so text
is processed whole, inside generated code, with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English stop words removed from content tokens.
STOP_WORDS = ["the", "a", "is", "was", "and", "to", "of", "it", "this", "my", "so", "not"]

# Sentiment lexicon: words that make a sentence positive or negative.
POSITIVE_WORDS = ["good", "great", "nice", "happy", "excellent", "best", "love", "loved", "like", "liked",
                  "awesome", "amazing", "wonderful", "fantastic", "fine", "glad", "enjoy", "enjoyed",
                  "perfect", "beautiful", "fun", "cool", "brilliant", "superb", "pleased"]
NEGATIVE_WORDS = ["bad", "poor", "worst", "sad", "hate", "hated", "terrible", "awful", "horrible", "angry",
                  "boring", "ugly", "worse", "disappointed", "disappointing", "annoying", "broken", "fail",
                  "failed", "sucks", "wrong", "never", "upset", "dislike", "mess"]

WORD_SPLIT = r"[^A-Za-z0-9_]"  # every character that is not an ASCII letter, digit or underscore


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def word_tokens(col: str | Column) -> Column:
    """Lower-cased tokens split at every non-word character; NULL text gives []."""
    parts = F.split(F.lower(F.coalesce(_c(col), F.lit(""))), WORD_SPLIT)
    return F.filter(parts, lambda t: t != "")


def whitespace_words(col: str | Column) -> Column:
    """Words split on runs of (Unicode) whitespace, empty tokens dropped; case kept."""
    return F.filter(F.split(_c(col), r"(?U)\s+"), lambda t: t != "")


def longest_sentence(col: str | Column) -> Column:
    """The longest sentence (split at . ! ?); the first one wins ties."""
    sentences = F.split(F.coalesce(_c(col), F.lit("")), r"[.!?]+")
    return F.aggregate(sentences, F.lit(""), lambda acc, s: F.when(F.length(s) > F.length(acc), s).otherwise(acc))


def lexicon_sentiment(col: str | Column) -> Column:
    """'positive', 'negative' or 'neutral' from lexicon hits in the longest sentence."""
    tokens = word_tokens(longest_sentence(col))
    pos = F.array(*[F.lit(w) for w in POSITIVE_WORDS])
    neg = F.array(*[F.lit(w) for w in NEGATIVE_WORDS])
    score = F.size(F.filter(tokens, lambda t: F.array_contains(pos, t))) - \
        F.size(F.filter(tokens, lambda t: F.array_contains(neg, t)))
    return F.when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral")
