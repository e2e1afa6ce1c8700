"""Column transforms for post text.

Every function takes and returns a Column, so the same transform serves
batch jobs and streams.  Null input gives null output.  The patterns are
written with explicit Unicode classes because Java's ``\\s`` and ``\\w`` are
ASCII-only, while French posts are full of accents and no-break spaces.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from humeur.functions.html import unescape_entities
from humeur.functions.stem_fr import stem_text

# White space as Python's str.split() sees it: Unicode separators, the ASCII
# controls tab to carriage return, the file/group/record/unit separators
# and NEL.
SPACE = r"[\p{Z}\x09-\x0D\x1C-\x1F\x85]"
# One white-space separated word.
TOKEN = r"[^\p{Z}\x09-\x0D\x1C-\x1F\x85]+"
# A link: 'http' and the non-space run after it (case-sensitive).
URL = r"http[^\p{Z}\x09-\x0D\x1C-\x1F\x85]+"
# A leading retweet marker with its white space.
RETWEET = r"^RT[\p{Z}\x09-\x0D\x1C-\x1F\x85]+"
# A mention: '@', the next character unless a newline, then word characters.
MENTION = r"@[^\n][\p{L}\p{N}_]*"
# A bracketed span such as '[photo]'.
BRACKETS = r"\[[^\]]*\]"
# Markup: script and style elements with their content, comments, and tags
# (a '<' followed by a letter, '/', '!' or '?', through the next '>').
MARKUP = r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[a-z/!?][^>]*>"
# A model token: no tab, newline, space or ASCII punctuation other than the
# apostrophe.  The excluded punctuation is !"#$%&()*+,-./:;<=>?@[\]^_`{|}~
MODEL_TOKEN = r"[^\t\n\x20-\x26\x28-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]+"
# Letters, digits and underscore, used to match tracked words.
WORD_RUN = r"[\p{L}\p{N}_]+"


def split_words(text: Column) -> Column:
    """Words of the text: maximal runs of non-white-space characters."""
    return F.regexp_extract_all(text, F.lit(TOKEN), 0)


def model_tokens(text: Column) -> Column:
    """Tokens the sequence model uses: lower-cased, punctuation made spaces."""
    return F.regexp_extract_all(F.lower(text), F.lit(MODEL_TOKEN), 0)


def word_runs(text: Column) -> Column:
    """Lower-cased maximal runs of letters, digits and underscore."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_RUN), 0)


def strip_html(text: Column) -> Column:
    """Delete markup, then decode HTML entities once."""
    return unescape_entities(F.regexp_replace(text, MARKUP, ""))


def remove_brackets(text: Column) -> Column:
    """Delete every '[...]' span; an unclosed '[' stays."""
    return F.regexp_replace(text, BRACKETS, "")


def remove_urls(text: Column) -> Column:
    """Delete each 'http' with the non-space run after it."""
    return F.regexp_replace(text, URL, "")


def remove_stopwords(text: Column, stop_words: Iterable[str]) -> Column:
    """Drop words whose lower-case form is a stop word; join the rest with one space."""
    stops = sorted(set(stop_words))
    kept = F.filter(split_words(text), lambda w: ~F.lower(w).isin(stops))
    return F.array_join(kept, " ")


def remove_tags(text: Column) -> Column:
    """Delete every '#', then one leading 'RT' with its white space, then every '@'."""
    no_hash = F.regexp_replace(text, "#", "")
    no_rt = F.regexp_replace(no_hash, RETWEET, "")
    return F.regexp_replace(no_rt, "@", "")


def remove_mentions(text: Column) -> Column:
    """Delete each '@', the character after it and the word characters that follow."""
    return F.regexp_replace(text, MENTION, "")


def remove_digits(text: Column) -> Column:
    """Delete the ASCII digits 0 to 9."""
    return F.translate(text, "0123456789", "")


def stem_words(text: Column) -> Column:
    """Replace each word by the French Snowball stem of its lower-case form."""
    return stem_text(text)


def clean_for_serving(text: Column, stop_words: Iterable[str]) -> Column:
    """The cleaned text stored beside each score: markup, links, stop words, mentions."""
    step = strip_html(text)
    step = remove_urls(step)
    step = remove_stopwords(step, stop_words)
    return remove_mentions(step)


def clean_for_training(text: Column, stop_words: Iterable[str], stem: bool = True) -> Column:
    """The text the classifier learns from: serving steps, tags, digits, then stems."""
    return clean_visible_text(strip_html(text), stop_words, stem)


def clean_visible_text(text: Column, stop_words: Iterable[str], stem: bool = True) -> Column:
    """The steps of ``clean_for_training`` that follow the removal of markup."""
    step = remove_urls(text)
    step = remove_stopwords(step, stop_words)
    step = remove_tags(step)
    step = remove_digits(step)
    return stem_words(step) if stem else step


def mean_word_length(text: Column) -> Column:
    """Mean number of code points per word; null when there is no word."""
    words = split_words(text)
    return F.try_divide(F.length(F.array_join(words, "")).cast("double"), F.size(words))


def sentiment_name(prediction: Column) -> Column:
    """'Positif' for a score strictly above 0.5, else 'Négatif' (NaN and null included)."""
    positive = prediction.isNotNull() & ~F.isnan(prediction) & (prediction > 0.5)
    return F.when(positive, F.lit("Positif")).otherwise(F.lit("Négatif"))


def predicted_class(prediction: Column) -> Column:
    """1 for a score strictly above 0.5, else 0."""
    positive = prediction.isNotNull() & ~F.isnan(prediction) & (prediction > 0.5)
    return F.when(positive, F.lit(1)).otherwise(F.lit(0))


def label_name(label: Column) -> Column:
    """Profiling name of a corpus label: 1 is 'Positif', anything else 'Negatif'."""
    return F.when(label == 1, F.lit("Positif")).otherwise(F.lit("Negatif"))
