"""Column expressions for text: decoding, the two tokenizers, names and snippets.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markers cut out of document text before tokenizing. Java regex alternation
# tries the branches left to right, so "https" wins over "http" and "ftps"
# over "ftp" at the same position.
URL_MARKERS = "https?|ftps?|www"

# A document term is a run of ASCII lower-case letters between markers and any other characters.
# The possessive quantifiers keep long stretches without terms from being tried again.
BETWEEN_TERMS = f"(?:{URL_MARKERS}|[^a-z]++)++"

# A query term is a run of two or more ASCII letters, cased either way.
QUERY_TERM = "[A-Za-z]{2,}"

# Capital I with dot above lower-cases to two code points ("i" plus a
# combining dot) under Unicode rules; it is folded to a plain "i" first.
DOTTED_CAPITAL_I = "İ"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(content: Column | str) -> Column:
    """Decode raw bytes as UTF-8; invalid sequences become U+FFFD, null gives ''."""
    return F.coalesce(F.make_valid_utf8(_col(content).cast("string")), F.lit(""))


def clean_terms(text: Column | str) -> Column:
    """The document tokenizer: an array of clean terms in text order.

    Lower-cases by Unicode rules (dotted capital I folded to i), then keeps the
    runs of a to z. URL markers part them like a space, even inside words.
    Repeats and one-letter terms stay. Null text gives an empty array.
    """
    lowered = F.lower(F.replace(F.coalesce(_col(text), F.lit("")), F.lit(DOTTED_CAPITAL_I), F.lit("i")))
    return F.array_remove(F.split(lowered, BETWEEN_TERMS), "")


def query_terms(text: Column | str) -> Column:
    """The query tokenizer: runs of two or more ASCII letters, lower-cased.

    Letters are extracted before lower-casing, so only ASCII folds, and URL
    markers are kept. Null text gives an empty array.
    """
    found = F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(QUERY_TERM), 0)
    return F.transform(found, lambda t: F.lower(t))


def whitespace_words(text: Column | str) -> Column:
    """Words at runs of ASCII white space (space, tab, LF, CR, VT, FF)."""
    return F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit("[^ \t\n\r\u000b\f]+"), 0)


def document_name(path: Column | str) -> Column:
    """The text after the last '/', or the whole path when it has none."""
    return F.substring_index(_col(path), "/", -1)


def snippet(text: Column | str, length: int = 500) -> Column:
    """The first `length` characters of the text with every CR and LF removed."""
    joined = F.regexp_replace(F.coalesce(_col(text), F.lit("")), "[\r\n]", "")
    return F.substring(joined, 1, length)


def idf(n_docs: Column, df: Column) -> Column:
    """Inverse document frequency, log10((N + log10(N)) / df).

    N is the number of accepted documents. A term found in every document
    still has a positive weight when N > 1; with N = 1 every weight is 0.
    """
    n = n_docs.cast("double")
    return F.log10((n + F.log10(n)) / df.cast("double"))
