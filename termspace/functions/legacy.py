"""Column functions for the text exports of older index builds.

The older builds printed Python tuples and lists, one per line:

* term counts:  (u'term', 12)  or  (u"o'neil", 3)
* id paths:     (0, u'corpus/a.txt')
* vectors:      [ordinal, w0, w1, ...]
* plain values: a term or a path per line, or one integer per line.

Lines are matched whole with JVM regular expressions. Only the quoted
literal of a matched line goes through Python, to decode its escapes
(\\xe9, \\u00e9, \\', ...) exactly as Python reads them.
"""

from __future__ import annotations

import ast

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A Python string literal with a u prefix, in single or double quotes.
_U_LITERAL = r"""u('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")"""
# (u'term', n): group 1 the literal, group 2 the count.
TERM_COUNT_LINE = r"^\(" + _U_LITERAL + r", *([0-9]+)\)$"
# (n, u'path'): group 1 the ordinal, group 2 the literal.
ID_PATH_LINE = r"^\(([0-9]+), *" + _U_LITERAL + r"\)$"
_NUMBER = r"-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
# Elements of [n, w0, w1, ...]: an integer ordinal, then numbers.
VECTOR_ORDINAL = r"^ *-?[0-9]+ *\z"
VECTOR_WEIGHT = r"^ *" + _NUMBER + r" *\z"
INTEGER_LINE = r"^-?[0-9]+$"
# The run of a file: the <n> of '/legacy/run-<n>/', and the folder after it.
RUN = r"/legacy/run-([^/]+)/"
KIND = r"/legacy/run-[^/]+/([^/]+)"


def _decode_one(literal: str | None) -> str | None:
    if literal is None:
        return None
    try:
        value = ast.literal_eval("u" + literal)
    except (ValueError, SyntaxError):
        return None
    return value if isinstance(value, str) else None


@F.pandas_udf(T.StringType())
def decode_literal(literals: pd.Series) -> pd.Series:
    """Decode quoted Python string literals (without their u prefix); malformed ones give null."""
    return literals.map(_decode_one)


def run_of(path: Column | str) -> Column:
    return F.regexp_extract(path if isinstance(path, Column) else F.col(path), RUN, 1)


def kind_of(path: Column | str) -> Column:
    return F.regexp_extract(path if isinstance(path, Column) else F.col(path), KIND, 1)


def vector_elements(line: Column) -> Column:
    """The comma-separated elements of a vector line, without its brackets."""
    return F.split(F.regexp_replace(line, r"^\[|\]\z", ""), ",", -1)


def is_vector(line: Column) -> Column:
    """A complete vector line: each element is checked by itself, so a line may be of any width."""
    checked = F.transform(vector_elements(line), lambda x, i: F.when(i == 0, x.rlike(VECTOR_ORDINAL)).otherwise(x.rlike(VECTOR_WEIGHT)))
    return line.startswith("[") & line.endswith("]") & F.forall(checked, lambda ok: ok)


def is_blank(line: Column) -> Column:
    """Empty or white space only."""
    return line.rlike(r"^\s*$")
