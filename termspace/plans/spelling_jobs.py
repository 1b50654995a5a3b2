"""Spelling suggestions for searched words that the corpus lacks.

Two words at an edit distance of at most d agree in at least one of d + 1 parts
that the vocabulary term is cut into, moved by at most d places. Words and terms
therefore meet on equal parts, and only those candidates are compared letter by
letter; the number of rows per word does not grow with its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termspace.operators import corpus as ops
from termspace.operators import search as sx
from termspace.plans.corpus_sql import QUERY_TERMS, corpus_ctes
from termspace.plans.index_build import corpus_index
from termspace.sources import tables as src

SHORT_WORD = 5  # words of up to so many letters allow one edit, longer ones two


def _parts(size: Column, edits: int) -> list[tuple[int, Column, Column]]:
    """Number, start (from 0) and length of the edits + 1 parts of a term of `size` letters."""
    bound = lambda n: F.floor(size * n / (edits + 1)).cast("int")
    return [(n, bound(n), bound(n + 1) - bound(n)) for n in range(edits + 1)]


def close_terms(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """word, term, df and distance of every vocabulary term within the allowed distance of a word.

    `words` has distinct `word`s, `vocabulary` has `term` and `df`, all of two or more letters.
    """
    found = []
    for edits in (1, 2):
        short = F.length("word") <= SHORT_WORD
        own = words.where(short if edits == 1 else ~short)
        least, most = (1, SHORT_WORD + 1) if edits == 1 else (SHORT_WORD - 1, 1 << 30)
        terms = vocabulary.where(F.length("term").between(least, most)).select("term", "df", F.length("term").alias("size"), F.explode(F.array(*(
            F.struct(F.lit(n).alias("part"), F.substring("term", start + 1, length).alias("letters"))
            for n, start, length in _parts(F.length("term"), edits)))).alias("p")).select("term", "df", "size", "p.*")
        sized = own.select("word", F.explode(F.array(*(F.length("word") + d for d in range(-edits, edits + 1)))).alias("size"))
        pieces = F.array(*(
            F.struct(F.lit(n).alias("part"), F.when(start + shift >= 0, F.substring("word", start + shift + 1, length)).alias("letters"))
            for n, start, length in _parts(F.col("size"), edits) for shift in range(-edits, edits + 1)))
        keys = sized.select("word", "size", F.explode(F.array_distinct(pieces)).alias("p")).select("word", "size", "p.*")
        pairs = keys.join(terms, ["size", "part", "letters"]).select("word", "term", "df", F.levenshtein("word", "term", edits).alias("distance"))
        found.append(pairs.where("distance >= 0"))
    return found[0].union(found[1]).distinct()


def suggest_spellings(spark: SparkSession, tables_dir: str, list_name: str = "default") -> DataFrame:
    """term, n_requests, suggestion, distance: the closest vocabulary term for each unknown searched word.

    Words come from the logged keyword requests; those of the vocabulary and
    of the stop list are known. Of equally close terms the one in most
    documents is suggested, then the first in order. Words without a close
    term have no row.
    """
    index = corpus_index(spark, tables_dir, list_name)
    log = src.read_search_log(spark, tables_dir).where(F.col("mode") == "keywords").dropDuplicates(["request_id"])
    searched = sx.query_tokens(log.select("request_id", F.col("query_text").alias("text")), key="request_id")
    words = searched.groupBy(F.col("term").alias("word")).agg(F.count("*").alias("n_requests"))
    known = index.term_stats.select(F.col("term").alias("word")).union(ops.load_stop_list(src.read_stop_terms(spark, tables_dir), list_name))
    unknown = words.join(known, "word", "left_anti")
    close = close_terms(unknown.select("word"), index.term_stats.select("term", "df"))
    best = close.groupBy("word").agg(F.min(F.struct("distance", (-F.col("df")).alias("rarity"), "term")).alias("best"))
    return unknown.join(best, "word").select(
        F.col("word").alias("term"), "n_requests", F.col("best.term").alias("suggestion"), F.col("best.distance").alias("distance"))


SUGGEST_SPELLINGS_SQL = f"""WITH {corpus_ctes()},
searched AS (
    SELECT DISTINCT request_id, unnest({QUERY_TERMS.replace('text', 'query_text')}) AS word FROM search_log WHERE mode = 'keywords'
),
words AS (
    SELECT word, count(*) AS n_requests FROM searched
    WHERE word NOT IN (SELECT term FROM term_stats) AND word NOT IN (SELECT term FROM stop) GROUP BY word
),
close AS (
    SELECT w.word, w.n_requests, s.term, levenshtein(w.word, s.term) AS distance,
           row_number() OVER (PARTITION BY w.word ORDER BY levenshtein(w.word, s.term), s.df DESC, s.term) AS place
    FROM words w JOIN term_stats s ON levenshtein(w.word, s.term) <= CASE WHEN length(w.word) <= 5 THEN 1 ELSE 2 END
)
SELECT word AS term, CAST(n_requests AS BIGINT) AS n_requests, term AS suggestion, CAST(distance AS INTEGER) AS distance
FROM close WHERE place = 1"""
