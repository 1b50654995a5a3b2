"""Search operators: query texts, query terms and weights, scoring and top-k.

A score is the dot product of the query's and the document's TF-IDF vectors:
sum over shared terms of tf(d,t) x qtf(t) x idf(t)^2, with no length
normalization unless cosine ranking is asked for.

Scores are summed exactly, in fixed point: every per-term contribution is a
double computed the same way for every document, split into six 64-bit
integers that together span 2^95 down to 2^-128, and integer sums do not
depend on the order in which partitions arrive. Two documents with the same terms
get the very same score and the path decides their order, on any
partitioning; the sums stay in generated code, unlike a decimal sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termspace.functions import text as tx
from termspace.session import broadcast_if_small

DEFAULT_K = 10
# Each part of the exact sum counts units 2^-32 times those of the part before it.
_PARTS = 6
_STEP = float(2 ** 32)
# Scores tie when they agree in their first 12 significant digits: documents
# whose scores are mathematically equal but differ in their terms can land an
# ulp apart, and the path, not rounding noise, must decide their order.
TIE_DIGITS = 12


def rank_order(score_col: str, doc_key: str) -> list[Column]:
    """Ordering of ranked results: score descending at TIE_DIGITS, then doc_key. Scores are above 0."""
    score = F.col(score_col)
    scale = F.pow(F.lit(10.0), F.lit(TIE_DIGITS - 1) - F.floor(F.log10(score)))
    return [(F.round(score * scale) / scale).desc(), F.col(doc_key).asc()]


def latest_ok_pages(crawl_pages: DataFrame, html_only: bool = False) -> DataFrame:
    """url and body of each url's latest fetch with status 200.

    A struct maximum over (fetched_at, body) is a partial aggregate, so a url
    fetched very often is reduced map-side before the shuffle.
    """
    ok = crawl_pages.where(F.col("status") == 200)
    if html_only:
        ok = ok.where(F.col("content_type") == "text/html")
    latest = ok.groupBy("url").agg(F.max(F.struct("fetched_at", "body")).alias("_v"))
    return latest.select("url", F.col("_v.fetched_at").alias("fetched_at"), F.col("_v.body").alias("body"))


def make_queries(search_log: DataFrame, documents: DataFrame, pages: DataFrame) -> DataFrame:
    """query_id, mode, text and k for every distinct request of the log.

    keywords: the text as given; document: the decoded text of the named
    corpus path; page: the raw HTML of the page's latest good fetch. k is
    top_k, or 10 when null. `documents` has (path, text), `pages` (url, body).
    """
    requests = search_log.dropDuplicates(["request_id"]).select(
        F.col("request_id").alias("query_id"), "mode", "query_text", "doc_path", "page_url",
        F.coalesce(F.col("top_k"), F.lit(DEFAULT_K)).cast("int").alias("k"),
    )
    is_document, is_page = F.col("mode") == "document", F.col("mode") == "page"
    # Each mode joins its own texts only: one join for all would gather the requests
    # without a path or a url, and the texts already attached to them, in one task.
    given = F.when(F.col("mode") == "keywords", F.col("query_text"))
    typed = requests.where(~(is_document | is_page)).select("query_id", "mode", given.alias("text"), "k")
    docs = documents.select(F.col("path").alias("doc_path"), "text")
    pgs = pages.select(F.col("url").alias("page_url"), F.col("body").alias("text"))
    return (
        typed
        .unionByName(requests.where(is_document).join(docs, "doc_path", "left").select("query_id", "mode", "text", "k"))
        .unionByName(requests.where(is_page).join(pgs, "page_url", "left").select("query_id", "mode", "text", "k"))
    )


def query_tokens(queries: DataFrame, key: str = "query_id", text_col: str = "text") -> DataFrame:
    """key, term and qtf: each distinct query term with its number of occurrences."""
    terms = queries.select(key, F.explode(tx.query_terms(text_col)).alias("term"))
    return terms.groupBy(key, "term").agg(F.count(F.lit(1)).alias("qtf"))


def query_weights(query_tf: DataFrame, term_stats: DataFrame, key: str = "query_id") -> DataFrame:
    """key, term, qtf, idf and weight = qtf x idf for terms in the vocabulary.

    An inner join on term: stop words and unknown terms drop out. Queries
    change neither N nor df.
    """
    return query_tf.join(term_stats.select("term", "idf"), "term").select(
        key, "term", "qtf", "idf", (F.col("qtf") * F.col("idf")).alias("weight")
    )


def exact_sum(c: Column) -> Column:
    """Order-independent sum of doubles, returned as a double.

    Each value is split into _PARTS whole numbers of ever smaller units. They
    sum as longs, exactly and in any order, and the double is formed from the
    totals only at the end.
    """
    rest, totals = c / F.lit(_STEP), []
    for _ in range(_PARTS):
        totals.append(F.sum(rest.cast("long")).cast("double"))
        rest = (rest % F.lit(1.0)) * F.lit(_STEP)
    result = totals[-1]
    for total in reversed(totals[:-1]):
        result = total + result / F.lit(_STEP)
    return result * F.lit(_STEP)


def score_documents(weighted_terms: DataFrame, postings: DataFrame, key: str = "query_id",
                    doc_key: str = "path") -> DataFrame:
    """key, doc_key and score > 0 for every document sharing a term with a query.

    `weighted_terms` is (key, term, qtf, idf). The query side is counted and
    broadcast when small, so the postings are scanned once without a
    shuffle; a large batch falls back to a shuffle join, where adaptive
    execution splits the partitions of very common terms.
    """
    qside = broadcast_if_small(weighted_terms.select(key, "term", "qtf", "idf"))
    contrib = postings.select(doc_key, "term", "tf").join(qside, "term").select(
        key, doc_key, (F.col("tf") * F.col("qtf") * F.col("idf") * F.col("idf")).alias("c")
    )
    scored = contrib.groupBy(key, doc_key).agg(exact_sum(F.col("c")).alias("score"))
    return scored.where(F.col("score") > 0)


def rank_within(scores: DataFrame, key: str, k: int | Column, doc_key: str = "path",
                score_col: str = "score") -> DataFrame:
    """Keep the best k rows per key, ranked 1.. by score descending, then doc_key.

    Spark plans the filtered row_number as a window group limit, which keeps
    only the best k per key in each partition before the shuffle, so a
    query matching most of the corpus never sorts all its matches in one task.
    """
    order = Window.partitionBy(key).orderBy(*rank_order(score_col, doc_key))
    limit = F.lit(k) if isinstance(k, int) else k
    ranked = scores.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= limit)


def rank_single(scores: DataFrame, k: int, doc_key: str = "path", score_col: str = "score") -> DataFrame:
    """Top k of a single query: a take-ordered, then ranks 1..k over those k rows."""
    top = scores.orderBy(*rank_order(score_col, doc_key)).limit(k)
    order = Window.orderBy(*rank_order(score_col, doc_key))
    return top.withColumn("rank", F.row_number().over(order).cast("int"))


def cosine_scores(dot: DataFrame, query_weighted: DataFrame, doc_norms: DataFrame,
                  key: str = "query_id", doc_key: str = "path") -> DataFrame:
    """Divide dot products by the query and document norms; zero norms give no rows."""
    qnorm = query_weighted.groupBy(key).agg(
        F.sqrt(exact_sum(F.col("weight") * F.col("weight"))).alias("qnorm")
    )
    joined = dot.join(qnorm, key).join(doc_norms.withColumnRenamed("norm", "dnorm"), doc_key)
    score = F.try_divide(F.col("score"), F.col("qnorm") * F.col("dnorm"))
    return joined.select(key, doc_key, score.alias("score")).where(F.col("score") > 0)
