"""Search jobs: single queries (keywords, a corpus file, a web page), logged
request batches, and query diagnostics, all against the stored index.

Batches are deduplicated by query text before scoring: requests with equal
texts get equal results, and one popular query that makes up a large share
of the log is tokenized and scored once rather than once per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termspace.functions import text as tx
from termspace.operators import blocks as bl
from termspace.operators import corpus as ops
from termspace.operators import index as idx
from termspace.operators import search as sx
from termspace.plans.corpus_sql import QUERY_TERMS, corpus_ctes
from termspace.plans.index_build import Index, corpus_index, open_index
from termspace.plans.update_jobs import stored_index
from termspace.session import broadcast_if_small, new_run_dir
from termspace.sources import tables as src

# Default link prefix: a result's link is prefix + name + '?op=OPEN'.
DEFAULT_URL_PREFIX = "/webhdfs/v1/corpus/"
# Queries with at most this many distinct terms filter the postings scan by
# term, so Parquet skips the row groups of other terms.
PUSHDOWN_TERMS = 1000
# Requests with equal texts that share one scoring of the documents.
REQUESTS_AT_ONCE = 100

RESULT_COLUMNS = ["rank", "path", "name", "url", "score", "snippet"]


def requested_documents(doc_files: DataFrame, search_log: DataFrame) -> DataFrame:
    """path and text of the corpus files that logged requests name; no other file is shuffled or decoded."""
    named = search_log.where(F.col("mode") == "document").select(F.col("doc_path").alias("path")).distinct()
    return ops.decode_documents(ops.corpus_versions(doc_files.join(named, "path", "left_semi")))


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sx.latest_ok_pages(src.read_crawl_pages(spark, tables_dir))


def _one_query(spark: SparkSession, text: DataFrame) -> DataFrame:
    """query_id 0 and term, qtf of a one-row (text) frame."""
    return sx.query_tokens(text.select(F.lit(0).cast("long").alias("query_id"), "text"))


def score_query(index: Index, query_tf: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(query_id, term, qtf, idf, weight) and dot-product scores (query_id, path, score)."""
    terms = [r["term"] for r in query_tf.select("term").limit(PUSHDOWN_TERMS + 1).collect()]
    postings, stats = index.postings, index.term_stats
    if len(terms) <= PUSHDOWN_TERMS:
        postings = postings.where(F.col("term").isin(terms))
        stats = stats.where(F.col("term").isin(terms))
    weighted = sx.query_weights(query_tf, stats)
    return weighted, sx.score_documents(weighted, postings)


# Result lists up to this size are fetched to look their documents up by
# path, so the manifest scan reads only the row groups holding those paths.
LOOKUP_HITS = 1000


def _present(index: Index, ranked: DataFrame, url_prefix: str | None, k: int) -> DataFrame:
    """Attach name, link and snippet to at most k ranked hits.

    For a short result list the hits (at most k rows) are fetched and their
    paths pushed into the manifest scan as an IN filter; manifest files are
    sorted by path, so only a few row groups are read however large the
    corpus. Longer lists join the manifest by shuffle.
    """
    manifest = index.manifest.select("path", "name", "snippet")
    if k <= LOOKUP_HITS:
        rows = ranked.select("rank", "path", "score").collect()
        hits = index.spark.createDataFrame(rows, "rank int, path string, score double")
        joined = manifest.where(F.col("path").isin([r["path"] for r in rows])).join(F.broadcast(hits), "path")
    else:
        joined = manifest.join(ranked.select("rank", "path", "score"), "path")
    cols = [F.col("rank"), F.col("path"), F.col("name")]
    if url_prefix is not None:
        cols.append(F.concat(F.lit(url_prefix), F.col("name"), F.lit("?op=OPEN")).alias("url"))
    return joined.select(*cols, F.col("score"), F.col("snippet"))


def popular_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row (text) frame: the keyword text asked by the most distinct requests.

    The default query of the single-query jobs, so that they follow what the
    log's users actually search for; ties go to the smaller text.
    """
    log = src.read_search_log(spark, tables_dir)
    asked = (
        log.where((F.col("mode") == "keywords") & (F.col("query_text") != ""))
        .select("request_id", "query_text").dropDuplicates(["request_id"])
    )
    counts = asked.groupBy("query_text").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("query_text").asc()).limit(1).select(F.col("query_text").alias("text"))


POPULAR_KEYWORDS_SQL = """(SELECT query_text FROM (SELECT DISTINCT request_id, query_text FROM search_log
    WHERE mode = 'keywords' AND query_text <> '') GROUP BY query_text ORDER BY count(*) DESC, query_text LIMIT 1)"""


def _query_frame(spark: SparkSession, tables_dir: str, query: str | None) -> DataFrame:
    if query is None:
        return popular_keywords(spark, tables_dir)
    return spark.createDataFrame([(query,)], "text string")


def search_text(index: Index, text: DataFrame, k: int = 10, url_prefix: str | None = DEFAULT_URL_PREFIX,
                cosine: bool = False) -> DataFrame:
    """Rank the index against the single query text in `text` (a one-row frame)."""
    spark = index.spark
    qtf = _one_query(spark, text)
    weighted, scores = score_query(index, qtf)
    if cosine:
        candidates = scores.select("path")
        norms = idx.document_norms(index.postings.join(candidates, "path", "left_semi"), index.term_stats)
        scores = sx.cosine_scores(scores, weighted, norms)
    return _present(index, sx.rank_single(scores, k), url_prefix, k)


def keyword_search(spark: SparkSession, tables_dir: str, query: str | None = None, k: int = 10,
                   list_name: str = "default", url_prefix: str = DEFAULT_URL_PREFIX) -> DataFrame:
    """The k best documents for a keyword query: rank, path, name, url, score, snippet.

    Without a query, the log's most requested keyword text is searched.
    """
    index = corpus_index(spark, tables_dir, list_name)
    text = _query_frame(spark, tables_dir, query)
    return search_text(index, text, k, url_prefix)


def _sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def single_query_sql(query_text_sql: str, k: int = 10, url_prefix: str | None = DEFAULT_URL_PREFIX,
                     cosine: bool = False) -> str:
    """SQL stating the result of one ranked search; `query_text_sql` is a scalar SQL expression."""
    url = f"{_sql_str(url_prefix)} || d.name || '?op=OPEN' AS url," if url_prefix is not None else ""
    score = "sc.dot" if not cosine else "sc.dot / (qn.qnorm * dn.dnorm)"
    norms = "" if not cosine else """,
qn AS (SELECT sqrt(sum(CAST(qw.w * qw.w AS DECIMAL(38,18)))) AS qnorm FROM qw),
dn AS (SELECT p.path, sqrt(sum((p.tf * s.idf) * (p.tf * s.idf))) AS dnorm
       FROM postings p JOIN term_stats s USING (term) GROUP BY p.path)"""
    joins = "" if not cosine else " CROSS JOIN qn JOIN dn ON dn.path = sc.path"
    return f"""WITH {corpus_ctes()},
q AS (SELECT {QUERY_TERMS.replace('text', '(' + query_text_sql + ')')} AS terms),
qtf AS (SELECT term, CAST(count(*) AS BIGINT) AS qtf FROM (SELECT unnest(terms) AS term FROM q) GROUP BY term),
qw AS (SELECT qtf.term, qtf.qtf, s.idf, qtf.qtf * s.idf AS w FROM qtf JOIN term_stats s USING (term)),
sc AS (SELECT p.path, CAST(sum(CAST(p.tf * qw.qtf * qw.idf * qw.idf AS DECIMAL(38,18))) AS DOUBLE) AS dot
       FROM postings p JOIN qw USING (term) GROUP BY p.path){norms},
scored AS (SELECT sc.path, CAST({score} AS DOUBLE) AS score FROM sc{joins}),
ranked AS (SELECT path, score, CAST(row_number() OVER (ORDER BY round(score * pow(10, 11 - floor(log10(score)))) / pow(10, 11 - floor(log10(score))) DESC, path) AS INTEGER) AS rank
           FROM scored WHERE score > 0)
SELECT r.rank, r.path, d.name, {url} r.score, substring(regexp_replace(t.text, '[\r\n]', '', 'g'), 1, 500) AS snippet
FROM ranked r JOIN manifest d ON d.path = r.path JOIN documents t ON t.path = r.path
WHERE r.rank <= {k}"""


KEYWORD_SEARCH_SQL = single_query_sql(POPULAR_KEYWORDS_SQL)


def cosine_search(spark: SparkSession, tables_dir: str, query: str | None = None, k: int = 10,
                  list_name: str = "default") -> DataFrame:
    """Keyword search ranked by cosine similarity: rank, path, name, score, snippet."""
    index = corpus_index(spark, tables_dir, list_name)
    text = _query_frame(spark, tables_dir, query)
    return search_text(index, text, k, None, cosine=True)


COSINE_SEARCH_SQL = single_query_sql(POPULAR_KEYWORDS_SQL, url_prefix=None, cosine=True)


def document_as_query_search(spark: SparkSession, tables_dir: str, path: str | None = None,
                             k: int = 10) -> DataFrame:
    """The k documents most similar to corpus file `path`, its whole text as the query.

    Without a path, the first path of the manifest in binary order is used.
    """
    index = corpus_index(spark, tables_dir)
    doc_files = src.read_doc_files(spark, tables_dir)
    if path is None:
        path = doc_files.agg(F.min("path")).first()[0]
    text = ops.decode_documents(ops.corpus_versions(doc_files.where(F.col("path") == path))).select("text")
    return search_text(index, text, k, None)


DOCUMENT_AS_QUERY_SEARCH_SQL = single_query_sql(
    "SELECT text FROM documents WHERE path = (SELECT min(path) FROM documents)", url_prefix=None
)


def page_as_query_search(spark: SparkSession, tables_dir: str, url: str | None = None,
                         k: int = 10) -> DataFrame:
    """Search with a crawled page's raw HTML, markup included, as the query.

    Without a url, the first url in binary order with a good HTML fetch is used.
    """
    index = corpus_index(spark, tables_dir)
    pages = _pages(spark, tables_dir)
    if url is None:
        html = sx.latest_ok_pages(src.read_crawl_pages(spark, tables_dir), html_only=True)
        chosen = html.select(F.min("url").alias("url"))
        text = pages.join(chosen, "url").select(F.col("body").alias("text"))
    else:
        text = pages.where(F.col("url") == url).select(F.col("body").alias("text"))
    return search_text(index, text, k, None)


LATEST_OK_PAGES_SQL = """latest AS (
    SELECT url, body, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, body DESC) AS rn
    FROM crawl_pages WHERE status = 200
)"""

PAGE_AS_QUERY_SEARCH_SQL = single_query_sql(
    "SELECT body FROM crawl_pages WHERE status = 200 AND url = "
    "(SELECT min(url) FROM crawl_pages WHERE status = 200 AND content_type = 'text/html') "
    "ORDER BY fetched_at DESC, body DESC LIMIT 1",
    url_prefix=None,
)


def logged_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """query_id, mode, text, k of every distinct logged request."""
    log = src.read_search_log(spark, tables_dir)
    return sx.make_queries(log, requested_documents(src.read_doc_files(spark, tables_dir), log), _pages(spark, tables_dir))


def make_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn logged requests into query texts: keywords, a document's text or a page's HTML."""
    return logged_queries(spark, tables_dir)


MAKE_QUERIES_SQL = f"""WITH {corpus_ctes()},
{LATEST_OK_PAGES_SQL},
req AS (SELECT *, row_number() OVER (PARTITION BY request_id) AS rq FROM search_log)
SELECT r.request_id AS query_id, r.mode,
       CASE r.mode WHEN 'keywords' THEN r.query_text WHEN 'document' THEN d.text WHEN 'page' THEN l.body END AS text,
       CAST(coalesce(r.top_k, 10) AS INTEGER) AS k
FROM req r
LEFT JOIN documents d ON r.mode = 'document' AND d.path = r.doc_path
LEFT JOIN latest l ON r.mode = 'page' AND l.rn = 1 AND l.url = r.page_url
WHERE r.rq = 1"""


def _keyed(queries: DataFrame) -> DataFrame:
    """Add qkey, a SHA-256 of the query text, to group requests with equal texts."""
    return queries.withColumn("qkey", F.sha2(F.col("text"), 256))


def _texts(keyed: DataFrame) -> DataFrame:
    """One row per distinct non-null query text: qkey, text."""
    return keyed.where(F.col("text").isNotNull()).select("qkey", "text").dropDuplicates(["qkey"])


def query_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """query_id, term and qtf for every logged request's query text."""
    keyed = _keyed(logged_queries(spark, tables_dir))
    terms = sx.query_tokens(_texts(keyed), key="qkey")
    return keyed.select("query_id", "qkey").join(terms, "qkey").select("query_id", "term", "qtf")


def _request_ctes() -> str:
    body = MAKE_QUERIES_SQL.split("WITH ", 1)[1]
    ctes, select = body.rsplit("\nSELECT r.request_id", 1)
    return f"""{ctes},
queries AS (SELECT r.request_id{select}),
qtokens AS (
    SELECT query_id, term, CAST(count(*) AS BIGINT) AS qtf
    FROM (SELECT query_id, unnest({QUERY_TERMS}) AS term FROM queries) GROUP BY query_id, term
)"""


QUERY_TOKENS_SQL = f"""WITH {_request_ctes()}
SELECT query_id, term, qtf FROM qtokens"""


def query_weights(spark: SparkSession, tables_dir: str, list_name: str = "default") -> DataFrame:
    """query_id, term, qtf and weight = qtf x idf for query terms in the vocabulary."""
    index = corpus_index(spark, tables_dir, list_name)
    keyed = _keyed(logged_queries(spark, tables_dir))
    weighted = sx.query_weights(sx.query_tokens(_texts(keyed), key="qkey"), index.term_stats, key="qkey")
    return keyed.select("query_id", "qkey").join(weighted, "qkey").select("query_id", "term", "qtf", "weight")


QUERY_WEIGHTS_SQL = f"""WITH {_request_ctes()}
SELECT q.query_id, q.term, q.qtf, q.qtf * s.idf AS weight FROM qtokens q JOIN term_stats s USING (term)"""


def dense_query_vector(spark: SparkSession, tables_dir: str, query: str | None = None,
                       list_name: str = "default") -> DataFrame:
    """One row per vocabulary term: term_id, term and the query's count of it (0 if absent).

    The query's distinct terms are counted and broadcast only under the row
    limit; a query the size of a book joins by shuffle instead.
    """
    index = corpus_index(spark, tables_dir, list_name)
    vocab = index.term_ordinals
    qtf = _one_query(spark, _query_frame(spark, tables_dir, query)).select("term", "qtf")
    return vocab.join(broadcast_if_small(qtf), "term", "left").select(
        "term_id", "term", F.coalesce("qtf", F.lit(0)).cast("long").alias("qtf")
    )


DENSE_QUERY_VECTOR_SQL = f"""WITH {corpus_ctes()},
q AS (SELECT {QUERY_TERMS.replace('text', POPULAR_KEYWORDS_SQL)} AS terms),
qtf AS (SELECT term, CAST(count(*) AS BIGINT) AS qtf FROM (SELECT unnest(terms) AS term FROM q) GROUP BY term)
SELECT v.term_id, v.term, CAST(coalesce(qtf.qtf, 0) AS BIGINT) AS qtf FROM vocabulary v LEFT JOIN qtf USING (term)"""


def _batch_results(index: Index, keyed: DataFrame) -> DataFrame:
    """request_id, rank, path, score: each request's top k (its own k)."""
    path = new_run_dir(index.spark, "requests")
    wanted = keyed.where(F.col("text").isNotNull() & (F.col("k") > 0))
    wanted.select(F.col("query_id").alias("request_id"), "qkey", "k").write.parquet(path)
    requests = index.spark.read.parquet(path)
    terms, documents = index.block_vectors
    limits = requests.groupBy("qkey").agg(F.max("k").alias("k"))
    texts = bl.vectors(sx.query_tokens(_texts(wanted), key="qkey"), terms, "qkey", tf="qtf").join(limits, "qkey")
    # Only a literal limit lets Spark cut each text's matches before the shuffle.
    largest = limits.agg(F.max("k")).first()[0] or 0
    ranked = sx.rank_within(bl.best_documents(texts, documents, "qkey"), "qkey", int(largest), doc_key="doc_index")
    named = ranked.join(broadcast_if_small(index.doc_ordinals.select("doc_index", "path")), "doc_index")
    return requests.join(named.select("qkey", "rank", "path", "score"), "qkey").where(F.col("rank") <= F.col("k")).select("request_id", "rank", "path", "score")


def answer_requests(index: Index, search_log: DataFrame, doc_files: DataFrame, pages: DataFrame) -> DataFrame:
    """request_id, rank, path, score of each distinct request in `search_log` rows."""
    return _batch_results(index, _keyed(sx.make_queries(search_log, requested_documents(doc_files, search_log), pages)))


def search_stored_index(spark: SparkSession, tables_dir: str, index_root: str | None = None) -> DataFrame:
    """request_id, rank, path, score of every logged keyword request, from a stored index alone.

    `index_root` is an index folder that any earlier application wrote; the
    corpus files are not read. Without one, the files of the landing ledger
    are indexed first.
    """
    if index_root is None:
        index_root, _ = stored_index(spark, tables_dir)
    asked = src.read_search_log(spark, tables_dir).where(F.col("mode") == "keywords").dropDuplicates(["request_id"])
    queries = asked.select(
        F.col("request_id").alias("query_id"), F.col("query_text").alias("text"), F.coalesce("top_k", F.lit(10)).alias("k")
    )
    return _batch_results(open_index(spark, index_root), _keyed(queries))


def batch_search_requests(spark: SparkSession, tables_dir: str, list_name: str = "default",
                          out_dir: str | None = None) -> DataFrame:
    """Every distinct logged request answered once: request_id, rank, path, score.

    The results table is written, keyed by request, and returned as read back.
    """
    index = corpus_index(spark, tables_dir, list_name)
    results = _batch_results(index, _keyed(logged_queries(spark, tables_dir)))
    out = out_dir or new_run_dir(spark, "batch_results")
    results.repartition("request_id").sortWithinPartitions("request_id", "rank").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("request_id", "rank", "path", "score")


def _batch_sql_ctes() -> str:
    return f"""{_request_ctes()},
qw AS (SELECT q.query_id, q.term, q.qtf, s.idf FROM qtokens q JOIN term_stats s USING (term)),
scores AS (
    SELECT qw.query_id, p.path, CAST(sum(CAST(p.tf * qw.qtf * qw.idf * qw.idf AS DECIMAL(38,18))) AS DOUBLE) AS score
    FROM postings p JOIN qw USING (term) GROUP BY qw.query_id, p.path
)"""


BATCH_SEARCH_REQUESTS_SQL = f"""WITH {_batch_sql_ctes()},
ranked AS (
    SELECT s.query_id, s.path, s.score, q.k,
           CAST(row_number() OVER (PARTITION BY s.query_id ORDER BY round(s.score * pow(10, 11 - floor(log10(s.score)))) / pow(10, 11 - floor(log10(s.score))) DESC, s.path) AS INTEGER) AS rank
    FROM scores s JOIN queries q USING (query_id) WHERE s.score > 0
)
SELECT query_id AS request_id, rank, path, score FROM ranked WHERE rank <= k"""


def _grouped_requests(requests: DataFrame) -> DataFrame:
    """qkey and request_ids: the requests of each text, in groups of about REQUESTS_AT_ONCE."""
    asked = requests.groupBy("qkey").agg(F.count(F.lit(1)).alias("n"))
    group = F.pmod(F.xxhash64("request_id"), F.ceil(F.col("n") / REQUESTS_AT_ONCE))
    return requests.join(asked, "qkey").groupBy("qkey", group.alias("group")).agg(F.collect_list("request_id").alias("request_ids"))


def score_all_documents(spark: SparkSession, tables_dir: str, list_name: str = "default") -> DataFrame:
    """request_id, path and score > 0 for every request and matching document, no top-k cut.

    Scores are added up inside the tasks that compare texts with documents, and
    given to the requests of each text there: nothing is shuffled for each result.
    """
    index = corpus_index(spark, tables_dir, list_name)
    keyed = _keyed(logged_queries(spark, tables_dir)).where(F.col("text").isNotNull())
    path = new_run_dir(spark, "requests")
    keyed.select(F.col("query_id").alias("request_id"), "qkey").write.parquet(path)
    terms, documents = index.block_vectors
    texts = bl.vectors(sx.query_tokens(_texts(keyed), key="qkey"), terms, "qkey", tf="qtf")
    asked = texts.join(_grouped_requests(spark.read.parquet(path)), "qkey").drop("qkey", "group")
    scores = bl.all_scores(asked, documents, "request_ids")
    named = scores.join(broadcast_if_small(index.doc_ordinals.select("doc_index", "path")), "doc_index")
    return named.select(F.explode("request_ids").alias("request_id"), "path", "score")


SCORE_ALL_DOCUMENTS_SQL = f"""WITH {_batch_sql_ctes()}
SELECT query_id AS request_id, path, score FROM scores WHERE score > 0"""


def zero_result_requests(spark: SparkSession, tables_dir: str, list_name: str = "default") -> DataFrame:
    """Requests with no result and why: 'no_text', 'zero_k' or 'no_match'."""
    index = corpus_index(spark, tables_dir, list_name)
    keyed = _keyed(logged_queries(spark, tables_dir))
    terms = sx.query_tokens(_texts(keyed), key="qkey").select("qkey", "term")
    with_terms = terms.select("qkey").distinct()
    # Each vocabulary term occurs in some document, which scores above 0 if the term has weight.
    matched = terms.join(index.term_stats.where("idf > 0").select("term"), "term").select("qkey").distinct()
    flags = (
        keyed.join(with_terms.withColumn("has_terms", F.lit(True)), "qkey", "left")
        .join(matched.withColumn("has_match", F.lit(True)), "qkey", "left")
    )
    reason = (
        F.when(F.col("has_terms").isNull(), "no_text")
        .when(F.col("k") == 0, "zero_k")
        .when(F.col("has_match").isNull(), "no_match")
    )
    return flags.select(F.col("query_id").alias("request_id"), "mode", reason.alias("reason")).where(F.col("reason").isNotNull())


ZERO_RESULT_REQUESTS_SQL = f"""WITH {_batch_sql_ctes()},
flags AS (
    SELECT q.query_id, q.mode, q.k,
           EXISTS (SELECT 1 FROM qtokens t WHERE t.query_id = q.query_id) AS has_terms,
           EXISTS (SELECT 1 FROM scores s WHERE s.query_id = q.query_id AND s.score > 0) AS has_match
    FROM queries q
)
SELECT query_id AS request_id, mode,
       CASE WHEN NOT has_terms THEN 'no_text' WHEN k = 0 THEN 'zero_k' ELSE 'no_match' END AS reason
FROM flags WHERE NOT has_terms OR k = 0 OR NOT has_match"""


def query_vocabulary_coverage(spark: SparkSession, tables_dir: str, list_name: str = "default") -> DataFrame:
    """Per request with query terms: distinct terms, known terms and their occurrences."""
    index = corpus_index(spark, tables_dir, list_name)
    keyed = _keyed(logged_queries(spark, tables_dir))
    terms = sx.query_tokens(_texts(keyed), key="qkey")
    known = terms.join(index.term_stats.select("term", F.lit(True).alias("known")), "term", "left")
    per_text = known.groupBy("qkey").agg(
        F.count(F.lit(1)).alias("n_terms"),
        F.count("known").alias("n_known"),
        F.sum("qtf").alias("n_occurrences"),
        F.coalesce(F.sum(F.when(F.col("known"), F.col("qtf"))), F.lit(0)).alias("n_known_occurrences"),
    )
    return keyed.join(per_text, "qkey").select(
        F.col("query_id").alias("request_id"), "mode",
        *[F.col(c).cast("long").alias(c) for c in ["n_terms", "n_known", "n_occurrences", "n_known_occurrences"]],
    )


QUERY_VOCABULARY_COVERAGE_SQL = f"""WITH {_request_ctes()}
SELECT q.query_id AS request_id, r.mode, CAST(count(*) AS BIGINT) AS n_terms,
       CAST(count(s.term) AS BIGINT) AS n_known, CAST(sum(q.qtf) AS BIGINT) AS n_occurrences,
       CAST(coalesce(sum(q.qtf) FILTER (WHERE s.term IS NOT NULL), 0) AS BIGINT) AS n_known_occurrences
FROM qtokens q JOIN queries r USING (query_id) LEFT JOIN term_stats s ON s.term = q.term
GROUP BY q.query_id, r.mode"""
