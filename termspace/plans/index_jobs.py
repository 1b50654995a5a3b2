"""Index jobs: the full build, term statistics, weights, ordinals and matrix exports.

All of them read the stored index of a tables folder (built once per
application for unchanged inputs, see `corpus_index`) except
`full_index_build`, which is the build itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termspace.functions import text as tx
from termspace.operators import corpus as ops
from termspace.operators import matrix as mx
from termspace.plans.corpus_sql import corpus_ctes
from termspace.plans.index_build import POSTINGS, TERM_STATS, Index, build_index, corpus_index
from termspace.session import BROADCAST_ROW_LIMIT, broadcast_if_small, new_run_dir
from termspace.sources import tables as src

# Dense counts that one task unfolds from sparse vectors.
CELLS_AT_ONCE = 20_000_000


class IndexCheckError(RuntimeError):
    """Raised when a built index breaks one of the laws its tables must keep."""


def full_index_build(spark: SparkSession, tables_dir: str, list_name: str = "default",
                     out_dir: str | None = None) -> DataFrame:
    """Build the stored index from the corpus files and one stop list.

    Writes the stop list used, the manifest (accepted flag and token count
    per path), the postings and the term statistics; returns the postings:
    path, term, tf.
    """
    stop = ops.load_stop_list(src.read_stop_terms(spark, tables_dir), list_name)
    index = build_index(spark, src.read_doc_files(spark, tables_dir), stop, out_dir or new_run_dir(spark, "index"))
    return index.postings


FULL_INDEX_BUILD_SQL = f"""WITH {corpus_ctes()}
SELECT path, term, tf FROM postings"""


def document_frequency_table(spark: SparkSession, tables_dir: str, list_name: str = "default") -> DataFrame:
    """term, df and idf = log10((N + log10 N) / df) over the accepted documents."""
    return corpus_index(spark, tables_dir, list_name).term_stats


DOCUMENT_FREQUENCY_TABLE_SQL = f"""WITH {corpus_ctes()}
SELECT term, df, idf FROM term_stats"""


def tfidf_matrix_build(spark: SparkSession, tables_dir: str, list_name: str = "default",
                       out_dir: str | None = None) -> DataFrame:
    """The stored sparse TF-IDF matrix: path, term, tf and weight = tf x idf."""
    out = out_dir or new_run_dir(spark, "weights")
    corpus_index(spark, tables_dir, list_name).weights().write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("path", "term", "tf", "weight")


TFIDF_MATRIX_BUILD_SQL = f"""WITH {corpus_ctes()}
SELECT p.path, p.term, p.tf, p.tf * s.idf AS weight FROM postings p JOIN term_stats s USING (term)"""


def sorted_vocabulary(spark: SparkSession, tables_dir: str, list_name: str = "default",
                      out_dir: str | None = None) -> DataFrame:
    """The distinct bag terms, also written as one text list in ascending order.

    A global sort range-partitions the terms, so the part files, read in
    name order, form one sorted list without funnelling it through a task.
    """
    vocab = corpus_index(spark, tables_dir, list_name).term_stats.select("term")
    vocab.orderBy("term").write.mode("overwrite").text(out_dir or new_run_dir(spark, "vocabulary"))
    return vocab


SORTED_VOCABULARY_SQL = f"""WITH {corpus_ctes()}
SELECT term FROM term_stats"""


def _vocabulary(index: Index) -> DataFrame:
    return index.term_ordinals


def _doc_ordinals(index: Index) -> DataFrame:
    return index.doc_ordinals


def term_ordinals(spark: SparkSession, tables_dir: str, list_name: str = "default",
                  out_dir: str | None = None) -> DataFrame:
    """term_id 0..V-1 in ascending term order; written as ordered lines beside the vocabulary."""
    out = out_dir or new_run_dir(spark, "term_ids")
    _vocabulary(corpus_index(spark, tables_dir, list_name)).write.mode("overwrite").parquet(out)
    stored = spark.read.parquet(out)
    stored.orderBy("term_id").select(F.col("term_id").cast("string")).write.mode("overwrite").text(out + "_lines")
    return stored.select("term_id", "term")


TERM_ORDINALS_SQL = f"""WITH {corpus_ctes()}
SELECT term_id, term FROM vocabulary"""


def document_ordinals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """doc_index 0..N-1 of accepted documents in binary path order, path and name."""
    out = out_dir or new_run_dir(spark, "doc_ids")
    _doc_ordinals(corpus_index(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("doc_index", "path", "name")


DOCUMENT_ORDINALS_SQL = f"""WITH {corpus_ctes()}
SELECT d.doc_index, d.path, regexp_extract(d.path, '[^/]*$') AS name FROM doc_ordinals d"""


def _stored_counts(index: Index, docs: DataFrame, out: str) -> tuple[DataFrame, int, int]:
    """The counts of `docs` as sparse vectors stored at `out`, V, and the number of tasks to unfold them in."""
    size = index.term_stats.count()
    cells = mx.sparse_cells(index.postings, docs, _vocabulary(index), "tf")
    vectors = mx.assemble_vectors(cells, docs, size, value_type="long")
    vectors.select("path", "doc_index", tx.document_name("path").alias("name"), "indices", "values").write.mode("overwrite").parquet(out)
    stored = index.spark.read.parquet(out)
    return stored, size, max(index.spark.sparkContext.defaultParallelism, -(-stored.count() * size // CELLS_AT_ONCE))


def _unfolded(vectors: DataFrame, size: int, tasks: int, vocab: DataFrame) -> DataFrame:
    """path, doc_index, name, term_id, term and tf of every term for each stored vector, zeros included."""
    counts = vectors.repartition(tasks, "path").select(
        "path", "doc_index", "name", F.posexplode(mx.dense_array(F.col("indices"), F.col("values"), size, "long")).alias("term_id", "tf")
    )
    return counts.withColumn("term_id", F.col("term_id").cast("long")).join(broadcast_if_small(vocab), "term_id")


def term_histograms(spark: SparkSession, tables_dir: str, list_name: str = "default",
                    out_dir: str | None = None) -> DataFrame:
    """Dense histograms: path, doc_index, term_id, term, tf for all N x V pairs.

    Written to one folder per document name, `<out>/histograms/name=<name>`, with
    a row for each document: `counts` holds the count of every term, in the order
    of the list in `<out>/terms`. The returned rows are unfolded from the sparse
    vectors in the tasks that read them, so no N x V rows are shuffled or stored.
    """
    index = corpus_index(spark, tables_dir, list_name)
    vocab = _vocabulary(index)
    out = out_dir or new_run_dir(spark, "histograms")
    vectors, size, tasks = _stored_counts(index, _doc_ordinals(index), f"{out}/vectors")
    vocab.orderBy("term_id").write.mode("overwrite").parquet(f"{out}/terms")
    ordered = vectors.repartition(tasks, "name", "path").sortWithinPartitions("name", "path")
    counts = mx.dense_array(F.col("indices"), F.col("values"), size, "long")
    ordered.select("name", "path", "doc_index", counts.alias("counts")).write.mode("overwrite").partitionBy("name").parquet(f"{out}/histograms")
    return _unfolded(vectors, size, tasks, vocab).select("path", "doc_index", "term_id", "term", "tf")


TERM_HISTOGRAMS_SQL = f"""WITH {corpus_ctes()}
SELECT d.path, d.doc_index, v.term_id, v.term, CAST(coalesce(p.tf, 0) AS BIGINT) AS tf
FROM doc_ordinals d CROSS JOIN vocabulary v LEFT JOIN postings p ON p.path = d.path AND p.term = v.term"""


def _sparse_vectors(index: Index, value: str) -> tuple[DataFrame, int]:
    vocab = _vocabulary(index)
    docs = _doc_ordinals(index)
    size = index.term_stats.count()
    source = index.weights() if value == "weight" else index.postings
    cells = mx.sparse_cells(source, docs, vocab, value)
    return mx.assemble_vectors(cells, docs, size), size


def incidence_matrix_export(spark: SparkSession, tables_dir: str, list_name: str = "default",
                            out_dir: str | None = None) -> DataFrame:
    """Binary incidence: doc_index, size V, indices of present terms, values all 1.

    Also exported as one dense text row per document, ordinal first, in the
    older `[ordinal, v0, v1, ...]` layout.
    """
    index = corpus_index(spark, tables_dir, list_name)
    vectors, size = _sparse_vectors(index, "tf")
    incidence = vectors.select(
        "doc_index", "size", "indices", F.transform("indices", lambda _: F.lit(1)).alias("values")
    )
    ones = mx.dense_array(F.col("indices"), None, size, "int", fill=1)
    line = F.concat(
        F.lit("["), F.concat_ws(", ", F.array_prepend(F.transform(ones, lambda w: w.cast("string")), F.col("doc_index").cast("string"))), F.lit("]")
    )
    vectors.orderBy("doc_index").select(line.alias("value")).write.mode("overwrite").text(out_dir or new_run_dir(spark, "incidence"))
    return incidence


INCIDENCE_MATRIX_EXPORT_SQL = f"""WITH {corpus_ctes()},
cells AS (
    SELECT d.doc_index, v.term_id FROM postings p
    JOIN doc_ordinals d ON d.path = p.path JOIN vocabulary v ON v.term = p.term
)
SELECT d.doc_index, (SELECT CAST(count(*) AS BIGINT) FROM vocabulary) AS size,
       coalesce(list(c.term_id ORDER BY c.term_id) FILTER (WHERE c.term_id IS NOT NULL), []::BIGINT[]) AS indices,
       coalesce(list(CAST(1 AS INTEGER)) FILTER (WHERE c.term_id IS NOT NULL), []::INTEGER[]) AS "values"
FROM doc_ordinals d LEFT JOIN cells c ON c.doc_index = d.doc_index GROUP BY d.doc_index"""


def inverted_index_lists(spark: SparkSession, tables_dir: str, list_name: str = "default") -> DataFrame:
    """term_id, term, the ascending doc_index list of documents holding it, and df."""
    index = corpus_index(spark, tables_dir, list_name)
    vocab = _vocabulary(index)
    cells = mx.sparse_cells(index.postings, _doc_ordinals(index), vocab, "tf")
    return mx.inverted_lists(cells, vocab)


INVERTED_INDEX_LISTS_SQL = f"""WITH {corpus_ctes()}
SELECT v.term_id, v.term, list(d.doc_index ORDER BY d.doc_index) AS doc_indices, CAST(count(*) AS BIGINT) AS df
FROM postings p JOIN doc_ordinals d ON d.path = p.path JOIN vocabulary v ON v.term = p.term
GROUP BY v.term_id, v.term"""


def document_vectors(spark: SparkSession, tables_dir: str, list_name: str = "default") -> DataFrame:
    """One sparse TF-IDF vector per accepted document: doc_index, path, size, indices, values."""
    vectors, _ = _sparse_vectors(corpus_index(spark, tables_dir, list_name), "weight")
    return vectors


DOCUMENT_VECTORS_SQL = f"""WITH {corpus_ctes()},
cells AS (
    SELECT d.doc_index, v.term_id, p.tf * s.idf AS weight FROM postings p
    JOIN term_stats s ON s.term = p.term
    JOIN doc_ordinals d ON d.path = p.path JOIN vocabulary v ON v.term = p.term
)
SELECT d.doc_index, d.path, (SELECT CAST(count(*) AS BIGINT) FROM vocabulary) AS size,
       coalesce(list(c.term_id ORDER BY c.term_id) FILTER (WHERE c.term_id IS NOT NULL), []::BIGINT[]) AS indices,
       coalesce(list(c.weight ORDER BY c.term_id) FILTER (WHERE c.term_id IS NOT NULL), []::DOUBLE[]) AS "values"
FROM doc_ordinals d LEFT JOIN cells c ON c.doc_index = d.doc_index GROUP BY d.doc_index, d.path"""


def dense_tfidf_vectors(spark: SparkSession, tables_dir: str, list_name: str = "default") -> DataFrame:
    """doc_index and the dense array of V weights, 0.0 where a term is absent."""
    vectors, size = _sparse_vectors(corpus_index(spark, tables_dir, list_name), "weight")
    return mx.densify(vectors, size)


def top_terms_per_document(spark: SparkSession, tables_dir: str, list_name: str = "default",
                           k: int = 10) -> DataFrame:
    """Each accepted document's k highest-weighted terms: path, rank, term, tf, weight."""
    weights = corpus_index(spark, tables_dir, list_name).weights().where(F.col("weight") > 0)
    order = Window.partitionBy("path").orderBy(F.col("weight").desc(), F.col("term").asc())
    ranked = weights.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select("path", "rank", "term", "tf", "weight")


TOP_TERMS_PER_DOCUMENT_SQL = f"""WITH {corpus_ctes()},
w AS (SELECT p.path, p.term, p.tf, p.tf * s.idf AS weight FROM postings p JOIN term_stats s USING (term)),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY path ORDER BY weight DESC, term) AS INTEGER) AS rank
      FROM w WHERE weight > 0)
SELECT path, rank, term, tf, weight FROM r WHERE rank <= 10"""


CHECKS_SCHEMA = T.StructType([
    T.StructField("check", T.StringType()),
    T.StructField("passed", T.BooleanType()),
    T.StructField("n_violations", T.LongType()),
])


def health_checks(index: Index, bag: DataFrame) -> DataFrame:
    """One row per law of a built index: check, passed, n_violations.

    `bag` is an independently computed (path, pos, term) bag of words, so the
    tf sums are checked against a second plan rather than against themselves.
    """
    n = index.n_docs
    postings, stats = index.postings, index.term_stats
    sums = postings.groupBy("path").agg(F.sum("tf").alias("s"))
    sizes = bag.groupBy("path").agg(F.count(F.lit(1)).alias("b"))
    tf_bad = sums.join(sizes, "path", "full").where(~F.coalesce(F.col("s") == F.col("b"), F.lit(False))).count()
    df_range_bad = stats.where((F.col("df") < 1) | (F.col("df") > n)).count()
    counted = postings.groupBy("term").agg(F.count(F.lit(1)).alias("c"))
    df_post_bad = stats.join(counted, "term", "full").where(~F.coalesce(F.col("df") == F.col("c"), F.lit(False))).count()
    vocab = index.term_ordinals
    docs = index.doc_ordinals
    v_agg = vocab.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("term_id").alias("d"), F.min("term_id").alias("lo"), F.max("term_id").alias("hi")).first()
    d_agg = docs.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("doc_index").alias("d"), F.min("doc_index").alias("lo"), F.max("doc_index").alias("hi")).first()

    def gaps(a) -> int:
        if a["n"] == 0:
            return 0
        ok = a["d"] == a["n"] and a["lo"] == 0 and a["hi"] == a["n"] - 1
        return 0 if ok else max(1, a["n"] - a["d"])

    n_terms = stats.count()
    ord_bad = gaps(v_agg) + gaps(d_agg) + (0 if d_agg["n"] == n else 1) + (0 if v_agg["n"] == n_terms else 1)
    posting_terms = postings.select("term").distinct()
    vocab_bad = stats.select("term").join(posting_terms, "term", "left_anti").count() + posting_terms.join(stats.select("term"), "term", "left_anti").count()
    if n >= 1:
        expected = F.log10((F.lit(float(n)) + F.log10(F.lit(float(n)))) / F.col("df").cast("double"))
        rel = F.abs(F.col("idf") - expected) / F.greatest(F.abs(expected), F.lit(1e-300))
        idf_bad = stats.where(~((F.col("idf") == expected) | (rel < 1e-12))).count()
    else:
        idf_bad = stats.count()
    rows = [
        ("tf_sums_match_bags", tf_bad), ("df_in_range", df_range_bad), ("df_matches_postings", df_post_bad),
        ("ordinals_gap_free", ord_bad), ("vocabulary_matches_postings", vocab_bad), ("idf_formula", idf_bad),
    ]
    return index.spark.createDataFrame([(c, v == 0, int(v)) for c, v in rows], CHECKS_SCHEMA)


def index_health_checks(spark: SparkSession, tables_dir: str, list_name: str = "default") -> DataFrame:
    """Validate the built index; raises IndexCheckError when a check fails."""
    index = corpus_index(spark, tables_dir, list_name)
    docs = ops.with_clean_terms(ops.decode_documents(ops.corpus_versions(src.read_doc_files(spark, tables_dir))))
    bag = ops.remove_stop_words(ops.drop_short_tokens(ops.explode_terms(docs)), index.stopwords)
    checks = health_checks(index, bag)
    failed = [r["check"] for r in checks.collect() if not r["passed"]]
    if failed:
        raise IndexCheckError(f"index checks failed: {', '.join(failed)}")
    return checks


def write_read_index_round_trip(spark: SparkSession, tables_dir: str, list_name: str = "default",
                                out_dir: str | None = None) -> DataFrame:
    """Write postings and term statistics, replacing earlier output, and read them back.

    Returns path, term, tf, df, idf from the tables as read back with their
    declared schemas.
    """
    index = corpus_index(spark, tables_dir, list_name)
    out = out_dir or new_run_dir(spark, "round_trip")
    index.postings.write.mode("overwrite").parquet(f"{out}/postings")
    index.term_stats.write.mode("overwrite").parquet(f"{out}/term_stats")
    postings = spark.read.schema(POSTINGS).parquet(f"{out}/postings")
    stats = spark.read.schema(TERM_STATS).parquet(f"{out}/term_stats")
    return postings.join(stats, "term").select("path", "term", "tf", "df", "idf")


WRITE_READ_INDEX_ROUND_TRIP_SQL = f"""WITH {corpus_ctes()}
SELECT p.path, p.term, p.tf, s.df, s.idf FROM postings p JOIN term_stats s USING (term)"""


def _last_path_per_name(manifest: DataFrame) -> DataFrame:
    return manifest.where(F.col("accepted")).groupBy("name").agg(F.max("path").alias("path"))


def export_per_document_tokens(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One text folder per accepted document name, one clean token per line.

    Where paths share a name the folder holds the path last in binary order.
    Folders are written with dynamic partition overwrite, so writing again
    replaces only the folders of the documents written. Returns the folder
    contents: name, line_no, line.
    """
    index = corpus_index(spark, tables_dir)
    chosen = _last_path_per_name(index.manifest)
    docs = ops.with_clean_terms(ops.decode_documents(ops.corpus_versions(src.read_doc_files(spark, tables_dir))))
    rows = docs.join(chosen, "path").select("name", F.posexplode("terms").alias("line_no", "line")).select(
        "name", F.col("line_no").cast("long").alias("line_no"), "line"
    )
    out = out_dir or new_run_dir(spark, "tokens_by_name")
    (rows.repartition("name").sortWithinPartitions("name", "line_no").select("name", "line")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("name").text(out))
    return rows


EXPORT_PER_DOCUMENT_TOKENS_SQL = f"""WITH {corpus_ctes()},
chosen AS (SELECT name, max(m.path) AS path FROM manifest m JOIN screen s USING (path) WHERE s.accepted GROUP BY name)
SELECT c.name, CAST(t.pos AS BIGINT) AS line_no, t.term AS line FROM chosen c JOIN tokens t ON t.path = c.path"""


def export_term_counts_text(spark: SparkSession, tables_dir: str, list_name: str = "default",
                            out_dir: str | None = None) -> DataFrame:
    """Vocabulary, document frequencies and dense histograms as lines of the older layout.

    kind 'vocabulary': one term per line; 'doc_freq': (u'term', df);
    'histograms': per accepted document name (the path last in binary order
    where names repeat), (u'term', tf) for every vocabulary term. Lines are
    in ascending term order; line_no is the term's ordinal. Each kind is
    written as ordered text.
    """
    index = corpus_index(spark, tables_dir, list_name)
    vocab = _vocabulary(index)
    stats = index.term_stats.join(vocab, "term")

    def pair(term, n):
        return F.concat(F.lit("(u'"), term, F.lit("', "), n.cast("string"), F.lit(")"))

    null_name = F.lit(None).cast("string")
    voc_rows = vocab.select(F.lit("vocabulary").alias("kind"), null_name.alias("name"), F.col("term_id").alias("line_no"), F.col("term").alias("line"))
    df_rows = stats.select(F.lit("doc_freq").alias("kind"), null_name.alias("name"), F.col("term_id").alias("line_no"), pair(F.col("term"), F.col("df")).alias("line"))
    chosen = _last_path_per_name(index.manifest)
    docs = _doc_ordinals(index).join(chosen.select("path"), "path", "left_semi")
    out = out_dir or new_run_dir(spark, "term_counts_text")
    voc_rows.orderBy("line_no").select("line").write.mode("overwrite").text(f"{out}/vocabulary")
    df_rows.orderBy("line_no").select("line").write.mode("overwrite").text(f"{out}/doc_freq")
    vectors, size, tasks = _stored_counts(index, docs, f"{out}/vectors")
    hist_rows = _unfolded(vectors, size, tasks, vocab).select(
        F.lit("histograms").alias("kind"), "name", F.col("term_id").alias("line_no"), pair(F.col("term"), F.col("tf")).alias("line"))
    # One document per name, so a name's lines are as many as the vocabulary: one task writes its one file.
    if 0 < size <= BROADCAST_ROW_LIMIT:
        # A document's lines are joined in place: only its sparse vector is shuffled and sorted.
        ordered = vectors.repartition(tasks, "name").sortWithinPartitions("name")
        terms = vocab.agg(F.sort_array(F.collect_list(F.struct("term_id", "term"))).alias("listed")).select("listed.term").scalar()
        counts = mx.dense_array(F.col("indices"), F.col("values"), size, "long")
        listed = ordered.select("name", terms.alias("terms"), counts.alias("counts"))
        files = listed.select("name", F.array_join(F.zip_with("terms", "counts", pair), "\n").alias("lines"))
    else:
        files = hist_rows.repartition("name").sortWithinPartitions("name", "line_no").select("name", "line")
    files.write.mode("overwrite").partitionBy("name").text(f"{out}/histograms")
    return voc_rows.unionByName(df_rows).unionByName(hist_rows)


EXPORT_TERM_COUNTS_TEXT_SQL = f"""WITH {corpus_ctes()},
chosen AS (SELECT name, max(m.path) AS path FROM manifest m JOIN screen s USING (path) WHERE s.accepted GROUP BY name)
SELECT 'vocabulary' AS kind, CAST(NULL AS VARCHAR) AS name, term_id AS line_no, term AS line FROM vocabulary
UNION ALL
SELECT 'doc_freq', NULL, v.term_id, format('(u''{{}}'', {{}})', s.term, s.df) FROM term_stats s JOIN vocabulary v USING (term)
UNION ALL
SELECT 'histograms', c.name, v.term_id, format('(u''{{}}'', {{}})', v.term, coalesce(p.tf, 0))
FROM chosen c CROSS JOIN vocabulary v LEFT JOIN postings p ON p.path = c.path AND p.term = v.term"""
