"""Import jobs for the text exports of older index builds.

The older builds kept their index as folders of text files under
`/legacy/run-<n>/<kind>/`: vocabulary and doc_paths (one value per line),
term_ids and doc_ids (one integer), histograms and doc_freq ((u'term', n)
pairs), id_paths ((n, u'path') pairs) and tfidf and incidence (dense
[ordinal, w0, w1, ...] rows). These jobs parse them into typed tables, so
an old build can be checked, compared or searched without rebuilding it.
Every line is parsed on its own, so the work spreads over all partitions
of the export table; dense rows become sparse cells right away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termspace.functions import legacy as lx
from termspace.functions import text as tx
from termspace.operators import search as sx
from termspace.operators.ordinals import dense_ordinals
from termspace.plans.search_jobs import popular_keywords
from termspace.session import broadcast_if_small, new_run_dir
from termspace.sources import tables as src

SINGLE_VALUE_KINDS = ("vocabulary", "doc_paths")
INTEGER_KINDS = ("term_ids", "doc_ids")
TERM_COUNT_KINDS = ("histograms", "doc_freq")
VECTOR_KINDS = ("tfidf", "incidence")


def _exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.read_table(spark, tables_dir, "legacy_exports")


def term_count_rows(exports: DataFrame) -> DataFrame:
    """run, kind, name, term, count of every well-formed (u'term', n) line of histogram and doc_freq files."""
    kind = F.regexp_extract("file_path", r"/(histograms|doc_freq)/", 1)
    picked = exports.where(kind != "").select(
        lx.run_of("file_path").alias("run"), kind.alias("kind"),
        F.when(kind == "histograms", F.regexp_extract("file_path", r"/histograms/([^/]+)", 1)).alias("name"),
        F.regexp_extract("line", lx.TERM_COUNT_LINE, 1).alias("_lit"),
        F.regexp_extract("line", lx.TERM_COUNT_LINE, 2).alias("_n"),
    ).where(F.col("_lit") != "")
    decoded = picked.select("run", "kind", "name", lx.decode_literal("_lit").alias("term"),
                            F.col("_n").try_cast("long").alias("count"))
    return decoded.where(F.col("term").isNotNull() & F.col("count").isNotNull())


def parse_legacy_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """run, kind, name, term, count: the (term, count) lines of older histogram and doc_freq exports."""
    return term_count_rows(_exports(spark, tables_dir))


def id_path_rows(exports: DataFrame) -> DataFrame:
    """run, doc_index, path of every well-formed (n, u'path') line of id_paths files."""
    picked = exports.where(F.col("file_path").contains("/id_paths/")).select(
        lx.run_of("file_path").alias("run"),
        F.regexp_extract("line", lx.ID_PATH_LINE, 1).alias("_n"),
        F.regexp_extract("line", lx.ID_PATH_LINE, 2).alias("_lit"),
    ).where(F.col("_lit") != "")
    decoded = picked.select("run", F.col("_n").try_cast("long").alias("doc_index"), lx.decode_literal("_lit").alias("path"))
    return decoded.where(F.col("path").isNotNull() & F.col("doc_index").isNotNull())


def read_legacy_id_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """run, doc_index, path: the (ordinal, path) pairs of older builds."""
    return id_path_rows(_exports(spark, tables_dir))


def vector_cells(exports: DataFrame) -> DataFrame:
    """run, kind, doc_index, term_id, weight: the non-zero entries of complete dense vector lines."""
    kind = F.regexp_extract("file_path", r"/(tfidf|incidence)/", 1)
    lines = exports.where((kind != "") & lx.is_vector(F.col("line"))).select(
        lx.run_of("file_path").alias("run"), kind.alias("kind"),
        lx.vector_elements(F.col("line")).alias("_v"),
    )
    numbered = lines.select(
        "run", "kind", F.trim(F.col("_v")[0]).try_cast("long").alias("doc_index"),
        F.posexplode(F.slice("_v", 2, 1 << 30)).alias("term_id", "_w"),
    )
    cells = numbered.select(
        "run", "kind", "doc_index", F.col("term_id").cast("long"),
        F.trim("_w").try_cast("double").alias("weight"),
    )
    return cells.where(F.col("doc_index").isNotNull() & (F.col("weight") != 0))


def parse_legacy_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """run, kind, doc_index, term_id, weight: sparse cells of older dense vector lines."""
    return vector_cells(_exports(spark, tables_dir))


PARSE_LEGACY_VECTORS_SQL = r"""WITH l AS (
    SELECT regexp_extract(file_path, '/legacy/run-([^/]+)/', 1) AS run,
           regexp_extract(file_path, '/(tfidf|incidence)/', 1) AS kind,
           string_split(regexp_replace(line, '^\[|\]$', '', 'g'), ',') AS v
    FROM legacy_exports
    WHERE regexp_extract(file_path, '/(tfidf|incidence)/', 1) <> ''
      AND regexp_matches(line, '^\[ *-?[0-9]+(?: *, *-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)* *\]$')
),
c AS (
    SELECT run, kind, CAST(trim(v[1]) AS BIGINT) AS doc_index,
           CAST(generate_subscripts(v, 1) - 2 AS BIGINT) AS term_id, unnest(v) AS w FROM l
)
SELECT run, kind, doc_index, term_id, CAST(trim(w) AS DOUBLE) AS weight FROM c
WHERE term_id >= 0 AND CAST(trim(w) AS DOUBLE) <> 0"""


def _line_checks(exports: DataFrame) -> DataFrame:
    """file_path, line_no, line, kind, run and `parsed` for every non-blank line."""
    kind = lx.kind_of("file_path")
    lines = exports.where(~lx.is_blank(F.col("line"))).select(
        "file_path", "line_no", "line", kind.alias("kind"), lx.run_of("file_path").alias("run")
    )
    term_lit = F.regexp_extract("line", lx.TERM_COUNT_LINE, 1)
    path_lit = F.regexp_extract("line", lx.ID_PATH_LINE, 2)
    literal = F.when(F.col("kind").isin(*TERM_COUNT_KINDS), term_lit).when(F.col("kind") == "id_paths", path_lit)
    checked = lines.withColumn("_lit", literal).withColumn(
        "_dec", F.when(F.col("_lit") != "", lx.decode_literal("_lit"))
    )
    parsed = (
        F.when(F.col("kind").isin(*SINGLE_VALUE_KINDS), F.lit(True))
        .when(F.col("kind").isin(*INTEGER_KINDS), F.col("line").rlike(lx.INTEGER_LINE))
        .when(F.col("kind").isin(*TERM_COUNT_KINDS, "id_paths"), F.col("_dec").isNotNull())
        .when(F.col("kind").isin(*VECTOR_KINDS), lx.is_vector(F.col("line")))
        .otherwise(F.lit(False))
    )
    return checked.withColumn("parsed", parsed).drop("_lit", "_dec")


def legacy_index_import(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Import an older build's exports as typed tables; one row of line counts per file.

    Writes under `out`: vocabulary and doc_paths (run, position, value),
    ordinals (run, kind, value), term_counts, id_paths, vectors (sparse
    cells) and quarantine (file_path, line_no, line of every non-blank line
    that does not parse). Returns file_path, kind, run, n_lines, n_parsed,
    n_rejected.
    """
    exports = _exports(spark, tables_dir)
    out = out_dir or new_run_dir(spark, "legacy")
    checked = _line_checks(exports).persist()
    try:
        ok = checked.where("parsed")
        ok.where(F.col("kind").isin(*SINGLE_VALUE_KINDS)).select(
            "run", "kind", F.col("line_no").alias("position"), F.col("line").alias("value")
        ).write.mode("overwrite").partitionBy("kind").parquet(f"{out}/values")
        ok.where(F.col("kind").isin(*INTEGER_KINDS)).select(
            "run", "kind", F.col("line").try_cast("long").alias("value")
        ).write.mode("overwrite").parquet(f"{out}/ordinals")
        term_count_rows(exports).write.mode("overwrite").parquet(f"{out}/term_counts")
        id_path_rows(exports).write.mode("overwrite").parquet(f"{out}/id_paths")
        vector_cells(exports).write.mode("overwrite").parquet(f"{out}/vectors")
        checked.where(~F.col("parsed")).select("file_path", "line_no", "line").write.mode("overwrite").parquet(
            f"{out}/quarantine"
        )
        counts = checked.groupBy("file_path", "kind", "run").agg(
            F.count(F.lit(1)).alias("n_lines"), F.sum(F.col("parsed").cast("long")).alias("n_parsed")
        )
        counts.write.mode("overwrite").parquet(f"{out}/files")
    finally:
        checked.unpersist()
    files = spark.read.parquet(f"{out}/files")
    # Files with only blank lines still get a row, with zero counts.
    every = exports.select("file_path").distinct().select(
        "file_path", lx.kind_of("file_path").alias("kind"), lx.run_of("file_path").alias("run")
    )
    return every.join(files.drop("kind", "run"), "file_path", "left").select(
        "file_path", "kind", "run",
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce("n_parsed", F.lit(0)).cast("long").alias("n_parsed"),
        (F.coalesce("n_lines", F.lit(0)) - F.coalesce("n_parsed", F.lit(0))).cast("long").alias("n_rejected"),
    )


def search_legacy_index(spark: SparkSession, tables_dir: str, query: str | None = None, run: str | None = None,
                        k: int = 10) -> DataFrame:
    """rank, doc_index, path, score: the k best documents of an older build for a keyword query.

    Reads the run's vocabulary (line j is term j), doc_paths (line i is the
    path of ordinal i), doc_freq pairs and tfidf vectors. A query term weighs
    qtf x log10((N + log10 N) / df); the score of a document is the sum of
    its vector weights times the query weights of their terms. Without a
    query, the search log's most requested keyword text is used; without a
    run, the last run of the exports.
    """
    exports = _exports(spark, tables_dir)
    if run is None:
        run = exports.select(lx.run_of("file_path").alias("run")).where("run <> ''").agg(F.max("run")).first()[0]
    prefix = f"/legacy/run-{run}/"
    mine = exports.where(F.col("file_path").contains(prefix))

    def positions(kind: str, value: str) -> DataFrame:
        lines = mine.where(F.col("file_path").contains(f"{prefix}{kind}/"))
        keyed = lines.select(F.concat_ws("\u0000", "file_path", F.lpad(F.col("line_no").cast("string"), 20, "0")).alias("_k"),
                             F.col("line").alias(value))
        return dense_ordinals(keyed, "_k", "position").drop("_k")

    vocab = positions("vocabulary", "term").withColumnRenamed("position", "term_id")
    paths = positions("doc_paths", "path").withColumnRenamed("position", "doc_index")
    n_docs = paths.count()
    dfs = term_count_rows(mine).where(F.col("kind") == "doc_freq").groupBy("term").agg(F.max("count").alias("df"))
    if query is None:
        text = popular_keywords(spark, tables_dir)
    else:
        text = spark.createDataFrame([(query,)], "text string")
    qtf = text.select(F.explode(tx.query_terms("text")).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("qtf"))
    n = F.lit(float(n_docs))
    weight = F.col("qtf") * F.log10(F.try_divide(n + F.log10(n), F.col("df").cast("double")))
    qw = broadcast_if_small(qtf.join(dfs, "term").select("term", weight.alias("qw")).join(vocab, "term"))
    cells = vector_cells(mine).where(F.col("kind") == "tfidf").select("doc_index", "term_id", "weight")
    scored = cells.join(qw, "term_id").groupBy("doc_index").agg(
        sx.exact_sum(F.col("weight") * F.col("qw")).alias("score")
    ).where(F.col("score") > 0)
    ranked = sx.rank_single(scored, k, doc_key="doc_index")
    return ranked.join(paths, "doc_index", "left").select("rank", "doc_index", "path", "score")
