"""Personal data in texts: fixed patterns, and identifiers found from their context.

Matches of the fixed patterns are seeds. The words in front of them become
lexical patterns, scored by how often they announce an identifier; identifiers
are scored by the patterns that announce them, and both scores are refined in
turn. Patterns that end up reliable discover identifiers of forms that no fixed
pattern describes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termspace.llm.tables import read, stage, whole_text
from termspace.session import broadcast_if_small

KINDS = ["email", "ip", "card", "phone"]
# Possessive loops and look-behinds find the same matches as the plain forms, in linear time and without recursion.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Groups of digits with single blanks between them, or one word with a digit.
IDENTIFIER = r"(?<![A-Za-z0-9_.@%+-])(?:(?=[0-9\x20]{6})[0-9]{2,}+(?:\x20[0-9]{2,}+)++(?![A-Za-z0-9_.@%+-])|(?=[A-Za-z_.@%+-]*+[0-9])[A-Za-z0-9_.@%+-]{6,}+)"
CONTEXT = r"(\p{L}+)([^\p{L}\p{N}]{1,4})$"
# A word and its joint before anything that could be an identifier; signs that an identifier can begin with are not of the joint.
ANNOUNCED = r"\p{L}++[^\p{L}\p{N}]{0,3}[^\p{L}\p{N}_.@%+-](?=[_.@%+-]*+[\p{L}\p{N}])"
MARK = "\x01"
ROUNDS = 3
RELIABLE = 0.5  # share of a pattern's places that hold an identifier
LEAST_KNOWN = 3  # different known identifiers that a pattern must announce


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def matches(text: Column, pattern: str) -> Column:
    """All matches as structs of `start`, `end` (exclusive), `value` and the 40 characters `before`."""
    pieces = F.split(F.regexp_replace(text, f"({pattern})", f"{MARK}$1{MARK}"), MARK, -1)
    starts = lambda parts: F.aggregate(parts, F.array(F.lit(0)), lambda all_, x: F.concat(all_, F.array(F.element_at(all_, -1) + F.char_length(x))))
    spans = lambda parts, at: F.transform(parts, lambda x, i: F.struct(
        F.get(at, i).alias("start"), F.get(at, i + 1).alias("end"), x.alias("value"), F.right(F.get(parts, i - 1), F.lit(40)).alias("before"), (i % 2).alias("odd")))
    return bound(pieces, lambda parts: bound(starts(parts), lambda at: F.filter(spans(parts, at), lambda s: s["odd"] == 1)))


def valid(kind: str) -> Callable[[Column], Column]:
    """The condition under which a match of the fixed pattern is really of its kind."""
    digits = lambda s: F.regexp_replace(s["value"], "[^0-9]", "")
    return {
        "email": lambda s: F.lit(True),
        "ip": lambda s: s["value"].rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)(?:\.|$)){4}$"),
        "card": lambda s: F.char_length(digits(s)).between(14, 19) & F.call_function("luhn_check", digits(s)),
        "phone": lambda s: F.char_length(digits(s)).between(10, 15),
    }[kind]


def entities(docs: DataFrame) -> DataFrame:
    """Each row's fixed-pattern matches by kind, all of them as `seeds`, and its identifier-like words, with their context."""
    in_context = lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.xxhash64(s["value"]).alias("value"),
        F.lower(F.regexp_extract(s["before"], CONTEXT, 1)).alias("word"), F.regexp_extract(s["before"], CONTEXT, 2).alias("joint"))
    text = F.replace(whole_text(), F.lit(MARK), F.lit("\x02"))
    rows = docs.select("doc_id", F.xxhash64(whole_text()).alias("text_hash"), text.alias("text"))
    found = {}
    for kind in KINDS:
        sign = {"email": F.contains("text", F.lit("@")), "phone": F.contains("text", F.lit("+"))}.get(kind, F.col("text").rlike("[0-9]"))
        spans = F.filter(matches(F.col("text"), PATTERNS[kind]), valid(kind))
        found[kind] = F.when(sign, F.transform(spans, in_context))
    words = F.transform(matches(F.col("text"), IDENTIFIER), in_context)
    none = F.array().cast("array<struct<start:int,end:int,value:bigint,word:string,joint:string>>")
    rows = rows.select("doc_id", "text_hash", *(F.coalesce(c, none).alias(k) for k, c in found.items()), F.when(F.col("text").rlike("[0-9]"), words).alias("identifiers"))
    return rows.withColumn("seeds", F.flatten(F.array(*KINDS)))


def reliable_patterns(docs: DataFrame, places: DataFrame) -> DataFrame:
    """`word` and `joint` of the contexts that announce identifiers reliably.

    `places` has one row per match of a fixed pattern (`seed`) and per
    identifier-like word elsewhere: `value`, `word`, `joint` and `seed`.
    """
    graph = stage(places.where("word <> ''").groupBy("word", "joint", "value").agg(F.count("*").alias("n"), F.max(F.col("seed").cast("int")).alias("seed")), "pattern-graph")
    repeated = graph.groupBy("word", "joint").count().where(F.col("count") >= LEAST_KNOWN)
    phrase = F.concat("word", "joint").alias("phrase")
    announced = broadcast_if_small(stage(repeated.select("word", "joint", phrase), "pattern-phrases"))
    # How often each context word stands before the same joint anywhere in the corpus.
    text = F.replace(whole_text(), F.lit(MARK), F.lit("\x02"))
    phrases = docs.select(F.explode(F.regexp_extract_all(text, F.lit(ANNOUNCED), F.lit(0))).alias("phrase")).select(F.lower("phrase").alias("phrase"))
    total = stage(phrases.join(announced, "phrase").groupBy("word", "joint").agg(F.count("*").alias("total")), "phrase-totals")
    known = graph.groupBy("value").agg(F.max("seed").cast("double").alias("score"))
    for _ in range(ROUNDS):
        patterns = graph.join(known, "value").groupBy("word", "joint").agg(F.sum(F.col("n") * F.col("score")).alias("hits"), F.count_if(F.col("score") >= RELIABLE).alias("known"))
        patterns = stage(patterns.join(total, ["word", "joint"]).select("word", "joint", "known", F.least(F.lit(1.0), F.col("hits") / F.col("total")).alias("trust")), "patterns")
        doubt = F.exp(F.sum(F.log1p(-F.least(F.col("trust"), F.lit(0.999)))))
        known = stage(graph.join(patterns, ["word", "joint"], "left").groupBy("value").agg(
            F.greatest(F.max("seed").cast("double"), 1 - F.coalesce(doubt, F.lit(1.0))).alias("score")), "identifiers")
    return patterns.where((F.col("trust") >= RELIABLE) & (F.col("known") >= LEAST_KNOWN)).select("word", "joint")


def personal_data(docs: DataFrame) -> DataFrame:
    """The personal data of each row of `docs` (`doc_id`, `text`).

    Returns `doc_id`, `text_hash`, the spans `email`, `ip`, `card` and `phone`,
    and `found`, the spans of identifiers known only from their context.
    Spans are in characters, the end exclusive. Null and empty texts have none.
    """
    rows = stage(entities(docs), "entities")  # stored, so that the seeds are put together once and not for each word
    apart = F.filter("identifiers", lambda i: ~F.exists("seeds", lambda s: (s["start"] < i["end"]) & (s["end"] > i["start"])))
    seeds = rows.select("doc_id", "text_hash", F.explode("seeds").alias("i"), F.lit(True).alias("seed"))
    words = rows.select("doc_id", "text_hash", F.explode(apart).alias("i"), F.lit(False).alias("seed"))
    places = stage(seeds.union(words).select("doc_id", "text_hash", "i.*", "seed"), "identifier-places")
    fresh = places.where("not seed").join(reliable_patterns(docs, places), ["word", "joint"])
    fresh = fresh.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("found"))
    same = rows["doc_id"].eqNullSafe(fresh["_id"]) & (rows["text_hash"] == fresh["_hash"])
    return rows.join(fresh, same, "left").select(
        "doc_id", "text_hash", *(F.transform(k, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias(k) for k in KINDS), "found")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the personal data of every document."""
    found = personal_data(read(spark, tables_dir, "documents").select("doc_id", "text"))

    def listed(kinds: list[str]) -> Column:
        numbered = lambda n: lambda s: F.struct(s["start"].alias("start"), F.lit(n).alias("kind"), s["end"].alias("end"))
        none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
        named = [F.coalesce(F.transform(k, numbered(n)), none) for n, k in enumerate(kinds)]
        names = F.array(*(F.lit("identifier" if k == "found" else k) for k in kinds))
        return F.array_join(F.transform(F.array_sort(F.concat(*named)), lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    counts = [F.coalesce(F.array_size(k), F.lit(0)).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(KINDS).cast("binary"), 256).alias("base_sha256"), listed([*KINDS, "found"]).alias("spans"))
