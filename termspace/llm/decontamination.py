"""Benchmark questions that leaked into a corpus, re-parameterised ones included.

Windows of the plain words, in lower case, find passages copied word for word.
For the others, numbers, names and units become typed placeholders. Windows of
the resulting templates are matched by hash too, and a passage counts as leaked
only if its slots are filled consistently: one value of the question always
stands for the same value in the document, whatever its number of words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from termspace.llm.tables import read, stage, whole_text
from termspace.session import broadcast_if_small

WORDS = 5
PASSAGE_WINDOWS = 9  # 13 words in a row
LEAST_LITERALS = 3  # words of a window that are not placeholders
CONSISTENT = 0.8
NUMBER, NAME, UNIT = -1, -2, -3
PLAIN, TEMPLATE, RUNS = 0, 1, 2  # kinds of windows

# Units of measure and currency in their usual written forms.
UNITS = [
    "mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles", "meter", "meters", "metre", "metres",
    "mg", "g", "kg", "gram", "grams", "pound", "pounds", "ounce", "ounces", "ton", "tons", "ml", "l", "liter", "liters", "litre", "litres",
    "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks", "month", "months", "year", "years",
    "dollar", "dollars", "euro", "euros", "cent", "cents", "percent", "degrees",
]


def template_word(word: Column) -> Column:
    """A word as a template sees it: a placeholder, or a non-negative hash."""
    initial = F.substring(word, 1, 1)
    return (
        F.when((initial >= "0") & (initial <= "9"), F.lit(NUMBER).cast("long"))
        .when(F.lower(initial) != initial, F.lit(NAME).cast("long"))
        .when(word.isin(UNITS), F.lit(UNIT).cast("long"))
        .otherwise(F.shiftrightunsigned(F.xxhash64(word), 1))
    )


def windows_of(kind: int, codes: Column, at: Column, literals: bool, slots: Callable[[Column], dict[str, Column]]) -> Column:
    """The windows of WORDS `codes` at the places `at`, as structs.

    `slots` gives the fields that tell a window's words in the text and its first slot.
    """

    def window(i: Column) -> Column:
        held = [F.get(codes, i + k) for k in range(WORDS)]
        fields = {"kind": F.lit(kind), "position": i, "window": F.xxhash64(F.lit(kind == PLAIN), *held)} | slots(i)
        if literals:
            fields["literals"] = sum((h >= 0).cast("int") for h in held)
        return F.struct(*(c.alias(name) for name, c in fields.items()))

    return F.transform(at, window)


def text_windows(rows: DataFrame, key: str, literals: bool = False) -> DataFrame:
    """The windows of each text: of its plain words in lower case, and of its template.

    In a template, placeholders of one type in a row are one slot (RUNS), so
    that '40' and '1,200' fill the same place. Where that changes a window, the
    one with a placeholder for each word is listed too (TEMPLATE). `start` and
    `end` (exclusive) are the window's words in the text, `slot` is the hash of
    the first slot's words if the window begins with one, else null, `width`
    their number and `last` the hash of the last one; `tail` is the number of
    words in the window's last place. With `literals`, the
    words that are no placeholders are counted.
    """
    words = rows.select(key, F.array_remove(F.split(whole_text(), r"[^\p{L}\p{N}]+"), "").alias("words"))
    coded = words.select(key, F.transform("words", lambda w: F.xxhash64(F.lower(w))).alias("plain"), F.transform("words", template_word).alias("template"))
    repeats = lambda i: (F.get("template", i) < 0) & (F.get("template", i) == F.get("template", i + 1))
    every = lambda n: F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    begins = F.filter(every(F.size("template")), lambda i: (i == 0) | ~F.coalesce(repeats(i - 1), F.lit(False)))
    begun = coded.withColumn("begins", begins)
    runs = begun.withColumn("runs", F.transform("begins", lambda i: F.get("template", i)))
    null = F.lit(None).cast("long")

    def word_slot(i: Column) -> dict[str, Column]:
        value = F.when(F.get("template", i) < 0, F.get("plain", i))
        return {"slot": value, "start": i, "end": i + WORDS, "width": F.lit(1), "last": value, "tail": F.lit(1)}

    def run_slot(i: Column) -> dict[str, Column]:
        start, size = F.get("begins", i), F.size("plain")
        width = F.coalesce(F.get("begins", i + 1), size) - start
        value = F.when(width == 1, F.get("plain", start)).otherwise(F.xxhash64(F.slice("plain", start + 1, width)))
        holds = F.get("runs", i) < 0
        end = F.coalesce(F.get("begins", i + WORDS), size)
        return {"slot": F.when(holds, value), "start": start, "end": end, "width": width,
                "last": F.when(holds, F.get("plain", start + width - 1)), "tail": end - F.get("begins", i + WORDS - 1)}

    inside = F.filter(every(F.size("template") - WORDS + 1), lambda i: repeats(i) | repeats(i + 1) | repeats(i + 2) | repeats(i + 3))
    windows = F.concat(
        windows_of(PLAIN, F.col("plain"), every(F.size("plain") - WORDS + 1), literals, lambda i: word_slot(i) | {"slot": null, "last": null}),
        windows_of(RUNS, F.col("runs"), every(F.size("runs") - WORDS + 1), literals, run_slot),
        windows_of(TEMPLATE, F.col("template"), F.when(F.size("runs") < F.size("template"), inside).otherwise(F.array().cast("array<int>")), literals, word_slot))
    return runs.select(key, F.explode(windows).alias("made")).select(key, "made.*")


def item_windows(benchmark: DataFrame) -> DataFrame:
    """The windows of each benchmark item, and how many of their kind it has.

    All windows of plain words count, those of a template only with enough literal words.
    """
    windows = text_windows(benchmark, "item_id", literals=True).dropDuplicates(["item_id", "kind", "position"])
    # A window without a run of placeholders is the same with a placeholder for each word.
    single = windows.where((F.col("kind") == RUNS) & (F.col("end") - F.col("start") == WORDS)).withColumns({"kind": F.lit(TEMPLATE), "position": F.col("start")})
    rich = windows.unionByName(single).where((F.col("kind") == PLAIN) | (F.col("literals") >= LEAST_LITERALS))
    sizes = rich.groupBy("item_id", "kind").agg(F.count("*").alias("item_windows"))
    return rich.join(sizes, ["item_id", "kind"]).select(
        "window", "item_id", "item_windows", *(F.col(c).alias(f"item_{c}") for c in ("kind", "position", "slot", "width", "last", "tail")))


def leaked_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of `benchmark` (`item_id`, `text`) found in `docs` (`doc_id`, `text`).

    Returns `doc_id`, `item_id`, `first_word` and `n_words` of the passage in the
    document, and `reparameterised` (some slot holds another value than in the
    benchmark). A passage needs nine matching windows in step with the item, or
    four fifths of the windows of a short item. Copied word for word, these must
    follow each other, and upper and lower case are the same. Passages of one
    item that overlap are one. Null and empty texts, and items of fewer than five words, match
    nothing. Repeated rows count once; different texts with one doc_id are searched apart.
    """
    items = broadcast_if_small(stage(item_windows(benchmark), "benchmark-windows"))
    texts = docs.select(F.struct(F.col("doc_id").alias("id"), F.xxhash64(whole_text()).alias("text_hash")).alias("doc_id"), "text")
    hits = text_windows(texts, "doc_id").join(items, "window")
    hits = hits.dropDuplicates(["doc_id", "kind", "position", "item_id", "item_kind", "item_position"])  # copies of a text match alike
    single = (F.col("item_kind") == TEMPLATE) & (F.col("end") - F.col("start") == WORDS)
    hits = hits.where((F.col("kind") == F.col("item_kind")) | single).withColumn("kind", F.col("item_kind"))
    hits = hits.withColumn("offset", F.when(F.col("kind") == RUNS, F.col("position")).otherwise(F.col("start")) - F.col("item_position"))
    # A capitalised word or a number in front of the passage can run into its first slot, which then shows only its last word.
    slot = F.when(F.col("item_slot").isNotNull(), F.struct("item_slot", "slot"))
    wider = F.when(F.col("width") > F.col("item_width"), F.struct(slot.alias("slot"), (F.col("last") != F.col("item_last")).alias("differs")))
    # So the passage takes no more words of its outer slots than the item has there.
    first_word = F.col("start") + F.greatest(F.col("width") - F.col("item_width"), F.lit(0))
    end = F.col("end") - F.greatest(F.col("tail") - F.col("item_tail"), F.lit(0))
    passages = hits.groupBy("doc_id", "item_id", "kind", "offset").agg(
        F.count("*").alias("windows"), F.first("item_windows").alias("item_windows"),
        F.min(first_word).alias("start"), F.max(end).alias("end"), F.collect_set(slot).alias("slots"), F.min_by(wider, "start").alias("first"),
        F.array_sort(F.collect_set(F.when(F.col("kind") == PLAIN, F.col("start")))).alias("plain"))
    passages = passages.withColumn("slots", F.when(F.col("first").isNull(), F.col("slots")).otherwise(F.array_except("slots", F.array("first.slot"))))
    values = F.size(F.array_distinct(F.transform("slots", lambda s: s["item_slot"])))
    passages = passages.withColumn("needed", F.least(F.lit(PASSAGE_WINDOWS), F.ceil(F.col("item_windows") * 0.8)).cast("int"))
    found = passages.where((F.col("windows") >= F.col("needed")) & (values >= CONSISTENT * F.size("slots")))
    # Plain windows count only in a row: what stands between them would be another value in a slot, or another text.
    in_a_row = F.filter("plain", lambda p, i: F.get("plain", i + F.col("needed") - 1) == p + F.col("needed") - 1)
    found = found.withColumn("rows", in_a_row).where((F.col("kind") != PLAIN) | (F.size("rows") > 0)).select(
        "doc_id", "item_id", F.coalesce(F.array_min("rows"), "start").alias("start"),
        F.coalesce(F.array_max("rows") + F.col("needed") - 1 + WORDS, "end").alias("end"),
        (F.exists("slots", lambda s: s["item_slot"] != s["slot"]) | F.coalesce("first.differs", F.lit(False))).alias("changed"))
    in_order = Window.partitionBy("doc_id", "item_id").orderBy("start", "end")
    apart = F.col("start") >= F.coalesce(F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbered = found.withColumn("apart", apart.cast("int")).withColumn("passage", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("doc_id", "item_id", "passage").agg(
        F.min("start").alias("first_word"), (F.max("end") - F.min("start")).alias("n_words"), F.bool_or("changed").alias("reparameterised")).select(
            F.col("doc_id.id").alias("doc_id"), "item_id", "first_word", "n_words", "reparameterised")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage found in the documents."""
    return leaked_passages(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` without the rows whose text holds a benchmark passage; all columns stay."""
    text_hash = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    texts = docs.select(text_hash.alias("doc_id"), "text")
    leaked = stage(leaked_passages(texts, benchmark).select(F.col("doc_id").alias("_leaked")).distinct(), "leaked-texts")
    return docs.join(leaked, text_hash == leaked["_leaked"], "left_anti")
