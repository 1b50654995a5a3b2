"""The corpus operators against brute force and on odd rows. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from termspace.llm import decontamination, line_dedup, packing, personal_data, quality, repeated_spans, similarity_join, token_counts, toxicity, training, vector_graph
from termspace.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node long, key string, position int"
WORDS = [a + b for a in "ba ko mi tu re so la ne".split() for b in "rin dol vex man tor".split()]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + (".\n" if rng.random() < 0.1 else "") for _ in range(n))


def odd_texts() -> list[tuple[int | None, str | None]]:
    base = prose(1, 120)
    near = base.split(" ")
    near[5] = "changed"
    return [
        (1, base), (2, base), (3, " ".join(near)), (4, prose(2, 90)), (5, prose(3, 20_000)), (6, None), (7, ""), (8, "  \n "), (None, prose(4, 60)),
        (None, None), (9, "one two"), (9, "one two"), (10, "Ünï\x01code\tLINE " + prose(5, 30)), (11, "a" * 3_000), (12, prose(2, 50) + " " + prose(6, 70)),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, with extra columns named like columns that operators use inside."""
    rows = [(i, t, None, None, None, 1, "k", 2) for i, t in odd_texts()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_counts_equal_the_library(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    got = Counter((r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in token_counts.token_counts(docs, path).collect())
    assert got == Counter((i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in odd_texts())
    tricky = ["a <|endoftext|> b", "x  y \n z's 12 3", " lead", "trail ", "   x y"]
    with open(path, encoding="utf-8") as file:
        assert token_counts.count_tokens(tricky, file.read()) == [len(tokenizer.encode(t, add_special_tokens=False)) for t in tricky]
    assert token_counts.token_counts(empty, path).count() == 0


def test_tokens_are_counted_a_few_texts_at_a_time():
    texts = ["", "a " * 300_000, "b", *["word " * 1_000] * 1_000, ""]
    groups = list(token_counts.few_at_a_time(pa.array(texts), pa.array(map(len, texts))))
    assert [text for group in groups for text in group] == texts
    assert max(sum(map(len, group)) for group in groups) < token_counts.TEXT_BYTES + 5_000 + 1
    assert list(token_counts.few_at_a_time(pa.array([], pa.string()), pa.array([], pa.int64()))) == [[]]


def test_shared_lines_match_sql(spark, small):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{small}/documents.parquet')")
    assert Counter(map(tuple, line_dedup.deduplicated_lines(spark, small).collect())) == Counter(con.execute(line_dedup.DEDUPLICATED_LINES_SQL).fetchall())


def test_shared_lines_on_odd_rows(spark, docs, empty):
    line = "This line is shared by many"
    rows = spark.createDataFrame([(1, f"{line}\nx"), (2, f" {line.upper()}\t\ny\n{line}"), (3, f"{line}\n{line}"), (None, line)], "doc_id long, text string")
    assert {r["doc_id"]: r["kept"] for r in line_dedup.with_kept_text(rows).collect()} == {1: "x", 2: "y", 3: f"{line}\n{line}", None: ""}
    assert line_dedup.with_kept_text(docs).count() == len(odd_texts()) and line_dedup.with_kept_text(empty).count() == 0


def test_boundaries_need_the_least_padding():
    rng = random.Random(3)
    for _ in range(20):
        lengths = sorted(rng.sample(range(1, 60), 7))
        counts = [rng.randint(1, 9) for _ in lengths]
        cost = lambda bounds: sum(n * min(b for b in bounds if b >= s) for s, n in zip(lengths, counts, strict=True))
        best = min(cost([*c, lengths[-1]]) for c in itertools.combinations(lengths[:-1], 2))
        assert cost(packing.best_boundaries(lengths, counts, 3)) == best


def test_batches_hold_every_document_within_the_budget(docs, empty):
    rows = packing.pack(packing.document_lengths(docs), buckets=4, batch_tokens=500).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(i for i, _ in odd_texts())
    for _, own in itertools.groupby(sorted(rows, key=lambda r: (r["batch_id"], r["slot"])), key=lambda r: r["batch_id"]):
        own = list(own)
        assert [r["slot"] for r in own] == list(range(len(own))) and len({r["padded_tokens"] for r in own}) == 1
        assert all(r["n_tokens"] <= r["padded_tokens"] for r in own) and (len(own) == 1 or len(own) * own[0]["padded_tokens"] <= 500)
    assert packing.pack(packing.document_lengths(empty)).count() == 0


def test_lengths_are_tokens_also_without_blanks(spark):
    texts = {1: "unblankedtext" * 200, 2: "one two three"}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    with open(token_counts.default_tokenizer(), encoding="utf-8") as file:
        expected = token_counts.count_tokens(list(texts.values()), file.read())
    assert [r["n_tokens"] for r in packing.document_lengths(rows).orderBy("doc_id").collect()] == expected and expected[0] > 200


@pytest.mark.parametrize("block, grams", [(similarity_join.BLOCK_TEXTS, similarity_join.GRAMS_AT_ONCE), (3, 50)])
def test_near_duplicate_groups_equal_brute_force(spark, docs, empty, monkeypatch, block, grams):
    monkeypatch.setattr(similarity_join, "BLOCK_TEXTS", block)
    monkeypatch.setattr(similarity_join, "GRAMS_AT_ONCE", grams)
    rng, texts = random.Random(5), []
    for group in range(12):
        base = prose(100 + group, 150).split()
        for _ in range(8):
            own = list(base)
            for _ in range(rng.randint(0, 5)):
                own[rng.randrange(len(own))] = f"w{rng.random()}"
            texts.append(" ".join(own))
    texts += [texts[3], texts[3], texts[20]]
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    group, links = list(range(len(texts))), Counter()
    for i, j in itertools.combinations(range(len(texts)), 2):
        if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            links.update([i, j])
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in similarity_join.near_duplicates(made).collect()}
    assert found == {i: (own, links[i]) for i, own in enumerate(group)}
    classes = Counter((r["doc_id"], r["class_id"]) for r in similarity_join.near_duplicates(docs).collect())
    assert classes[(1, 1)] == classes[(2, 1)] == classes[(3, 1)] == 1 and classes[(7, 7)] == 1 and classes[(9, 9)] == 2
    assert similarity_join.near_duplicates(empty).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    assert {r["component"] for r in components(links).where("node <= 60").collect()} == {0}


def test_repeated_strings_equal_brute_force(spark, docs, empty):
    length, rows = 60, [(i, t[:4000] if t else t) for i, t in odd_texts()]
    raw = [(t or "").encode() for _, t in rows]
    seen = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    want = Counter()
    for (doc, _), t in zip(rows, raw, strict=True):
        gone = {j for i in range(len(t) - length + 1) if seen[t[i : i + length]] > 1 for j in range(i, i + length)}
        want[(doc, len(t), len(gone), sum(j - 1 not in gone for j in gone), bytes(b for j, b in enumerate(t) if j not in gone))] += 1
    for key_texts in (repeated_spans.KEY_TEXTS, 1):  # with 1, no two differing stretches meet in a task
        got = repeated_spans.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), length, key_texts).collect()
        assert Counter((r[0], r[1], r[2], r[3], bytes(r[4])) for r in got) == want
    assert repeated_spans.without_repeats(empty).count() == 0 and repeated_spans.without_repeats(docs).count() == len(rows)


def test_quality_network_tells_unseen_texts_apart():
    junk = lambda seed: " ".join(w + random.Random(seed).choice(["***", "&&&"]) for w in prose(seed, 60).split())
    p = quality.fit([f(i) for i in range(60) for f in (prose_80, junk)], [1, 0] * 60, bytes_seen=1_500_000)
    assert (quality.score(p, [prose_80(i) for i in range(200, 220)]) > 0.5).all() and (quality.score(p, [junk(i) for i in range(200, 220)]) < 0.5).all()
    assert quality.score(p, ["", "x" * 300_000]).shape == (2,)


def prose_80(seed: int) -> str:
    return prose(seed, 80)


def test_toxicity_learns_from_positives_and_unlabelled_text():
    # "grubbl" stands in for an insult.
    toxic = lambda seed: prose(seed, 40) + " grubbl " + prose(seed + 1, 30)
    model = toxicity.fit([toxic(i) for i in range(0, 200, 2)], [toxic(i) if i % 10 == 0 else prose(i, 70) for i in range(1000, 1400)], prior=0.1)
    assert all(model.score(toxic(i)) >= 0.7 for i in range(3000, 3020)) and all(model.score(prose(i, 70)) < 0.7 for i in range(4000, 4020))
    assert model.score("") < 0.7 and toxicity.fit([], ["x"], 0.0).score("anything") < 0.01


@pytest.mark.parametrize("job", [quality.document_quality, toxicity.document_toxicity])
@pytest.mark.parametrize("labelled", [True, False])
def test_classifiers_score_every_odd_row(spark, docs, scratch, job, labelled):
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, i % 2, int(i == 5), "x") for i in range(1, 13)] + [(3, None, None, None), (99, 1, 1, None)]
    spark.createDataFrame(labels if labelled else [], "doc_id long, quality int, toxic int, text string").write.parquet(f"{scratch}/labels.parquet")
    rows = job(spark, scratch).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(i for i, _ in odd_texts())
    assert all(0 <= r["score"] <= 1 and r["predicted"] in (0, 1) and r["held_out"] is not None for r in rows)


def test_fitting_samples_hold_long_texts_within_their_size(spark):
    texts = {i: "x" * (100_000 if i % 2 else 10) for i in range(20)} | {20: "", 21: None}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    ids = rows.selectExpr("doc_id", "1 AS label")
    sizes = [sorted(len(t) for t, _ in training.sampled_texts(rows, ids, 50, most)) for most in (1 << 28, 350_000, 1)]
    assert sizes[0] == [10] * 10 + [100_000] * 10 and 100_000 in sizes[1] and sum(sizes[1]) <= 350_000 and len(sizes[2]) == 1


def test_reparameterised_questions_are_found(spark, docs, empty):
    question = "a train leaves the old station with 40 people and after the first stop it holds 40 people plus 12 more who paid 12 dollars each"
    benchmark = spark.createDataFrame([(1, question), (2, None), (3, "too short")], "item_id long, text string")
    texts = {1: "intro words " + question, 2: question.replace("40", "75").replace("12", "9"), 3: question.replace("40", "75", 1).replace("12", "9", 1), 4: prose(9, 80), 5: None}
    found = decontamination.leaked_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["reparameterised"]) for r in found} == {(1, 1, False), (2, 1, True)}
    assert decontamination.without_leaks(docs, benchmark).count() == len(odd_texts()) and decontamination.leaked_passages(empty, benchmark).count() == 0


def test_repeated_rows_leak_no_more_than_one(spark):
    question = "a train leaves the old station with many people and after the first stop it holds some people more"
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    part = "we say that " + " ".join(question.split()[:11])  # seven windows, fewer than a passage needs
    rows = spark.createDataFrame([(1, part), (1, part), (2, question), (2, question), (2, part)], "doc_id long, text string")
    assert [(r["doc_id"], r["n_words"]) for r in decontamination.leaked_passages(rows, benchmark).collect()] == [(2, 19)]
    assert sorted(r["doc_id"] for r in decontamination.without_leaks(rows, benchmark).collect()) == [1, 1, 2]


def test_benchmark_passages_are_found_in_any_case(spark):
    question = "the river Anna Maria Lopez crossed in spring runs north of Old Castle Hill and is 40 miles long"
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    texts = [(1, "before it " + question.upper()), (2, question.title() + " After"), (3, question.lower()), (4, question), (5, prose(9, 80).upper())]
    found = decontamination.leaked_passages(spark.createDataFrame(texts, "doc_id long, text string"), benchmark).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2, 19, False), (2, 1, 0, 19, False), (3, 1, 0, 19, False), (4, 1, 0, 19, False)]


def test_questions_with_values_of_other_lengths_are_found(spark):
    question = "a train leaves the old station with 40 people and after the first stop it holds 40 people plus 12 more who paid 12 dollars each"
    named = "Alice has ten apples in a basket and gives 3 of them to a friend so how many apples does Alice keep"
    benchmark = spark.createDataFrame([(1, question), (2, named), (3, "Mary Ann eats ten apples")], "item_id long, text string")
    texts = {
        1: question.replace("40", "1,200"), 2: question.replace("12", "7.5"), 3: "Question: " + named.replace("Alice", "Mary Ann").replace("3", "1 000"),
        4: "Question: " + named, 5: question.replace("40", "1,200", 1).replace("12", "7.5", 1), 6: "then John Smith eats ten apples"}
    found = decontamination.leaked_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["reparameterised"]) for r in found) == [(1, 1, True), (2, 1, True), (3, 2, True), (4, 2, False), (6, 3, True)]
    assert [(r["first_word"], r["n_words"]) for r in found if r["doc_id"] == 4] == [(1, len(named.split()))]


def test_personal_data_matches_plain_patterns(spark, docs, empty):
    text = "x\x01 mail a.b@c.example.d_e@f.example 1.2.3.4.5.6.7.300 card 4111 1111 1111 1111, +1 (555) 010-9999 é 999.1.1.1"
    row = personal_data.personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "card": r"4111[0-9 ]+[0-9]", "phone": r"\+[0-9 ()-]+[0-9]", "ip": r"1\.2\.3\.4"}
    for kind, pattern in plain.items():
        assert [(s["start"], s["end"]) for s in row[kind] or []] == [m.span() for m in re.finditer(pattern, text)], kind
    # Made-up member numbers: the context learned from valid addresses announces one of unknown form.
    rows = [(i, f"filler {WORDS[i]} contact: u{i}@mail.example done") for i in range(12)] + [(50, "filler contact: QX-77-1234 done")]
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("found is not null").collect()
    assert [(r["doc_id"], [tuple(s) for s in r["found"]]) for r in found] == [(50, [(16, 26)])]
    assert personal_data.personal_data(docs).count() == len(odd_texts()) and personal_data.personal_data(empty).count() == 0


def test_contexts_are_trusted_by_word_and_joint(spark):
    # Made-up addresses and member numbers: one word announces them through three joints, and is common in prose too.
    joints = [": ", " ", " - "]
    rows = [(i, f"filler contact{joints[i % 3]}u{i}@mail.example done") for i in range(12)] + [(20 + i, "we lost contact, then more") for i in range(30)]
    rows += [(60 + k, f"filler contact{joint}QX-77-123{k} done") for k, joint in enumerate(joints)]
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("found is not null").collect()
    assert sorted(r["doc_id"] for r in found) == [60, 61, 62]


def test_spaced_phone_numbers_teach_their_context(spark):
    # All numbers are made up.
    rows = [(i, f"{prose(i, 8)} dial: +1 (017) 555-{7000 + 13 * i} {prose(i + 50, 5)}") for i in range(20)]
    unseen = {100: "017-555-7788", 101: "QX-77-1234", 102: "017 555 7788"}
    rows += [(i, f"dial: {value} now") for i, value in unseen.items()] + [(103, "room 017 555 7788 now")]
    got = {r["doc_id"]: r for r in personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(len(got[i]["phone"]) == 1 and not got[i]["found"] for i in range(20))
    assert {i: [tuple(s) for s in got[i]["found"]] for i in unseen} == {i: [(6, 6 + len(value))] for i, value in unseen.items()}
    assert not got[103]["found"]


def test_graph_search_finds_the_nearest(spark):
    x = np.random.default_rng(2).normal(size=(600, 16)).astype(np.float32)
    x[300:340] = x[20]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 16), (1003, [float("nan")] * 16), (1004, [None] * 16), (None, [1.0] * 16)]
    made = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<float>")
    rows = vector_graph.nearest(made, "vec_id % 20 = 0").collect()
    exact, hits = x.astype(float) @ x.astype(float).T, 0
    for q in range(0, 600, 20):
        own = {r["rank"]: r["vec_id"] for r in rows if r["query_id"] == q}
        true = sorted((i for i in range(600) if i != q), key=lambda i: (-exact[q, i], i))[:20]
        hits += len(set(own.values()) & set(true))
        assert sorted(own) == list(range(1, 21)) and q not in own.values()
    assert hits >= 0.9 * len(rows)
    assert vector_graph.nearest(made.where("vec_id < 0"), "vec_id % 20 = 0").count() == 0


def test_pipeline_keeps_clean_documents(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, prose(77, 40))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = Counter(r["doc_id"] for r in corpus_pipeline.run(spark, scratch).collect())
    # Texts 1 to 3 share their lines, which stay in 3; what is left of 1 and 2 is the same.
    assert {1, 3, 4, 5, 7, 9, 10, 11, 12} <= set(kept) and 2 not in kept
