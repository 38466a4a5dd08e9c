"""Mixing, surrogates, nearest vectors and the two classifiers."""

import re

import numpy as np
from pyspark.sql import functions as F

from followgraph.llm import mixing, neighbours, quality, surrogates, toxicity
from followgraph.llm.workspace import saved


def test_mix_meets_its_targets(spark, docs, no_docs):
    sized = saved(spark, mixing.sizes(docs), "sizes")
    weights = spark.createDataFrame([("s0", 1), ("s1", 500), ("s2", 2), ("s3", 3), (None, 1)], "source string, weight int")
    taken = mixing.mix(spark, sized, weights).toPandas()
    again = mixing.mix(spark, sized.repartition(5), weights).toPandas()
    key = ["doc_id", "size", "repeat", "slot", "words"]
    assert taken.sort_values(key)[key].reset_index(drop=True).equals(again.sort_values(key)[key].reset_index(drop=True))
    by_source = taken.groupby("source", dropna=False).agg(words=("words", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert (abs(by_source.words - by_source.target) <= 5).all()
    assert by_source.target["s1"] == 3 * by_source["size"]["s1"]
    assert abs(by_source.target.sum() - by_source["size"].sum()) < 1e-6
    assert taken.astype({"row": str}).groupby("row").agg(words=("words", "sum"), size=("size", "first")).eval("words <= 3 * size").all()
    mixed = mixing.mixed_documents(spark, docs, weights)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert mixing.mixed_documents(spark, no_docs, weights).count() == 0


def test_small_sources_get_their_targets_in_few_slots(spark):
    rows = [(n, "word " * 50, f"s{n % 2}") for n in range(400)] + [(1000 + n, "word " * (n + 1), f"small{n}") for n in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = docs.select("source").distinct().withColumn("weight", F.lit(1))
    taken = mixing.mix(spark, saved(spark, mixing.sizes(docs), "sizes"), weights, max_slots=16).toPandas()
    by_source = taken.groupby("source").agg(words=("words", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert (abs(by_source.words - by_source.target) <= 0.5).all() and (by_source.words[2:] == 3 * by_source["size"][2:]).all()
    large = taken[(taken.source == "s0") & (taken.words > 0)]
    assert large.groupby("slot").words.sum().max() <= 2 * large.words.sum() / large.slot.nunique()


def test_surrogates(spark):
    # made-up persons, addresses and numbers
    rows = [(1, "Mr. John Doe, +1 (275) 555-0127, +1-275-555-0127, j.doe@mail.example.com"), (2, "Mrs. Ann Doe 4111 1111 1111 1111 J.Doe@mail.example.com 10.1.2.3"),
            (3, None), (4, ""), (5, "a" * 200_000), (6, "Mr. Иван Петров")]
    rows += [(n, f"user{n}@mail.example.com at 10.0.{n}.1") for n in range(10, 250)]
    found = {r.doc_id: r for r in surrogates.replace_personal_data(spark, spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    assert [found[n].n_replaced for n in range(1, 7)] == [4, 4, 0, 0, 0, 1]
    assert found[3].text is None and found[5].text == rows[4][1]
    family, phone, other, mail = re.fullmatch(r"Mr\. [A-Z]\w+ ([A-Z]\w+), (\+1 \(\d{3}\) \d{3}-\d{4}), (\+1-\d{3}-\d{3}-\d{4}), (\S+@\S+\.com)", found[1].text).groups()
    assert re.sub(r"\D", "", phone) == re.sub(r"\D", "", other) != "12755550127"
    assert found[2].text.split()[2] == family and mail in found[2].text
    card = re.search(r"(?:\d{4} ){3}\d{4}", found[2].text)[0].replace(" ", "")
    assert sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(card))) % 10 == 0
    assert re.fullmatch(r"Mr\. [А-я]+ [А-я]+", found[6].text) and "Иван" not in found[6].text
    words = [w for n in range(10, 250) for w in found[n].text.split(" at ")]
    assert len(set(words)) == 480 and not {w for r in rows[6:] for w in r[1].split(" at ")} & set(words)


def test_secrets_in_capitals(spark):
    secret = "9233a8ec" * 4  # made up
    docs = spark.createDataFrame([(1, f"token = {secret}"), (2, f"TOKEN = {secret.upper()}")], "doc_id long, text string")
    small, large = (r.text.split()[-1] for r in surrogates.replace_personal_data(spark, docs, "key").orderBy("doc_id").collect())
    assert re.fullmatch("[0-9a-f]{32}", small) and small != secret and large == small.upper()


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[2000:2300] = vectors[7]
    rows = [(n, v.tolist()) for n, v in enumerate(vectors.astype(np.float32))]
    odd = [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [None] * 24), (9004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(spark, table, table.where("vec_id % 20 = 0"), neighbours=20).toPandas()
    exact, hits = np.stack([r[1] for r in rows]), 0
    for query, group in found.groupby("query_id"):
        scores = exact @ exact[query]
        scores[query] = -np.inf
        assert group.sort_values("rank")["rank"].tolist() == list(range(1, 21))
        np.testing.assert_allclose(group.score, scores[group.vec_id])
        hits += len(set(group.vec_id) & set(np.lexsort((np.arange(3000), -scores))[:20].tolist()))
    assert found.query_id.nunique() == 150 and hits >= 0.9 * 20 * 150
    few = neighbours.nearest_neighbours(spark, table.where("vec_id < 5"), table.where("vec_id = 0")).collect()
    assert len(few) == 4
    assert neighbours.nearest_neighbours(spark, table.where("vec_id > 8999 and vec_id < 9004"), table).count() == 0


def labelled(spark, bad):
    """Made-up documents: every fifth has the given ending on some words."""
    rng = np.random.default_rng(2)
    words = ["".join(rng.choice(list("abcdefghij"), 5)) for _ in range(400)]
    texts = [" ".join(str(w) + (bad if n % 5 == 0 and i % 9 == 0 else "") for i, w in enumerate(rng.choice(words, 50))) for n in range(600)]
    rows = [(n, text, "s", "en", int(n % 5 == 0)) for n, text in enumerate(texts)] + [(1000, None, None, None, None), (1001, "", "s", "en", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, bad int")


def test_toxicity(spark):
    docs = labelled(spark, " vilething")
    scores = toxicity.score_toxicity(spark, docs, docs.where("doc_id % 4 <> 0").select("doc_id", "text", docs.bad.alias("toxic"))).toPandas().set_index("doc_id").score
    held_out = [n for n in range(600) if n % 4 == 0]
    assert np.mean([(scores[n] >= 0.3) == (n % 5 == 0) for n in held_out]) > 0.95
    assert scores[1000] == scores[1001] < 0.3 and len(scores) == 602
    assert toxicity.score_toxicity(spark, docs, docs.limit(0).select("doc_id", "text", docs.bad.alias("toxic"))).count() == 602


def test_words_of_few_toxic_examples_count(spark):
    docs = labelled(spark, " vilething")
    rare = spark.createDataFrame([(2000 + n, f"abc xorwort {'cde ' * n}", "s", "xx", 1) for n in range(7)], docs.schema)  # made up
    docs = docs.union(rare)
    examples = docs.where("doc_id < 2006").select("doc_id", "text", docs.bad.alias("toxic"))
    found = toxicity.score_toxicity(spark, docs, examples).where("doc_id = 2006").first()
    assert found.score >= 0.3 and set(range(2000, 2006)) <= set(found.evidence)


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(3)
    idf = rng.uniform(1, 3, 12)
    examples = [(sorted(rng.choice(12, 4, replace=False).tolist()), rng.integers(1, 4, 4).tolist()) for _ in range(500)]
    postings: dict = {}
    dense = np.zeros((500, 12))
    for n, (terms, counts) in enumerate(examples):
        dense[n, terms] = toxicity.unit(terms, counts, idf)
        for term, weight in zip(terms, dense[n, terms].tolist()):
            postings.setdefault((term, n // toxicity.BLOCK), []).append((n, weight))
    index = toxicity.Index(idf, np.arange(500), np.zeros(500), postings, 10)
    for n in range(50):
        cosines = dense @ dense[n]
        np.testing.assert_allclose(index.nearest(*examples[n])[1], np.sort(cosines)[::-1][:10])


def test_quality(spark):
    docs = labelled(spark, "%%% ###")
    labels = docs.where("doc_id % 4 <> 0").select("doc_id", (1 - docs.bad).alias("quality"))
    scores = quality.score_quality(spark, docs, labels).toPandas().set_index("doc_id").score
    assert np.mean([(scores[n] < 0.5) == (n % 5 == 0) for n in range(0, 600, 4)]) > 0.95
    assert len(scores) == 602 and scores.between(0, 1).all()
    assert quality.score_quality(spark, docs, labels.limit(0)).where("score is null").count() == 602
