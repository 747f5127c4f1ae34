"""The classifier chain on held-out rows. The insults are made-up words."""

from __future__ import annotations

import random

from starloom.llm.toxicity import toxicity, train_chain


def rows(seed, n):
    rnd, out = random.Random(seed), []
    for i in range(n):
        rude, threat = rnd.random() < 0.2, False
        words = [f"w{int(rnd.expovariate(0.02))}" for _ in range(rnd.randint(5, 200))]
        if rude:
            words.insert(rnd.randint(0, len(words)), rnd.choice(["Blorgh!", "snarfle", "GRUMF,"]))
            threat = rnd.random() < 0.5
            if threat:
                words.append(rnd.choice(["zapyou", "bonkyou"]))
        out.append((i, " ".join(words), int(rude), int(threat)))
    return out


SCHEMA = "doc_id long, text string, rude int, threat int"


def chain_of(rows, *categories, **options):
    return train_chain(rows.select("doc_id", "text"), rows.drop("text"), categories, **options)


def test_held_out_accuracy(spark):
    train = [*rows(1, 2500), (-1, None, 0, 0), (-2, "blorgh", None, 1), (-3, "", 0, None)]
    chain = chain_of(spark.createDataFrame(train, SCHEMA), "rude", "threat")
    test = spark.createDataFrame(rows(2, 1000), SCHEMA)
    scored = test.select("rude", "threat", toxicity("text", chain).alias("p")).collect()
    for k in ("rude", "threat"):
        right = sum((r.p[k] >= 0.5) == bool(r[k]) for r in scored)
        assert right >= 0.98 * len(scored), k
    odd = spark.createDataFrame([(None,), ("",), ("\n",)], "text string")
    assert all(r.p.rude < 0.5 for r in odd.select(toxicity("text", chain).alias("p")).collect())


def test_no_rows_and_one_label_only(spark):
    df = spark.createDataFrame([("a b",)], "text string")
    for unlabelled in (spark.createDataFrame([], SCHEMA),
                       spark.createDataFrame([(1, "a b", None, 1)], SCHEMA)):
        chain = chain_of(unlabelled, "rude")
        assert df.select(toxicity("text", chain)["rude"].alias("p")).first().p is None
    clean = [(i, f"text {i}", 0, 0) for i in range(20)]
    chain = chain_of(spark.createDataFrame(clean, SCHEMA), "rude", "threat")
    assert df.select(toxicity("text", chain)["threat"].alias("p")).first().p < 0.1


def test_partitions_do_not_change_the_weights(spark):
    # Every text comes twice, once labelled otherwise; labels of unknown documents change nothing.
    labelled = rows(3, 600)
    labelled += [(i + 1000, text, 1 - rude, threat) for i, text, rude, threat in labelled[:300]]
    docs = spark.createDataFrame(labelled, SCHEMA)
    more = docs.drop("text").union(spark.createDataFrame([(-5, 1, 1)], docs.drop("text").schema))
    chains = [train_chain(docs.repartition(n).drop("rude", "threat"), more.repartition(5 - n), ("rude", "threat"),
                          training_rows=k) for k in (400, 5000) for n in (1, 2, 4)]
    for some in (chains[:3], chains[3:]):
        for other in some[1:]:
            assert other.vocabulary == some[0].vocabulary
            assert all((a == b).all() for a, b in zip(other.weights, some[0].weights))
    assert (chains[0].weights[0] != chains[3].weights[0]).any()
