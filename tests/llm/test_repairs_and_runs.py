"""Word runs, fingerprints and conversation repair against plain versions, on made-up rows."""

import random
from collections import Counter

import numpy as np

from murmuration.llm import conversation_repair, fingerprints, periodic_runs
from tests.llm import plain


def same(found, expected):
    assert Counter(map(tuple, found)) == Counter(map(tuple, expected))


def looping_texts():
    pick = random.Random(3)
    texts = [None, "", " \n", "one", "a a a a a", "a a a a a a", "b " * 5000, "x y " * 9, "tab\tand\nline " * 7]
    for _ in range(300):
        size = pick.choice([2, 3, 30])
        words = [str(pick.randrange(size)) for _ in range(pick.randint(0, 80))]
        loop = [str(pick.randrange(size)) for _ in range(pick.randint(1, 12))]
        at = pick.randint(0, len(words))
        texts.append(" ".join(words[:at] + (loop * 9)[:pick.randint(1, 9 * len(loop))] + words[at:]))
    return [*enumerate(texts), (5, texts[5]), (None, texts[9])]


def test_word_runs(spark):
    rows = looping_texts()
    table = spark.createDataFrame(rows, "doc_id long, text string")
    same(periodic_runs.run_report(table.repartition(3)).collect(), plain.word_runs(rows))
    assert periodic_runs.run_report(table.limit(0)).count() == 0


def test_runs_keep_other_columns(spark):
    table = spark.createDataFrame([(1, "go on " * 4, "old", 7)], "doc_id long, text string, Runs string, extra int")
    row = periodic_runs.with_runs(table).first()
    assert (row.extra, row.n_words, row.collapsed) == (7, 8, "go on")
    assert [tuple(r) for r in row.runs] == [(0, 8, 2)]


def test_words_that_defeat_plain_sums():
    # A sequence whose halves differ but agree in any sum of powers modulo 2**64.
    bits = np.array([bin(i).count("1") & 1 for i in range(2048)])
    words = np.concatenate([bits[:1024], bits[1024:], bits[:1024], bits[1024:], [2]])
    found = periodic_runs.find_runs(words, np.array([4096]))
    assert sorted(zip(found.start, found.end - found.start, found.period)) == sorted(plain.runs_of(list(words)))


def test_fingerprints(spark):
    pick = random.Random(4)
    words = [f"w{i}" for i in range(2000)]
    base = pick.choices(words, k=600)
    edited = base[:540] + pick.choices(words, k=60)
    texts = [" ".join(base), " ".join(edited), " ".join(pick.choices(words, k=600)), " ".join(base), None, "", "two words"]
    table = spark.createDataFrame([(t, texts[0], i) for i, t in enumerate(texts)], "text string, other string, id int")
    found = fingerprints.with_fingerprints(table, "text", "other").withColumn(
        "near", fingerprints.likeness("text", "other")).withColumn("digits", fingerprints.as_text("text"))
    rows = {r.id: r for r in found.collect()}
    assert rows[0].near == rows[3].near == 1 and rows[0].digits == rows[3].digits
    assert len(rows[0].digits) == 4 * fingerprints.PLACES
    assert abs(rows[1].near - 536 / 656) < 0.2
    assert rows[2].near < 0.05 and rows[4].near == 0 and rows[4].digits == rows[5].digits != rows[6].digits


def test_near_copies(spark):
    pick = random.Random(6)
    base = [f"w{pick.randrange(5000)}" for _ in range(400)]
    texts = {1: base, 2: base, 3: base[:390] + ["end"], 4: base[200:] + base[:100], 5: ["short"], 6: [], 7: ["Short"]}
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()] + [(None, None)], "doc_id long, text string")
    found = {tuple(sorted((r.text_id, r.near_id))): r.similarity for r in fingerprints.near_copies(table).collect()}
    assert set(found) == {(1, 3), (5, 7)}
    assert found[5, 7] == 1 and abs(found[1, 3] - 386 / 397) < 1e-9
    assert fingerprints.near_copies(table.limit(0)).count() == 0


def talks():
    pick = random.Random(8)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "cut off", "", " ", None, "And then?", "More. \n"]
    rows = [(c, pick.choice([None, *range(9)]), pick.choice(roles), pick.choice(texts) if pick.random() < 0.6 else f"{c} {n}.")
            for c in range(250) for n in range(pick.randint(1, 12))]
    return rows + [(999, n, ["user", "assistant"][n // 2 % 2], f"{n}.") for n in range(3000)]


def test_conversation_repair(spark):
    rows = talks()
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    same(conversation_repair.repair_report(table.repartition(3)).collect(), plain.repaired(rows))
    assert conversation_repair.repair_report(table.limit(0)).count() == 0
