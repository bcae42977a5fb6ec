"""Benchmark passages that a document has nearly word for word; all texts are made up for the test."""

from bizlens.llm.decontamination import contamination


def test_one_changed_word_still_gives_a_near_match(spark):
    item = "which of these seven rivers flows north through the old harbour town today"
    changed = item.replace("harbour", "{}")
    texts = {
        1: f"it says {item} indeed",
        2: f"it says {changed.format('market')} indeed",
        3: "nothing to see here, rivers of old",
        4: "today the seven rivers",
    }
    for more in ({}, {5: "a harbour far away"}):  # whatever other documents contain
        docs = spark.createDataFrame(list((texts | more).items()), "doc_id long, text string")
        for asked in (item, changed.format("unheard")):
            items = spark.createDataFrame([("q", asked)], "item_id string, text string")
            got = {r.doc_id: (r.n_hit, r.n_near) for r in contamination(docs, items).collect()}
            assert got[1] == ((13, 1) if asked == item else (0, 1)) and got[3] == got[4] == (0, 0)
            assert asked == item or got[2] == (0, 1)  # a near match needs the two rarest words
