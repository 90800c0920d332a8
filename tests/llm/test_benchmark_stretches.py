"""Which stretches of a benchmark item count as repeated; items and texts are made up for the tests."""

from changefold.llm import decontamination
from changefold.llm.near_duplicates import text_key


def test_a_longer_copy_is_found_like_a_shorter_one_and_short_items_whole(spark):
    item = [f"word{i}" for i in range(52)]
    runs = [w if i % 20 < 12 else f"other{i}" for i, w in enumerate(item)]
    texts = [
        " ".join(runs),
        " ".join(runs[:12]),
        " ".join(w if i % 12 < 6 else f"other{i}" for i, w in enumerate(item)),
        "so how many legs has a spider then",
        "so how many legs has a beetle then",
    ]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "How many legs has a spider")], "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    leaked = decontamination.leaked_texts(docs, benchmark)
    found = docs.select("doc_id", text_key(docs.text).alias("text_key")).join(leaked, "text_key")
    assert {(r.doc_id, r.item_id, r.n_words) for r in found.collect()} == {(0, 1, 24), (1, 1, 12), (3, 2, 6)}
