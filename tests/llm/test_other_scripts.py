"""Clean texts in scripts without known stop words stay; the texts are made up for the test."""

from changefold.llm import quality_rules


def test_stop_words_judge_latin_script_only(spark):
    russian = " ".join(f"{a} {b}" for a in ("река", "дорога", "мельница", "деревня", "погода") for b in ("течёт", "была", "стоит", "ждёт", "видна", "нужна", "рядом"))
    greek = " ".join(f"{a} {b}" for a in ("ποτάμι", "δρόμος", "μύλος", "χωριό", "καιρός") for b in ("τρέχει", "ήταν", "στέκει", "μένει", "φαίνεται", "αρέσει", "κοντά"))
    listed = " ".join(f"{a} {b}" for a in ("river", "road", "mill", "village", "weather") for b in ("runs", "went", "stands", "waits", "shows", "needs", "near"))
    docs = spark.createDataFrame(list(enumerate([russian, greek, listed])), "doc_id long, text string")
    assert {r.doc_id for r in quality_rules.keep_good(docs).collect()} == {0, 1}


def test_capitals_and_uncovered_languages_are_kept(spark):
    things = [a + b for a in ("river", "mill", "rain", "stone", "wood") for b in ("side", "field", "house", "path", "works", "man", "bird", "fall")]
    english = " ".join(f"the {thing}" for thing in things)
    polish = " ".join(f"{a} {b} {c}," for a in ("rzeka", "droga", "łąka") for b in ("płynie", "była", "żyje", "czeka") for c in ("powoli", "dziś"))
    listed = english.replace("the ", "big ")
    docs = spark.createDataFrame(list(enumerate([english, english.upper(), polish, listed])), "doc_id int, text string")
    assert [r.doc_id for r in quality_rules.keep_good(docs).orderBy("doc_id").collect()] == [0, 1, 2]
