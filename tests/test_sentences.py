"""Sentence ends in made-up texts with abbreviations that no list names."""

from quire.operators.sentences import split_sentences, word_habits

TEXTS = {
    "a": "We met Dr. Smith and Dr. Jones at noon. They were late!  Was it\n the train?",
    "b": "The train came. Then Dr. Brown left, etc. and so on. The end",
    "c": "He works for Acme etc. They pay well.",
    "d": " \n ",
    "e": None,
    "f": "No stop",
}


def _corpus():
    # Made-up talk in which both abbreviations occur often and sentences end in many words.
    names = ["Smith", "Jones", "Brown", "Miller", "Acme"]
    lines = [f"They said that Dr. {names[i % 5]} saw the train, the noon light etc. and then they left v{'abcdefghij'[i % 10]}{'klmnop'[i % 6]}. The end came w{'abcdefghij'[i % 10]}{'klmnop'[i % 6]}." for i in range(40)]
    return [(f"x{i}", t) for i, t in enumerate(lines)]


def test_abbreviations_are_learnt_and_do_not_end_sentences(spark):
    docs = spark.createDataFrame([*TEXTS.items(), *_corpus()], "id string, text string")
    habits = word_habits(docs, "text")
    assert {r["word"] for r in habits.where("abbreviation").collect()} == {"dr", "etc"}
    found = {}
    for r in split_sentences(docs, habits, "id", "text").orderBy("id", "sent").collect():
        found.setdefault(r["id"], []).append(r["text"])
        assert r["sent"] == len(found[r["id"]]) - 1
    assert found["a"] == ["We met Dr. Smith and Dr. Jones at noon.", "They were late!", "Was it\n the train?"]
    assert found["b"] == ["The train came.", "Then Dr. Brown left, etc. and so on.", "The end"]
    # A capital that the word lacks within sentences shows that one ends here.
    assert found["c"] == ["He works for Acme etc.", "They pay well."]
    assert found["f"] == ["No stop"] and not {"d", "e"} & set(found)


def test_no_texts(spark):
    none = spark.createDataFrame([("a", None)], "id string, text string")
    assert split_sentences(none, word_habits(none, "text"), "id", "text").count() == 0
