"""Spelling variants against a plain comparison of all words."""

import zlib

from pyspark.sql import functions as F

from creditlake.llm import spelling

WORDS = {  # Made up for the test: doubled letters, ties, chains of forms and accents.
    "hello": 40, "helo": 3, "helllo": 4, "hallo": 40, "hullo": 9, "ahello": 3, "hellos": 17, "straße": 8, "strasse": 5,
    "straxe": 3, "aaaaa": 6, "aaaaaa": 12, "aaaaaaa": 24, "aaaaaaaa": 50, "lonely": 3, "élève": 3, "eleve": 7, "eléve": 7,
}


def _near(a, b):
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return short in {long[:i] + long[i + 1:] for i in range(len(long))} and len(long) == len(short) + 1


def test_variants_match_a_plain_comparison(spark):
    expected = {}
    for word, n in WORDS.items():
        near = sorted((-WORDS[w], w) for w in WORDS if w != word and _near(w, word))
        form = near[0][1] if near and -near[0][0] >= 2 * n else None
        expected[word] = [form, None, n, len(near), WORDS[form] if form else None]
    for word in expected:
        root = word
        while expected[root][0]:
            root = expected[root][0]
        expected[word][1] = root
    found = spelling.group_variants(spark.createDataFrame(list(WORDS.items()), "word string, n long"))
    assert {row.word: list(row)[1:] for row in found.collect()} == expected
    assert expected["aaaaa"][1] == "aaaaaaaa"


def test_words_of_a_corpus_are_damaged_and_counted(spark, tmp_path):
    rows = [(i, "Grüße an ALLE Kinder;\u0000 Kinder2Kinder " * 3, "x") for i in range(200)] + [(None, "Kinder", "y"), (7000, None, "z")]
    spark.createDataFrame(rows, "doc_id long, text string, n string").write.parquet(str(tmp_path / "documents.parquet"))
    expected = {}
    for doc_id, text, _ in rows:
        for run in ["grüße", "kinder", "kinder", "kinder"] * 3 if text and len(text) > 9 else ["kinder"] * (text is not None):
            checksum = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            place = checksum % len(run)
            word = run if checksum % 97 else run[:place] + run[place + 1:]
            expected[word] = expected.get(word, 0) + 1
    found = {row.word: row.n for row in spelling.corpus_spellings(spark, str(tmp_path)).collect()}
    assert found == {word: n for word, n in expected.items() if len(word) >= 5}
    assert len(found) > 2


def test_no_words(spark):
    empty = spark.createDataFrame([], "word string")
    assert spelling.group_variants(spelling.word_counts(empty)).count() == 0
    one = spark.range(3).select(F.lit("alone").alias("word"))
    assert [tuple(r) for r in spelling.group_variants(spelling.word_counts(one)).collect()] == [("alone", None, "alone", 3, 0, None)]
