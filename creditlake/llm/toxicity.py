"""Toxicity scores that see through disguised spelling.

Writers hide insults as ``1d10t``, ``i d i o t`` or ``iiidiot``.  Such a word is
seen as the noisy output of a channel: each character may stand for itself, for
the letter it resembles, or for a repetition of the letter before, and a blank
may end a word or have been put inside one.  The possible readings form a lattice, and Viterbi decoding picks the likeliest
under a character language model of the corpus.  The restored text is then
scored by the words that mark toxic documents.
"""

from __future__ import annotations

import functools
import math
import re
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.language import held_out
from creditlake.llm.shared import Memo, documents, stored

#: Letters that a character can stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou",
}
#: Log probability of writing a letter as something that resembles it, of repeating it in a run of
#: three or more, of doubling it, and of putting a blank after it inside a word; between single
#: letters a blank is as likely inside as not, since who spaces one letter spaces them all.
DISGUISED, REPEATED, DOUBLED, SPACED, SPELT = math.log(0.05), math.log(0.1), math.log(0.01), math.log(0.01), math.log(0.5)
#: The lexicon is learned from so many labelled texts at most, picked by a hash of their ids.
TRAINING_TEXTS = 50_000
#: A word marks toxic texts if it is in this many of them, this many standard deviations above
#: chance and with these odds; the strongest of them make the lexicon.
MIN_TEXTS, MIN_DEVIATIONS, MIN_ODDS, LEXICON = 5, 5.0, 20.0, 20_000
HELD_OUT = 0

_LETTERS = re.compile(r"[^\W\d_]+")
_EDGES = ".,;:?\"'()[]{}<>&#%"
_DOUBLE, _TRIPLE, _LONG_RUN = re.compile(r"(.)\1"), re.compile(r"(.)\1\1"), re.compile(r"(.)\1{3,}")
#: Distinct words that a task gathers before it counts their letters.
WORDS_AT_ONCE = 300_000


class LetterModel:
    """Three-gram letter model with add-one smoothing; ``^`` stands before a word and ``$`` after it."""

    def __init__(self, counts: dict[str, int]):
        self.counts, self.total = counts, Counter()
        for gram, n in counts.items():
            self.total[gram[:2]] += n
        self.size = len({gram[2] for gram in counts}) + 1
        self.single = Memo(self.is_single, 300_000)

    def log(self, context: str, letter: str) -> float:
        return math.log((self.counts.get(context + letter, 0) + 1) / (self.total[context] + self.size))

    def is_single(self, letters: str) -> bool:
        """Whether a doubled letter, given with the letter on either side, is likelier meant once."""
        before, letter, _, after = letters
        once = DOUBLED + self.log(before + letter, after)
        return once > self.log(before + letter, letter) + self.log(letter * 2, after)


def plain(word: str) -> bool:
    """Whether a word is surely written as meant: letters, none three times in a row."""
    return word.isalpha() and not _TRIPLE.search(word)


def three_grams(words: dict[str, int]) -> pd.DataFrame:
    """(gram, n): how often each three-gram occurs in the plain ones of counted words, ends marked."""
    counted = [(f"^^{core}$", n) for word, n in words.items() if plain(core := word.strip(_EDGES))]
    letters = np.frombuffer("".join(word for word, _ in counted).encode("utf-32-le"), np.uint32).astype(np.int64)
    sizes = np.array([len(word) for word, _ in counted], np.int64)
    times = np.repeat(np.array([n for _, n in counted], np.int64), sizes)
    # A code point has at most 21 bits, so three of them fit one number; no gram goes on past a word's end.
    codes = letters[:-2] << 42 | letters[1:-1] << 21 | letters[2:]
    inside = (letters[:-2] != ord("$")) & (letters[1:-1] != ord("$"))
    grams, place = np.unique(codes[inside], return_inverse=True)
    totals = np.zeros(len(grams), np.int64)
    np.add.at(totals, place, times[:-2][inside])
    low = (1 << 21) - 1
    return pd.DataFrame({
        "gram": pd.Series([chr(g >> 42) + chr(g >> 21 & low) + chr(g & low) for g in grams.tolist()], dtype="object"), "n": totals,
    })


def restore(word: str, model: LetterModel) -> str:
    """The likeliest reading of a lower-case word, or of several with single blanks between them.

    Numbers and unreadable words stay as they are.
    """
    core = word.rstrip(_EDGES + "!*").lstrip(_EDGES)
    if core.isalpha() and not _DOUBLE.search(core):
        return core
    if plain(core):
        # All readings agree again from the letter after a doubled one on, so each of these is decided by itself.
        marked = f"^{core}$"
        return _DOUBLE.sub(lambda pair: pair[1] if model.single[marked[pair.start() : pair.start() + 4]] else pair[0], core)
    if not any(map(str.isalpha, core)):
        return core
    # A run of four or more says no more than one of three.
    short = _LONG_RUN.sub(r"\1\1\1", core)
    # Each state is the last two letters read; a repeated letter may also be read as nothing.
    # Readings are chains of (earlier letters, letter), so that long words take no longer per letter.
    best: dict[str, tuple[float, tuple | None]] = {"^^": (0.0, None)}
    for at, char in enumerate(short):
        readings = [(char, 0.0)] if char.isalpha() else []
        readings += [(letter, DISGUISED) for letter in LOOKALIKES.get(char, "")]
        again = at > 0 and short[at - 1] == char
        if not readings and char != " ":
            if char in _EDGES + "-_":
                continue
            return core
        spelt = char == " " and short[max(0, at - 2) : at - 1] in ("", " ") and short[at + 2 : at + 3] in ("", " ")
        step: dict[str, tuple[float, tuple | None]] = {}
        for state, (score, read) in best.items():
            if char == " ":
                options = [("^^", score + model.log(state, "$"), (read, " ")), (state, score + (SPELT if spelt else SPACED), read)]
            else:
                options = [(state[1] + c, score + cost + model.log(state, c), (read, c)) for c, cost in readings]
            if again:
                run = short[max(0, at - 2) : at + 3]
                options.append((state, score + (REPEATED if char * 3 in run else DOUBLED), read))
            for key, value, chain in options:
                if key not in step or value > step[key][0]:
                    step[key] = (value, chain)
        best = step
    read, letters = max(((score + model.log(state, "$"), read) for state, (score, read) in best.items()), key=lambda x: x[0])[1], []
    while read:
        read, letter = read
        letters.append(letter)
    return "".join(reversed(letters))


class Reader:
    """Restored words of texts, each distinct word decoded once."""

    def __init__(self, counts: dict[str, int]):
        model = LetterModel(counts)
        self.words = Memo(lambda word: self.linked(restore(word, model)), 300_000)
        self.spans = Memo(lambda span: self.open(model, span), 100_000)
        self.joined = Memo(lambda end: Memo(lambda start: self.joins(model, end, start), 10_000), 100_000)

    def linked(self, word: str) -> tuple[str, Memo, str]:
        """A word, whether it is joined to the next by that one's first letters, and its own first letters."""
        return word, self.joined[("^" + word)[-2:] if word else ""], sys.intern(word[:2])

    @staticmethod
    def open(model: LetterModel, span: str) -> list[str]:
        """The words of a span; single letters throughout may also be one word."""
        words, pieces = restore(span, model).split(), span.split(" ")
        return [*words, restore("".join(pieces), model)] if len(pieces) > 3 and max(map(len, pieces)) == 1 else words

    @staticmethod
    def joins(model: LetterModel, end: str, start: str) -> bool:
        """Whether a blank between these letters is likelier inside a word than between two.

        Letters further away have the same probability either way.  Between single
        letters it depends on the blanks around, so the whole span is decoded.
        A lone digit goes on with what follows it, not with the word before.
        """
        if not end or not start:
            return False
        if end[0] == "^" and len(start) == 1:
            return True
        if not start[0].isalpha():
            return False
        first, second = (start + "$")[:2]
        inside = SPACED + model.log(end, first) + model.log(end[1] + first, second)
        return inside > model.log(end, "$") + model.log("^^", first) + model.log("^" + first, second)

    def read(self, text: str | None) -> set[str]:
        """The words of a text one by one, and those that appear when blanks inside words are left out."""
        tokens = (text or "").lower().split()
        single = list(map(self.words.__getitem__, tokens))
        found = {word for word, _, _ in single}
        inner = [i for i, ((_, joined, _), (_, _, first)) in enumerate(zip(single, single[1:])) if joined[first]]
        start = 0
        for k, i in enumerate(inner):
            if k + 1 == len(inner) or inner[k + 1] > i + 1:
                found.update(self.spans[" ".join(tokens[inner[start] : i + 2])])
                start = k + 1
        return found


def letter_counts(docs: DataFrame) -> dict[str, int]:
    """How often each letter follows two others in the words of all texts.

    Words are counted before the shuffle, and only three-grams that occur at
    least once in a million leave the cluster, so at most a million do.
    """

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update((text or "").lower().split())
            if len(seen) >= WORDS_AT_ONCE:
                yield three_grams(seen)
                seen.clear()
        yield three_grams(seen)

    counted = docs.select("text").mapInPandas(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    counts = stored(counted, "letters")
    all_grams = counts.agg(F.sum("n")).first()[0] or 0
    return {r["gram"]: r["n"] for r in counts.filter(F.col("n") >= all_grams / 1e6).collect()}


def learn_lexicon(labelled: DataFrame, letters: dict[str, int]) -> tuple[dict[str, float], float]:
    """Log odds of the words that mark toxic texts, and the log odds without any; from (text, toxic)."""

    def list_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = _reader(tuple(sorted(letters.items())))
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[int(toxic)].update(reader.read(text))
                seen[int(toxic)][""] += 1  # counts the texts
            yield pd.DataFrame(
                [(word, n, seen[1][word]) for word, n in (seen[0] + seen[1]).items()], columns=["word", "n", "toxic"]
            )

    counts = labelled.filter("toxic IN (0, 1)").select("text", "toxic").mapInPandas(
        list_words, "word string, n long, toxic long"
    ).groupBy("word").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).persist()
    whole = counts.filter("word = ''").first()
    if whole is None or not 0 < whole["toxic"]:
        return {}, -10.0
    share = whole["toxic"] / whole["n"]
    expected = F.col("n") * share
    weight = F.log((F.col("toxic") + 0.5) / (F.col("n") - F.col("toxic") + 0.5)) - math.log((share + 1e-9) / (1 - share + 1e-9))
    strong = (
        counts.withColumn("weight", weight).withColumn("z", (F.col("toxic") - expected) / F.sqrt(expected))
        .filter((F.col("word") != "") & (F.col("toxic") >= MIN_TEXTS) & (F.col("z") >= MIN_DEVIATIONS) & (F.col("weight") >= math.log(MIN_ODDS)))
        .orderBy(F.desc("z"), "word").limit(LEXICON).collect()
    )
    counts.unpersist()
    return {r["word"]: r["weight"] for r in strong}, math.log((share + 1e-9) / (1 - share + 1e-9))


@functools.lru_cache(maxsize=2)
def _reader(letters: tuple[tuple[str, int], ...]) -> Reader:
    return Reader(dict(letters))


def toxicity(text: Column, letters: dict[str, int], lexicon: dict[str, float], base: float) -> Column:
    """Probability that a text is toxic; without marking words, as for null and empty texts, the base rate."""
    known = tuple(sorted(letters.items()))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = _reader(known)
        for batch in batches:
            odds = [base + sum(lexicon[w] for w in sorted(reader.read(text) & lexicon.keys())) for text in batch]
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -30, 30))), dtype="float64")

    return score(text)


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ones."""
    docs = documents(spark, source_dir)
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", "toxic")
    apart = held_out(5, HELD_OUT)
    letters = letter_counts(docs)
    # So few ids are broadcast safely, and the texts stay where they are.
    chosen = labels.filter(~apart & F.col("toxic").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS)
    lexicon, base = learn_lexicon(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), letters)
    scored = docs.select("doc_id", apart.alias("held_out"), toxicity(F.col("text"), letters, lexicon, base).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
