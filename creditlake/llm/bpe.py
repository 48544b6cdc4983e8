"""Byte-pair encoding and decoding by a tokenization automaton.

The merges are compiled into a deterministic automaton whose arcs are labelled
with tokens and whose paths are exactly the token sequences that applying the
merges in order would leave.  It starts as one state with an arc for every
letter and takes one gadget per merge (u, v):

* after u, the arc v goes, because the two would have been merged;
* wherever u could be read, the new token uv can, and leads where v led.

A word is encoded by the one path that spells it, and decoded by emitting the
labels of its arcs.
"""

from __future__ import annotations

import functools
import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creditlake.llm.packing import read_vocabulary
from creditlake.llm.shared import Memo, byte_letters, documents


class MergeAutomaton:
    """The automaton's gadgets, and the arcs that follow from them.

    The state after a token is named by that token.  A merged token's state
    starts as a copy of its right part's, as it was before the merge.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str):
        self.ids, self.word_end, self.steps = vocabulary, word_end, len(merges)
        self.longest = max(map(len, vocabulary))
        self.made, self.parts = dict.fromkeys(vocabulary.values(), -1), {}
        self.removed: dict[tuple[int, int], int] = {}
        for step, (u, v) in enumerate(merges):
            first, second, new = vocabulary[u], vocabulary[v], vocabulary[u + v]
            self.removed[first, second] = self.made[new] = step
            self.parts[new] = first, second
        self.arcs = Memo(self._has_arc, 500_000)

    def _has_arc(self, arc: tuple[int, int]) -> bool:
        state, token = arc
        before = self.steps
        while True:
            made = self.made[token]
            # Was the arc removed after the token was made, here or in a state that this one was copied from?
            while True:
                if self.removed.get((state, token), before) < before:
                    return False
                if self.made[state] <= made:
                    break
                before, state = self.made[state], self.parts[state][1]
            if made < 0:
                return True
            # A merged token could be read where its left part could, just after that merge.
            before, token = made + 1, self.parts[token][0]

    def encode(self, word: str) -> list[int]:
        """The labels of the only path that spells ``word``, a string of byte letters."""
        n, whole, ids, arcs = len(word), word + self.word_end, self.ids, self.arcs
        path: list[tuple[int, int]] = []
        at, end, last = 0, min(n, self.longest), None
        while at < n:
            while end > at:
                token = ids.get(whole[at:] if end == n else word[at:end])
                if token is not None and (last is None or arcs[last, token]):
                    break
                end -= 1
            if end > at:
                path.append((at, token))
                last, at, end = token, end, min(n, end + self.longest)
            elif path:
                # No arc leads on from here: try a shorter token for the last one.
                end = at - 1
                at, _ = path.pop()
                last = path[-1][1] if path else None
            else:
                raise ValueError(f"no path spells {word!r}")
        return [token for _, token in path]


class Encoder:
    """Text to token ids for a BPE vocabulary with word ends, given as JSON."""

    def __init__(self, spec: str):
        model = json.loads(spec)
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["model"]["merges"]]
        self.automaton = MergeAutomaton(model["model"]["vocab"], merges, model["model"]["end_of_word_suffix"])
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split
        splitter = Tokenizer.from_str(spec)
        self.normalize, self.presplit = splitter.normalizer.normalize_str, splitter.pre_tokenizer.pre_tokenize_str
        self.find_words = regex.compile(model["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.chunks = Memo(self._chunk, 500_000)

    def _words(self, part: str) -> list[str]:
        """Lower-case words as byte letters."""
        if part.isprintable() and max(part) < "\u0250":
            # Latin letters need no normal form; the vocabulary's own pattern splits them.
            found = self.find_words(part.lower())
            return found if part.isascii() else [w.encode().decode("latin-1").translate(self.letters) for w in found]
        return [word for word, _ in self.presplit(self.normalize(part))]

    def _chunk(self, chunk: str) -> bytes:
        ids: list[int] = []
        for part in self.split_special(chunk) if "<|" in chunk else [chunk]:
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                for word in self._words(part):
                    ids += self.automaton.encode(word)
        return array("i", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        # Words never span white space, so each run between blanks is encoded alone, and once.
        chunks = text.replace("\n", " ").split(" ")
        return np.frombuffer(b"".join(map(self.chunks.__getitem__, chunks)), np.int32)


@functools.lru_cache(maxsize=2)
def encoder(spec: str) -> Encoder:
    return Encoder(spec)


@functools.lru_cache(maxsize=2)
def labels(spec: str) -> dict[int, str]:
    """The label that each token id stands for."""
    model = json.loads(spec)
    return {i: token for token, i in model["model"]["vocab"].items()} | {t["id"]: t["content"] for t in model["added_tokens"]}


def encode_and_decode(texts: DataFrame, spec: str) -> DataFrame:
    """(doc_id, ids, decoded) for (doc_id, text): token ids, and the text that they stand for.

    Decoding emits the ids' labels, a blank between any two.  A null text is an
    empty one and has no ids.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, label = encoder(spec).encode, labels(spec).__getitem__
        for batch in batches:
            # Ids and decoded text take several times the room of the text, so they leave in small parts.
            for start in range(0, len(batch), 200):
                part = batch.iloc[start : start + 200]
                ids = [encode(text or "") for text in part["text"]]
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].to_numpy(), "ids": ids, "decoded": [" ".join(map(label, row.tolist())) for row in ids],
                })

    return texts.select("doc_id", "text").mapInPandas(run, "doc_id long, ids array<int>, decoded string")


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    coded = encode_and_decode(documents(spark, source_dir), read_vocabulary("word_bpe_49k.json"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
