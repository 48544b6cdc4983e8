"""What the corpus reports return, digests included, against plain versions on odd rows."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from creditlake.llm import bpe, packing, prefix_hash, repeats, simhash, toxicity

PASSAGE = " ".join(f"word{i}" for i in range(70))
TEXTS = {
    1: "Plain words, and more.  Twice\tthe blanks\n", 2: None, 3: "", 4: " \n\t ", 5: PASSAGE, 6: f"before {PASSAGE} after",
    7: f"{PASSAGE[:300]} x", 8: "ends in a blank and a line separator  ", 9: "next line \u0085", 10: "Ünïcode 😀 语言 \x00 İ",
    11: "a", 12: "Plain words, and more.  Twice\tthe blanks\n", 13: "<|endoftext|> it's we'll 123 4567", 14: "aaaaaaaa", 15: f"{PASSAGE}  ",
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, "x") for i, text in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, n_words string").write.parquet(f"{folder}/documents.parquet")
    return folder


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _library(name):
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    found.no_truncation()
    found.no_padding()
    return found


def test_packed_pieces_carry_the_checksums_of_the_librarys_ids(spark, corpus):
    library = _library("byte_bpe_50k.json")
    ids = {i: np.array(library.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for i, t in TEXTS.items()}
    found = packing.packed_sequences(spark, corpus).collect()
    assert {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found} == {(i, 0, 0, len(x), zlib.crc32(x.tobytes())) for i, x in ids.items()}
    assert len({r.sequence_id for r in found}) == -(-sum(map(len, ids.values())) // 1024)


def test_very_long_blanks_and_words_are_encoded(spark):
    library, spec = _library("byte_bpe_50k.json"), packing.read_vocabulary("byte_bpe_50k.json")
    blanks = "a" + " " * 1_100_000 + "b"
    assert packing.token_ids(blanks, spec).tolist() == library.encode(blanks, add_special_tokens=False).ids
    word = "中文字" * 20_000
    ids = bpe.encoder(packing.read_vocabulary("word_bpe_49k.json")).encode(word)
    assert ids.tolist() == _library("word_bpe_49k.json").encode(word, add_special_tokens=False).ids


def test_codec_digests_equal_the_librarys(spark, corpus):
    library = _library("word_bpe_49k.json")
    for row in bpe.encoded_documents(spark, corpus).collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), _sha(" ".join(map(str, ids))), _sha(decoded))


def test_simhash_fingerprints_match_their_definition(spark, corpus):
    for row in simhash.simhash_components(spark, corpus).collect():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), TEXTS[row.doc_id] or "")
        tokens = re.findall(r"[^\x20\x09-\x0D]+", lower)
        shingles = [tokens[i:i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
        hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), seed=42) for s in shingles]
        bits = sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
        assert row.fingerprint == f"{bits:016x}"


def test_kept_words_have_the_right_digest(spark, corpus):
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in TEXTS.items()}
    for row in repeats.documents_without_repeats(spark, corpus).collect():
        own, gone = tokens[row.doc_id], set()
        earlier = {tuple(t[k:k + 50]) for i, t in tokens.items() if i < row.doc_id for k in range(len(t) - 49)}
        for k in range(len(own) - 49):
            if tuple(own[k:k + 50]) in earlier:
                gone.update(range(k, k + 50))
        kept = [word for k, word in enumerate(own) if k not in gone]
        assert (row.n_words, row.n_removed, row.kept_sha256) == (len(own), len(gone), _sha(" ".join(kept))), row.doc_id


@pytest.mark.parametrize("texts, partitions", [([], 8), ([], 1), (["one"], 8), (["aaaaaaaa", ""], 1), (["ab" * 9, "ab" * 4, "b"], 1)])
def test_only_equal_texts_are_fully_alike(spark, texts, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        found = {row.doc_id: row for row in prefix_hash.fingerprint_documents(docs).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        following, half = texts[i - 1], len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert found[i].edited_sha256 == _sha(edited)
        assert (found[i].near_edited == 1.0) == (edited == text)


def test_toxic_documents_are_found_among_held_out_ones(spark, data_root):
    source = os.path.join(data_root, "sf0.1")  # Smaller tables have too few toxic texts to learn from.
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{source}/labels.parquet").collect()}
    found = toxicity.toxic_documents(spark, source).collect()
    assert len(found) == spark.read.parquet(f"{source}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= 0.5) and 0 <= r.score <= 1 for r in found)
    share = {kind: np.mean([r.predicted for r in found if r.held_out and labels.get(r.doc_id) == kind]) for kind in (0, 1)}
    assert share[1] > 0.85 and share[0] < 0.05
