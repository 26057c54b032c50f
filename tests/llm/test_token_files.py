import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from rollcall.llm.repair import Packed, pack
from rollcall.llm.token_files import Encoder, read_tokens, write_tokens

import pyarrow as pa

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made-up texts with what could part or join words in unusual ways.
TEXTS = [
    None, "", " ", "The cat's DON'T'VE, 'tis. 12,345.6!", "a b c\x0bd\x1ce", "ΟΔΟΣ ΣΑΣ. İI İ, ŉ", "é. ́x ́, É»,. «a»", "x<|endoftext|>y <|startoftext|>, z",
    "naïve… café*** &&& a&&& 五、六。 ½, ²!", "# the # the", "\n".join(["word, and more."] * 3000), "𝒳𝒴, 𝒳. ٣,", "a" * 300,
]


def test_words_give_the_ids_of_whole_texts():
    whole = Tokenizer.from_file(VOCABULARY)
    encoder = Encoder(VOCABULARY)
    assert encoder.by_word and encoder.plain
    texts = [t or "" for t in TEXTS]
    for _ in range(2):
        ids, counts = encoder.encode(pa.array(["left out", *texts]).slice(1))
        ends = np.cumsum(counts)
        for t, n, e in zip(texts, counts, ends, strict=True):
            assert ids[e - n:e].tolist() == whole.encode(t, add_special_tokens=False).ids, t


def test_rare_words_do_not_pile_up():
    whole, encoder = Tokenizer.from_file(VOCABULARY), Encoder(VOCABULARY)
    letters = str.maketrans("0123456789", "abcdefghij")
    for part in range(14):
        # Made-up words, each in one text only, and some that are in all.
        text = " ".join(["the cat's,", *(str(i).translate(letters) for i in range(part * 50_000, (part + 1) * 50_000))])
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids
        assert len(encoder.known) <= 560_000


def test_other_vocabularies_get_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = Encoder(path)
    ids, counts = encoder.encode(pa.array(["A b ", ""]))
    assert not encoder.by_word and counts.tolist() == [len(ids), 0]
    assert ids.tolist() == Tokenizer.from_file(path).encode("A b ", add_special_tokens=False).ids


def test_packed_ids_and_ranges():
    r = np.random.default_rng(5)
    for ids in (np.empty(0, int), np.array([7]), np.full(3001, 4), r.integers(0, 70_000, 500), np.tile(r.integers(0, 9, 40), 200), r.zipf(1.3, 60_000) % 49_000):
        data = pack(ids)
        packed = Packed(data)
        assert (packed.read() == ids).all() and packed.n_ids == len(ids)
        for a in range(0, len(ids), max(len(ids) // 17, 1)):
            assert (packed.read(a, a + 23) == ids[a:a + 23]).all()
    assert len(pack(np.tile(r.integers(0, 49_000, 400), 200))) < 20_000


def test_write_and_read_back(spark, scratch):
    rows = [(i * 7 % 13, t, -i) for i, t in enumerate(TEXTS)] + [(50, "same", 0), (50, "same", 0), (50, "other", 0)]
    write_tokens(spark.createDataFrame(rows, "doc_id long, text string, start int"), f"{scratch}/ids", VOCABULARY, 2)
    whole, at = Tokenizer.from_file(VOCABULARY), 0
    out = sorted(read_tokens(spark, f"{scratch}/ids").collect(), key=lambda r: r.start)
    for (i, text, _), r in zip(sorted(rows, key=lambda r: (r[0], r[1] or "")), out, strict=True):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert (r.doc_id, r.start, r.n_tokens, r.ids, r.ids_crc32) == (i, at, len(ids) // 4, ids, zlib.crc32(ids))
        at += r.n_tokens


def test_empty_table(spark, scratch):
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/ids", VOCABULARY, 2)
    assert read_tokens(spark, f"{scratch}/ids").collect() == []
