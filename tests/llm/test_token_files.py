import os
import zlib

import numpy as np
import pytest

from sparkprep.llm.token_files import Block, bits_for, encoded_block, read_token_files, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("at_once", [1 << 20, 16])
@pytest.mark.parametrize("vocabulary", [1, 2, 3, 256, 257, 20000, 49408, 65536, 65537, 2**31])
def test_blocks_round_trip_at_every_width(monkeypatch, vocabulary, at_once):
    monkeypatch.setattr("sparkprep.llm.token_files.IDS_AT_ONCE", at_once)
    rng = np.random.default_rng(vocabulary)
    documents = [rng.integers(0, vocabulary, n).astype(np.uint32) for n in (0, 1, 7, 8, 100, 0, 33)]
    data = encoded_block(documents, bits_for(vocabulary))
    block = Block(data)
    assert len(block) == len(documents)
    for n in (6, 0, 3, 1, 5, 2, 4):
        assert np.array_equal(block.document(n), documents[n])
        assert block.crc32(n) == zlib.crc32(documents[n].astype("<u4").tobytes())
    assert len(data) <= 12 + 8 * (len(documents) + 1) + sum(map(len, documents)) * bits_for(vocabulary) / 8 + 1


def test_other_bytes_are_refused():
    with pytest.raises(ValueError):
        Block(b"PAR1" + bytes(20))


def test_words_are_encoded_as_in_whole_texts(monkeypatch):
    from sparkprep.llm import token_files
    known = token_files.Encoder(TOKENIZER)
    rng = np.random.default_rng(6)
    letters = ["a", "s", "T", "re", "ll", "'", "'", ",", '"', "(", "-", "9", "É", "e\u0301", "ß", "漢", "<|endoftext|>", "<|", "|>", "_", "Word", "\u0301", "İ", "Σ"]
    texts = [" ".join("".join(rng.choice(letters, rng.integers(1, 7))) for _ in range(40)) for _ in range(300)]
    texts += ["'sam \"'sam don't, it's' 'tis ('re) rock'n'roll' '' ' a' 'a' s's"]
    for most in (1_000_000, 10):
        monkeypatch.setattr(token_files, "MOST_KNOWN_WORDS", most)
        for start in range(0, len(texts), 50):
            found = known.encode([t.encode() for t in texts[start:start + 50]], 2)
            expected = [known.tokenizer.encode(t, add_special_tokens=False).ids + [2] for t in texts[start:start + 50]]
            assert [f.tolist() for f in found] == expected


def test_a_repeated_word_is_looked_up_once():
    from sparkprep.llm import token_files

    class Counted(dict):
        lookups = 0

        def __getitem__(self, word):
            self.lookups += 1
            return super().__getitem__(word)

    known = token_files.Encoder(TOKENIZER)
    known.words = Counted(known.words)
    texts = ["two words " * 500, "", " words\ttwo\n"]
    expected = [known.tokenizer.encode(t, add_special_tokens=False).ids + [2] for t in texts]
    assert [f.tolist() for f in known.encode([t.encode() for t in texts], 2)] == expected
    assert known.words.lookups <= 10


def test_files_hold_what_the_tokenizer_gives(spark, scratch):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = ["Some words, and more.", None, "", "it's 1999!", "É é ß 漢字", "a b\x1cc　d", "<|endoftext|> <|end of", "word " * 20000,
             "x" * 3000, "don't 's 're"] * 3
    rows = [(i * 7 % 30, t, 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long").repartition(4)
    write_token_files(docs, scratch + "/files", TOKENIZER)
    found = {r.doc_id: r for r in read_token_files(spark, scratch + "/files").collect()}
    start = 0
    for i, text, _ in sorted(rows):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert tuple(found[i]) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    write_token_files(docs.limit(0), scratch + "/none", TOKENIZER)
    assert read_token_files(spark, scratch + "/none").count() == 0
