"""Token ids and their coding, without Spark."""

import os
from types import MappingProxyType
import random

import numpy as np
import pytest

from eventide.llm import token_files
from tokenizers import Tokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
# Made up for the test: marks, special tokens, combining characters and odd white space.
TEXTS = ["", "   ", "Plain words, and more.", "a<|endoftext|>b", "<|ENDOFTEXT|> X.", "don't DON'T it's.,", "é. É.. €, 5. 5,5 x!?y ##a# ’s",
         "́a b́.", "İİ. ß ſ K", "a b. c", "x\x00y \x1c z", "the,the the, THE the###", "word " * 3000]


def test_word_pieces_give_the_ids_of_whole_texts(monkeypatch):
    monkeypatch.setattr(token_files, "CACHED_WORDS", 3)
    tokenizer = Tokenizer.from_file(PATH)
    words = token_files.WordTokenizer(PATH, 2)
    for _ in range(2):
        for text, packed in zip(TEXTS, words.encode([t.encode() for t in TEXTS]), strict=True):
            assert token_files.unpack(packed).tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [2]


@pytest.mark.parametrize("n", [1, 2, 4095, 4097, 30_000])
def test_block_round_trip_and_damage(n):
    ids = (np.random.default_rng(n).pareto(1.0, n) * 3).astype(np.int64) % 49_000
    seen, counts = np.unique(ids, return_counts=True)
    table = token_files.FrequencyTable(dict(zip(seen.tolist(), counts.tolist(), strict=True)))
    block = token_files.encode_block([n], ids, table, table.encoder())
    lengths, back = token_files.decode_block(block, table, table.decoder())
    assert lengths.tolist() == [n] and (back == ids).all()
    damaged = bytearray(block)
    damaged[-1] ^= 1
    with pytest.raises(ValueError):
        token_files.decode_block(bytes(damaged), table, table.decoder())


def test_random_texts_get_the_ids_of_the_library():
    rng = random.Random(4)
    letters = ["a", "B", "é", "İ", "ß", "日", "´", "́", "5", " ", "  ", "\n", *"%.,:!?#$&*|'-", "<|endoftext|>"]
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 25))) for _ in range(8000)]
    plain = Tokenizer.from_file(PATH).encode_batch(texts, add_special_tokens=False)
    for text, ids, packed in zip(texts, plain, token_files.WordTokenizer(PATH, 2).encode([t.encode() for t in texts]), strict=True):
        assert token_files.unpack(packed).tolist() == ids.ids + [2], text


def test_new_words_are_encoded_in_small_groups(monkeypatch):
    words = token_files.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER), token_files.END_ID)
    plain, sizes = words._learn, []
    monkeypatch.setattr(words, "_learn", lambda pieces: sizes.append(len(pieces)) or plain(pieces))
    text = " ".join(f"w{i}" for i in range(25_000))
    ids = token_files.unpack(next(words.encode([text.encode()]))).tolist()
    assert ids == [*words.tokenizer.encode(text, add_special_tokens=False).ids, token_files.END_ID]
    assert len(sizes) == 3 and max(sizes) <= 10_000


def test_a_full_cache_is_only_read(monkeypatch):
    monkeypatch.setattr(token_files, "CACHED_WORDS", 2)
    words = token_files.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER), token_files.END_ID)
    list(words.encode([b"one two three four"]))
    words.known = MappingProxyType(words.known)
    text = "One, five. \u200b \x01 one SIX!? <|x y"
    packed, = words.encode([text.encode()])
    assert token_files.unpack(packed).tolist() == [*words.tokenizer.encode(text, add_special_tokens=False).ids, token_files.END_ID]
