import re
import time

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from loanscope.llm import tokens, words
from loanscope.llm.tokens import TextEncoder
from loanscope.llm.words import byte_values, shingles, word_hashes

ODD_TEXTS = [None, "", " ", "a  b", "a \n b", " x", " \n\n  a ", "it's  we'll'd 12  ", "A b\t c\rd", "x <|endoftext|> y", "é  É z", "a" * 5000]


def test_words_get_equal_hashes_only_when_equal():
    seen = {}
    for text, hashes in zip(ODD_TEXTS, word_hashes(pa.array(ODD_TEXTS), byte_values())):
        expected = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert len(expected) == len(hashes)
        for word, found in zip(expected, hashes.tolist()):
            folded = re.sub("[A-Z]", lambda m: m[0].lower(), word)
            assert seen.setdefault(folded, found) == found
    assert len(set(seen.values())) == len(seen)


def test_long_texts_are_hashed_in_steps(monkeypatch):
    texts = ["x" * 90 + " y  " + "z" * 30, "one two three four " * 9, " " * 70, "é" * 50 + " end ", "short"]
    whole = [h.tolist() for h in word_hashes(pa.array(texts), byte_values())]
    for size in (1, 7, 30, 90, 91):
        monkeypatch.setattr(words, "CHUNK_BYTES", size)
        assert [h.tolist() for h in word_hashes(pa.array(texts), byte_values())] == whole


def test_short_texts_are_one_shingle():
    one, two = np.array([1], np.uint64), np.array([1, 2, 1, 2, 1], np.uint64)
    assert [len(shingles(w, 4)) for w in (one[:0], one, two[:4], two)] == [0, 1, 1, 2]
    assert len(shingles(two, 2)) == 2


def test_pieces_give_the_ids_of_whole_texts(tokenizer):
    whole = Tokenizer.from_file(tokenizer)
    whole.encode_special_tokens = True
    for ids, text in zip(TextEncoder(tokenizer).encode(ODD_TEXTS), ODD_TEXTS):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_batches_of_any_size_give_the_same_ids(tokenizer, monkeypatch):
    texts = [*ODD_TEXTS, "one two, three.\nFour", "one  two\xa0 three", "", "two"]
    whole = list(TextEncoder(tokenizer).encode(texts))
    assert list(TextEncoder(tokenizer).encode([])) == []
    for size in (1, 10, 30):
        monkeypatch.setattr(tokens, "BATCH_CHARS", size)
        assert list(TextEncoder(tokenizer).encode(texts)) == whole


def test_words_stay_known_whatever_punctuation_follows(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 50)
    monkeypatch.setattr(tokens, "BATCH_CHARS", 1)
    encoder, encoded = TextEncoder(tokenizer), []
    model = encoder._model

    class CountingModel:
        def tokenize(self, symbols):
            encoded.append(symbols)
            return model.tokenize(symbols)

    encoder._model = CountingModel()
    known = ["word" + letter for letter in "abcdefghijklmnopqrst"]
    texts = [" ".join(["-", *[word + end * times for word in known]]) for end in "!?.," for times in (1, 2, 3)]
    whole = Tokenizer.from_file(tokenizer)
    for ids, text in zip(encoder.encode(texts), texts):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
    assert len(encoded) == len(known)


def test_encoders_are_kept_between_tasks_and_given_back_when_idle(tokenizer, monkeypatch):
    with tokens.text_encoder(tokenizer) as first:
        pass
    monkeypatch.setattr(tokens, "IDLE_SECONDS", 0.1)
    with tokens.text_encoder(tokenizer) as second:
        time.sleep(0.3)
        with tokens.text_encoder(tokenizer) as third:
            assert first is second is third
    time.sleep(0.5)
    with tokens.text_encoder(tokenizer) as fresh:
        assert fresh is not first
