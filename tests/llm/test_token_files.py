import zlib

import numpy as np
from tokenizers import Tokenizer

from loanscope.llm import tokens
from loanscope.llm.storage import shared_folder
from loanscope.llm.token_files import open_part, read_documents, write_token_files


def test_files_hold_all_ids_in_order(spark, make_docs, tokenizer):
    texts = ["a b", None, "", "words " * 3000, "é  x"] * 8
    folder, whole = shared_folder(spark, "token-test"), Tokenizer.from_file(tokenizer)
    manifest = write_token_files(make_docs(texts).orderBy("text"), folder, tokenizer)
    found, start = read_documents(spark, folder).orderBy("doc_id").collect(), 0
    stream = np.concatenate([open_part(folder, p["part"], manifest["id_bytes"])[0] for p in manifest["parts"]])
    assert len(found) == len(texts)
    for row, text in zip(found, texts):
        ids = np.array([*whole.encode(text or "").ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        assert (stream[start : start + len(ids)] == ids).all()
        start += len(ids)
    assert len(stream) == manifest["ids"] == start


def test_no_documents(spark, make_docs, tokenizer):
    folder = shared_folder(spark, "token-test")
    write_token_files(make_docs([]), folder, tokenizer)
    assert read_documents(spark, folder).count() == 0


def test_encoder_forgets_words_when_its_caller_stops_at_the_last_text(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 100)
    encoder, plain = tokens.TextEncoder(tokenizer), Tokenizer.from_file(tokenizer)
    letters = "abcdefghij"
    for i in range(20):
        text = "first " + " ".join(letters[i % 10] + a + b + letters[i // 10] for a in letters for b in letters[:5])
        for _, ids in zip([i], encoder.encode([text])):
            assert np.frombuffer(ids, np.uint32).tolist() == plain.encode(text, add_special_tokens=False).ids
        assert len(encoder._known) <= 150
