import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from keelson.llm import token_counts
from keelson.llm.token_counts import TokenCounter, count_tokens
from keelson.llm.vocabulary import default_file, load_vocabulary

# Made-up texts of parts that are easy to split wrongly.
PARTS = ["'s", "'ll", "'re", "'", "''", "street", "l", "s", " ", "  ", "\n", "　", "\x85", "\x1c", "12", "½", "é", "中文", "😀",
         "!", "?!", "<|endoftext|>", "<|endof", "text|>", "Aaaa", "́", "'ſ", " "]


def library():
    return Tokenizer.from_file(default_file())


def counted(texts):
    data = [t.encode() for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(d) for d in data])])
    return TokenCounter(default_file()).count(np.frombuffer(b"".join(data), np.uint8), offsets).tolist()


@pytest.mark.parametrize("block", [1, 7, 1 << 22])
def test_counts_equal_the_library(monkeypatch, block):
    monkeypatch.setattr(token_counts, "BLOCK", block)
    draw = random.Random(1)
    texts = ["", "<|endof", "text|>", "a" * 3000, "😀!" * 500, "", *("".join(draw.choices(PARTS, k=draw.randrange(30))) for _ in range(800)), ""]
    expected = [len(e.ids) for e in library().encode_batch(texts, add_special_tokens=False)]
    assert counted(texts) == expected


def test_rows_keep_their_ids_and_odd_texts_have_counts(spark):
    texts = {1: None, 2: "", 3: "two words", 4: "\n" * 2_000_000, 5: "😀!" * 100_000, 6: "word " * 300_000}
    rows = [(i, t, "x") for i, t in texts.items()] + [(None, "two words", "x"), (3, "two words", "x")]
    got = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")).collect()
    expected = [(i, len((t or "").encode()), len(library().encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_an_empty_table_has_no_counts(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("text", ["a" + "\n" * 1_200_000 + "b", " " * 1_200_000, "x" + " " * 1_200_000 + "<|endoftext|> y"])
def test_long_white_space_has_the_ids_of_the_library(text):
    assert load_vocabulary(default_file()).ids(text).tolist() == library().encode(text, add_special_tokens=False).ids
