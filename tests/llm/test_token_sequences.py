import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from keelson.llm.balanced_packing import balance_window, cost, pack_balanced
from keelson.llm.packing import best_fit_decreasing, pack_documents, pack_window, pieces_of
from keelson.llm.vocabulary import default_file
from keelson.llm.word_table import decode_documents, encode_documents

# Made-up texts with white space, markers and characters that are easy to split wrongly.
ODD_TEXTS = [None, "", " ", "\n\n  a", "it's  'street' ''ll", "x <|endoftext|> y <|endof", "é中文٣½ 12　\u0085b",
             "😀!" * 100_000, "<|endoftext|><|endoftext|>  \n", " " * 1_200_000 + "x",
             "a‍👩\U00031350's", "word " * 3000, "a" * 5000]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "x") for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", "x"), (1, "again", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, sequence_id string")


def library_ids(text):
    return Tokenizer.from_file(default_file()).encode(text or "", add_special_tokens=False).ids


def test_words_encode_like_the_library_and_decode_to_the_text(documents):
    got = decode_documents(encode_documents(documents)).collect()
    expected = [(r["doc_id"], library_ids(r["text"]), r["text"] or "") for r in documents.collect()]
    assert sorted(((r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist(), r["text"]) for r in got), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("pack", [pack_documents, pack_balanced])
def test_every_id_lies_in_one_piece(documents, pack):
    sequences = pack(documents, capacity=64)
    pieces = pieces_of(sequences).collect()
    known = {r["doc_id"]: library_ids(r["text"]) + [0] for r in documents.where("doc_id != 1").collect()}
    for doc_id, ids in known.items():
        at = 0
        for piece in sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["start"]):
            part = np.array(ids[at:at + piece["length"]], "<u4")
            assert (piece["start"], piece["doc_tokens"], piece["ids_crc32"]) == (at, len(ids), zlib.crc32(part.tobytes()))
            at += piece["length"]
        assert at == len(ids)
    used, size = {}, {r["sequence_id"]: r["n_ids"] for r in sequences.collect()}
    for piece in sorted(pieces, key=lambda p: p["offset"]):
        assert piece["offset"] == used.get(piece["sequence_id"], 0)
        used[piece["sequence_id"]] = piece["offset"] + piece["length"]
    assert used == size and max(size.values()) <= 64


@pytest.mark.parametrize("pack", [pack_documents, pack_balanced])
def test_positions_start_again_with_each_piece(documents, pack):
    for row in pack(documents.where("length(text) < 100000"), capacity=64).collect():
        lengths = np.diff(row["cu_seqlens"])
        ids, positions = (np.frombuffer(row[name], "<u4") for name in ("input_ids", "position_ids"))
        assert row["cu_seqlens"][0] == 0 and lengths.min() > 0 and lengths.sum() == row["n_ids"]
        assert len(ids) == len(positions) == (row["n_ids"] if row["n_ids"].bit_count() == 1 else 64)
        assert positions[:row["n_ids"]].tolist() == [i for length in lengths for i in range(length)]
        assert not positions[row["n_ids"]:].any() and not ids[row["n_ids"]:].any()


def test_best_fit_takes_the_fullest_sequence_with_room():
    lengths = np.random.default_rng(1).integers(1, 33, 500)
    expected, free = [], []
    for piece in np.argsort(-lengths, kind="stable"):
        fits = [f for f in free if f >= lengths[piece]]
        if fits:
            free.remove(min(fits))
        free.append((min(fits) if fits else 32) - lengths[piece])
    packed = best_fit_decreasing(lengths, 32)
    assert sorted(32 - lengths[s].sum() for s in packed) == sorted(free)


def brute_balance(lengths, capacity):
    """The longest piece that waits goes to the cheapest sequence with room, and what does not fit waits again."""
    waiting = [(min(capacity, n - start), document, start) for document, n in enumerate(lengths) for start in range(0, n, capacity)]
    sequences = [[] for _ in range(-(-sum(lengths) // capacity))]
    while waiting:
        piece = length, document, start = min(waiting, key=lambda p: (-p[0], p[1], p[2]))
        waiting.remove(piece)
        free = [capacity - sum(n for _, _, n in s) for s in sequences]
        chosen = min((i for i in range(len(sequences)) if free[i]), key=lambda i: (sum(cost(n) for _, _, n in sequences[i]), i))
        taken = min(length, free[chosen])
        sequences[chosen].append((document, start, taken))
        if taken < length:
            waiting.append((length - taken, document, start + taken))
    return sequences


@pytest.mark.parametrize("longest", [1, 20, 64, 300])
def test_balancing_equals_a_plain_search(longest):
    lengths = np.random.default_rng(longest).integers(1, longest + 1, 120).tolist()
    assert balance_window([np.zeros(n, "<u4") for n in lengths], 64) == brute_balance(lengths, 64)


def test_balanced_sequences_cost_about_the_same():
    documents = [np.zeros(n, "<u4") for n in np.random.default_rng(1).integers(1, 900, 800)]

    def spread(sequences):
        costs = [sum(cost(length) for _, _, length in s) for s in sequences]
        return np.std(costs[:-1]) / np.mean(costs)

    balanced, fitted = balance_window(documents, 1024), pack_window(documents, 1024)
    assert len(balanced) == len(fitted) == -(-sum(map(len, documents)) // 1024)
    assert spread(balanced) < spread(fitted)
