import hashlib
import random
import re

import numpy as np

from keelson.llm import chat_format, fingerprints, near_duplicates, secrets, toxicity
from keelson.llm.components import connected_components


def test_conversations_read_back_exactly(spark):
    # Made-up turns of pieces that could be mistaken for the template's markers.
    rng = random.Random(3)
    parts = ["<", "|", "\\", "<|", "im_start|>", "<|im_end|>", "%", "%0A", "\n", "é", "😀"]
    made = lambda: "".join(rng.choice(parts) for _ in range(rng.randint(0, 9)))
    rows = [(i // 3, i % 3, rng.choice(["assistant", "user", made(), None]), rng.choice([None, made(), made()])) for i in range(600)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: tuple(r)[1:5] for r in chat_format.write_and_digest(spark, turns).collect()}
    for conversation in range(200):
        own = [(role or "", text or "") for c, _, role, text in rows if c == conversation]
        trained = "".join(text for role, text in own if role == "assistant")
        assert got[conversation] == (
            3, hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest(),
            len(trained), hashlib.sha256(trained.encode()).hexdigest())


def brute_winnow(text):
    hashes = fingerprints.gram_hashes(np.array([ord(c) for c in text], dtype=np.uint32)).tolist()
    width, kept = min(fingerprints.WINDOW, len(hashes)), []
    for start in range(len(hashes) - width + 1):
        window = hashes[start:start + width]
        place = max(i for i, h in enumerate(window) if h == min(window)) + start
        if not kept or kept[-1][1] != place:
            kept.append((min(window), place))
    return kept


def test_winnowing_keeps_the_rightmost_minimum_of_each_window(monkeypatch):
    rng = random.Random(2)
    for block in (1 << 20, 64):
        monkeypatch.setattr(fingerprints, "_BLOCK", block)
        for n in (1, 15, 16, 46, 47, 48, 110, 111, 500):
            text = "".join(rng.choice("ab") for _ in range(n))
            hashes, places = fingerprints.winnow(text)
            assert list(zip(hashes.tolist(), places.tolist())) == brute_winnow(text)


def test_a_long_shared_passage_shares_a_hash():
    rng = random.Random(4)
    made = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    for _ in range(50):
        passage = made(fingerprints.GUARANTEE)
        a, b = made(300) + passage + made(90), made(77) + passage + made(200)
        assert set(fingerprints.winnow(a)[0].tolist()) & set(fingerprints.winnow(b)[0].tolist())


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 200)] + [(300, 300), (None, 5)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == {**{i: 0 for i in range(51)}, **{i: 100 for i in range(100, 200)}}


def brute_groups(rows, n_words):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[j:j + n_words]) for j in range(max(1, len(words) - n_words + 1))} if words else set()
    links = [(a, b) for a, x in sets.items() for b, y in sets.items() if a > b and x and 100 * len(x & y) >= 80 * len(x | y)]
    group, before = {i: i for i in sets}, None
    while group != before:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 8)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 500)
    rng = random.Random(5)
    base = [f"w{rng.randrange(500)}" for _ in range(60)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "One two"), (4, "one\tTWO"), (5, "x" * 3000)]
    for i in range(6, 90):
        words = list(base)
        for _ in range(rng.randrange(6)):
            words[rng.randrange(60)] = f"v{i}"
        rows.append((i, " ".join(words)))
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, node int")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicate_groups(documents, 4).collect()}
    assert got == brute_groups(rows, 4)
    assert near_duplicates.near_duplicate_groups(documents.limit(0)).count() == 0


def test_secrets_are_found_and_redacted(spark):
    # Made-up credentials: none of them opens anything.
    rng = random.Random(6)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    made = lambda n: "".join(rng.choice(letters) for _ in range(n))
    syllables = ["read", "write", "file", "name", "index", "value", "count", "table", "stream", "buffer"]
    rows = [(i, f'token = "{made(36)}" and ' + "".join(rng.choices(syllables, k=6))) for i in range(300)]
    rows += [(1000 + i, f"é see {made(32)} there") for i in range(50)]
    rows += [(2000 + i, "call " + "".join(rng.choices(syllables, k=6)) + " now") for i in range(50)]
    rows += [(3000, "token=secret: abcdefgh12"), (3001, None), (3002, ""), (3003, "AKIA" + "A1" * 6 + " " + "0f" * 16)]
    documents = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, secrets int")
    found = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in secrets.find_secrets(documents).collect()}
    assert sum(found[1000 + i] == [(6, 3, 38)] for i in range(50)) >= 48
    assert sum(found[2000 + i] == [] for i in range(50)) >= 48
    assert found[3000] == found[3001] == found[3002] == []
    assert found[3003] == [(0, 1, 16), (17, 2, 49)]


def test_known_forms_equal_plain_patterns(spark):
    # Made-up pieces of credentials: none of them opens anything.
    rng = random.Random(9)
    parts = ["token", "PassWord", "passwd", "api_key", "APIKEY", "secret", '"', "'", " ", "  ", ":", "=", "AKIA", "AKIAA1B2C3D4E5F",
             "A1B2C3D4E5F6", "0f" * 16, "0f" * 15, "0F", "é", "😀", "\u017f", "\u212a", "abcdefgh", "abcdefg", "\n", "_", ".", "/", "-"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(1500)]
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    expected = {}
    for i, text in enumerate(texts):
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        expected[i] = sorted(spans)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [tuple(s) for s in r["secrets"] if s["kind"] < 3] for r in secrets.find_secrets(documents).collect()}
    assert found == expected and all(any(k == kind for spans in expected.values() for _, k, _ in spans) for kind in range(3))


def test_random_tokens_are_found_where_known_secrets_are_hexadecimal(spark):
    # Made-up credentials: none of them opens anything.
    rng = random.Random(8)
    lower, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    alphabets = [lower + lower.upper() + digits + "+/", lower + lower.upper() + digits, lower + digits, lower.upper() + digits]
    made = lambda alphabet, n: "".join(rng.choice(alphabet) for _ in range(n))
    rows = [(i, f"see {made('0123456789abcdef', 40)} there") for i in range(3000)]
    rows += [(10000 + i, made(alphabets[i % 4], 20 + i % 45)) for i in range(400)]
    ordinary = ["Donaudampfschifffahrtsgesellschaft", "org/apache/spark/sql/functions", "test_reads_after_restart_2",
                "AbstractSingletonProxyFactoryBean", "MAX_RETRIES_PER_CONNECTION", "-" * 60, "2024-01-15_12-30-00_log"]
    rows += [(20000 + i, text) for i, text in enumerate(ordinary)]
    found = {r["doc_id"]: r["secrets"] for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(len(found[10000 + i]) == 1 for i in range(400)) >= 390
    assert [text for i, text in enumerate(ordinary) if found[20000 + i]] == []


def test_rest_of_a_token_beside_a_known_secret_is_judged(spark):
    # Made-up credentials: none of them opens anything.
    key, rest = "AKIA" + "Q7" * 8, "wJx4rXUtnFEMI/K7MDqENG+bPxRfiCYzQ9vLk2Tp"
    rows = [(1, f"é {key}/{rest} end"), (2, f"{key}/read_the_file_name"), (3, f"{rest}/{key}/{rest}"), (4, f"/{key}=")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in secrets.find_secrets(documents).collect()}
    assert found == {1: [(2, 1, 22), (22, 3, 63)], 2: [(0, 1, 20)], 3: [(0, 3, 41), (41, 1, 61), (61, 3, 102)], 4: [(1, 1, 21)]}
    clean = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(documents).collect()}
    assert clean[1] == "é [secret][secret] end"


def test_redaction_keeps_rows_and_columns(spark):
    rows = [(1, 'a token = "abcdefgh12" b', 24), (2, None, None), (3, "clean", 5)]  # a made-up credential
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    assert [tuple(r) for r in secrets.redact_secrets(documents).orderBy("doc_id").collect()] == [
        (1, 'a [secret]" b', 13), (2, None, None), (3, "clean", 5)]


def test_toxicity_generalises_to_held_out_texts(spark):
    # Made-up words; "grob" inside a word stands for an insult.
    rng = random.Random(7)
    parts = ["la", "mo", "ti", "ren", "sa", "ku", "vel", "dor"]
    word = lambda: "".join(rng.choices(parts, k=3))

    def text(toxic):
        words = [word() for _ in range(rng.choice([20, 100, 400]))]
        if toxic:
            words[rng.randrange(len(words))] = "grob" + word()
        return " ".join(words)

    rows = [(i, text(i % 4 == 0)) for i in range(1500)] + [(5000, None), (5001, ""), (5002, "...")]
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1500)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    scored = toxicity.score_documents(documents, toxicity.train_model(documents, labels))
    assert scored.columns == ["doc_id", "text", "toxicity"]
    scores = {r["doc_id"]: r["toxicity"] for r in scored.where(toxicity.held_out(scored["doc_id"])).collect()}
    right = [(scores[i] >= 0.5) == (i % 4 == 0) for i in scores if i < 1500]
    assert len(right) > 200 and np.mean(right) > 0.95
    assert {r["toxicity"] for r in scored.where("doc_id >= 5000").collect()} == {0.0}
    untrained = toxicity.train_model(documents, labels.limit(0))
    assert toxicity.score_documents(documents, untrained).where("toxicity > 0").count() == 0
