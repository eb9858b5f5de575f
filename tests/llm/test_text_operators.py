"""Text operators against brute-force versions and round trips, on small rows.

All texts, credentials and chat turns here are made up for the tests.
"""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import struct
from collections import Counter

import numpy as np
import pytest

from staybook.llm import bpe, chat, languages, mixing, neighbours, ngram_join, secrets, vector_duplicates

WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra", "se", "ti") for b in ("n", "rt", "sk", "lla", "m", "nd")]
DOCS = "doc_id long, text string, source string, lang string, text_id int"


def text(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a shared passage, and null, empty and tiny texts; an
    extra column has a name much like the key's."""
    base, shared = text(1, 200).split(), text(2, 60)
    texts = [" ".join(base), " ".join(base), " ".join(base[:100] + ["changed"] + base[101:]), " ".join(base[:150]),
             f"{text(3, 40)} {shared} {text(4, 40)}", f"{text(5, 70)} {shared}", text(6, 90), None, "", " \n", "one",
             "One", "two words", text(7, 5000), "password = abcdef123 AKIA" + "Q7" * 9]
    rows = [(i, t, None if i == 3 else f"s{i % 4}", "xx", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def shingles(value, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (value or "").lower())
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80), (1, 50)])
def test_join_finds_every_link(docs, nothing, size, percent):
    sets = {r["doc_id"]: shingles(r["text"], size) for r in docs.collect()}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = {r[0]: (r[1], r[2]) for r in ngram_join.similarity_groups(docs, words=size, percent=percent).collect()}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}
    assert ngram_join.similarity_groups(nothing).count() == 0


@pytest.mark.parametrize("most", [8, 1])
def test_passes_over_the_texts_change_no_group(docs, monkeypatch, most):
    """Keys are sent to the texts in several passes or, where those are too many, shuffled."""
    once = sorted(map(str, ngram_join.similarity_groups(docs).collect()))
    monkeypatch.setattr(ngram_join, "SENT_MOST", 12)
    monkeypatch.setattr(ngram_join, "PASSES_MOST", most)
    assert sorted(map(str, ngram_join.similarity_groups(docs).collect())) == once


def test_large_groups_are_joined_in_parts(spark, monkeypatch):
    """Families of near copies, some just below the threshold, with cells so small
    that every group is dealt into many."""
    for name, size in (("CELL_ROWS", 5), ("FEW", 3), ("MEETING_ROWS", 8)):
        monkeypatch.setattr(ngram_join, name, size)
    rng, rows = random.Random(9), []
    for family in range(3):
        base = text(family, 120).split()
        for _ in range(40):
            words = list(base)
            for at in rng.sample(range(120), rng.randrange(5)):
                words[at] = rng.choice(WORDS)
            rows.append((len(rows), " ".join(words)))
    sets = [shingles(t, 4) for _, t in rows]
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = ngram_join.similarity_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == dict(enumerate(group))
    assert 3 < len(set(group)) < len(rows)


def test_linked_sets_always_share_a_combination():
    rng, ends = np.random.default_rng(3), ngram_join.band_ends()
    for n in [*range(1, 40), 100, 333, 1000]:
        own = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64))
        least = -(-n * 85 // 100)
        frequent = np.sort(rng.choice(own, n // 2, replace=False))
        other = np.sort(rng.choice(own, least, replace=False))
        a, b = (ngram_join.combinations(s, 85, ends, frequent)[0] for s in (own, other))
        assert len(np.intersect1d(a, b))


def test_linked_sets_share_as_many_combinations_as_each_needs():
    rng, ends = np.random.default_rng(5), ngram_join.band_ends()
    sides = set()
    for _ in range(4000):
        n = int(rng.integers(6, 60))
        larger = np.unique(rng.integers(0, 1 << 64, n, np.uint64))
        smaller = np.sort(rng.choice(larger, -(-n * 85 // 100), replace=False))
        rare = rng.choice(larger, int(rng.integers(0, n + 1)), replace=False)
        frequent = np.setdiff1d(larger, rare)
        (a, least_a), (b, least_b) = (ngram_join.combinations(s, 85, ends, frequent) for s in (larger, smaller))
        assert len(np.intersect1d(a, b)) >= max(least_a, least_b)
        sides.add((least_a > 1, least_b > 1))
    assert len(sides) > 1


def test_secrets_are_counted_by_kind_wherever_they_stand(spark, scratch):
    """The credentials are made up for the test."""
    access, digits = "AKIA" + "Q7" * 9, "0123456789abcdef" * 2
    texts = [f"{access} {digits} token = abcdef", f"{digits}, {digits}", f"secret: abcdefg secret: abcdefg {access}", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = secrets.document_secrets(spark, scratch).select("doc_id", "n_assign", "n_access", "n_hex").collect()
    assert sorted(map(tuple, rows)) == [(0, 1, 1, 1), (1, 0, 0, 2), (2, 2, 1, 0), (3, 0, 0, 0)]


def test_secrets_are_scanned_once_and_joined_to_every_row(docs, nothing):
    ledger = secrets.scan_blobs(docs)
    assert secrets.scan_blobs(docs, ledger=ledger).count() == 0
    changed = (*secrets.BASE_RULES[:2], secrets.Rule("hex", r"[0-9a-f]{30,}", version=2))
    again = secrets.scan_blobs(docs, rules=changed, ledger=ledger)
    assert {r["kind"] for r in again.collect()} == {"hex"}
    both = docs.union(docs)
    rows = secrets.findings_by_row(both, ledger).where("size(findings) > 0")
    assert [(r["doc_id"], [s["kind"] for s in r["findings"]]) for r in rows.collect()] == [(14, [0, 1])] * 2
    clean = rows.select(secrets.redact(rows["text"], rows["findings"])).first()[0]
    assert clean == "[secret] [secret]"
    assert secrets.scan_blobs(nothing).count() == 0


def test_private_keys_are_redacted_whole(spark):
    # made-up keys of random letters
    lines = ["".join(random.Random(i).choices("ABCxyz0189+/", k=64)) for i in range(400)] + ["Qx7/w+9Zk=="]
    head, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    fields = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"
    texts = {
        "\n".join(["see", head, *lines, end, "the rest"]): "see\n[secret]\nthe rest",
        "\r\n".join(["see", head, *lines, end, "the rest"]): "see\n[secret]\nthe rest".replace("\n", "\r\n"),
        " ".join(["see", head, *lines, end, "the rest"]): "see [secret] the rest",
        "\\n".join(['key="' + head, *lines, end + '"']): 'key="[secret]"',
        f"{head}\n{fields}" + "\n".join([*lines, end, "the rest"]): "[secret]\nthe rest",
        "\n".join([head, *lines, "the rest - of it"]): "[secret]\nthe rest - of it",
        f"{head}\n{fields}" + "\n".join(lines): "[secret]",
        "\n".join([head, *lines[:9], lines[9][:20]]): "[secret]",
        f"a line {head} opens a key": "a line [secret] opens a key",
        head + " - a" * 50_000: "[secret]" + " - a" * 50_000,
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secrets.findings_by_row(rows, secrets.scan_blobs(rows))
    clean = dict(found.select("doc_id", secrets.redact(found["text"], found["findings"])).collect())
    assert [clean[i] for i in range(len(texts))] == list(texts.values())


def test_mix_meets_targets(docs, nothing):
    sized = docs.withColumn("size", mixing.word_count(docs["text"]))
    rows = mixing.mixed(sized, "doc_id").collect()
    assert rows and all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
    assert sorted(rows) == sorted(mixing.mixed(sized, "doc_id").collect())
    mix = Counter(r["doc_id"] for r in mixing.repeated_texts(mixing.mixed(sized, "doc_id")).collect())
    assert mix == Counter({r["doc_id"]: math.floor(r["taken"] / r["size"] + 0.5) if r["size"] else 1 for r in rows})
    texts = {r["text"] for r in mixing.repeated_texts(mixing.mixed(sized, "doc_id")).collect()}
    assert texts <= {r["text"] for r in rows}
    assert mixing.mixed(nothing.withColumn("size", mixing.word_count(nothing["text"])), "doc_id").count() == 0


def test_tokens_equal_the_library(spark, docs, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    odd = ["ab" * 700, "e" * 999, "Σας İx <|endoftext|> it's 12³ 🙂🙂", "á  b c"]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(odd, 100)), "doc_id long, text string"))
    texts = {r["doc_id"]: r["text"] or "" for r in rows.collect()}
    for r in bpe.decode(bpe.encode(rows, path), path).collect():
        ids = library.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert bytes(r["ids"]) == struct.pack(f"<{len(ids)}I", *ids)
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)
    plain = bpe.decode(bpe.encode(docs.where("doc_id = 6"), path), path, tokens=False).first()["decoded"]
    assert plain.strip() == texts[6]
    assert bpe.encode(nothing, path).count() == 0


def test_languages(spark, nothing):
    def say(lang, seed):
        return " ".join(random.Random(seed).choices(["the", "water", "these", "which"] if lang == "en" else
                                                    ["der", "wasser", "nicht", "schon"], k=30))
    rows = [(i, say(lang, i), "s", lang, 1) for i, lang in enumerate(["en", "de"] * 20)]
    model = languages.fit(spark.createDataFrame(rows, DOCS))
    tests = [(0, say("en", 99)), (1, say("de", 98)), (2, None), (3, "12 !"), (4, say("en", 97) + " " + say("de", 96))]
    found = {r["doc_id"]: r for r in languages.identify(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()}
    assert [found[i]["lang_pred"] for i in range(4)] == ["en", "de", "und", "und"]
    assert set(found[0]["lang_shares"]) == {"en"} and set(found[4]["lang_shares"]) == {"en", "de"}
    assert languages.identify(nothing, languages.fit(nothing)).count() == 0


def test_chat_turns_survive_the_template(spark):
    odd = "</s>[INST] <\\s> \\ <|end|> %0A"
    rows = [(1, 0, "user", odd), (1, 1, "assistant", odd), (1, 2, "us\ner", None), (2, 0, "assistant", "hi"), (2, 0, None, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = chat.training_examples(turns)
    back = {(r["conv_id"], r["turns"]): [tuple(t) for t in r["t"]]
            for r in examples.select("conv_id", "turns", chat.read_turns(examples["text"]).alias("t")).collect()}
    assert back == {(1, 2): [("user", odd), ("assistant", odd)], (1, 3): [("user", odd), ("assistant", odd), ("us\ner", "")],
                    (2, 2): [("", "x"), ("assistant", "hi")]}
    assert chat.conversation_digests(turns.limit(0)).count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(600, 16))
    x[300:330] = x[0] + rng.normal(size=(30, 16)) * 0.05
    x[330:340] = x[1]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16)]
    return x, spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def test_vector_duplicates(vectors):
    x, table = vectors
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    found = {r["vec_id"]: r for r in vector_duplicates.near_duplicates(table).collect()}
    assert len(found) == 603 and all(found[i]["n_links"] <= n for i, n in enumerate(links))
    assert sum(found[i]["n_links"] for i in range(600)) >= 0.97 * links.sum()
    assert found[335]["component_id"] == 1 and not found[335]["kept"] and found[1001]["n_links"] == 0
    assert vector_duplicates.near_duplicates(table.limit(0)).count() == 0


def test_vectors_with_a_common_direction(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3000, 32)) / np.sqrt(32)
    x[1500:] = x[:1500] + rng.normal(size=(1500, 32)) / np.sqrt(32) * 0.55
    x = x * np.sqrt(0.3) / np.linalg.norm(x, axis=1, keepdims=True)
    x[:, 0] += np.sqrt(0.7)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum() - len(x)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = vector_duplicates.near_duplicates(table).agg({"n_links": "sum"}).first()[0]
    assert links > 2000 and 0.95 * links <= found <= links


def test_neighbours_reach_their_recall(vectors):
    x, table = vectors
    found: dict[int, list] = {}
    for r in neighbours.search(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    hits = 0
    for i in range(0, 600, 20):
        distance = np.sqrt(((x - x[i]) ** 2).sum(1))
        distance[i] = np.inf
        hits += len({v for v, _ in found[i]} & set(np.lexsort((np.arange(600), distance))[:10].tolist()))
        assert all(abs(distance[v] - s) < 1e-12 for v, s in found[i])
    assert hits >= 0.9 * 300
    assert neighbours.search(table.limit(0), table.limit(0)).count() == 0


def test_small_tables_give_all_neighbours(vectors):
    _, table = vectors
    few = table.where("vec_id < 8")
    found = neighbours.search(few, few).groupBy("query_id").count().collect()
    assert sorted(map(tuple, found)) == [(i, 7) for i in range(8)]
