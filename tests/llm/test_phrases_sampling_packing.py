"""Collocations, importance resampling and sequence packing, held against plain-Python versions.

All texts are made up for the tests.
"""

import binascii
import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventide.llm import collocations, importance, packing

DOCUMENTS = "doc_id long, text string, lang string, source string, target long, score string"
SYLLABLES = ["ka", "lo", "mi", "tu", "re", "É", "ß9"]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def rows(seed=3, n=120):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(25)]
    texts = [None, "", "  \n\t ", "One", "Kalo, mi.tu  re\tka\x0bmi", "new york city " * 40, "a\xa0b 　c  d\n\n e", "x" * 30_000]
    for i in range(n):
        words = rng.choices(vocabulary, weights=range(1, 26), k=rng.randint(1, 90))
        text = "".join(w.title() + rng.choice([" ", " ", " ", "  ", ", ", ".\n", "; "]) for w in words)
        texts.append(text + "New York City hall " * (i % 4))
    texts += [texts[20], texts[20], " ".join(rng.choices(vocabulary, k=20_000)), "ends here <|endoftext|> and on"]
    out = [(i, t, ["en", "de", None][i % 3], "web", 7, "x") for i, t in enumerate(texts)]
    return out + [out[30], (None, "New York City hall", "en", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), DOCUMENTS).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS)


def best_phrases(table, least=10, longest=3, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in table:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        candidates = {p: n for p, n in found.items() if len(p) > 1 and n >= least}
        longer = Counter()
        for p, n in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longer[p[i:i + size]] = max(longer[p[i:i + size]], n)
        kept = []
        for p, a in candidates.items():
            cuts = [(1_000_000 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            if 100 * longer[p] < 50 * a:
                kept.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("busy", [1_000_000, 150, 1])
@pytest.mark.parametrize("longest", [2, 3, 4])
def test_phrase_counts_do_not_depend_on_how_suffixes_are_routed(docs, busy, longest):
    texts = docs.selectExpr("coalesce(lang, 'und') lang", "text").where("text <> ''")
    counts, totals = collocations.phrase_counts(texts, longest, 10, busy)
    expected = defaultdict(Counter)
    for _, text, lang, *_ in rows():
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                expected[lang or "und"].update(" ".join(words[i:i + size]) for i in range(len(words) - size + 1))
    assert sorted(map(tuple, counts.select("lang", "phrase", "n").collect())) == sorted(
        (lang, p, n) for lang, found in expected.items() for p, n in found.items() if n >= 10)


def test_collocations_match_a_count_of_all_phrases(docs):
    found = sorted(map(tuple, collocations.collocations(docs).collect()))
    assert found == best_phrases(rows())
    assert len(found) > 50
    few = sorted(map(tuple, collocations.collocations(docs, top=7).collect()))
    assert few == best_phrases(rows(), top=7)


def test_collocations_do_not_depend_on_the_number_of_groups(docs, monkeypatch):
    monkeypatch.setattr(collocations, "GROUP", 100)
    assert sorted(map(tuple, collocations.collocations(docs).collect())) == best_phrases(rows())


def test_quicksort_counts_weighted_prefixes():
    rng = np.random.default_rng(1)
    columns = [rng.integers(1, 4, 500), rng.integers(0, 5, 500)]
    columns.append(np.where(columns[1] > 0, rng.integers(0, 3, 500), 0))
    weight = rng.integers(1, 9, 500)
    expected = Counter()
    for *words, w in zip(*columns, weight, strict=True):
        for size in range(1, 4):
            if words[size - 1]:
                expected[tuple(words[:size])] += w
    found = {tuple(c[row] for c in columns[:size]): n for row, size, n in collocations.frequent_prefixes(columns, weight, 30)}
    assert found == {p: n for p, n in expected.items() if n >= 30}


def draw(table, target, together=1, buckets=10_000, percent=10):
    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        return len(words), [binascii.crc32(" ".join(words[i:i + size]).encode()) % buckets
                            for size in range(1, together + 1) for i in range(len(words) - size + 1)]
    corpus, wanted = (Counter(b for t in texts for b in runs(t)[1]) for texts in ([r[1] for r in table], target))
    all_corpus, all_wanted = corpus.total() + buckets, wanted.total() + buckets
    out = []
    for doc_id, text, *_ in table:
        n, found = runs(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * all_corpus / ((corpus[b] + 1) * all_wanted))) for b in found)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n >= 20])
    able = sorted((r for r in out if r[5]), key=lambda r: (-r[3], r[0] is not None, r[0]))
    for rank, row in enumerate(able[:percent * len(able) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in out), key=str)


@pytest.mark.parametrize("together, percent", [(1, 10), (3, 35)])
def test_resampling_matches_plain_python(spark, docs, together, percent):
    wanted = ["new york CITY hall", None, "", "É kalo-mi"]
    target = spark.createDataFrame([(i, t) for i, t in enumerate(wanted)], "item_id long, text string")
    found = importance.resample(docs, target, together=together, percent=percent)
    assert sorted(map(tuple, found.collect()), key=str) == draw(rows(), wanted, together, percent=percent)


def test_resampling_prefers_texts_like_the_target(spark):
    data = [(i, ("blue whale song " if i % 10 == 0 else "stock market news ") * 10) for i in range(1000)]
    docs = spark.createDataFrame(data, "doc_id long, text string")
    target = spark.createDataFrame([("a song of the blue whale",)], "text string")
    drawn = [r["doc_id"] for r in importance.resample(docs, target).where("rank is not null").collect()]
    assert len(drawn) == 100 and all(i % 10 == 0 for i in drawn)


TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)


def test_chunks_give_the_tokenizer_s_own_ids(monkeypatch):
    rng = random.Random(8)
    letters = list("ab Zé9 \n\t .,'s  \xa0 \x85\x1c​!") + ["'ll", " <|endoftext|>", "日本", "🙂", "İ", "\r\n"]
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(5000)]
    plain = Tokenizer.from_file(TOKENIZER)
    expected = [np.array(e.ids, "<u4").tobytes() for e in plain.encode_batch(texts, add_special_tokens=False)]
    chunks = packing.ChunkTokenizer(TOKENIZER)
    assert chunks.encode(texts) == expected
    monkeypatch.setattr(packing, "CACHED_CHUNKS", 5)
    assert [chunks.encode([t]) for t in texts] == [[e] for e in expected]


def test_packed_sequences_hold_every_token_once(docs):
    packed = packing.pack_documents(docs, TOKENIZER, size=128)
    pieces = packed.collect()
    sequences = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4") for r in packing.packed_sequences(packed).collect()}
    plain = Tokenizer.from_file(TOKENIZER)
    expected = sorted(str((d, *plain.encode(t or "", add_special_tokens=False).ids, 2)) for d, t, *_ in rows())
    by_doc, filled = defaultdict(list), Counter()
    for r in pieces:
        ids = np.frombuffer(r["ids"], "<u4")
        assert len(ids) == r["length"] and (sequences[r["sequence_id"]][r["offset"]:r["offset"] + len(ids)] == ids).all()
        assert r["length"] == 128 or r["piece"] == 0
        filled[r["sequence_id"]] += len(ids)
        by_doc[r["doc_id"]].append((r["piece"], r["start"], ids.tolist()))
    assert filled == {s: len(ids) for s, ids in sequences.items()} and max(filled.values()) <= 128
    found = []
    for doc_id, own in by_doc.items():
        own.sort()
        copies = sum(p == 0 for p, *_ in own)
        for i in range(copies):
            found.append(str((doc_id, *[t for _, _, ids in own[i::copies] for t in ids])))
    assert sorted(found) == expected
    least = math.ceil(sum(filled.values()) / 128)
    assert len(sequences) <= 1.02 * least + 1


@pytest.mark.parametrize("seed", range(6))
def test_plan_places_all_lengths_and_wastes_little(seed):
    rng = random.Random(seed)
    size = [1024, 64, 10][seed % 3]
    counts = Counter(min(size, 1 + int(rng.expovariate(3 / size))) for _ in range([20, 3000, 100_000][seed // 2]))
    plan = packing.packing_plan(counts, size)
    placed = Counter()
    for times, held in plan:
        assert times > 0 and sum(length * each for length, each in held) <= size
        for length, each in held:
            placed[length] += times * each
    assert placed == counts
    best = math.ceil(sum(length * n for length, n in counts.items()) / size)
    assert sum(times for times, _ in plan) <= 1.01 * best + 1
    assert len(plan) < 6 * size + 10


def test_exact_complements_are_found_up_to_three_lengths():
    assert sum(t for t, _ in packing.packing_plan({60: 2, 40: 2, 70: 5, 20: 5, 10: 5, 50: 1, 30: 1, 15: 1, 5: 1}, 100)) == 8


def test_empty_tables(spark, no_docs):
    assert collocations.collocations(no_docs).count() == 0
    assert importance.resample(no_docs, no_docs).count() == 0
    assert packing.pack_documents(no_docs, TOKENIZER).count() == 0
