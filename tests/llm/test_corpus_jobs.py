"""Corpus jobs over small tables, held against plain-Python versions of what they compute.

All texts are made up for the tests, the insulting and copied ones too.
"""

import base64
import binascii
import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest
import xxhash
from tokenizers import Tokenizer

from eventide.llm import (decontamination, language_model, licenses, mixing, quality_rules, quotations, simhash,
                          token_files, toxicity, web_archives)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone cloud paper green window market north silver garden engine letter bridge summer copper signal".split()
SPACES = re.compile(r"[\x20\x09-\x0D]+")
GAPS = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEM = "which of the nine planets has a ring that anyone can see tonight"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def words(text, gaps=SPACES):
    return [w for w in gaps.split(text or "") if w]


def crc(value):
    return binascii.crc32(str(value).encode())


def corpus():
    rng = random.Random(5)
    texts = [None, "", " \t\n", "One", "Éa ßb. ÉA", "same line\nsame line\n\nsame line", "#* $5 <b>|x|&", "a b c " * 60]
    for i in range(90):
        text = " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", str(i % 7)]) for _ in range(rng.randint(5, 120)))
        texts.append("you vile moronic scum " + text if i % 3 == 0 else text)
    texts += [texts[20], texts[20], texts[21] + " end", "Intro. " + ITEM.upper() + "? Done.", "Four words stand here",
              "The MIT License, and the Apache-License; GNU General Public License.", " ".join(rng.choices(WORDS, k=30_000))]
    rows = [(i, t, ["en", "de", None][i % 3], ["web", "web", "books", None][i % 4], 0) for i, t in enumerate(texts)]
    return rows


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = corpus()
    tables = {
        "documents": (rows, DOCUMENTS),
        "benchmark": ([(1, ITEM), (2, "four words, stand"), (3, None), (4, "..."), (10, ITEM)], "item_id long, text string"),
        "labels": ([(i, 1, int("vile" in (t or ""))) for i, t, *_ in rows] + [(None, None, None), (5000, 0, 1)],
                   "doc_id long, quality int, toxic int"),
        "pages": ([(1, "u", "<p>one</p>"), (2, None, "<p>one</p>"), (3, "u", None), (4, "u", ""), (5, "v", "é\r\n\r\nWARC/1.0"),
                   (9, "w", "<p>one</p>"), (10, "w", "x" * 3_000_000)], "page_id long, url string, html string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def empty_base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in {"documents": DOCUMENTS, "benchmark": "item_id long, text string",
                         "labels": "doc_id long, quality int, toxic int", "pages": "page_id long, url string, html string"}.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


JOBS = [decontamination.contamination_report, quality_rules.quality_verdicts, token_files.corpus_token_files,
        language_model.document_likelihoods, simhash.near_copy_groups, web_archives.page_archive_records,
        toxicity.toxicity_scores, licenses.license_labels, mixing.source_mix]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_empty_tables_give_empty_results(spark, empty_base, job):
    assert job(spark, empty_base).collect() == []


def test_contamination(spark, base):
    items = {}
    for item, text in [(1, ITEM), (2, "four words, stand"), (10, ITEM)]:
        w = words(lower(text), GAPS)
        items[item] = {tuple(w[i:i + 10]) for i in range(max(1, len(w) - 9))}
    got = {r["doc_id"]: r for r in decontamination.contamination_report(spark, base).collect()}
    for doc, text, *_ in corpus():
        w, hit, found = words(lower(text), GAPS), set(), set()
        for item, windows in items.items():
            for window in windows:
                for i in range(len(w) - len(window) + 1):
                    if tuple(w[i:i + len(window)]) == window:
                        hit.update(range(i, i + len(window)))
                        found.add(str(item))
        r = got.pop(doc)
        sha = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) == (
            len(w), len(hit), len(found), sha, bool(hit)), doc
    assert not got


def test_quality_measures(spark, base):
    got = {r["doc_id"]: r for r in quality_rules.quality_verdicts(spark, base).collect()}
    for doc, text, *_ in corpus():
        w = words(text)
        lines = [x for x in (text or "").split("\n") if words(x)]
        windows = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
        repeated = {i + k for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for k in range(3)}
        failed = len(w) < 50 or 100 * len(repeated) > 50 * len(w)
        r = got[doc]
        assert tuple(r)[1:7] == (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""),
                                 len(lines) - len(set(lines)), len(repeated), failed), doc
        assert not (failed and r["kept"])
    assert len(got) == len(corpus())


def test_cutoff_bounds_hold_exactly():
    for rejected, total in [(0, 50), (3, 200), (20, 400)]:
        p = quality_rules.upper_bound(rejected, total, 0.01)
        below = sum(math.comb(total, k) * p ** k * (1 - p) ** (total - k) for k in range(rejected + 1))
        assert below == pytest.approx(0.01, rel=1e-3)


def test_quality_rule_of_a_small_language(spark):
    rng = random.Random(6)
    rows = []
    for i in range(420):
        text = [rng.choice(WORDS) for _ in range(80)]
        if i >= 400:  # made up for the test: symbols strewn into the text
            text[::4] = ["#$%&*"] * 20
        rows.append((i, " ".join(text), "is"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 400)) for i in range(420)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality_rules.apply_rules(docs, labels).where("kept").collect()}
    assert not kept & set(range(400, 420))
    assert len(kept) >= 0.96 * 400


def test_token_files(spark, base):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER))
    got, start = {r["doc_id"]: r for r in token_files.corpus_token_files(spark, base).collect()}, 0
    for doc, text, *_ in corpus():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        r = got.pop(doc)
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), binascii.crc32(packed)), doc
        start += len(ids)
    assert not got


def test_language_model(spark, base):
    counts = Counter()
    for doc, text, *_ in corpus():
        if crc(doc) % 7 != 2:
            counts.update([*words(lower(text)), None])
    total = sum(counts.values())
    rows = language_model.document_likelihoods(spark, base).collect()
    got = {r["doc_id"]: r for r in rows}
    for doc, text, *_ in corpus():
        tokens = [*words(lower(text)), None]
        score = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens)
        r = got[doc]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            crc(doc) % 7 == 2, len(tokens), sum(t in counts for t in tokens), total), doc
        assert r["base_score"] == pytest.approx(score, rel=1e-9) and r["score"] < 0
    held_out = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def test_every_training_document_trains_the_language_model(spark):
    words = language_model.Vocabulary([b"river", b"stone"], [3, 2], 6, 3, 1)
    untrained = language_model.GatedModel(words.frequencies).flat()
    for doc in [i for i in range(10) if crc(i) % 7 != 2][:4]:
        docs = spark.createDataFrame([(doc, "river stone river")], "_id long, _text string").coalesce(1)
        assert abs(language_model.train(docs, words) - untrained).max() > 1e-3, doc


def test_near_copies(spark, base):
    prints = {}
    for doc, text, *_ in corpus():
        w = words(lower(text))
        hashes = [xxhash.xxh64(" ".join(w[i:i + 3]).encode(), seed=42).intdigest() for i in range(max(1, len(w) - 2))] if w else []
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    least = {doc: doc for doc in prints}
    for _ in prints:
        before = dict(least)
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    least[a] = min(least[a], least[b])
        if before == least:
            break
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_copy_groups(spark, base).collect()}
    assert got == {doc: (f"{prints[doc]:016x}", least[doc]) for doc in prints}
    docs = spark.read.parquet(f"{base}/documents.parquet")
    assert {r["doc_id"] for r in simhash.deduplicate(docs).collect()} == set(least.values())


def test_web_archives(spark, base):
    pages = spark.read.parquet(f"{base}/pages.parquet").collect()
    last = {}
    for p in pages:
        last[p["html"] or ""] = max(p["page_id"], last.get(p["html"] or "", 0))
    got = {r["page_id"]: r for r in web_archives.page_archive_records(spark, base).collect()}
    for p in pages:
        body, r = (p["html"] or "").encode(), got.pop(p["page_id"])
        first = last[p["html"] or ""]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
        assert (r["record_type"], r["refers_to"]) == (("response", None) if first == p["page_id"] else ("revisit", first))
    assert not got


def test_toxicity_on_documents_held_out(spark, base):
    texts = {doc: text or "" for doc, text, *_ in corpus()}
    rows = toxicity.toxicity_scores(spark, base).collect()
    assert len(rows) == len(texts) and all(0 <= r["score"] <= 1 for r in rows)
    assert all(r["held_out"] == (crc(r["doc_id"]) % 5 == 0) for r in rows)
    held_out = [r for r in rows if r["held_out"]]
    right = sum(r["predicted"] == ("vile" in texts[r["doc_id"]]) for r in held_out)
    assert right >= 0.9 * len(held_out)


def fitted(spark, texts, toxic):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return toxicity.fit_on(docs, spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)], "doc_id long, toxic int"))


def test_toxic_words_inside_text_without_spaces(spark):
    rng = random.Random(4)

    def sentence(insult):
        # made up for the test: random characters with an insult in the middle
        a, b = ("".join(chr(rng.randrange(0x5000, 0x5400)) for _ in range(rng.randint(8, 20))) for _ in "ab")
        return a + insult + b

    texts = [(sentence("愚蠢混蛋" if i % 3 == 0 else ""), i % 3 == 0) for i in range(240)]
    model = fitted(spark, [t for t, _ in texts[:180]], [toxic for _, toxic in texts[:180]])
    assert all((model.score(t.encode()) >= 0.5) == toxic for t, toxic in texts[180:])
    long = "donaudampfschifffahrtsgesellschaft".encode()
    assert all(any(long[i:i + 6] in w for w in toxicity.windows_of([long])) for i in range(8, len(long) - 5))


def test_license_labels(spark, base):
    got = {r["doc_id"]: r for r in licenses.license_labels(spark, base).collect()}
    for doc, text, *_ in corpus():
        w, at, labels = words(lower(text), GAPS), [], set()
        for phrase, label in licenses.PHRASES.items():
            p = phrase.split()
            found = [i for i in range(len(w)) if w[i:i + len(p)] == p]
            at += found
            labels |= {label} if found else set()
        r = got[doc]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == (
            len(w), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(labels))), doc
        assert labels <= set(r["labels"].split(","))


def test_license_template_lines(spark):
    rng, rows = random.Random(3), []
    for template in licenses.TEMPLATES:
        for i in range(8):
            line = [w for w in template.split() if rng.random() > i / 20] + rng.choices(WORDS, k=i)
            rng.shuffle(line)
            rows.append((len(rows), "Header\n" + " ".join(line) + "\nplain words", "clashing"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    got = {r["doc_id"]: {b["label"] for b in r["licenses"]["blocks"]} for r in licenses.scan_licenses(docs).collect()}
    for doc, text, _ in rows:
        want = set()
        for line in text.split("\n"):
            for template, label in licenses.TEMPLATES.items():
                parts = set(words(lower(template), GAPS))
                if len(parts & set(words(lower(line), GAPS))) >= licenses.CONTAINMENT * len(parts):
                    want.add(label)
        assert got[doc] == want, text


def test_wrapped_license_statements(spark):
    texts = ["Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that",
             " * This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy",
             "/* This work is licensed under\n * a Creative Commons\n *\n * Attribution 4.0 International\n * License. */",
             "Redistribution of source\nand of binary forms"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: [b["label"] for b in r["licenses"]["blocks"]] for r in licenses.scan_licenses(docs).collect()}
    assert got == {0: ["bsd"], 1: ["mpl-2.0"], 2: ["cc-by-4.0"], 3: []}


def test_source_mix(spark, base):
    rows = mixing.source_mix(spark, base).collect()
    assert sorted(rows) == sorted(mixing.source_mix(spark, base).collect())
    sizes = {doc: len(words(text)) for doc, text, *_ in corpus()}
    sources = {doc: source for doc, _, _, source, _ in corpus()}
    names = sorted({s for s in sources.values() if s}) + [None]
    total = {n: sum(sizes[d] for d in sizes if sources[d] == n) for n in names}
    weight, target, left, open_ = dict(zip(names, (5, 2, 1), strict=True)), {}, sum(sizes.values()), set(names)
    while True:
        share = {n: left * weight[n] / sum(weight[m] for m in open_) for n in open_}
        over = {n for n in open_ if share[n] > 3 * total[n]}
        if not over:
            target |= share
            break
        for n in over:
            target[n] = 3.0 * total[n]
            left -= target[n]
        open_ -= over
    for r in rows:
        n = sources[r["doc_id"]]
        assert (r["size"], r["source_size"]) == (sizes[r["doc_id"]], total[n])
        assert r["target"] == pytest.approx(target[n]) and 0 <= r["taken"] <= 3 * r["size"]


def test_quotation_links(spark):
    first = "The bridge opens at nine in the morning."
    second = "Then we should leave at eight, I think."
    rows = [(1, first, "x"), (2, f"> {first}\n\n{second}", None), (3, f"> > {first}\n> {second}\n\nAgreed, see you there.", "y"),
            (4, None, "z"), (5, "> words nobody in this table wrote\n\nHow so, exactly?", "z")]
    got = {r["message_id"]: r for r in quotations.link_quotations(
        spark.createDataFrame(rows, "message_id long, text string, depth string")).collect()}
    assert [(got[i]["reply_to"], got[i]["conversation"], got[i]["depth"]) for i in range(1, 6)] == [
        (None, 1, 0), (1, 1, 1), (2, 1, 2), (None, 4, 0), (None, 5, 0)]
    assert got[3]["text"].strip() == "Agreed, see you there."


def test_a_common_paragraph_is_linked_to_the_conversation_at_hand(spark):
    # messages made up for the test
    rows = [(1, "Thanks a lot!"), (2, "Where is the key?"), (3, "> Where is the key?\n\nThanks a lot!"), (4, "> Thanks a lot!\n\nAny time."),
            (5, "Good morning.\n\nThe train is late."), (6, "Good morning."), (7, "> Good morning.\n>\n> The train is late.\n\nWhat a pity."),
            (8, "> Thanks a lot!\n\nThanks a lot!"), (9, "Yes.\n\nNo."), (10, "Yes."), (11, "No."), (12, "> Yes.\n>\n> No.\n\nWhich one?")]
    got = {r["message_id"]: r["reply_to"] for r in quotations.link_quotations(
        spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert got == {1: None, 2: None, 3: 2, 4: 3, 5: None, 6: None, 7: 5, 8: 3, 9: None, 10: None, 11: None, 12: 9}

def test_short_insults_are_found_and_their_lookalikes_are_not(spark):
    rng = random.Random(6)
    plain = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(300)] + ["idiotikon", "boron"]
    insults = ["idiot", "moron", "scum"]  # made up, like the texts around them
    texts = [" ".join(rng.choices(plain, k=30) + ([rng.choice(insults)] if i % 4 == 0 else [])) for i in range(400)]
    model = fitted(spark, texts, [i % 4 == 0 for i in range(400)])
    assert all(model.score(f"a {word}, b".encode()) >= 0.5 for word in insults)
    assert all(model.score(word.encode()) < 0.5 for word in plain)
    assert model.score(None) == model.score(b"") < 0.5


def test_a_worker_remembers_a_bounded_number_of_windows():
    model = toxicity.ToxicityModel([], [], [0.0])
    for i in range(150):
        model.distance({b" %d " % n for n in range(1000 * i, 1000 * i + 1000)})
    assert len(model._tools[4]) <= 101_000
