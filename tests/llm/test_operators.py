"""Corpus operators against brute force, round trips and held-out accuracy."""

import hashlib
import re
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from querylake.llm import decontamination, lm_scoring, packing, quality_classifier, quality_rules, simhash, token_ids, toxicity, url_filters, warc
from querylake.llm.tokenizing import encoder, tokenizer_file

from .rows import GOOD, documents, odd_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@cache
def _library(name):
    return Tokenizer.from_str(tokenizer_file(name))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=150, deadline=None)
@given(text=st.text(st.sampled_from(" \n\t\r\x1c\x85 ab'sZ19.,-é́Σİ<|endoftext|>"), max_size=40))
def test_ids_equal_the_library(name, text):
    assert encoder(tokenizer_file(name)).encode(text).tolist() == _library(name).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("text", ["hello <|endoftext|> world</s> <s>", "<|endoftext|>", "a<|endoftext|><|startoftext|>b c", "a <|ENDOFTEXT|> b", "a <|endof text|> b"])
def test_added_tokens_within_a_text_equal_the_library(name, text):
    assert encoder(tokenizer_file(name)).encode(text).tolist() == _library(name).encode(text, add_special_tokens=False).ids


def _components(bits, distance):
    label = list(range(len(bits)))
    for i, a in enumerate(bits):
        for j in range(i):
            if (a ^ bits[j]).bit_count() <= distance and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


@pytest.mark.parametrize("n, flips", [(5, 3), (60, 5), (700, 7)])
def test_gray_index_finds_every_link(n, flips):
    rng = np.random.default_rng(n)
    centres = [int(x) for x in rng.integers(0, 1 << 63, max(n // 40, 1))]
    bits = list({centres[rng.integers(len(centres))] ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(flips), False)) for _ in range(n)})
    found = simhash.link_node(np.array(bits, np.uint64), 4).tolist()
    wanted = _components(bits, 4)
    assert len(set(zip(found, wanted))) == len(set(found)) == len(set(wanted))


def _fingerprint(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART", 3)  # so that even these few rows split a node
    words = [f"w{n}" for n in range(300)]
    copies = [" ".join([*words[:n], "changed", *words[n + 1 :]]) for n in range(0, 240, 12)]
    docs = odd_documents(spark).union(documents(spark, copies).selectExpr("doc_id + 100", "text", "n_words", "score", "piece"))
    rows = [(r.doc_id, _fingerprint(r.text)) for r in docs.collect()]
    first = {}
    for (key, _), label in zip(rows, _components([b for _, b in rows], 4)):
        first.setdefault(label, []).append(key)
    smallest = {label: min((k for k in keys if k is not None), default=None) for label, keys in first.items()}
    wanted = Counter((key, bits, smallest[label]) for (key, bits), label in zip(rows, _components([b for _, b in rows], 4)))
    found = simhash.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found) == wanted


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 40), max_size=60))
def test_packing_fits_and_places_each_document_once(lengths):
    sequences = packing.best_two_fit(np.array(lengths, np.int64), 40)
    assert sorted(n for members in sequences for n in members) == list(range(len(lengths)))
    assert all(sum(lengths[n] for n in members) <= 40 for members in sequences)
    assert len(sequences) <= max(1.3 * -(-sum(lengths) // 40) + 1, sum(x > 20 for x in lengths) + 1) if lengths else not sequences


def test_two_tighter_documents_replace_the_smallest():
    assert {frozenset(s) for s in packing.best_two_fit(np.array([6, 3, 2, 2]), 10)} == {frozenset({0, 2, 3}), frozenset({1})}


def test_packed_pieces_rebuild_every_document(spark):
    docs = odd_documents(spark)
    spec = tokenizer_file("byte_bpe_50k.json")
    encode = Tokenizer.from_str(spec).encode
    rows = packing.pack(docs, spec, end_id=0, capacity=512).collect()
    rebuilt, places = {}, {}
    for r in sorted(rows, key=lambda r: r.start):
        rebuilt.setdefault(r.doc_id, []).append(np.frombuffer(r.ids, "<u4"))
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for key, text in [(r.doc_id, r.text) for r in docs.collect() if r.doc_id != 6]:
        assert np.concatenate(rebuilt[key]).tolist() == [*encode(text or "", add_special_tokens=False).ids, 0]
    for inside in places.values():
        inside.sort()
        assert [at for at, _ in inside] == [sum(n for _, n in inside[:k]) for k in range(len(inside))]
        assert sum(n for _, n in inside) <= 512


@pytest.mark.parametrize("pool, most", [(packing.POOL_TOKENS, 400), (6400, 440)])
def test_documents_sorted_by_length_fill_each_others_gaps(spark, monkeypatch, pool, most):
    monkeypatch.setattr(packing, "POOL_TOKENS", pool)
    docs = documents(spark, [" a" * 39] * 400 + [" a" * 23] * 400).repartitionByRange(40, "doc_id")
    rows = packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, capacity=64).collect()
    assert sorted(r.length for r in rows) == [24] * 400 + [40] * 400
    assert len({r.sequence_id for r in rows}) <= most


@settings(max_examples=80, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 1), st.integers(0, 70_000), st.integers(0, (1 << 64) - 1)), max_size=300))
def test_simple8b_round_trip(ids):
    words, escaped = token_ids.encode_block(np.array(ids, np.uint64))
    assert token_ids.decode_block(words, escaped).tolist() == ids


def test_id_files_hold_every_document_in_order(spark):
    docs = odd_documents(spark)
    spec = tokenizer_file("word_bpe_49k.json")
    encode = Tokenizer.from_str(spec).encode
    rows = sorted(token_ids.read_ids(token_ids.write_ids(docs, spec, end_id=1)).collect(), key=lambda r: r.start)
    texts = sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=lambda r: (r[0] is not None, r))
    start = 0
    for row, (key, text) in zip(rows, texts, strict=True):
        ids = np.array([*encode(text, add_special_tokens=False).ids, 1], "<u4")
        assert tuple(row) == (key, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_archive_round_trip(spark):
    long, short = "<p>" + "page " * 40, "<p>short"
    pages = [(5, "http://a/", long), (2, None, long), (9, "http://b/ x\n", long + "\r\n\r\n"), (3, "u", short), (4, "u", short), (7, "u", None), (None, "u", long), (-1, "u", "é" * 60)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.write_archive(table)
    rows = {r.page_id: r for r in warc.read_archive(index).collect()}
    for page_id, _, html in pages:
        body, row = (html or "").encode(), rows[page_id]
        revisit = page_id == 5
        assert (row.payload_bytes, row.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 2) if revisit else ("response", None))
        assert revisit or bytes(row.payload) == body
    assert [r.page_id for r in warc.read_archive(index.where("page_id = 9")).collect()] == [9]


def _measured(text):
    words = WORD.findall(text or "")
    counts = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, window in enumerate(zip(words, words[1:], words[2:])) if counts[window] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def test_rule_measurements_equal_brute_force(spark):
    docs = odd_documents(spark).union(documents(spark, ["a b c\na b c\n\n#x|\n#x|", "a a a a", "a b a b a"]).selectExpr("doc_id + 50", "text", "n_words", "score", "piece"))
    for r in quality_rules.ledger(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _measured(r.text)


def test_windows_with_similar_hashes_are_no_repeats(spark):
    """The hashes of the last two windows agree in the 43 bits that a text of this length leaves them."""
    text = " ".join([*(f"f{n}" for n in range(1 << 20)), "x y w985577 between x y w6191680"])
    assert [r.n_repeat_words for r in quality_rules.ledger(documents(spark, [text, text + " x y w985577"])).select("n_repeat_words").collect()] == [0, 6]


def test_ablations_count_what_each_rule_rejects(spark):
    entries = spark.createDataFrame([(0,), (1,), (1,), (3,), (8,)], "failures long")
    assert {r.rule: (r.rejected, r.rejected_alone) for r in quality_rules.ablations(entries, "v1").collect()} == {"few_words": (3, 2), "repeated_phrases": (1, 0)}
    assert {r.rejected for r in quality_rules.ablations(entries.limit(0), "v2").collect()} == {0}


def test_url_rules(spark):
    rules = [("||net/", "block", 1), ("||example.net/en/", "allow", 1), ("||spam-", "block", 0), ("*/ad*.js|", "block", 0), ("^promo^", "block", 0)]
    wanted = {
        "http://a.net/x": "block", "http://NET/": "block", "http://anet/": "allow", "http://example.net/en/1": "allow", "http://example.net/En/1": "block",
        "http://x.spam-1.org/": "block", "http://xspam-1.org/": "allow", "http://o.org/js/ads.js?x=1": "block", "http://o.org/js/ads.jsx": "allow",
        "http://o.org/promo": "block", "http://o.org/promos": "allow", "http://net": "allow", "no scheme": "allow", None: "allow", "": "allow",
    }
    pages = spark.createDataFrame([(url, "clash") for url in [*wanted, "http://a.net/x"]], "url string, verdict string")
    judged = url_filters.judge(pages, url_filters.rule_table(spark, rules)).collect()
    assert len(judged) == len(wanted) + 1
    assert {r.url: r.verdict for r in judged} == wanted


def test_reordered_benchmark_passages_are_found(spark):
    item = [f"term{n}" for n in range(40)]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "tiny item"), (3, None), (4, "...")], "item_id long, text string")
    texts = ["before " + " ".join(item[20:] + item[:20]).upper() + " after", " ".join(item[:25]), "a Tiny, item b", "tiny other item", None, " ".join(item * 50)]
    found = {(r.doc_id, r.item_id): r.coverage for r in decontamination.contaminated(documents(spark, texts), benchmark).collect()}
    assert found == {(0, 1): 1.0, (2, 2): 1.0, (5, 1): 1.0}


@pytest.mark.parametrize("score, label, good, bad", [
    (toxicity.toxicity, "toxic", "{} you idiot {}", "{} you friend {}"),
    (quality_classifier.quality, "quality", "{} and {}.", "BUY!! {}### {}$$$"),
])
def test_classifiers_on_held_out_rows(spark, score, label, good, bad):
    rng = np.random.default_rng(3)
    words = lambda: " ".join(f"{rng.choice(['river', 'house', 'tree', 'cloud', 'stone'])}{rng.integers(9)}" for _ in range(20))
    texts = [(good if n % 2 else bad).format(words(), words()) for n in range(400)]
    labels = spark.createDataFrame([(n, n % 2) for n in range(400)] + [(None, 1), (3, None)], f"doc_id long, {label} int")
    docs = documents(spark, [*texts, None, ""])
    found = {r.doc_id: r.score for r in score(docs, labels, "doc_id % 4 <> 0").collect()}
    held_out = [n for n in range(400) if n % 4 == 0 or n % 4 == 1]
    assert np.mean([(found[n] >= 0.5) == n % 2 for n in held_out]) > 0.95
    assert all(0 <= value <= 1 for value in found.values()) and len(found) == 402
    assert {r.score for r in score(docs, labels.limit(0)).collect()} == {0.0}


def test_long_words_are_seen_whole():
    def shapes(text):
        return {number for number in quality_classifier.ngrams(text).tolist() if number >> 40}

    start = "word1," * 10
    assert shapes(start + "more2," * 10) != shapes(start + "$$##!!" * 10)
    assert shapes("词" * 100 + "!?" * 30) > shapes("词" * 80)


def test_shipped_and_joined_scores_agree(spark):
    texts = [GOOD * 3] * 10 + ["zeta eta theta iota kappa " * 8] * 10 + [None, ""]
    docs, target = documents(spark, texts), spark.createDataFrame([(n,) for n in range(5)], "doc_id long")
    spec = tokenizer_file("byte_bpe_50k.json")
    one = {r.doc_id: r.loss_difference for r in lm_scoring.score(docs, target, spec).collect()}
    two = {r.doc_id: r.loss_difference for r in lm_scoring.score(docs, target, spec, shipped=0).collect()}
    assert one == pytest.approx(two)
    assert max(one[n] for n in range(5, 10)) < min(one[n] for n in range(10, 20))
    assert one[20] == one[21] == 0
