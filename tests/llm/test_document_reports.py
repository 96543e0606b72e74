"""The per-document reports, column by column, against plain Python over a whole documents table."""

import hashlib
import os
import re

import pytest
import xxhash
from tokenizers import Tokenizer

from mise.llm import bpe_codec, decontaminate, exact_dedup, license_scan, repeated_passages, simhash_dedup, token_counts

SPACES = re.compile(r"[\x20\x09-\x0D]+")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def rows(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select("doc_id", *columns).collect()}


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(os.path.expandvars(token_counts.DEFAULT_TOKENIZER))
    found.no_truncation()
    found.no_padding()
    return found


def test_tokens(spark, folder, texts, tokenizer):
    ids = {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    assert rows(token_counts.document_token_counts(spark, folder), "n_bytes", "n_tokens", "over_limit") == {
        i: (len(t.encode()), len(ids[i]), len(ids[i]) > 1024) for i, t in texts.items()}
    assert rows(bpe_codec.document_codec_digests(spark, folder), "n_tokens", "ids_sha256", "decoded_sha256") == {
        i: (len(x), sha(",".join(map(str, x))), sha(tokenizer.decode(x, skip_special_tokens=False))) for i, x in ids.items()}


def test_copies(spark, folder, texts):
    groups = {}
    for i, t in texts.items():
        groups.setdefault(SPACES.sub("", t), []).append((-len(t), i))
    want = {i: (min(g)[1], len(g), i == min(g)[1], sha(t)) for t, g in groups.items() for _, i in g}
    assert rows(exact_dedup.document_duplicates(spark, folder), "keep_id", "group_size", "kept", "text_sha256") == want


def test_contamination(spark, folder, texts):
    windows = {}
    for item, text in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect():
        words = WORD.findall(lower(text or ""))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(str(item))
    want = {}
    for i, t in texts.items():
        words, hit, items = WORD.findall(lower(t)), set(), set()
        for n in {len(w) for w in windows}:
            for at in range(len(words) - n + 1):
                if found := windows.get(tuple(words[at:at + n])):
                    hit |= {*range(at, at + n)}
                    items |= found
        want[i] = (len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))
    assert rows(decontaminate.document_contamination(spark, folder), "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want


def test_repeated_passages(spark, folder, texts):
    first, want = {}, {}
    split = {i: [w for w in SPACES.split(texts[i]) if w] for i in sorted(texts)}
    for i, words in split.items():
        for at in range(len(words) - 49):
            first.setdefault(hash(tuple(words[at:at + 50])), i)
    for i, words in split.items():
        gone = {k for at in range(len(words) - 49) if first[hash(tuple(words[at:at + 50]))] < i for k in range(at, at + 50)}
        want[i] = (len(words), len(gone), sha(" ".join(w for k, w in enumerate(words) if k not in gone)))
    assert rows(repeated_passages.document_repeats(spark, folder), "n_words", "n_removed", "kept_sha256") == want


def test_license_phrases(spark, folder, texts):
    want = {}
    for i, t in texts.items():
        words = WORD.findall(lower(t))
        places = [(at, label) for phrase, label in license_scan.PHRASES.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        want[i] = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
    got = rows(license_scan.document_licenses(spark, folder), "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    assert {i: r[:5] for i, r in got.items()} == want
    assert all({*r[4].split(",")} <= {*r[5].split(","), ""} and 0 <= r[6] <= 1 for r in got.values())


def test_fingerprints(spark, folder, texts):
    prints = {}
    for i, t in texts.items():
        words = [w for w in SPACES.split(lower(t)) if w]
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {i: i for i in prints}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    while any(root[a] != root[b] for a, b in links):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    assert rows(simhash_dedup.document_near_duplicates(spark, folder), "fingerprint", "component_id") == {
        i: (f"{p:016x}", root[i]) for i, p in prints.items()}
