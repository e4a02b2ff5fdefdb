"""Registered results column by column, hash values, and inputs that are long or crowded."""

import random
import re
import time
import zlib
from hashlib import sha256

import pytest
import xxhash
from pyarrow import fs
from texts import documents, sentence

from cardsentry.llm import (
    decontamination, languages, licenses, packing, quality, sharding, simhash, token_counts, url_rules, warc,
)
from cardsentry.llm.pretokens import tokenizer_json

WORD, PLAIN_WORD = re.compile(r"[^\x20\x09-\x0D]+"), re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def texts(spark, data_dir, table="documents", column="text"):
    return {r[0]: r[1] for r in spark.read.parquet(f"{data_dir}/{table}.parquet").select(
        "page_id" if table == "pages" else "doc_id", column).collect()}


def test_fingerprint_counts_the_bits_of_every_shingle_hash():
    draw = random.Random(2)
    for text in ("one", "one two three", "A b c d E f g", "x y " * 40, sentence(draw, words=3_000), "É é\u2028z a b"):
        words = WORD.findall(lowered(text))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) % (1 << 64) == expected
    assert simhash.fingerprint("one") % (1 << 64) == xxhash.xxh64_intdigest("one", 42) and simhash.fingerprint(" \n") == 0


def test_results_of_whole_tables(spark, odd):
    """Each result has one row per document and the columns that plain Python gives."""
    given = texts(spark, odd)
    rows = lambda found: {r[0]: r for r in found.collect()}

    counts = rows(token_counts.count_document_tokens(spark, odd))
    assert all(r["n_bytes"] == len((given[i] or "").encode()) and r["over_limit"] == (r["n_tokens"] > 512) for i, r in counts.items())

    shards = rows(sharding.shard_documents(spark, odd))
    assert all(r["size"] == len((given[i] or "").encode()) + 1 and r["text_crc32"] == zlib.crc32((given[i] or "").encode())
               for i, r in shards.items())
    slots = {s: sorted(r["slot"] for r in shards.values() if r["shard"] == s) for s in range(8)}
    assert all(found == list(range(len(found))) for found in slots.values())

    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    licensed = rows(licenses.scan_document_licenses(spark, odd))
    for i, r in licensed.items():
        words = PLAIN_WORD.findall(lowered(given[i]))
        places = [(at, at + len(p.split()) - 1, label) for p, label in phrases.items() for at in range(len(words))
                  if words[at:at + len(p.split())] == p.split()]
        assert (r["n_words"], r["n_base"]) == (len(words), len(places))
        assert r["base_labels"] == ",".join(sorted({label for *_, label in places}))
        assert set(r["base_labels"].split(",")) <= set(r["labels"].split(",")) | {""}

    spoken = rows(languages.identify_document_languages(spark, odd))
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in spoken.items())
    assert all((r["lang_pred"] == "und") == (not any(c.isalpha() for c in given[i] or "")) for i, r in spoken.items())

    judged = rows(quality.judge_document_quality(spark, odd))
    for i, r in judged.items():
        words = WORD.findall(given[i] or "")
        assert (r["n_words"], r["word_chars"]) == (len(words), sum(map(len, words)))
        assert r["base_failed"] == (len(words) < 20 or 100 * r["n_repeat_words"] > 30 * len(words)) and not (r["base_failed"] and r["kept"])

    hits = rows(decontamination.contaminated_documents(spark, odd))
    assert all(r["contaminated"] == (r["n_hit"] > 0) and r["n_items"] == len(r["items"]) and
               r["items_sha256"] == sha256(",".join(r["items"]).encode()).hexdigest() for r in hits.values())

    groups = rows(simhash.duplicate_groups(spark, odd))
    assert all(int(r["fingerprint"], 16) == simhash.fingerprint(given[i] or "") % (1 << 64) and r["component_id"] <= i
               for i, r in groups.items())
    for found in (counts, shards, licensed, spoken, judged, hits, groups):
        assert set(found) == set(given)

    pieces = packing.pack_corpus(spark, odd).collect()
    assert {r["doc_id"] for r in pieces} == set(given)
    for i in list(given)[:50]:
        of_one = sorted((r["start"], r["length"], r["doc_tokens"]) for r in pieces if r["doc_id"] == i)
        assert sum(length for _, length, _ in of_one) == of_one[0][2] == counts[i]["n_tokens"] + 1


def test_results_of_pages(spark, odd):
    html, urls = texts(spark, odd, "pages", "html"), texts(spark, odd, "pages", "url")
    archived = warc.archive_pages(spark, odd).collect()
    assert {r["page_id"] for r in archived} == set(html) and all(
        r["payload_digest"] == sha256((html[r["page_id"]] or "").encode()).hexdigest() for r in archived)
    found = url_rules.judge_page_urls(spark, odd).collect()
    assert {r["page_id"] for r in found} == set(urls)
    assert all((r["host"], r["path"]) == url_rules.host_and_path(urls[r["page_id"]]) for r in found)


def test_a_long_text_full_of_passages_takes_as_long_as_a_clean_one(spark):
    draw = random.Random(6)
    items = [(i, sentence(draw, words=10)) for i in range(50)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    clean = [sentence(draw, "bb", words=13) for _ in range(9_000)]
    full = [part for i, some in enumerate(clean) for part in (items[i % 50][1], some)]
    seconds = []
    for parts, hit in ((clean, 0), (full, 9_000)):
        started = time.time()
        found = decontamination.benchmark_hits(documents(spark, [(1, " ".join(parts))]), benchmark).collect()[0]
        seconds.append(time.time() - started)
        assert found["n_hit"] == 10 * hit and len(found["spans"]) == hit
    assert seconds[1] < 4 * seconds[0] + 4


def test_long_and_frequent_separators_are_counted(spark):
    line = "=" * 60 + "\n" + "-" * 500
    rows = [(i, f"{line}\nword {i}") for i in range(300)] + [(None, line), (7, None), (7, None)]
    found = token_counts.token_counts(documents(spark, rows), tokenizer_json()).collect()
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json())
    expected = sorted((i is None, i or 0, len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in rows)
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0, r["n_tokens"]) for r in found) == expected


@pytest.mark.parametrize("crowd", [1, 10_000])
def test_rule_tables_judge_like_the_trie(spark, monkeypatch, crowd):
    monkeypatch.setattr(url_rules, "CROWD", crowd)
    draw = random.Random(crowd)
    hosts, folders = ["com", "a.com", "b.a.com", "net", "x.net", ""], ["", "en", "e", "user1", "user12", "é"]
    path = lambda: "/" + "/".join(draw.choice(folders) for _ in range(draw.randint(0, 3)))
    rules = list({(h, p): (draw.choice(["allow", "block"]), h, p) for h, p in ((draw.choice(hosts), path()) for _ in range(60))}.values())
    urls = [f"http://{draw.choice(hosts)}{path()}{draw.choice(['', '?q', '/more'])}" for _ in range(300)]
    pages = spark.createDataFrame(list(enumerate([*urls, None, "mailto:x", urls[0], "http://A.com"])) + [(None, urls[1])], "page_id long, url string")
    table = spark.createDataFrame([*rules, (None, "com", None)], "verdict string, host string, path string")
    plain = []
    for url in (r["url"] for r in pages.collect()):
        host, place = url_rules.host_and_path(url)
        fits = [(len(h) + len(p), v == "block", h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and place.startswith(p)]
        plain.append((host, place, *(max(fits)[2:] if fits else (None, "allow"))))
    order = lambda rows: sorted(rows, key=str)
    assert order(tuple(r)[1:] for r in url_rules.judge_urls(pages, rules).collect()) == order(plain)
    assert order(tuple(r)[1:] for r in url_rules.judge_urls_by_table(pages, table).collect()) == order(plain)
    assert url_rules.judge_urls(pages.limit(0)).collect() == url_rules.judge_urls_by_table(pages.limit(0), table).collect() == []


def test_an_address_costs_the_same_with_very_many_rules_in_its_folder():
    trie = url_rules.UrlTrie([("block", "big.com", f"/user{i}") for i in range(100_000)])
    started = time.time()
    for _ in range(2_000):
        assert trie.longest("www.big.com", "/user77777/photos") == ("big.com/user77777", "block")
    assert time.time() - started < 1


def test_storage_addresses_resolve():
    for uri, scheme in (("s3a://bucket/folder/x?region=eu-west-1", "s3"), ("dbfs:/folder/x", "local"), ("file:///tmp/x", "local"), ("/tmp/x", "local")):
        files, path = fs.FileSystem.from_uri(warc.storage_address(uri))
        assert files.type_name == scheme and path.endswith("/x")
