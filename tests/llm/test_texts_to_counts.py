"""Licences, token counts, packing, quality counts and web addresses against plain versions of themselves."""

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest
from texts import ODD_TEXTS, documents, sentence

from cardsentry.llm import licenses, packing, quality, token_counts, url_rules
from cardsentry.llm.pretokens import pre_tokenizer, tokenizer_json


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def odd_rows():
    r = random.Random(5)
    rows = list(enumerate(ODD_TEXTS)) + [(None, "null key"), (3, "word"), (3, "word"), (50, sentence(r, words=3000))]
    special = "before <|endoftext|> after.<|endoftext|>"
    return rows + [(60, special), (60, special), (61, "it's  two   spaces\n\n\tand 12345 marks!!")]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def sort_key(row):
    return tuple((v is None, v or 0) if not isinstance(v, str) else (False, v) for v in row)


@pytest.mark.parametrize("frequent", [token_counts.FREQUENT, 2])
def test_token_counts_are_the_librarys(spark, odd_rows, library, monkeypatch, frequent):
    monkeypatch.setattr(token_counts, "FREQUENT", frequent)
    found = token_counts.token_counts(documents(spark, odd_rows), tokenizer_json()).collect()
    expected = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in odd_rows]
    assert sorted(map(tuple, found), key=sort_key) == sorted(expected, key=sort_key)


def test_ids_are_the_librarys_for_any_characters(library):
    r = random.Random(1)
    coder = pre_tokenizer(tokenizer_json())
    for _ in range(3000):
        text = "".join(chr(r.choice([r.randrange(0x250), r.randrange(128), 32, 39, r.randrange(97, 123), r.randrange(0x3000)])) for _ in range(40))
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(coder.ids(text), "<u4").tolist() == ids
        assert sum(coder.lengths(coder.split(text))) == len(ids)


@pytest.mark.parametrize("space", [" ", "\n", " \n\t"])
def test_ids_of_very_long_white_space(library, space):
    text = f"before{space * (1_200_000 // len(space))}after  it"
    coder = pre_tokenizer(tokenizer_json())
    ids = library.encode(text, add_special_tokens=False).ids
    assert np.array_equal(np.frombuffer(coder.ids(text), "<u4"), ids)
    assert sum(coder.lengths(coder.split(text))) == len(ids)


def test_every_token_is_packed_once(spark, odd_rows, library):
    capacity = 256
    rows = packing.pack_documents(documents(spark, odd_rows), tokenizer_json(), capacity=capacity, with_ids=True).toPandas()
    sequences = rows.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (sequences["length"].sum() <= capacity).all()
    assert sorted(sequences.groups) == list(range(len(sequences)))
    for _, pieces in sequences:
        assert pieces["offset"].tolist() == [0, *pieces["length"].cumsum()[:-1]]
    assert all(zlib.crc32(p.ids) == p.ids_crc32 and len(p.ids) == 4 * p.length for p in rows.itertuples())
    texts = collections.Counter((i, tuple([*library.encode(t or "", add_special_tokens=False).ids, 1])) for i, t in odd_rows)
    for (key, ids), copies in texts.items():
        mine = rows[(rows.doc_id == key) if key is not None else rows.doc_id.isna()]
        parts = sorted((p.start, tuple(np.frombuffer(p.ids, "<u4"))) for p in mine.itertuples() if p.doc_tokens == len(ids))
        assert sum((part for _, part in parts[::copies]), ()) == ids
        assert len(parts) % copies == 0


def test_padding_is_small():
    r = random.Random(2)
    for tokens in [1, 2, 2047, 2048, 2049, *(r.randrange(1, 20_000) for _ in range(500))]:
        pieces = packing.cut(tokens)
        assert sum(pieces) == tokens and max(pieces) <= 2048
        assert all(p >= (1 - packing.SLACK) * (2048 // (2048 // p)) for p in pieces)


def test_licence_phrases_and_matching_statistics():
    automaton = licenses.LicenseAutomaton(licenses.TEMPLATES, licenses.PHRASES)
    texts = [licenses.words_of(t) for _, t in licenses.TEMPLATES] + [licenses.words_of(p) for p in licenses.PHRASES]
    runs = {tuple(w[a:b]) for w in texts for a in range(len(w)) for b in range(a + 1, len(w) + 1)}
    r = random.Random(3)
    vocabulary = sorted({x for w in texts for x in w}) + [b"other"] * 100
    for _ in range(300):
        words = []
        while len(words) < 60:
            source = r.choice(texts)
            start = r.randrange(len(source))
            words += source[start:start + r.randrange(1, 14)] if r.random() < 0.6 else [r.choice(vocabulary)]
        phrases, matches = automaton.scan(words)
        assert sorted(phrases) == sorted(
            (label, i) for p, label in licenses.PHRASES.items() for i in range(len(words))
            if words[i:i + len(p.split())] == licenses.words_of(p))
        longest = []
        for i in range(len(words)):
            size = 0
            while size <= i and tuple(words[i - size:i + 1]) in runs:
                size += 1
            longest.append(size)
        ends = [(i, n) for i, n in enumerate(longest)
                if n >= licenses.LONG_MATCH and (i + 1 == len(words) or longest[i + 1] != n + 1)]
        assert [m[:2] for m in matches] == ends


def test_licence_spans_bridge_fillings(spark, odd_rows):
    notice = dict(licenses.TEMPLATES)["mit"].replace("charge, to any", "charge, by Example Makers of Nowhere, to any")
    rows = [*odd_rows, (70, f"code here {notice} more code"), (71, notice[:200]), (72, "The MIT-License and the mit LICENSE")]
    found = licenses.license_matches(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    (span,) = [s for s in by_id[70].spans if s.label == "mit"]
    assert span.first == 2 and span.last == by_id[70].n_words - 3 and span.covered > 0.95
    assert all(s.covered < licenses.COVERED for s in by_id[71].spans)
    assert [tuple(p) for p in by_id[72].phrases] == [("mit", 1), ("mit", 5)]
    assert by_id[0].n_words == 0 and by_id[0].phrases == [] and by_id[0].spans == []


def plain_quality(text):
    words = re.findall("[^\x20\x09-\x0D]+", text or "")
    seen = collections.Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    hit = {i + k for i in range(len(words) - 7) if seen[tuple(words[i:i + 8])] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(hit))


def test_quality_counts(spark, odd_rows):
    r = random.Random(4)
    line = sentence(r, words=9)
    rows = [*odd_rows, (80, f"{line}\n{line}\n\n{line} end | # <b>"), (81, "er " * 30), (82, sentence(r, words=19))]
    found = quality.judge_quality(documents(spark, rows), None).collect()
    expected = sorted(((i, *plain_quality(t)) for i, t in rows), key=sort_key)
    assert sorted((tuple(x)[:6] for x in found), key=sort_key) == expected
    verdicts = {x.doc_id: (x.base_failed, x.kept) for x in found}
    assert verdicts[81] == verdicts[82] == verdicts[0] == (True, False) and verdicts[50] == (False, True)


def test_quality_model_tells_held_out_documents_apart(spark):
    r = random.Random(6)
    rows = [(i, sentence(r) if i % 2 else " ".join(w + "%%%" for w in sentence(r).split())) for i in range(300)]
    docs = documents(spark, rows)
    labels = docs.selectExpr("doc_id", "doc_id % 2 as quality").filter("doc_id < 200")
    model = quality.learn_quality(docs, labels)
    judged = quality.judge_quality(docs.filter("doc_id >= 200"), model).collect()
    assert all(x.kept == bool(x.doc_id % 2) for x in judged)
    assert quality.learn_quality(docs, labels.filter("quality = 1")) is None
    assert quality.learn_quality(docs, labels.limit(0)) is None


def test_quality_model_learns_a_rare_class(spark):
    r = random.Random(6)
    rows = [(i, " ".join(w + "%%%" for w in sentence(r).split()) if i % 100 == 0 else sentence(r)) for i in range(5000)]
    docs = documents(spark, rows)
    labels = docs.selectExpr("doc_id", "if(doc_id % 100 = 0, 0, 1) as quality").filter("doc_id < 4000")
    model = quality.learn_quality(docs, labels, most=40)
    judged = quality.judge_quality(docs.filter("doc_id >= 4000"), model).collect()
    assert all(x.kept == bool(x.doc_id % 100) for x in judged)


def test_longest_url_rule_decides(spark):
    urls = [
        None, "", "no scheme", "http://example.com", "http://example.com/", "https://EXAMPLE.com/en/x?a=/y", "http://www.example.com/en/",
        "http://a.www.example.com/en/1#x", "http://notexample.com/en/", "http://x.net/es/1", "http://x.net/es", "http://net/fr/", "ftp://x.org/a://b",
        "http://example.com/enough",
    ]
    pages = spark.createDataFrame([(i, u, "h", "r") for i, u in enumerate(urls)], "page_id int, url string, host string, rule string")

    def plain(url):
        host, path = re.fullmatch(r"(?s).*?://([^/?#]*)([^?#]*).*", url or "").groups() if "://" in (url or "") else ("", "")
        host = lowered(host)
        fits = [(len(h + p), v == "block", h + p, v) for v, h, p in url_rules.RULES
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[2:] if fits else (None, "allow")))

    found = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages).collect()}
    assert found == {i: plain(u) for i, u in enumerate(urls)}
    partial = url_rules.UrlTrie([("block", "a.com", "/pri"), ("allow", "a.com", "/private/x")])
    assert partial.longest("b.a.com", "/private/xy") == ("a.com/private/x", "allow")
    assert partial.longest("a.com", "/price") == ("a.com/pri", "block") and partial.longest("a.com", "/p") is None


def test_empty_tables(spark):
    none = documents(spark, [(1, "x")]).limit(0)
    assert token_counts.token_counts(none, tokenizer_json()).count() == 0
    assert packing.pack_documents(none, tokenizer_json()).count() == 0
    assert licenses.license_matches(none).count() == 0
    assert quality.judge_quality(none, None).count() == 0
