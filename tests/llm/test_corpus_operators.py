"""Corpus operators against brute force, round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from yearlens.llm import (byte_pairs, embeddings, fingerprints, language_model, main_text, mixing,
                          near_duplicates, quality, secrets, toxicity)
from yearlens.llm.components import connected_components
from yearlens.llm.scratch import Scratch

RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choice("abcdefgh") for _ in range(RNG.randint(2, 8))) for _ in range(400)]
ODD_TEXTS = [None, "", "  \n\t ", "one two", "one two", "x" * 50_000]


def prose(n: int) -> str:
    return " ".join(RNG.choice(VOCABULARY) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: odd ones, exact and near copies, repeated and missing ids, odd columns."""
    texts = [*ODD_TEXTS, *(prose(RNG.randint(5, 120)) + "\n" + prose(9) for _ in range(60))]
    for text in texts[10:30]:
        words = text.split(" ")
        words[RNG.randrange(len(words))] = "changed"
        texts += [text, " ".join(words)]
    rows = [(i, text, f"s{i % 3}" if i % 7 else None, "clash") for i, text in enumerate(texts)]
    rows += [rows[8], (None, prose(20), "s1", "clash"), (None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, key string").repartition(4).cache()


def rows_of(frame, key="doc_id"):
    return sorted(frame.collect(), key=lambda r: (r[key] is None, r[key] or 0))


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(docs):
    known = [r for r in docs.dropDuplicates().collect() if r.doc_id is not None]
    sets, group = {r.doc_id: shingles(r.text) for r in known}, {r.doc_id: r.doc_id for r in known}
    for _ in range(5):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = rows_of(near_duplicates.near_duplicate_groups(docs))
    assert len(found) == docs.count()
    for row in found:
        if row.doc_id is not None:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), group[row.doc_id])
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect() if r.doc_id is not None} == set(group.values())


def test_components_of_chains_stars_and_later_links(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    star = [(7, k) for k in range(200, 230)]
    scratch = Scratch(spark, "components")
    first = connected_components(spark.createDataFrame(chain + star + [(5, 5)], "a long, b long"), scratch, "first")
    assert {tuple(r) for r in first.collect()} == {(k, 100) for k in range(101, 161)} | {(k, 7) for k in range(200, 230)}
    both = connected_components(spark.createDataFrame([(160, 229), (1, 2)], "a long, b long"), scratch, "both", first)
    assert {tuple(r) for r in both.collect()} == {(k, 7) for k in [*range(100, 161), *range(200, 230)]} | {(2, 1)}
    none = connected_components(spark.createDataFrame([], "a long, b long"), scratch, "none")
    assert none.count() == 0


def test_mix_meets_targets_and_limits(docs):
    found = rows_of(mixing.source_mix(docs))
    assert found == rows_of(mixing.source_mix(docs)) and len(found) == docs.count()
    assert all(0 <= r.copies <= 2 for r in found)
    largest = max(r["size"] for r in found)
    for source in {r.source for r in found}:
        rows = [r for r in found if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in rows) - rows[0].target) <= largest
    assert mixing.source_targets({"a": 10, "b": 100, None: 100}, (3, 1, 2), 1.5, 2) == pytest.approx(
        {"a": 20, "b": 295 / 3, None: 590 / 3})


def test_secrets_match_python_expressions(spark):
    # Made-up credentials.
    texts = ["é token = \"abcdef123456\" and PASSWORD:short1", "secret=abc token=token\"=abcdefgh", "AKIA" + "Q7" * 9,
             "ab" * 20 + " api_key='" + "0f" * 16 + "'", None, "", "nothing here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assign = re.compile(secrets.RULES[0].pattern)
    for row in rows_of(secrets.secret_report(docs)):
        text = texts[row.doc_id] or ""
        spans = [(m.start(), m.end(), 0) for m in assign.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), m.end(), 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), m.end(), 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        written = ",".join(f"{secrets.RULES[k].kind}:{a}:{b}" for a, b, k in sorted(spans))
        assert row.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(docs).collect()}
    assert clean[0] == "é [secret]\" and [secret]" and clean[4] is None and clean[6] == "nothing here"


def test_trigram_queries():
    assert secrets.trigram_query(r"[0-9a-f]{24,}") == []
    assert secrets.trigram_query(r"AKIA[A-Z]+") == [frozenset({"aki", "kia"})]
    assert len(secrets.trigram_query(r"(?:cat|horse)\d")) == 2


def test_tokens_equal_the_public_encoder(docs):
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    public = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    bpe = byte_pairs.ByteBPE(ranks)
    letters = "abcdeT  \n\t'é漢🙂\x85​1½!?.,_ßСд"
    for _ in range(3000):
        text = "".join(RNG.choice(letters) for _ in range(RNG.randint(0, 30)))
        ids = bpe.encode(text)
        assert ids == public.encode_ordinary(text) and "".join(bpe.decode_stream(ids)) == text
        assert "".join(bpe.decode_stream(ids, 3)) == text
    texts = Counter(hashlib.sha256((r.text or "").encode()).hexdigest() for r in docs.collect())
    assert Counter(r.decoded_sha256 for r in byte_pairs.token_digests(docs, ranks).collect()) == texts


def test_decoded_digests_come_from_the_stream(docs, monkeypatch):
    ranks = {bytes([i]): i for i in range(256)}
    monkeypatch.setattr(byte_pairs.ByteBPE, "decode_stream", lambda self, ids, at_once: iter(["streamed"]))
    job = []
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, function, schema: job.append(function))
    byte_pairs.token_digests(docs, ranks)
    rows = [r for b in job[0](iter([pa.record_batch([pa.array([1]), pa.array(["text"])], names=["doc_id", "text"])])) for r in b.to_pylist()]
    assert rows[0]["decoded_sha256"] == hashlib.sha256(b"streamed").hexdigest()


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 16))
    near = base[:20] / np.linalg.norm(base[:20], axis=1, keepdims=True) + rng.normal(size=(20, 16)) * 0.05
    vectors = [*base.tolist(), *near.tolist(), base[0].tolist(), base[0].tolist(), [0.0] * 16, [math.nan] * 16, None, [None] * 16, []]
    rows = [(i, v, i % 2 if i < 64 and i != 5 else None) for i, v in enumerate(vectors)]
    found = rows_of(embeddings.similar_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")), "vec_id")
    expected = []
    for i, v, label in rows:
        links = [j for j, w, other in rows if i != j and label is not None and label == other and v and w and np.linalg.norm(v) > 0
                 and np.linalg.norm(w) > 0 and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93]
        expected.append(len(links))
    assert [r.n_links for r in found] == expected and sum(expected) > 10


def test_e8_decoding_is_nearest():
    points = np.random.default_rng(1).normal(size=(200, 8)) * 2
    found = embeddings.nearest_e8(points)
    distance = np.linalg.norm(points - found, axis=1)
    others = np.linalg.norm(points[:, None] - (found[:, None] + embeddings.ROOTS), axis=2).min(1)
    assert len(embeddings.ROOTS) == 240 and (distance <= others + 1e-9).all()


def test_fingerprints_tell_shared_paragraphs(spark):
    lines = [f"line {i}" for i in range(400)]
    texts = ["\n".join(lines[:6]), "\n".join(lines[:6]), "\n".join(lines[3:90]), None, "", "\n".join(lines),
             " ".join(f"Made {i} up line." if i % 2 else f"Made up to {i} sea." for i in range(3000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs).collect()}
    assert found[0].fingerprint == found[1].fingerprint != found[2].fingerprint
    for i, row in found.items():
        text, following = texts[i] or "", texts[i - 1] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        own = set(re.split(fingerprints.PARAGRAPH_END, text)) - {""}
        for other, near in ((edited, row.near_edited), (following, row.near_next)):
            both = own | set(re.split(fingerprints.PARAGRAPH_END, other)) - {""}
            assert near == pytest.approx(len(own & set(re.split(fingerprints.PARAGRAPH_END, other))) / len(both) if both else 1)


def test_next_texts_in_even_ranges(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "BUCKET_ROWS", 20)
    ids = [*range(400), 400, 400, 10**15, -(1 << 63), *[None] * 300]
    docs = spark.createDataFrame([(k, f"text {i}") for i, k in enumerate(ids)], "doc_id long, text string").repartition(3)
    sizes = Counter(r[0] for r in docs.select(fingerprints.id_ranges(docs)).collect())
    assert max(sizes.values()) <= 60 and sum(sizes.values()) == len(ids)
    hashes = {r.text: r.h for r in docs.selectExpr("text", "xxhash64(text) h").collect()}
    order = [f"text {i}" for i in sorted(range(len(ids)), key=lambda i: (ids[i] is None, -(ids[i] or 0), hashes[f"text {i}"]))]
    found = {r.text: r.next_text for r in fingerprints.with_next_text(docs, Scratch(spark, "next")).collect()}
    assert found == dict(zip(order, order[1:] + order[:1]))


def test_language_model_matches_plain_counts(docs):
    found = {r.doc_id: r for r in language_model.score_documents(docs).collect()}
    texts = [(r.doc_id, re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower())) for r in docs.collect()]

    def ngrams(words):
        return Counter(tuple(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))

    every, total = sum((ngrams(words) for _, words in texts), Counter()), sum(len(words) for _, words in texts)
    expected = {i: [0, 0, 0.0] for i, _ in texts}
    for i, words in texts:
        others = every - ngrams(words)
        for end in range(1, len(words) + 1):
            most = n = min(end, 3)
            while n > 1 and not others[tuple(words[end - n:end])]:
                n -= 1
            gram = tuple(words[end - n:end])
            share = others[gram] / others[gram[:-1]] if n > 1 else max(others[gram], 1) / (total - len(words))
            expected[i] = [a + b for a, b in zip(expected[i], (1, n < most, math.log(0.4 ** (most - n) * share)))]
    assert set(found) == set(expected)
    for i, (n_words, n_backed_off, log_score) in expected.items():
        assert (found[i].n_words, found[i].n_backed_off) == (n_words, n_backed_off)
        assert found[i].log_score == pytest.approx(log_score)


def test_language_model_in_many_slices_and_parts(docs, monkeypatch):
    whole = rows_of(language_model.score_documents(docs))
    monkeypatch.setattr(language_model, "SLICE_BYTES", 5_000)
    monkeypatch.setattr(language_model, "PART_BYTES", 3_000)
    cut = rows_of(language_model.score_documents(docs))
    assert [r[:3] for r in cut] == [r[:3] for r in whole]
    assert [r.log_score for r in cut] == pytest.approx([r.log_score for r in whole])


def test_main_text_keeps_the_article_only(spark):
    # A made-up page with parts that do not belong to its article.
    page = ("<html><head><title>t</title></head><body><nav><a>menu</a></nav><article><h1>Head &amp; line</h1><p><b>bo</b>ld  text<br>more"
            "<p>second<div class='ad box'>buy</div><script>var t='</p>';</script><section class=comments>rude</section></article>"
            "<footer>foot</footer>")
    plain = "<body><div>Site name</div><div><p>story {}</p></div></body>"
    around = "<body>Site name<div><p>story {}</p></div></body>"
    rows = [(0, "http://a.example/1", page), (1, None, None), (2, "x", ""), *((i, "http://b.example/", plain.format(i)) for i in range(3, 12)),
            *((i, "http://c.example/", around.format(i)) for i in range(12, 20))]
    found = {r.page_id: r for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0].text == "Head & line bold text more second" and found[0].n_chars == 33
    assert found[1].text == found[2].text == "" and found[5].text == "story 5"
    assert found[15].text == "story 15"


def test_template_is_what_most_pages_share(spark):
    # Made-up pages of one host, a few of them without its menu and notices.
    page = "<body><div>Menu</div><div>Imprint</div><div>Terms</div><div>story {}</div><p>Notice</p></body>"
    rows = [(i, "http://a.example/", page.format(i) if i % 10 else f"<body><div>odd {i}</div><p>page</p></body>") for i in range(40)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3))
    assert {r.page_id: r.text for r in found.collect()} == {i: f"story {i}" if i % 10 else f"odd {i} page" for i in range(40)}


def test_template_aligns_articles_too(spark):
    # Made-up articles of one host with a notice after one to four paragraphs; one story repeats the menu's text once more.
    def page(i):
        story = "".join(f"<p>part {i} {part}</p>" for part in range(i % 4 + 1))
        return f"<body><article><div>Menu</div>{story}{'<div>Menu</div>' * (i == 7)}<p>This is a notice</p></article></body>"

    # Many copies of one long article are no template.
    copies = [(i, "http://copies.example/", f"<article><p>{'long story ' * 90}</p><p>seen {i} times</p></article>") for i in range(100, 110)]
    rows = [(i, "http://a.example/", page(i)) for i in range(40)] + copies
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3))
    texts = {i: " ".join(f"part {i} {part}" for part in range(i % 4 + 1)) + " Menu" * (i == 7) for i in range(40)}
    assert {r.page_id: r.text for r in found.collect()} == texts | {i: "long story " * 90 + f"seen {i} times" for i, _, _ in copies}


def best_match(left, right):
    """Most texts in common, by trying all ways."""
    if left.label != right.label:
        return 0
    if isinstance(left.label, int):
        return 1

    def best(a, b):
        return max(best(a[1:], b), best(a, b[1:]), best_match(a[0], b[0]) + best(a[1:], b[1:])) if a and b else 0
    return best(left.parts, right.parts)


def test_tree_matching_finds_the_most_common_texts():
    rng = random.Random(11)

    def tree(depth):
        node = main_text.Outline(rng.choice("ab") if depth < 3 else "")
        node.parts = [tree(depth - 1) if depth > 1 and rng.random() < 0.6 else main_text.Outline(rng.randrange(3)) for _ in range(rng.randrange(1, 5))]
        return node

    for _ in range(300):
        left, right = tree(3).measured(), tree(3).measured()
        found = main_text.match_trees(left, right)
        assert sum(isinstance(part.label, int) for part in found) == best_match(left, right)
        assert all(part.label == other.label for part, other in found.items())
        again = main_text.read_outline(main_text.write_outline(left))
        assert again.mark == left.mark


def test_long_pages_with_open_elements():
    rows = "".join(f"<tr><td>a{i}<td>b{i}" for i in range(3000))
    page = main_text.parse_page(f"<article><table>{rows}</table><dl><dt>t<dd>d<dt>t</dl>{'<b>' * 3000}deep<ul><li>x<ul><li>y</ul><li>z</ul></article>")
    assert main_text.main_text(page) == " ".join(f"a{i} b{i}" for i in range(3000)) + " t d t deep x y z"
    table = page.parts[0].parts[0]
    assert len(table.parts) == 3000 and [cell.tag for cell in table.parts[2999].parts] == ["td", "td"]
    assert main_text.template_keys(main_text.parse_page("<div>" * 5000 + "text")) > {0}


def test_marks_do_not_hide_articles():
    # Made-up pages whose class names mark layout around or on the article.
    pages = {'<div class="content has-sidebar"><article>story</article></div>': "story",
             '<article class="post comments-open"><h1 class="entry-header">Head</h1>story</article>': "Head story",
             '<h2>Site</h2><div class="content sidebar"><article>story</article></div>': "story",
             '<form id="page"><main class="widget">story</main></form>': "story",
             '<h2>Site</h2><article class="related">story</article>': "story",
             '<h2>Site</h2><div class="nav"><article>story</article></div>': "story",
             '<article>story</article><section class="comments"><article>rude</article></section>': "story",
             '<div>story</div><aside><article>teaser</article></aside>': "story"}
    assert {page: main_text.main_text(main_text.parse_page(page)) for page in pages} == pages


def labelled(spark, mark):
    rows, labels = [], []
    for i in range(600):
        words = [RNG.choice(VOCABULARY) for _ in range(30)]
        if i % 4 == 0:
            words = mark(words)
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 > 0), int(i % 4 == 0)))
    return (spark.createDataFrame([*rows, (None, None), (1000, "")], "doc_id long, text string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_quality_on_held_out_documents(spark):
    docs, labels = labelled(spark, lambda words: [w.upper() + "!!" for w in words])
    model = quality.train_quality(docs, labels.filter("doc_id < 400"))
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    right = [(scores[i] >= quality.THRESHOLD) == (i % 4 > 0) for i in range(400, 600)]
    assert np.mean(right) > 0.97 and all(0 <= s <= 1 for s in scores.values())
    assert 0 <= quality.fit(pa.array([], pa.string()), np.zeros(0)).score(pa.array([None, "a"]))[0] <= 1


def test_toxicity_on_held_out_documents(spark):
    docs, labels = labelled(spark, lambda words: [*words[:9], RNG.choice(["zornig", "zornige", "wutkopf"]), *words[9:]])
    model = toxicity.train_toxicity(docs, labels.filter("doc_id < 400"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    right = [(scores[i] >= toxicity.THRESHOLD) == (i % 4 == 0) for i in range(400, 600)]
    assert np.mean(right) > 0.97 and scores[1000] < 0.5
    hidden = toxicity.ToxicityModel({"idiot": 5.0, "trash": 5.0})
    assert hidden.measures("such an 1d10t", hidden.automaton())[0] > 0
    assert hidden.measures("a trash can", hidden.automaton())[0] == 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    for job in (near_duplicates.near_duplicate_groups, mixing.source_mix, mixing.mix_sources, secrets.secret_report,
                fingerprints.fingerprint_documents, language_model.score_documents):
        assert job(none).count() == 0


def test_close_vectors_meet_and_others_do_not():
    rng = np.random.default_rng(7)
    left, other = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in rng.normal(size=(2, 3000, 64)))
    other -= (other * left).sum(1, keepdims=True) * left
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    close = 0.93 * left + np.sqrt(1 - 0.93 ** 2) * other
    codes = embeddings.cell_codes(left)

    def met(others):
        return np.mean([len(np.intersect1d(a, b)) > 0 for a, b in zip(codes, embeddings.cell_codes(others))])

    assert met(close) > 0.98 and met(other) < 0.01


def test_quotes_inside_tags():
    pages = {"<p title=it's>Hello world</p>": "Hello world", '<p title="a > b">x</p>': "x", "<p data-a = '>'>y</p>": "y",
             "<article class=don't>It's <b>\"fine\"</b></article>": "It's \"fine\""}
    for page, text in pages.items():
        assert main_text.main_text(main_text.parse_page(page)) == text


def test_long_words_are_not_kept():
    encoder = byte_pairs.ByteBPE({bytes([b]): b for b in range(256)} | {b"ab": 256})
    assert encoder.encode("ab" * 500 + " ab") == [256] * 500 + [32, 256]
    assert all(len(word) <= byte_pairs.LONGEST_KEPT for word in encoder.words)
