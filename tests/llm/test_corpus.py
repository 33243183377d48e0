"""Corpus operators against plain Python on small made-up rows, odd ones included."""

from __future__ import annotations

import functools
import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from opsledger.llm import (exact_dedup, language_mix, page_text, quality_score, repeated_text, secret_scan, source_mix,
                           text_near_dedup, token_stream, vector_near_dedup)

SCHEMA = "doc_id long, text string, lang string, source string, kept int, row string"


def _documents(spark):
    """Made-up documents with nulls, an empty and a long text, copies, near copies, ties and clashing column names."""
    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choice("aeioubcdrst") for _ in range(rng.randint(2, 8))) for _ in range(n))
    base = prose(200)
    texts = [base, base, base.replace(" ", "\n"), base + " one more word", prose(150), prose(6000), "", None, " \t\n",
             "word", "Word", base[:700] + " " + prose(80), "12 34 !!", "x" * 3000, prose(90) + " " + base[300:900]]
    rows = [(i, t, "en" if i % 2 else None, ["b", "a", None][i % 3], 1, "r") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, base, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def docs(spark):
    return _documents(spark).persist()


@pytest.fixture(scope="module")
def rows(docs):
    return docs.select("doc_id", "text", "source").collect()


def _groups(n, linked):
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for i in range(n):
            for j in range(n):
                if label[j] < label[i] and linked(i, j):
                    label[i], changed = label[j], True
    return label


@pytest.mark.parametrize("weak_hash", [False, True])
def test_exact_duplicates(docs, rows, weak_hash):
    bare = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    found = exact_dedup.duplicate_groups(docs, content_hash=(lambda c: F.length(c) % 2) if weak_hash else F.md5).collect()
    assert len(found) == len(rows)
    for doc_id, text, _ in rows:
        same = [r for r in rows if bare(r.text) == bare(text)]
        keep = min(same, key=lambda r: (-len(r.text or ""), r.doc_id is None, r.doc_id or 0)).doc_id
        digest = hashlib.sha256(bare(text).encode()).hexdigest()
        assert (doc_id, keep, len(same), doc_id == keep, digest) in [tuple(f) for f in found]
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({bare(r.text) for r in rows})


def test_near_duplicates(docs, rows):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} if words else set()
    rows = sorted((r for r in rows if r.doc_id is not None), key=lambda r: r.doc_id)
    sets = [shingles(r.text) for r in rows]
    labels = _groups(len(rows), lambda i, j: sets[i] and sets[j] and
                     100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]))
    found = text_near_dedup.near_duplicate_groups(docs, width=2).collect()
    want = {(r.doc_id, len(s), rows[label].doc_id) for r, s, label in zip(rows, sets, labels)}
    assert {(f.doc_id, f.n_shingles, f.component_id) for f in found if f.doc_id is not None} == want
    assert all(f.kept == (f.doc_id is None or f.doc_id == f.component_id) for f in found)


def test_near_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((12, 20))
    vectors = [[float(x) for x in centres[i % 12] + rng.standard_normal(20) * 0.25 * (i % 4)] for i in range(120)]
    odd = [None, [], [0.0] * 20, [float("nan")] * 20, [None] * 20, vectors[0], [x * 1e-200 for x in vectors[0]]]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    x = np.array([*vectors, *[[np.nan] * 20] * 5, vectors[0], vectors[0]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.9
    labels = _groups(len(x), lambda i, j: linked[i, j])
    found = vector_near_dedup.near_vector_groups(table).collect()
    assert {(f.vec_id, f.n_links, f.component_id) for f in found} == {
        (i, max(int(linked[i].sum()) - 1, 0), labels[i]) for i in range(len(x))}


def test_repeated_text(docs, rows):
    texts = [(r.text or "").encode() for r in rows]
    seen: dict[bytes, int] = {}
    for t in texts:
        for i in range(len(t) - 399):
            seen[t[i:i + 400]] = seen.get(t[i:i + 400], 0) + 1
    want = []
    for r, t in zip(rows, texts):
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 399):
            gone[i:i + 400] |= seen[t[i:i + 400]] > 1
        want.append((r.doc_id, int(gone.sum()), np.frombuffer(t, np.uint8)[~gone].tobytes()))
    found = [(f.doc_id, f.n_removed, bytes(f.kept)) for f in repeated_text.remove_repeated_text(docs).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_tokens_match_the_library(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    stream = token_stream.TokenStream(token_stream.read_definition(path))
    pieces = [" ", "  ", "\n", "a", "'s", "''", "12", "é", "中文", "<|endoftext|>", "\x85", "\xa0", "!", "😀", "ª²"]
    rng = random.Random(1)
    texts = ["".join(rng.choice(pieces) for _ in range(300)) for _ in range(20)] + ["".join(
        rng.choice("aabehrtsingo") for _ in range(4000)), "ab" * 50000, "中" * 2000, *[r.text or "" for r in rows]]
    for text in texts:
        want = stream.tokenizer.encode(text, add_special_tokens=False).ids
        blocks = list(stream.encode(text))
        assert np.frombuffer(b"".join(blocks), "<u4").tolist() == want
        assert "".join(stream.decode(iter(blocks))) == text
    assert token_stream.encode_documents(docs, path).filter("n_tokens = size(ids)").count() == len(rows)


def test_token_ids_become_text_again(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = token_stream.encode_documents(docs, path)
    found = token_stream.decode_documents(coded, path).collect()
    assert sorted((str(r.doc_id), r.text) for r in found) == sorted((str(r.doc_id), r.text or "") for r in rows)
    digest = lambda data: hashlib.sha256(data).hexdigest()
    want = [(r.doc_id, len(r.ids), digest(np.array(r.ids, "<u4").tobytes()), digest(r.text.encode())) for r in found]
    assert sorted(map(tuple, token_stream.round_trip(docs, path).collect()), key=str) == sorted(want, key=str)


def test_late_copies_are_spread_over_slices(spark):
    # A source that sends 20,000 copies up to time 50, beside one that sends as many up to time 2.
    times = spark.range(20_000).selectExpr("explode(array(id * 50D / 20000, id * 2D / 20000)) finish")
    sliced = times.select("finish", source_mix.time_slice(F.col("finish"), 40).alias("slice"))
    assert max(r["count"] for r in sliced.groupBy("slice").count().collect()) <= 2 * 40_000 / 40
    slices = [r.slice for r in sliced.orderBy("finish").collect()]
    assert slices == sorted(slices)


def test_source_mix(docs, rows):
    found = source_mix.mix_plan(docs).collect()
    assert len(found) == len(rows) and all(f.taken in (0, f.size, 2 * f.size) for f in found)
    assert abs(sum({f.source_size: f.target for f in found}.values()) - 1.5 * sum(f.size for f in found)) < 1e-6
    assert sorted(found, key=str) == sorted(source_mix.mix_plan(docs).collect(), key=str)
    assert source_mix.mix_documents(docs).columns == docs.columns


def test_secrets(spark):
    # Made-up credentials.
    key, text = "AKIA" + "Q7" * 8, "é token=secret: abcdefgh12 api_key='0123456789' "
    table = spark.createDataFrame([(1, text + key), (2, None), (3, "user=ann"), (4, "user=ann password=abcdefgh"),
                                   (4, "user=ann password=abcdefgh")], "doc_id long, text string")
    found = {r.doc_id: [(secret_scan.KINDS[s.kind].name, s.start, s.end) for s in r.spans]
             for r in secret_scan.scan_secrets(table).collect()}
    assert found == {1: [("assign", 27, 46), ("access", 48, 68)], 2: [], 3: [], 4: [("user", 0, 8), ("assign", 9, 26)]}


def test_secrets_like_a_plain_search(spark):
    # Made-up credentials and what resembles them.
    pieces = ["password: ", "Token=", "api_key = '", "user=ann ", "login: bob, ", "https://host.example/x ", "1ab://c ",
              "10.0.0.1 ", "AKIA" + "Z9" * 6, "AKIA12 ", "0a" * 16, "0a" * 15 + " ", "Qw/+" * 10 + " ", "é ", "\n", "' ",
              "abcdefgh ", "abc ", "plain words " * 12, "😀"]
    rng = random.Random(6)
    texts = ["".join(rng.choice(pieces) for _ in range(40)) for _ in range(60)]

    def search(text):
        found = []
        for number, kind in enumerate(secret_scan.KINDS):
            pattern = re.sub(r"\(\(\?i\)([^)]*)\)", r"((?i:\1))", kind.pattern)
            found += [(m.start(), number, m.end()) for m in re.finditer(pattern, text) if len(m[kind.group]) >= kind.least]
        role = lambda span: secret_scan.KINDS[span[1]].role == "secret"
        return sorted(a for a in found if not secret_scan.KINDS[a[1]].weak or any(
            role(a) != role(b) and b[0] <= a[2] + 200 and a[0] <= b[2] + 200 for b in found))

    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.scan_secrets(table).collect()}
    assert found == {i: search(t) for i, t in enumerate(texts)}


def test_everyday_text_and_long_runs_have_no_secrets(spark):
    table = spark.createDataFrame([(1, "login: ann, see https://example.com/help"), (2, "xyz" * 400_000)],
                                  "doc_id long, text string")
    assert [r.spans for r in secret_scan.scan_secrets(table).collect()] == [[], []]


def test_pages(spark):
    page = lambda i: (f"<html><body><div class=nav>menu {i}</div><div><p>Welcome to us</p><div><p>Story {i} a&amp;b<br>c"
                      f"<p>More\n of <b>{i}</b></div></div><script>x</script></body></html>")
    table = spark.createDataFrame([*[(i, "http://Host.example/a", page(i)) for i in range(6)], (7, None, None),
                                   (8, "x", "plain")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract_main_text(table).collect()}
    assert found == {**{i: f"Story {i} a&b c More of {i}" for i in range(6)}, 7: "", 8: "plain"}


def _main_texts(pages):
    """Main text of made-up pages of one host."""
    trees = [page_text.parse_page(html) for html in pages]
    wrappers = [w for w in map(page_text.page_wrapper, trees) if w]
    slot = page_text.content_slot(functools.reduce(page_text.merge_wrappers, wrappers))
    return [page_text.main_text(tree, slot) for tree in trees], slot


@pytest.mark.parametrize("page", [
    "<body class='single has-sidebar'><div class=menu>Home</div><div><p>{}</p></div></body>",
    "<body><form id=all><div class=menu>Home</div><div><p>{}</p></div></form></body>",
    "<main class=footer-top-visible><p>{}</p></main>",
    "<h1>{}</h1><div class='page has-sidebar'><p>{}</p><p>and more of it</p></div>"])
@pytest.mark.parametrize("n", [1, 6])
def test_pages_named_like_boilerplate(page, n):
    stories = [f"Story {'abcdefgh'[i]} told at length" for i in range(n)]
    texts, _ = _main_texts([page.replace("{}", story) for story in stories])
    assert all(story in text and "Home" not in text for story, text in zip(stories, texts))


def test_pages_with_names_of_their_own():
    words = ["".join(p) for p in itertools.permutations("abcde")]
    pages = [f"<div>Top {w}</div><article class='{w} post'><div id=x{w}><p>Story {w}</p></div></article>" for w in words]
    texts, slot = _main_texts(pages)
    assert texts == [f"Story {w}" for w in words]
    trees = [page_text.page_wrapper(page_text.parse_page(html)) for html in pages]
    elements = lambda w: 1 + sum(map(elements, w["inner"]))
    assert elements(functools.reduce(page_text.merge_wrappers, trees)) == 5


def test_template_inside_articles():
    page = "<article><p>Read our paper</p><p>Story {}</p><p>It ends {}</p></article>"
    assert _main_texts([page.replace("{}", w) for w in "abcdef"])[0] == [f"Story {w} It ends {w}" for w in "abcdef"]
    # Copies of one page do not make its text template.
    assert _main_texts([page.replace("{}", "a")] * 9)[0] == ["Read our paper Story a It ends a"] * 9


def test_reader_comments_go_and_headings_stay():
    comments = "<div class='comment-list'><article class=comment><p>{} I think so too, and at length</p></article></div>"
    page = ("<article><header><h1>Title {}</h1></header><h2>Background</h2><p>Story {}</p>" + comments * 5 + "</article>"
            "<section id=comments><p>{} likes it</p></section>")
    assert _main_texts([page.replace("{}", w) for w in "abcdefgh"])[0] == [f"Title {w} Background Story {w}" for w in "abcdefgh"]


@pytest.mark.parametrize("depth", [90, 99, 100, 101, 150, 100_000])
def test_deeply_nested_pages(depth):
    inner = "<p>First {}</p>one<div class=ad><p>Buy<b> it</b></p></div><script>x</script>two {}<div>three</div>"
    pages = ["<div>" * depth + inner.replace("{}", w) + "</div>" * (depth // 2) + f"<p>Last {w}</p>" for w in "abcdefgh"]
    texts, slot = _main_texts(pages[:1 if depth > 1000 else 8])
    assert "template" in slot
    assert texts[0] == ("First a one two a three Last a" if depth > 1000 else "First a two a Last a")


def test_unclosed_elements_on_one_page_in_a_table(spark):
    table = spark.createDataFrame([(1, "http://a.example/", "<div><span class=x>" * 20_000 + "a"), (2, "http://a.example/", "<p>b")],
                                  "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract_main_text(table).collect()}
    assert found == {1: "a", 2: "b"}


def test_template_on_most_pages():
    notice = "All rights are reserved by us. " * 20
    pages = [f"<div><p>{notice}</p><div>Story {w}</div></div>" for w in "abcdefghi"]
    texts, _ = _main_texts([*pages, "", "<section>Another layout</section>"])
    assert texts == [*[f"Story {w}" for w in "abcdefghi"], "", "Another layout"]


def test_languages_and_quality(docs, rows):
    model = language_mix.learn_languages(docs)
    found = {r.doc_id: r for r in language_mix.identify_languages(docs, model).collect()}
    assert found[12].lang_pred == found[7].lang_pred == "und" and found[0].lang_pred == "en"
    scores = {r.doc_id: r for r in quality_score.score_quality(docs).collect()}
    assert len(scores) == len({r.doc_id for r in rows}) and scores[7].score == 0 and not scores[8].kept


def test_texts_in_many_languages():
    # Made-up languages, each with letters of its own.
    alphabets = ["abcd", "efgh", "ijkl", "mnop", "qrst", "uvwx"]
    rng = random.Random(3)
    prose = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(200))
    counts = np.full((language_mix.BUCKETS, 6), language_mix.SMOOTHING)
    for i, letters in enumerate(alphabets):
        counts[:, i] += np.bincount(language_mix.words_of([prose(letters)]).buckets, minlength=language_mix.BUCKETS)
    model = language_mix.LanguageModel(alphabets, np.log(counts / counts.sum(0)).astype(np.float32))
    mixed, single = language_mix.mixtures([" ".join(map(prose, alphabets)), prose("abcd")], model)
    assert np.allclose(mixed, 1 / 6, atol=0.01) and single.tolist() == [1, 0, 0, 0, 0, 0]


def test_documents_without_any_label_stay(spark, docs):
    bare = docs.withColumn("lang", F.lit(None).cast("string"))
    found = corpus_pipeline.known_language(spark, bare, "")
    want = bare.filter("text rlike '[a-zA-Z]'")
    assert found.columns == docs.columns and want.count() > 10
    assert sorted(found.collect(), key=str) == sorted(want.collect(), key=str)


@pytest.mark.parametrize("job", [
    exact_dedup.duplicate_groups, exact_dedup.drop_exact_duplicates, text_near_dedup.near_duplicate_groups,
    repeated_text.remove_repeated_text, source_mix.mix_plan, source_mix.mix_documents, secret_scan.scan_secrets,
    quality_score.score_quality, lambda d: language_mix.identify_languages(d, language_mix.learn_languages(d)),
    lambda d: vector_near_dedup.near_vector_groups(d.selectExpr("doc_id vec_id", "array(1D) embedding")),
    lambda d: page_text.extract_main_text(d.selectExpr("doc_id page_id", "source url", "text html"))])
def test_empty_tables(docs, job):
    assert job(docs.filter("false")).count() == 0
