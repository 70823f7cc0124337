"""Text jobs on small rows made up for the tests, against brute force and exact round trips."""

import hashlib
import os
import random
import zlib

import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortkit.llm import (
    bpe, digests, jaccard, packing, page_text, quality, sharding, token_counts, toxicity, url_rules)

FOLDER = os.environ.get("TOKENIZER_DIR", "")
SCHEMA = "doc_id long, text string, ids string, size string"


def made_up_texts():
    """Invented sentences with copies, small edits, odd characters, nulls and one long text."""
    rng = random.Random(3)
    words = [a + b for a in ("ka", "lo", "mi", "tu", "re") for b in ("ban", "dor", "fis", "gel", "hum")]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(12, 90))) for _ in range(25)]
    for text in texts[:8]:
        edited = text.split()
        edited[rng.randrange(len(edited))] = "changed"
        texts += [text, " ".join(edited), text.upper()]
    long = " ".join(rng.choice(words) for _ in range(6000))
    return [*texts, None, "", " \n\t", "x", "it's  <|endoftext|> é\x1c ² \U0001F600", "a b\na b\n a b", long]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "clash", "clash") for k, text in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[3], (None, "no id at all here", None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(docs):
    return [(row.doc_id, row.text or "") for row in docs.collect()]


def test_packing_covers_every_token_once(docs, empty):
    ranks = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    reference = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    found = packing.pack_documents(docs, ranks, 256).toPandas()
    expected = []
    for doc_id, text in texts_of(docs):
        ids = [*reference.encode(text, add_special_tokens=False).ids, 0]
        first = (len(ids) - 1) % 256 + 1
        for start, end in zip([0, *range(first, len(ids), 256)], range(first, len(ids) + 1, 256)):
            data = b"".join(i.to_bytes(4, "little") for i in ids[start:end])
            expected.append((doc_id, start, end - start, zlib.crc32(data)))
    got = [(None if pd.isna(r.doc_id) else int(r.doc_id), r.start, r.length, r.ids_crc32)
           for r in found.itertuples()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence.length.sum() <= 256
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]]
    assert found.sequence_id.nunique() <= -(-found.length.sum() // 256) + 1
    assert packing.pack_documents(empty, ranks).count() == 0


def test_exchanges_empty_sequences_down_to_the_least_number():
    import numpy as np
    lengths = np.random.default_rng(1).integers(20, 700, 2000)
    bins = packing.Bins(2048)
    bins.in_order(lengths)
    least, begun = -(-int(lengths.sum()) // 2048), len(bins.pieces)
    bins.improve(lengths)
    assert begun > 1.1 * least and sum(filled > 0 for filled in bins.filled) == least
    sequence, offset = packing.packed(lengths, 2048)
    assert sequence.max() + 1 == least and (offset + lengths).max() <= 2048
    assert [sorted(p) for p in bins.pieces if p] == [np.flatnonzero(sequence == n).tolist() for n in range(least)]


def test_large_groups_leave_few_needless_sequences():
    import numpy as np
    lengths = np.random.default_rng(0).integers(465, 901, 10_000)
    sequence, _ = packing.packed(lengths, 2048)
    assert np.bincount(sequence, lengths).max() <= 2048
    assert sequence.max() + 1 <= 1.02 * lengths.sum() / 2048


def test_encoding_equals_the_tokenizer_and_decodes_to_the_text(docs, empty):
    path = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    from tiktoken.load import load_tiktoken_bpe
    exact = tiktoken.Encoding("exact", pat_str=pattern, mergeable_ranks=load_tiktoken_bpe(path),
                              special_tokens={})
    found = bpe.decode_documents(bpe.encode_documents(docs, path), path).collect()
    expected = [(d, exact.encode_ordinary(t), t.encode()) for d, t in texts_of(docs)]
    assert sorted(((r.doc_id, r.ids, bytes(r.decoded)) for r in found), key=str) == sorted(expected, key=str)
    encoder = bpe.Encoder(open(path, "rb").read())
    for run in ("x" * 3000, "é" * 700 + "ab" * 500):
        assert encoder([run])[0].tolist() == exact.encode_ordinary(run)
    assert bpe.encode_documents(empty, path).count() == 0


def test_token_counts_equal_the_tokenizer(docs):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    exact = Tokenizer.from_file(path)
    found = [(r.doc_id, r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, path).collect()]
    expected = [(d, len(t.encode()), len(exact.encode(t, add_special_tokens=False).ids))
                for d, t in texts_of(docs)]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_components_equal_all_pairs(docs, empty):
    rows = [(d, t.translate(str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})).encode().split())
            for d, t in texts_of(docs)]
    sets = [{tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set() for _, w in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 85 * len(sets[i] | sets[j]):
                label = [label[j] if x == label[i] else x for x in label]
    expected = [(rows[i][0], len(sets[i]), min((rows[j][0] for j in range(len(rows)) if label[j] == label[i]
                                                and rows[j][0] is not None), default=None))
                for i in range(len(rows))]
    found = [tuple(r) for r in jaccard.similar_documents(docs, 4, 85).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert jaccard.similar_documents(empty).count() == 0
    kept = jaccard.one_of_each(docs, 4, 85)
    assert kept.columns == docs.columns
    assert kept.where("doc_id is not null").count() == len({c for d, _, c in expected if d is not None})


def components(names, links):
    label = {n: n for n in names}
    for a, b in links:
        old, new = label[a], label[b]
        label = {n: new if x == old else x for n, x in label.items()}
    return {frozenset(n for n in names if label[n] == x) for x in label.values()}


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_links_connect_the_same_sets_as_all_pairs(percent):
    import numpy as np
    rng = random.Random(percent)
    for _ in range(40):
        sets = []
        for _ in range(rng.randint(2, 40)):
            own = set(rng.choice(sets)) if sets and rng.random() < 0.6 else set(rng.sample(range(60), 30))
            sets.append((own ^ set(rng.sample(range(60), rng.randint(0, 5)))) or {1})
        pairs = [(i, j) for i in range(len(sets)) for j in range(i)
                 if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
        found = jaccard.linked_sets([np.array(sorted(s), np.uint64) for s in sets], percent)
        assert components(range(len(sets)), found) == components(range(len(sets)), pairs)


def test_phrases_that_all_texts_share_neither_link_nor_hide_links(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "PAIRED_GROUPS", 2)
    monkeypatch.setattr(jaccard, "COMPARED_HASHES", 500)
    rng = random.Random(5)
    phrases = [" ".join(f"w{rng.randrange(900)}" for _ in range(12)) for _ in range(12)]
    texts = [" ".join(rng.sample(phrases, 8)) for _ in range(60)]
    texts += [text + " more" for text in texts[:20]] + [" ".join(phrases)] * 3
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    pairs = [(i, j) for i in range(len(sets)) for j in range(i)
             if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in jaccard.similar_documents(rows).collect()}
    assert found == {n: min(c) for c in components(range(len(texts)), pairs) for n in c}


def test_rows_with_repeated_or_missing_ids_are_told_apart_by_text(spark):
    # Texts made up for the test; "near" differs from its pair in the last word.
    texts = [" ".join(f"{name}{k}" for k in range(40)) for name in "abcdef"]
    near = [text.rsplit(" ", 1)[0] + " changed" for text in texts]
    rows = [(1, texts[0]), (1, texts[1]), (1, texts[2]), (2, near[0]), (3, near[1]), (4, near[2]),
            (None, texts[3]), (None, texts[4]), (None, texts[5]), (7, near[3]), (8, near[4]), (None, near[5])]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((tuple(r)[::2] for r in jaccard.similar_documents(frame).collect()), key=str)
    assert found == sorted([(1, 1)] * 3 + [(2, 1), (3, 1), (4, 1), (7, 7), (8, 8), (None, 7), (None, 8),
                                           (None, None), (None, None)], key=str)
    kept = {tuple(r) for r in jaccard.one_of_each(frame).collect()}
    assert len(kept) == 6
    assert kept > {(1, texts[0]), (1, texts[1]), (1, texts[2]), (7, near[3]), (8, near[4])}


def test_fingerprints_follow_the_next_document(docs, empty):
    rows = sorted(texts_of(docs), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    following = [text for _, text in rows[1:] + rows[:1]]
    expected = [hashlib.sha256(digests.edited(t, n).encode()).hexdigest() for (_, t), n in zip(rows, following)]
    found = digests.fingerprint_documents(docs).toPandas()
    assert sorted(found.edited_sha256) == sorted(expected)
    assert found[["near_edited", "near_next"]].stack().between(0, 1).all()
    same = digests.as_text(digests.digest(["one two three", "one two three", "something else"]))
    assert same[0] == same[1] != same[2]
    assert digests.fingerprint_documents(empty).count() == 0


def test_shards_are_even_gapless_and_keep_copies_together(docs, empty):
    found = sharding.shard_documents(docs.where("length(text) < 5000 or text is null"), 4).toPandas()
    assert found["size"].groupby(found["shard"]).sum().max() < 1.3 * found["size"].sum() / 4
    assert found.groupby("text_crc32")["shard"].nunique().max() == 1
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert sharding.shard_documents(empty).count() == 0


def test_capacity_is_the_least_possible():
    from itertools import combinations
    rng = random.Random(5)
    for _ in range(30):
        sizes = [rng.randint(0, 20) for _ in range(9)]
        def largest(cuts):
            return max(sum(sizes[a:b]) for a, b in zip([0, *cuts], [*cuts, len(sizes)]))
        best = min(largest(cuts) for cuts in combinations(range(len(sizes) + 1), 2))
        assert largest(sharding.capacity_cuts(sizes, 3)) == best


def test_url_rules(spark):
    # Addresses made up for the test.
    urls = {"http://a.b.example.net/en/1": ("example.net/en/", "allow"),
            "http://EXAMPLE.net/de/": ("net/", "block"), "x://notexample.com/de/": (None, "allow"),
            "http://example.com/de/?q": ("example.com/de/", "block"), "http://example.com/de": (None, "allow"),
            "https://org/fr/x": ("org/fr/", "allow"), "http://a.net": (None, "allow"),
            "no scheme.net/": (None, "allow"), None: (None, "allow"), "": (None, "allow")}
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame([*url_rules.RULES.items(), (None, "block"), ("net/", "block")], "rule string, verdict string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert found == dict(enumerate(urls.values()))
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_cascade_is_exact_for_many_keys(spark):
    universe = spark.range(800_000).select("id", F.concat(F.lit("k"), "id").alias("key"))
    cascade = url_rules.Cascade(universe.select("key"), universe.where("id % 4 = 0").select("key"))
    assert len(cascade.levels) > 1
    wrong = universe.where(cascade.holds(F.col("key")) != (F.col("id") % 4 == 0))
    assert wrong.count() == 0


def test_quality_counts_and_rules(docs, spark):
    found = {r.doc_id: r for r in quality.count_texts(docs.where("doc_id is not null")).collect()}
    lines = [r for r in found.values() if r.doc_id == len(made_up_texts()) - 2][0]
    assert (lines.n_words, lines.n_dup_lines, lines.n_repeat_words, lines.word_chars) == (6, 1, 0, 6)
    rng = random.Random(2)
    values = pd.DataFrame({"a": [rng.random() for _ in range(900)], "b": [rng.random() for _ in range(900)]})
    bad = ((values.a > 0.7) & (values.b <= 0.4)).to_numpy()
    rules = quality.learned_rules(values, bad)
    caught = sum(quality._met(rule, values) for rule in rules) > 0
    assert (caught == bad).mean() > 0.97
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.judge_documents(docs, labels).where("kept and base_failed").count() == 0


def test_toxic_words_are_found_in_held_out_texts(spark):
    rng = random.Random(4)
    plain = [a + b for a in ("ka", "lo", "mi", "tu") for b in ("ban", "dor", "fis", "gel", "hum")]

    def text(toxic):  # "grubbo..." stands for an insult
        words = [rng.choice(plain) for _ in range(40)]
        for place in rng.sample(range(40), 3 * toxic):
            words[place] = "grubbo" + rng.choice(["x", "yn", "zed"])
        return " ".join(words)

    rows = [(k, text(k % 5 == 0), int(k % 5 == 0)) for k in range(400)]
    docs = spark.createDataFrame([*rows, (400, None, 0), (401, "", 0)], "doc_id long, text string, toxic int")
    model = toxicity.fit_model(docs.drop("toxic"), docs.where("doc_id < 300").select("doc_id", "toxic"))
    scored = toxicity.score_documents(docs, model).join(docs, "doc_id").where("doc_id >= 300").collect()
    assert all((r.score >= 0.5) == bool(r.toxic) for r in scored)
    assert all(r.text[a:b].startswith("grubbo") for r in scored for a, b in r.spans)
    assert toxicity.score_documents(docs.drop("toxic").limit(0), model).count() == 0


def test_main_text_of_pages(spark):
    # Pages made up for the test.
    menu = "<div>Welcome to the shop with all the things we sell every day</div>"
    pages = {1: "<nav>menu</nav><article><h1>T&amp;x</h1><p>a <b>b</b>c\n d<br><p>e</article><footer>f</footer>",
             2: f"<html><script>var t='</p>';</script>{menu}<p>First own text</p>",
             3: f"<html>{menu}<p>Second own text</p><div class='cookie-notice'>ok</div>", 4: None, 5: ""}
    frame = spark.createDataFrame([(k, "http://h.example/", h, "x") for k, h in pages.items()],
                                  "page_id long, url string, html string, host string")
    found = {r.page_id: r.text for r in page_text.extract_main_text(frame).collect()}
    assert found == {1: "T&x a bc d e", 2: "First own text", 3: "Second own text", 4: "", 5: ""}


@pytest.mark.parametrize("source, main", [
    # Pages made up for the test.
    ('<div class="content has-sidebar"><article>Own text</article></div>', "Own text"),
    ('<div class="widget"><article>Own text</article></div>', "Own text"),
    ('<form id="page"><main>Own text</main></form>', "Own text"),
    ('<article>One <div class="market-share">two</div> three</article>', "One two three"),
    ('<article><p class="notice">Old<p>One<ul><li class="share">Send<li>two</ul>three</article>',
     "One two three"),
    ('<article><dl><dt class="related">More<dd>one</dl>two</article>', "one two"),
    ('<p class="notice">Old<article>One</div> two</article>', "One two"),
    ('<article>One<div class="related"><article>Other</article></div></article>', "One"),
    ('<main>One<div id="comments"><article class="comment">Nice</article></div></main>', "One"),
    ('<article><a class="share">Send<div>it</a>one</div>two</article>', "one two"),
])
def test_names_and_missing_end_tags_keep_the_article(source, main):
    found = [text for role, text in page_text.page_blocks(source) if role == page_text.MAIN]
    assert " ".join(found) == main


def test_runs_that_two_pages_of_a_large_host_share_are_removed(spark):
    # Pages made up for the test: each menu is on two of the host's many pages.
    frame = spark.range(5000).select(
        F.col("id").alias("page_id"), F.concat(F.lit("http://h.example/"), "id").alias("url"),
        F.concat(F.lit("<div>"), F.concat_ws(" ", *(F.concat(F.lit(f"menu{k}of"), F.expr("id % 2500"))
                                                    for k in range(9))),
                 F.lit("</div><p>own"), "id", F.lit("</p>")).alias("html"))
    found = page_text.extract_main_text(frame).collect()
    assert sorted((r.page_id, r.text, r.n_repeated) for r in found) == [
        (k, f"own{k}", 9) for k in range(5000)]


def test_copies_and_print_versions_of_a_page_keep_their_text(spark):
    # Pages made up for the test.
    menu = "<p>" + " ".join(f"menu{k}" for k in range(12)) + "</p>"
    story, other = (" ".join(f"{name}{k}" for k in range(300)) for name in ("story", "other"))
    sources = [f"{menu}<div>{story}</div>", f"{menu}<div>{story}</div>", f"{menu}<div>{other}</div>",
               f"<div>Print {other}</div>", menu + "<p>short</p>"]
    rows = [(k, f"http://h.example/{k}", source) for k, source in enumerate(sources)]
    frame = spark.createDataFrame([*rows, rows[0]], "page_id long, url string, html string")
    found = sorted((r.page_id, r.text) for r in page_text.extract_main_text(frame).collect())
    words = " ".join(f"menu{k}" for k in range(12))
    assert found == [(0, story), (0, story), (1, story), (2, f"{words} {other}"), (3, f"Print {other}"), (4, "short")]


def test_repeated_runs_equal_brute_force():
    import numpy as np
    rng = np.random.default_rng(6)
    size = page_text.RUN_WORDS
    passage = rng.integers(0, 99, 12)
    pages = [np.concatenate([rng.integers(0, 99, 9), passage[:size - 1 + k % 6], rng.integers(0, 99, 5)])
             for k in range(8)]
    pages += [pages[0], np.arange(200, 220), np.arange(200, 220)]
    expected = [np.zeros(len(own), bool) for own in pages]
    for own, mark in zip(pages, expected):
        for start in range(len(own) - size + 1):
            run = own[start:start + size].tolist()
            mark[start:start + size] |= any(
                run == other[k:k + size].tolist() for other in pages if other.tolist() != own.tolist()
                for k in range(len(other) - size + 1))
    stream, page = np.concatenate(pages).astype(np.uint64), np.repeat(np.arange(len(pages)), [len(p) for p in pages])
    found = page_text.repeated_words(stream, page, page_text._contents(stream, page))
    assert found.tolist() == np.concatenate(expected).tolist() and found.any() and not found.all()


def test_marginals_equal_a_sum_over_all_taggings():
    import itertools
    import numpy as np
    weights = np.linspace(-1.0, 3.0, len(toxicity.LEVELS) + 1)
    chain = toxicity.Chain(weights, enter=-1.5, stay=0.5)
    words = [0, 3, 1, 0, 0, 5, 0]  # each word's level; 0 stands for no evidence
    total, toxic = 0.0, np.zeros(len(words))
    for tags in itertools.product((0, 1), repeat=len(words)):
        weight = np.exp(sum(weights[level] + (0.5 if before else -1.5)
                            for level, tag, before in zip(words, tags, (0, *tags)) if tag))
        total += weight
        toxic += weight * np.array(tags)
    found = chain.marginals(np.array([3, 1, 5]), np.array([1, 0, 2]), np.array([3]), np.array([1]))
    assert found == pytest.approx((toxic / total)[[1, 2, 5]], abs=1e-12)
