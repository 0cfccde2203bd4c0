"""Training-data operators against brute force, on small texts made up here."""

from __future__ import annotations

import collections
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from marketscope.llm import (components, decontamination, jaccard, language, licenses, packing, quality, sharding,
                             substrings, toxicity, urls)
from marketscope.llm.samples import sample_rows

WORD = r"[^\x20\x09-\x0D]+"


def make_texts() -> list[str | None]:
    """Random word strings with copies, near copies, shared passages and odd cases."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4)))
    texts: list[str | None] = [" ".join(word() for _ in range(rng.randint(0, 120))) for _ in range(60)]
    passage = " ".join(word() for _ in range(30))
    texts += [f"{word()} {passage} {word()}\n{passage}" for _ in range(8)]
    base = [word() for _ in range(100)]
    for _ in range(12):
        copy = list(base)
        copy[rng.randrange(100)] = "changed"
        texts.append(" ".join(copy))
    texts += [" ".join(base)] * 3 + [None, None, "", "  \t\n", "one", "one", "a a a a a a a a a a a a a a a a a a a a",
                                     " ".join(word() for _ in range(20_000))]
    return texts


TEXTS = make_texts()


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with ids, and columns whose names the operators use themselves."""
    rows = [(i, t, "x", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, anchor long").repartition(5)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.limit(0)


def words(text):
    return re.findall(WORD, text or "")


def test_shards_hold_every_row_in_gapless_slots(spark, docs, no_docs):
    rows = sharding.shuffle_into_shards(docs.unionByName(docs), 8, bucket_bytes=40_000).collect()
    assert collections.Counter(r.doc_id for r in rows) == {i: 2 for i in range(len(TEXTS))}
    shards = collections.defaultdict(list)
    for r in rows:
        assert r.text == TEXTS[r.doc_id]
        shards[r.shard].append(r.slot)
    assert sorted(shards) == list(range(8))
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert sharding.shuffle_into_shards(no_docs).count() == 0


def test_repeated_passages_match_brute_force(docs, no_docs):
    first: dict = {}
    for i, text in enumerate(TEXTS):
        w = words(text)
        for j in range(len(w) - 12):
            first.setdefault(tuple(w[j:j + 13]), i)
    for r in substrings.remove_repeats(docs, 13).collect():
        w = words(TEXTS[r.doc_id])
        kept = [True] * len(w)
        for j in range(len(w) - 12):
            if first[tuple(w[j:j + 13])] < r.doc_id:
                kept[j:j + 13] = [False] * 13
        assert (r.n_words, r.n_removed) == (len(w), kept.count(False))
        assert r.kept_text == " ".join(a for a, b in zip(w, kept) if b)
    assert substrings.remove_repeats(no_docs).count() == 0


def jaccard_components(n, percent):
    sets = []
    for text in TEXTS:
        w = words(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[j:j + n]) for j in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} if w else set())
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return {i: (len(sets[i]), root[i]) for i in range(len(sets))}


@pytest.mark.parametrize("block_docs", [1000, 4])
def test_near_duplicates_match_brute_force(docs, monkeypatch, block_docs):
    monkeypatch.setattr(jaccard, "BLOCK_DOCS", block_docs)  # 4 splits the large groups
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs, 4, 85).collect()}
    assert found == jaccard_components(4, 85)


def test_documents_of_one_template_meet_in_small_blocks(spark, monkeypatch):
    rng = random.Random(8)
    word = lambda: f"w{rng.randrange(10**9)}"
    template = [word() for _ in range(70)]
    texts = [template + [word() for _ in range(30)] for _ in range(400)]  # similarity about 0.5: no links
    texts += [t[:99] + ["changed"] for t in texts[:40]]
    blocks = []
    search = jaccard._search

    def watched(texts, members, n, percent):
        blocks.extend(r["count"] for r in members.distinct().groupBy("block").count().collect())
        return search(texts, members, n, percent)

    monkeypatch.setattr(jaccard, "_search", watched)
    monkeypatch.setattr(jaccard, "BLOCK_DOCS", 20)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in jaccard.near_duplicates(docs).collect()}
    assert found == {i: i if i < 400 else i - 400 for i in range(440)}
    assert max(blocks) < 100 and sum(blocks) < 3 * len(texts)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_components_of_text_ids_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "TASK_LINKS", 3)
    names = [f"n{i:02}" for i in range(20)]
    links = spark.createDataFrame(list(zip(names, names[1:])) + [("z", "é"), ("é", "z"), ("z", "z")], "a string, b string")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == dict.fromkeys(names, "n00") | {"z": "z", "é": "z"}


def test_an_id_with_several_texts_joins_their_groups(spark):
    texts = {letter: " ".join(f"{letter}{i}" for i in range(30)) for letter in "abc"}
    rows = [(3, texts["a"]), (5, texts["a"]), (5, texts["b"]), (4, texts["b"]), (9, texts["c"]), (None, texts["a"]), (7, None)]
    found = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [
        (0, None), (3, 3), (4, 3), (5, 3), (5, 3), (7, 7), (9, 9)]


def test_leaks_are_found_whole_or_slightly_edited(spark, no_docs):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    items = [[word() for _ in range(n)] for n in (15, 30, 57, 120)]
    filler = lambda n: [word() for _ in range(n)]
    texts = {0: filler(300)}
    for i, item in enumerate(items):
        texts[10 + i] = filler(50 + i) + item + filler(70)
        texts[20 + i] = filler(13) + [w.upper() + "," for w in item]
    edited = list(items[2])
    edited[20] = "other"
    texts[30] = filler(31) + edited + filler(5)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()] + [(99, None), (98, "")], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(7, None), (8, "a b")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, bench).collect()}
    assert found == {(10 + i, i) for i in range(4)} | {(20 + i, i) for i in range(4)} | {(30, 2)}
    assert decontamination.find_leaks(no_docs, bench).count() == 0
    assert decontamination.find_leaks(docs, bench.limit(0)).count() == 0


@pytest.mark.parametrize("n_words, n_edits", [(29, 1), (54, 2)])
def test_leaks_exactly_at_the_threshold_are_found(n_words, n_edits):
    item = [f"item{i}" for i in range(n_words)]
    texts = []
    for places in itertools.combinations(range(n_words), n_edits):
        edited = ["changed" if i in places else w for i, w in enumerate(item)]
        shingles = sum(not any(i <= p < i + 5 for p in places) for i in range(n_words - 4))
        if shingles >= 0.8 * (n_words - 4):
            texts += [" ".join(["filler"] * (7 + pad) + edited + ["filler"] * 9) for pad in range(4)]
    found = decontamination.Benchmark(pa.array([" ".join(item)]), 0.8).leaks(pa.array(texts))
    assert [text for text, *_ in found] == list(range(len(texts)))


def test_short_items_and_scripts_without_spaces_leak_whole():
    items = ["Who wrote it?", "北京是哪个国家的首都", "富士山の高さは何メートルですか", "กรุงเทพ", "", "who"]
    texts = ["they asked: who wrote it, and who wrote it", "wrote who it", "问题：北京是哪个国家的首都？答", "では富士山の高さは何メートルですか。", "ไปกรุงเทพ", "", None]
    found = decontamination.Benchmark(pa.array(items), 0.8).leaks(pa.array(texts))
    assert [(text, item) for text, item, *_ in found] == [(0, 0), (0, 5), (1, 5), (2, 1), (3, 2), (4, 3)]
    assert found[0][2:] == (1.0, 3 - 1)


def test_quality_counts_match_brute_force():
    texts = TEXTS + ["x # y\nx # y\n\nx # y\n", "|<>$%&* é\n" * 30]
    found = quality.text_counts(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        w, text = words(text), text or ""
        windows = collections.Counter(tuple(w[j:j + 8]) for j in range(len(w) - 7))
        repeated = {j + k for j in range(len(w) - 7) if windows[tuple(w[j:j + 8])] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if words(line)]
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(int(found[c][i]) for c in quality.COUNTS[:5]) == expected


def test_quality_rules_without_labels(docs, no_docs, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = quality.judge_quality(docs, labels).collect()
    assert len(rows) == len(TEXTS) and all(r.kept != r.base_failed for r in rows)
    assert quality.judge_quality(no_docs, labels).count() == 0


def test_boosted_trees_learn_and_stay_monotonic():
    rng = np.random.default_rng(1)
    rows = rng.uniform(0, 1, (3000, 2))
    labels = ((rows[:, 0] < 0.5) & (rows[:, 1] > 0.2)).astype(float)
    model = quality.BoostedTrees([-1, 0]).fit(rows, labels)
    assert ((model.predict(rows) > 0.5) == labels).mean() > 0.97
    line = np.stack([np.linspace(0, 1, 200), np.full(200, 0.6)], axis=1)
    assert (np.diff(model.predict(line)) <= 1e-12).all()


def test_toxicity_on_held_out_texts(spark):
    """Invented insults share a stem, so unseen forms must be found as well."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("aeioulmnrst") for _ in range(5))
    def text(toxic):
        w = [word() for _ in range(rng.randint(20, 200))]
        if toxic:
            w[rng.randrange(len(w))] = "grobble" + word()[:2]
        return " ".join(w)
    rows = [(i, text(i % 3 == 0), int(i % 3 == 0)) for i in range(900)]
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    extra = spark.createDataFrame([(2000, None, None), (2001, "", None)], data.schema)
    scores = toxicity.score_toxicity(data.where("doc_id >= 600").unionByName(extra), data.where("doc_id < 600")).collect()
    right = [r.predicted == int(r.doc_id % 3 == 0) for r in scores if r.doc_id < 2000]
    assert np.mean(right) > 0.95
    assert {r.score for r in scores if r.doc_id >= 2000} == {0.0}
    unlabelled = toxicity.score_toxicity(data.limit(50), data.where("toxic > 1")).collect()
    assert len(unlabelled) == 50 and max(r.score for r in unlabelled) < 1e-6


def test_languages(spark):
    samples = {"en": "the house and the garden with this thing", "de": "das haus und der garten mit diesem ding",
               "fr": "la maison et le jardin avec cette chose"}
    rows = [(i, " ".join(random.Random(i).choices(t.split(), k=12)), lang) for lang, t in samples.items() for i in range(30)]
    docs = spark.createDataFrame([(i, *r[1:]) for i, r in enumerate(rows)], "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(900, None, None), (901, "123 !", None), (902, "", None)], docs.schema)
    found = {r.doc_id: r for r in language.identify_languages(docs.unionByName(odd), docs.where("doc_id % 3 > 0")).collect()}
    assert all(found[i].lang_pred == r[2] for i, r in enumerate(rows))
    assert {found[i].lang_pred for i in (900, 901, 902)} == {"und"}


def test_licenses(spark):
    texts = ["Released under the MIT License. mit license", "the apache-license", "Licensed under CC BY-NC 4.0.",
             "words " * 50 + licenses.NOTICES[0][1].replace(" ", "\n") + " words" * 40, None, "", "mit", "permit license"]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in rows}
    assert found == {0: (2, 3, 5, "mit", "mit"), 1: (1, 1, 1, "apache", "apache"), 2: (0, None, None, "", "cc-by-nc"),
                     3: (0, None, None, "", "mit"), **{i: (0, None, None, "", "") for i in (4, 5, 6, 7)}}


def test_license_blocks_match_brute_force(spark):
    """Every block is compared with every notice here; the filters must lose none."""
    rng = random.Random(8)
    notices = [("long", " ".join(f"w{i % 23}" for i in range(40))), ("short", "w1 w2 w3 w30 w31"), ("one", "w35")]
    texts = [" ".join(f"w{int(rng.paretovariate(0.6)) % 40}" for _ in range(rng.choice([0, 1, 4, 30, 90, 400]))) for _ in range(300)]
    table = spark.createDataFrame([*notices, notices[0], (None, "w1"), ("empty", " ."), ("null", None)], "label string, text string")
    read = licenses.notices_from(table)
    assert sorted(read) == sorted(notices)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    found = {r.doc_id: (r.labels, r.score) for r in licenses.scan_licenses(docs, 0.8, {}, read).collect()}
    expected = {}
    for i, text in enumerate(texts):
        words, shares = text.split(), {}
        for label, notice in notices:
            size, wanted = len(notice.split()), set(notice.split())
            for start in range(0, len(words), size):
                share = len(wanted & set(words[start:start + 2 * size])) / len(wanted)
                if share >= 0.8:
                    shares[label] = max(share, shares.get(label, 0))
        expected[i] = (",".join(sorted(shares)), max(shares.values(), default=0.0))
    assert found == expected and 20 < sum(bool(labels) for labels, _ in expected.values()) < 280


def test_samples_are_bounded_per_group(spark):
    rows = [(i, "big" if i % 10 else "small") for i in range(5000)] + [(7, "hot")] * 900 + [(1, None)]
    data = spark.createDataFrame(rows, "doc_id long, lang string").repartition(16)
    sizes = lambda sample: dict(collections.Counter(r.lang for r in sample.collect()))
    found = sizes(sample_rows(data, 600, ("lang",)))
    assert found["small"] == 500 and 450 < found["big"] <= 600 and found["hot"] == 1 and None not in found
    assert 450 < sum(sizes(sample_rows(data, 600)).values()) <= 600
    assert sample_rows(data.limit(0), 5, ("lang",)).count() == sample_rows(data.limit(0), 5).count() == 0


def test_url_rules(spark):
    cases = {"http://a.com/x": ("a.com", "/x", "com/", "allow"), "http://EXAMPLE.com/en/1?q#f": ("example.com", "/en/1", "example.com/en/", "block"),
             "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
             "x://b.net/fr/?a": ("b.net", "/fr/", "net/fr/", "block"), "http://a.com": ("a.com", "", None, None),
             "a.com/x": ("", "", None, None), "http://notcom/": ("notcom", "/", None, None), None: ("", "", None, None)}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(cases)], "page_id long, url string")
    rows = urls.judge_urls(pages).orderBy("page_id").collect()
    assert len(rows) == len(cases)
    for r, (host, path, rule, verdict) in zip(rows, cases.values()):
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ([verdict] if rule else ["allow", "block"])
    assert urls.judge_urls(pages.limit(0)).count() == 0


def test_url_templates_are_judged_within_their_host(spark):
    rules = [("block", f"a.org/shop/bad{c}/") for c in "stuvwxyz"] + [("allow", f"a.org/news/{c}/") for c in "stuvwxyz"]
    rules += [("block", "b.org/shop/")]
    judged = [f"http://{rule}{i}" for _, rule in rules for i in range(6)]
    cases = {"http://a.org/shop/other/1": "block", "http://a.org/news/other/1": "allow", "http://a.org/about": "allow",
             "http://b.org/about/1": "block", "http://c.org/shop/other/1": "allow", "http://c.org/shop/bads/1": "allow"}
    pages = spark.createDataFrame(list(enumerate([*cases, *judged])), "page_id long, url string")
    rows = {r.page_id: r for r in urls.judge_urls(pages, rules).collect()}
    assert len(rows) == len(cases) + len(judged)
    assert [rows[i].verdict for i in range(len(cases))] == list(cases.values())
    assert rows[0].template == "shop/other/*" and rows[len(cases)].template == "shop/" + "|".join(f"bad{c}" for c in "stuvwxyz") + "/*"


def brute_force_share(host_pages, segments, smoothing=4.0):
    """Blocked share expected at the end of a path, going down one host's pages (segments, blocked or None) level by level."""
    share = 0.0
    for place in range(len(segments) + 1):
        judged = [blocked for path, blocked in host_pages if path[:place] == segments[:place] and blocked is not None and len(path) > place]
        if place < len(segments):
            expected = (sum(judged) + smoothing * share) / (len(judged) + smoothing)
            own = [b for path, b in host_pages if path[:place + 1] == segments[:place + 1] and b is not None]
            share = (sum(own) + smoothing * expected) / (len(own) + smoothing)
    return share


def test_url_shares_equal_brute_force(spark):
    """Branches that differ clearly are never merged, so shares can be counted directly; deep paths count as well."""
    rules = [("block", "a.org/x/bad/"), ("allow", "a.org/x/good/"), ("block", "a.org/y/p/q/r/s/bad/"), ("allow", "a.org/y/p/q/r/s/good/")]
    paths = ["x/bad/a"] * 30 + ["x/good/a"] * 30 + ["x/new/a", "z", "y/p/q/r/s/other"]
    paths += ["y/p/q/r/s/bad/k"] * 4 + ["y/p/q/r/s/good/k"] * 40
    pages = spark.createDataFrame([(i, f"http://a.org/{p}") for i, p in enumerate(paths)], "page_id long, url string")
    verdict = lambda p: next((float(v == "block") for v, r in rules if f"a.org/{p}".startswith(r)), None)
    cut = lambda p: (*p.split("/")[:3], *(["/".join(p.split("/")[3:])] if p.count("/") > 2 else []))
    host = [(cut(p), verdict(p)) for p in paths]
    for r in urls.judge_urls(pages, rules).collect():
        path = paths[r.page_id]
        assert r.blocked_share == pytest.approx(brute_force_share(host, cut(path)))
        assert r.verdict == ("block" if (verdict(path) if verdict(path) is not None else r.blocked_share) > 0.5 else "allow")


def test_sibling_branches_merge_only_when_alike():
    found = urls.merge_siblings([("a", 5, 5), ("b", 5, 0), ("c", 4, 4), ("d", 0, 0), ("e", 0, 0), ("f", 1, 0)])
    assert {v: b[0] for v, b in found.items()} == {"a": "a|c", "c": "a|c", "b": "b|f", "f": "b|f", "d": "d", "e": "e"}


def test_packing_joins_documents_on_one_subject(spark):
    """Sixteen documents on four subjects, four of which fill a sequence."""
    from tokenizers import Tokenizer

    file = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    whole = sorted(t[:-4] for t in Tokenizer.from_file(file).get_vocab() if re.fullmatch("[a-z]{5,8}</w>", t))
    rng = random.Random(3)
    shared, *subjects = [rng.sample(whole, 30) for _ in range(5)]
    rows = [(i, " ".join([*rng.choices(subjects[i % 4], k=43), *shared[:20]])) for i in range(16)]
    together = collections.defaultdict(set)
    for r in packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), file, 256).collect():
        together[r.sequence_id].add(r.doc_id)
    assert sorted(map(sorted, together.values())) == [[i, i + 4, i + 8, i + 12] for i in range(4)]


def test_packing_places_every_token_once(docs, no_docs):
    from tokenizers import Tokenizer

    file = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(file)
    odd = docs.sparkSession.createDataFrame(
        [(5000, "It's 42% 'same' e\u0301t\u00e9 ΟΔΟΣ. <|endoftext|>x 漢字!\u00a0a\u2028b don't"), (5001, None)], "doc_id long, text string")
    texts = dict(enumerate(TEXTS)) | {r.doc_id: r.text for r in odd.collect()}
    rows = packing.pack_documents(docs.select("doc_id", "text").unionByName(odd), file, 256).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in texts.items():
        ids = np.frombuffer(b"".join(p for _, p in sorted(pieces[doc_id])), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    for parts in sequences.values():
        total = 0
        for offset, length in sorted(parts):
            assert offset == total
            total += length
        assert total <= 256 and total & (total - 1) == 0
    assert packing.pack_documents(no_docs, file).count() == 0
