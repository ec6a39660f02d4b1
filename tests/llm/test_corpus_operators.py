"""The corpus operators against brute force, round trips and held-out labels, on small made-up rows."""

import hashlib
import itertools
import os
import random
import re
import zlib
from array import array

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from playmart.llm import (contamination, jobs, neighbours, packing, repeated_text, shingle_join,
                          token_lengths, toxicity, url_filter, web_archive)
from playmart.llm.tokens import DEFAULT_TOKENIZER, encoder

RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choices("aeionrst", k=RNG.randint(2, 7))) for _ in range(300)]


def prose(words: int) -> str:
    return " ".join(RNG.choices(VOCABULARY, k=words))


def edited(text: str, changes: int) -> str:
    words = text.split()
    for at in RNG.sample(range(len(words)), changes):
        words[at] = "edit" + str(RNG.random())[2:8]
    return " ".join(words)


def made_up_texts() -> list[str | None]:
    """Prose with exact and near copies, shared passages, odd characters, and empty and null texts."""
    base, passage = prose(150), prose(40)
    near = [edited(base, changes) for changes in (1, 1, 2, 2, 3, 4, 6, 9, 12)]
    small = prose(14)
    return [None, "", " \t\n ", "one", "ONE", "one two", "Two words", base, base, base.upper(), *near, *near[:3],
            small, edited(small, 1), small + " more", "la " * 400, "la " * 300, "é" * 90 + "è" * 90 + "é" * 90,
            *(prose(60) + " " + passage + "\n" + prose(30) for _ in range(6)), "日本語。" * 60, "x\x1cy <|endoftext|> z",
            *(prose(RNG.randint(1, 200)) for _ in range(20)), prose(9000)]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(n, text, "clashing", n) for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score string, n bigint").repartition(3)


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.limit(0)


def tokens_of(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_cached_encoding_equals_the_tokenizer(texts):
    for text in [*texts, "Straße İi ΑΣ it's I'LL 12,3 ²³½ª"]:
        assert list(array("I", encoder().encode(text or ""))) == tokens_of(text)


def test_packing_places_every_token_once(documents, nothing, texts):
    pieces = packing.pack_documents(documents, window=512, shard_tokens=3000).collect()
    for doc_id, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert list(array("I", b"".join(p.ids for p in own))) == [*tokens_of(text), 2]
        assert [p.start for p in own] == [0, *itertools.accumulate(p.length for p in own)][:-1]
    for _, sequence in itertools.groupby(sorted(pieces, key=lambda p: (p.sequence_id, p.offset)),
                                         key=lambda p: p.sequence_id):
        sequence, filled = list(sequence), 0
        for piece in sequence:
            assert piece.offset == filled
            filled += piece.length
        assert filled <= 512 and filled & (filled - 1) == 0
    assert packing.pack_documents(nothing).count() == 0


def test_packing_brings_neighbours_together_from_all_over_the_corpus(spark):
    vocabulary = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).get_vocab()
    words = sorted(word for word in vocabulary if word.isascii() and word.isalpha() and len(word) > 7)
    topics = [" ".join(words[n * 6:n * 6 + 6]) for n in range(60)]
    rows = [(n, topics[n % 60] + " " + "the same old words " * 20) for n in range(120)]
    halves = spark.createDataFrame(rows, "doc_id bigint, text string").repartitionByRange(2, "doc_id")
    pieces = packing.pack_documents(halves, window=256, shard_tokens=2000).collect()
    found = {(p.doc_id, p.sequence_id) for p in pieces}
    together = {n for n, sequence in found if (n + 60, sequence) in found}
    assert len(together) > 45


def test_token_histogram_answers_every_limit(documents, nothing, texts):
    lengths = [len(tokens_of(text)) for text in texts]
    histogram = token_lengths.length_histogram(documents)
    for row in histogram.collect():
        assert row.documents == lengths.count(row.length)
        assert row.longer_tokens == sum(n for n in lengths if n > row.length)
        assert row.truncated_tokens == sum(min(n, row.length) for n in lengths)
    for row in token_lengths.at_limits(histogram, [0, 7, 10 ** 6]).collect():
        assert row.truncated_tokens == sum(min(n, row.context_limit) for n in lengths)
        assert row.fitting_documents == sum(n <= row.context_limit for n in lengths)
    assert token_lengths.length_histogram(nothing).count() == 0


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_similar_groups_equal_brute_force(documents, nothing, texts, words, percent):
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "[" else c for c in text or ""))
        sets.append({tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = shingle_join.similar_groups(documents, words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        n: (len(s), group[n]) for n, s in enumerate(sets)}
    assert shingle_join.similar_groups(nothing, words, percent).count() == 0


def test_repeated_text_equals_brute_force(documents, nothing, texts):
    rows = {r.doc_id: r for r in repeated_text.remove_repeats(documents).collect()}
    seen = set()
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"x" * 100
            seen.add(data[at:at + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        row = rows[doc_id]
        assert (row.n_bytes, row.n_removed, row.kept_sha256) == (
            len(data), len(data) - len(kept), hashlib.sha256(kept).hexdigest())
        assert row.n_spans == len(re.findall(b"x+", bytes(gone))) and row.kept == kept.decode(errors="ignore")
    assert repeated_text.remove_repeats(nothing).count() == 0


def test_contamination_finds_whole_and_edited_items(spark, documents, nothing):
    item = prose(30)
    held = spark.createDataFrame([(1, prose(3000) + " " + item.upper() + ". " + prose(50)),
                                  (2, prose(40) + " " + edited(item, 1) + " " + prose(9)),
                                  (3, prose(50)), (4, None)], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id bigint, text string")
    found = {r.doc_id: r.containment for r in contamination.find_contamination(held, items, block_bytes=1).collect()}
    assert found[1] == 1 and set(found) <= {1, 2}
    assert contamination.find_contamination(documents, items).count() == 0
    assert contamination.find_contamination(nothing, items.limit(0)).count() == 0


def test_short_items_are_found_inside_long_documents(spark):
    texts = [prose(400) + " Zebra, QUARTZ! violin " + prose(30), "zebra quartz", "quartz zebra violin", prose(50), "zebra", None]
    items = ["zebra quartz violin", "zebra quartz", "Zebra", "violin zebra", " ".join(texts[3].split()[7:11]), ""]
    held = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = contamination.find_contamination(held, spark.createDataFrame(list(enumerate(items)), "item_id int, text string"))
    plain = [" " + re.sub("[^a-z]+", " ", (text or "").lower()).strip() + " " for text in texts + items]
    expected = {(d, i) for d in range(len(texts)) for i in range(len(items))
                if plain[len(texts) + i].strip() and plain[len(texts) + i] in plain[d]}
    assert {(row.doc_id, row.item_id) for row in found.collect()} == expected and len(expected) == 8


def test_toxicity_ranks_held_out_labels(spark, nothing):
    # Made-up documents: toxic ones hold a few of ten telltale words.
    telltales = [f"slur{n}" for n in range(10)]
    rows = []
    for n in range(600):
        words = prose(40).split()
        if n % 4 == 0:
            words[5:8] = RNG.sample(telltales, 3)
        rows.append((n, " ".join(words), int(n % 4 == 0)))
    everything = spark.createDataFrame([*rows, (600, None, None)], "doc_id bigint, text string, toxic int")
    scores = toxicity.toxicity_scores(everything, everything.where("doc_id % 3 <> 1")).collect()
    assert len(scores) == 601 and all(0 <= row.score <= 1 for row in scores)
    wrong = [r for r in scores if r.doc_id % 3 == 1 and (r.score >= 0.7) != (r.doc_id % 4 == 0)]
    assert len(wrong) <= 4
    labels = everything.select("doc_id", "toxic")
    assert toxicity.toxicity_scores(everything, labels.limit(0)).agg(F.max("score")).first()[0] == 0
    assert toxicity.toxicity_scores(nothing, labels).count() == 0


def test_url_rules_take_the_longest_fit(spark):
    cases = {None: ("", "", None), "no scheme": ("", "", None), "http://A.Example.com/en/x?q": ("a.example.com", "/en/x", "example.com/en/"),
             "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/"),
             "x://net/fr/a://b#c": ("net", "/fr/a://b", "net/fr/"), "http://notexample.com": ("notexample.com", "", None),
             "http://shop.com/a\nb": ("shop.com", "/a\nb", "com/"), "http://q.org/es/": ("q.org", "/es/", None)}
    pages = spark.createDataFrame([(n, url, "x") for n, url in enumerate(cases)], "page_id int, url string, host string")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, jobs.URL_RULES).collect()}
    for n, expected in enumerate(cases.values()):
        assert (rows[n].host, rows[n].path, rows[n].rule) == expected
        assert rows[n].verdict == jobs.URL_RULES.get(expected[2], rows[n].verdict)
    assert url_filter.judge_urls(pages.limit(0), jobs.URL_RULES).count() == 0


def test_mined_tokens_block_only_where_most_of_their_pages_are_blocked(spark):
    # Made-up pages: casino pages are nearly all blocked by a rule, shop pages only half of them.
    urls = [f"http://bad.test/casino/win/{n}" for n in range(90)] + [f"http://x{n}.org/casino/win" for n in range(9)]
    urls += [f"http://bad.test/shop/{n}" for n in range(50)] + [f"http://x{n}.org/shop" for n in range(50)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    verdicts = {row.page_id: row.verdict for row in url_filter.judge_urls(pages, {"bad.test/": "block"}).collect()}
    assert verdicts == {n: "allow" if "x" in url and "shop" in url else "block" for n, url in enumerate(urls)}
    tokens = url_filter.with_url_parts(pages).select(url_filter.url_tokens().alias("tokens"))
    standing_for = url_filter.frequent_tokens(tokens, 0.01)
    assert standing_for["path:win"] == standing_for["path:casino"] != standing_for["path:shop"]


def test_rows_that_share_an_id_keep_one_copy_of_their_text(spark):
    once, other = prose(60), prose(70)
    rows = spark.createDataFrame([(1, once), (1, once), (1, other), (2, once), (3, "short")],
                                 "doc_id bigint, text string").withColumn("n_chars", F.length("text").cast("bigint"))
    kept = [(r.doc_id, r.kept) for r in repeated_text.remove_repeats(rows).collect()]
    assert sorted(kept) == sorted([(1, once), (1, ""), (1, other), (2, ""), (3, "short")])
    left = [(r.doc_id, r.text) for r in corpus_pipeline.cut_repeated_text(spark, rows, "").collect()]
    assert sorted(left) == sorted(kept)


def test_nearest_vectors_reach_high_recall(spark):
    rows = [(n, [RNG.gauss(0, 1) for _ in range(16)]) for n in range(1500)]
    rows += [(1500 + n, [1.0] * 16) for n in range(30)]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16), (9004, [])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    usable = neighbours.usable_vectors(table, "vec_id", "embedding")
    found = neighbours.nearest_vectors(usable, usable.where("vec_id % 50 = 0")).collect()
    vectors, hits = dict(rows), 0

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b)) / (sum(x * x for x in a) * sum(y * y for y in b)) ** 0.5

    asked = [n for n in vectors if n % 50 == 0]
    for query in asked:
        best = sorted((n for n in vectors if n != query), key=lambda n: (-round(cosine(vectors[n], vectors[query]), 12), n))[:5]
        own = [r.vec_id for r in sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])]
        assert len(own) == 5
        hits += len({*own} & {*best})
        if query == 1500:
            assert own == [1501, 1502, 1503, 1504, 1505]
    assert hits >= 0.9 * 5 * len(asked)
    assert neighbours.nearest_vectors(usable.limit(0), usable).count() == 0


def test_repeated_ids_and_short_vectors_hide_no_neighbours(spark):
    rows = [(0, [1.0, 2.0])] + [(n, [RNG.gauss(0, 1) for _ in range(8)]) for n in range(1, 60)]
    rows += [(7, rows[7][1])] * 7 + [(60, [2.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    usable = neighbours.usable_vectors(table, "vec_id", "embedding")
    found = neighbours.nearest_vectors(usable, usable).collect()
    answers = {n: [row.vec_id for row in found if row.query_id == n] for n in range(61)}
    assert answers[0] == [60] and answers[60] == [0]
    assert all(len(set(answers[n])) == len(answers[n]) == 5 for n in range(1, 60))


def test_archives_give_back_what_was_written(spark, tmp_path):
    body = "<p>é\r\n\r\nWARC/1.1</p>" * 9
    pages = [(5, "http://b.org/x", body), (3, "http://a.org/ y\n", body), (8, None, body), (1, "http://b.org/", None),
             (2, "http://b.org/", "short"), (4, "http://a.org/z", "short")]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    web_archive.write_archives(table, str(tmp_path / "warc"), records_per_file=2)
    rows = web_archive.merge_index(web_archive.read_index(spark, str(tmp_path / "warc"))).collect()
    for page_id, _, html in pages:
        data = (html or "").encode()
        row = next(r for r in rows if r.page_id == page_id)
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert row.refers_to == (3 if page_id in (5, 8) else None)
        assert row.record_type == ("revisit" if page_id in (5, 8) else "response")
    assert [r.url_key for r in rows] == sorted(r.url_key for r in rows) and len(rows) == len(pages)


def test_loser_tree_merges_any_number_of_runs():
    for runs in ([], [[]], [[3, 9], [], [1, 3, 4], [2], [8, 10]]):
        entries = [[(str(n), "", n, "", None, 0, "", "", 0, 0) for n in sorted(run, key=str)] for run in runs]
        assert [e[2] for e in web_archive.merge_runs(entries)] == sorted(itertools.chain(*runs), key=str)


def test_held_out_labels_follow_the_checksum(spark, sf001):
    rows = jobs.score_toxicity(spark, sf001).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    assert all(r.predicted == (r.score >= 0.7) for r in rows)
