"""Every corpus operator against a plain version on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from inboxlens.llm import (
    components, decontamination, jaccard_join, language_model, packing, quality_rules, sharding, substring_dedup,
    suffix_dedup, url_language, web_archive,
)
from inboxlens.llm.tables import number_within

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Random words, copies, near copies, shared passages, and null, empty, blank, short, periodic and long texts."""
    draw = random.Random(7)
    word = lambda: "".join(draw.choices("abcdéßñ", k=draw.randint(1, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    base, passage = text(120), text(45)
    near = []
    for _ in range(12):
        words = base.split()
        words[draw.randrange(120)] = word()
        near.append(" ".join(words))
    return [None, "", " \n\t", "one", "One", "a b c", base, base, base.upper(), *near, text(30) + " " + passage,
            passage + "\n" + text(40), text(10) + " " + passage + " " + text(9), "x y " * 90, "z" * 300, text(6000), text(80)]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3).cache()


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_shingling_a_batch_takes_little_memory():
    rows = pa.record_batch({"doc_id": list(range(1000)), "text": [" ".join(f"w{i * k}" for k in range(300)) for i in range(1000)]})
    tracemalloc.start()
    found = [len(s) for _, sets in jaccard_join._by_batch([rows]) for s in sets]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [1, *[296] * 999]
    assert peak < 15 * rows.nbytes


def test_repeated_words(docs, texts):
    words = {i: WORDS.findall(t or "") for i, t in texts.items()}
    seen = Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    for row in substring_dedup.RepeatedWords(with_text=True).apply(docs).collect():
        w = words[row.doc_id]
        gone = {j for k in range(len(w) - 34) if seen[tuple(w[k:k + 35])] > 1 for j in range(k, k + 35)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        assert (row.n_words, row.n_removed, row.kept) == (len(w), len(gone), kept)
        assert row.kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_suffixes_of_a_block_sort_by_their_first_bytes():
    # Made up: few letters, so that many suffixes agree for long.
    draw = random.Random(3)
    data = bytes(draw.choices(b"ab\xff", k=40)) * 30 + b"a" * 200 + bytes(draw.choices(b"ab\x00", k=400))
    at, first, length = np.array(draw.sample(range(len(data) - 50), 1500)), np.array([0, 1, 700]), 50
    ranked, new = suffix_dedup.SuffixOrder(np.frombuffer(data, np.uint8), length).sort(at, first)
    text = lambda i: data[i:i + length]
    for begin, end in ((0, 1), (1, 700), (700, 1500)):
        assert [text(i) for i in ranked[begin:end]] == sorted(text(i) for i in at[begin:end])
        assert sorted(ranked[begin:end]) == sorted(at[begin:end])
        assert list(new[begin:end]) == [i == begin or text(ranked[i]) != text(ranked[i - 1]) for i in range(begin, end)]


def test_repeated_bytes(docs, texts):
    data, first = {i: (t or "").encode() for i, t in texts.items()}, {}
    for i in sorted(data):
        for k in range(len(data[i]) - 49):
            first.setdefault(data[i][k:k + 50], i)
    rows = suffix_dedup.RepeatedBytes().apply(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        b = data[row.doc_id]
        gone = {j for k in range(len(b) - 49) if first[b[k:k + 50]] < row.doc_id for j in range(k, k + 50)}
        kept = bytes(x for j, x in enumerate(b) if j not in gone)
        assert (row.n_bytes, row.n_removed) == (len(b), len(gone))
        assert row.n_spans == sum(j - 1 not in gone for j in gone)
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_near_duplicate_groups(docs, texts):
    sets, parent = {}, {i: i for i in texts}
    for i, t in texts.items():
        w = WORDS.findall(ascii_lower(t or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i in texts:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    rows = jaccard_join.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), root(i)) for i in texts}


def test_one_row_of_each_group_stays(spark, texts):
    copied, other, third = texts[6], texts[22], texts[27]
    rows = [(1, copied), (2, copied), (2, other), (3, third), (3, third), (4, ""), (4, ""), (5, ""), (None, copied), (None, "a b")]
    kept = jaccard_join.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, copied), (2, other), (3, third), (4, ""), (5, ""), (None, "a b")])


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)], "a long, b long")
    assert {r.component for r in components.connected_components(links).collect()} == {0}


def test_language_model(docs, texts):
    tokens = {i: [*WORDS.findall(ascii_lower(t or "")), "</end>"] for i, t in texts.items()}
    out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = Counter(w for i, ws in tokens.items() if not out[i] for w in ws)
    for row in language_model.score_texts(docs).collect():
        ws = tokens[row.doc_id]
        assert (row.held_out, row.n_tokens, row.n_known) == (out[row.doc_id], len(ws), sum(w in counts for w in ws))
        assert row.train_tokens == sum(counts.values())
        assert row.score < 0


@pytest.mark.parametrize("order", [2, 3, 4])
def test_language_model_scores(docs, texts, order):
    tokens = {i: ["<s>"] * (order - 1) + WORDS.findall(ascii_lower(t or "")) + ["</s>"] for i, t in texts.items()}
    runs = lambda ws, n: [tuple(ws[k - n + 1:k + 1]) for k in range(order - 1, len(ws))]
    counts = {order: Counter(r for i, ws in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2 for r in runs(ws, order))}
    for n in reversed(range(1, order)):
        counts[n] = Counter()
        for run, count in counts[n + 1].items():
            counts[n][run[1:]] += count if n > 1 and run[1] == "<s>" else 1
    off, after = {}, {n: defaultdict(list) for n in counts}
    for n in range(2, order + 1):
        off[n] = language_model.discounts([sum(c == k for c in counts[n].values()) for k in (1, 2, 3, 4)])
        for run, count in counts[n].items():
            after[n][run[:-1]].append(count)

    def chance(run):
        n = len(run)
        if n == 1:
            return (counts[1][run] + 0.5) / (sum(counts[1].values()) + 0.5 * (len(counts[1]) + 1))
        if not (seen := after[n][run[:-1]]):
            return chance(run[1:])
        rest = sum(off[n][min(c, 3)] for c in seen)
        return (counts[n][run] - off[n][min(counts[n][run], 3)] + rest * chance(run[1:])) / sum(seen)

    for row in language_model.score_texts(docs, order).collect():
        assert row.score == pytest.approx(sum(math.log10(chance(r)) for r in runs(tokens[row.doc_id], order)))


def test_benchmark_passages(spark, docs, texts):
    words_of = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(t or ""))
    items = {1: texts[22], 2: "ONE", 3: None, 4: "", 5: texts[6]}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    owners = defaultdict(set)
    for item, t in items.items():
        w = words_of(t)
        n = min(13, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            owners[tuple(w[k:k + n])].add(str(item))
    for row in decontamination.find_benchmark_passages(docs, benchmark).collect():
        w, hit, found = words_of(texts[row.doc_id]), set(), set()
        for n in {len(k) for k in owners}:
            for k in range(len(w) - n + 1):
                if own := owners.get(tuple(w[k:k + n])):
                    hit |= set(range(k, k + n))
                    found |= own
        assert (row.n_words, row.n_hit, row.n_items) == (len(w), len(hit), len(found))
        assert row.contaminated == (bool(hit) and 20 * len(hit) >= len(w))


def test_packing_keeps_every_token_once(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    ids = {i: [*plain.encode(t or "", add_special_tokens=False).ids, packing.END_ID] for i, t in texts.items()}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(docs, path).collect():
        piece = ids[row.doc_id][row.start:row.start + row.length]
        assert row.ids == b"".join(x.to_bytes(4, "little") for x in piece)
        by_doc[row.doc_id].append((row.start, row.length))
        by_sequence[row.sequence_id].append((row.offset, row.length))
    for spans, size in [*((s, len(ids[i])) for i, s in by_doc.items()), *((s, None) for s in by_sequence.values())]:
        end = 0
        for start, length in sorted(spans):
            assert start == end
            end += length
        assert end == size if size else end <= packing.SEQUENCE


def test_quality_counts_and_verdicts(docs, texts):
    rows = quality_rules.judge(quality_rules.with_measures(docs)).select("row.doc_id", "measures.*", "base_failed", "kept").collect()
    for row in rows:
        t = texts[row.doc_id] or ""
        w = WORDS.findall(t)
        windows = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        repeated = {j for k in range(len(w) - 7) if windows[tuple(w[k:k + 8])] > 1 for j in range(k, k + 8)}
        lines = [line for line in t.split("\n") if WORDS.search(line)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w))
        assert not (row.base_failed and row.kept)


def test_kept_documents_keep_clashing_columns(docs):
    clashing = docs.withColumns({"words": F.lit(1), "measures": F.lit("m"), "kept": F.lit(None).cast("string")})
    kept = quality_rules.keep_good_documents(clashing)
    assert kept.columns == clashing.columns and kept.count() > 0


def test_shards_only_give_to_a_new_one(spark):
    rows = spark.range(3000).select(F.col("id").alias("k"), sharding.rendezvous_shard(F.col("id"), [1, 1, 2]).alias("old"),
                                    sharding.rendezvous_shard(F.col("id"), [1, 1, 2, 1]).alias("new"))
    assert rows.where("new <> old and new <> 3").count() == 0
    sizes = {r.old: r["count"] for r in rows.groupBy("old").count().collect()}
    assert abs(sizes[2] - 1500) < 150
    numbered = number_within(rows, "old", ["k"], "slot", rows_per_block=100)
    assert numbered.groupBy("old").agg(F.max("slot") + 1 - F.countDistinct("slot")).where("`((max(slot) + 1) - count(DISTINCT slot))` <> 0").count() == 0


def test_archives_hold_what_was_written(spark, tmp_path):
    # Made-up pages; one holds what looks like the end of a record and the start of another.
    tricky = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n</p>"
    pages = [(1, "http://B.example/x", "<p>ü</p>"), (2, None, None), (3, "http://a.example/ y", tricky),
             (4, "http://a.example/", "<p>ü</p>"), (5, "", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    web_archive.write_archives(df, str(tmp_path / "out"), F.lit("2024-01-01T00:00:00Z"))
    rows = {r.page_id: r for r in web_archive.capture_histories(spark, str(tmp_path / "out")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("response", None), 4: ("revisit", 1), 5: ("revisit", 2)}
    assert {i: r.payload_bytes for i, r in rows.items()} == {i: len((h or "").encode()) for i, _, h in pages}


def test_loser_tree_merges_any_number_of_runs():
    draw = random.Random(3)
    for n in range(1, 9):
        runs = [sorted((draw.choice("abc"), draw.randrange(5), k) for k in range(draw.randrange(6))) for _ in range(n)]
        assert list(web_archive.LoserTree([iter(r) for r in runs])) == sorted(x for r in runs for x in r)


def test_url_rules_and_odd_urls(spark):
    urls = ["http://www.example.com/en/1", "http://a.example.com/en/1", "http://B.com", "http://b.com/", None, "", "no scheme",
            "http://x.net/es/?q#f"]
    rows = url_language.filter_urls(spark.createDataFrame([(u,) for u in urls], "url string"), "url").collect()
    assert {r.url: (r.host, r.path, r.rule) for r in rows} == {
        urls[0]: ("www.example.com", "/en/1", "www.example.com/en/"), urls[1]: ("a.example.com", "/en/1", "example.com/en/"),
        urls[2]: ("b.com", "", None), urls[3]: ("b.com", "/", "com/"), None: ("", "", None), "": ("", "", None),
        "no scheme": ("", "", None), urls[7]: ("x.net", "/es/", "net/es/")}


@pytest.mark.parametrize("operator", [
    lambda d: substring_dedup.RepeatedWords().apply(d), lambda d: suffix_dedup.RepeatedBytes().apply(d),
    jaccard_join.near_duplicate_groups, language_model.score_texts, quality_rules.keep_good_documents,
    suffix_dedup.without_repeated_bytes, jaccard_join.keep_one_of_each_group])
def test_empty_tables(docs, operator):
    assert operator(docs.limit(0)).count() == 0
