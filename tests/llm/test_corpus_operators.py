"""Corpus operators against brute-force versions, exact round trips and held-out accuracy.

All texts, pages and credentials here are made up for the tests.
"""

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark.llm import (decontamination, exact_dedup, near_dedup, quality_trees, repeated_spans, secret_scan, source_mixing,
                            token_files, url_filter, warc_archive)

DOCS = "doc_id bigint, text string, source string, n bigint, id bigint, size bigint"


def words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghé") for _ in range(rng.randint(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Null, empty, blank, short, very long, equal, nearly equal and overlapping texts."""
    base, long = words(1, 120), words(2, 30_000)
    edited = base[:]
    edited[60] = "changed"
    far = [w if i % 9 else "other" for i, w in enumerate(base)]
    return [None, "", " \n\t", "one two", "One TWO", " ".join(base), " ".join(base).upper().replace("É", "é"), " ".join(edited),
            " ".join(far), " ".join(long), "x " + " ".join(long[500:700]) + " y", "ab" * 400, "ÉCOLE été", "école été"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "b", "a"][i % 3], 1, 2, 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def lowered(text):
    return (text or "").encode().lower()


def test_exact_copies(spark, docs, texts):
    got = {r["doc_id"]: r for r in exact_dedup.group_copies(docs).collect()}
    for i, t in enumerate(texts):
        same = [j for j, u in enumerate(texts) if lowered(u) == lowered(t)]
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (max(same), len(same), i == max(same))
        assert got[i]["text_sha256"] == hashlib.sha256(lowered(t)).hexdigest()
    assert exact_dedup.group_copies(docs.limit(0)).count() == 0


def test_near_copies(spark, docs, texts):
    def shingles(t):
        w = lowered(t).split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a & b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_dedup.group_near_copies(docs).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    assert near_dedup.group_near_copies(docs.limit(0)).count() == 0


def test_words_that_sums_of_powers_confuse(spark, tmp_path):
    word = "a"
    for _ in range(11):
        word += word.translate(str.maketrans("ab", "ba"))
    mirror = word.translate(str.maketrans("ab", "ba"))
    docs = spark.createDataFrame([(1, word), (2, mirror), (3, word)], "doc_id bigint, text string")
    assert {r["doc_id"]: r["component_id"] for r in near_dedup.group_near_copies(docs).collect()} == {1: 1, 2: 2, 3: 1}
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        ids, counts = token_files.WordEncoder(f.read()).encode([word.encode(), mirror.encode()])
    assert [p.tolist() for p in np.split(ids, np.cumsum(counts)[:-1])] == [e.ids for e in Tokenizer.from_file(path).encode_batch([word, mirror])]


def test_texts_of_one_template_are_ruled_out_by_bitmaps(spark, monkeypatch):
    """Many texts that share much, but less than the threshold, are not compared as texts."""
    template, rng = words(30, 1500), random.Random(8)
    texts = {}
    for i in range(60):
        own = template[:]
        for k in rng.sample(range(1500), 75 if i < 58 else 30):  # 0.64 alike; the last two are closer to each other
            own[k] = f"own{i}x{k}"
        texts[i] = " ".join(own)
    compared = []
    confirmed = near_dedup.confirmed
    monkeypatch.setattr(near_dedup, "confirmed", lambda pairs, t: (compared.append(pairs.count()), confirmed(pairs, t))[1])
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_dedup.group_near_copies(docs).collect()}
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(1496)} for i, t in texts.items()}
    linked = {(i, j) for i in sets for j in sets if i < j and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])}
    assert {i for i in got if got[i] != i} == {j for _, j in linked} and sum(compared) < 60 * 59 / 2 / 4


def test_repeated_strings(spark, docs, texts):
    data = [(t or "").encode() for t in texts]
    seen = {}
    for t in data:
        for k in range(len(t) - 199):
            seen[t[k:k + 200]] = seen.get(t[k:k + 200], 0) + 1
    got = {r["doc_id"]: r for r in repeated_spans.find_repeats(docs).collect()}
    for i, t in enumerate(data):
        kept, spans = repeated_spans.cut(t, [(k, k + 200) for k in range(len(t) - 199) if seen[t[k:k + 200]] > 1])
        assert [tuple(s) for s in got[i]["spans"]] == spans
        assert got[i]["kept_sha256"] == hashlib.sha256(kept).hexdigest()
    assert repeated_spans.find_repeats(docs.limit(0)).count() == 0


def test_merge_keeps_order_and_shared_prefixes():
    rng = random.Random(5)
    runs = [sorted("".join(rng.choice("ab") for _ in range(rng.randint(0, 9))).encode() for _ in range(n)) for n in (40, 1, 25, 0, 7)]
    merged = list(repeated_spans.merge_runs([repeated_spans.front_code(r) for r in runs]))
    assert [m[1] for m in merged] == sorted(s for r in runs for s in r)
    for before, after in zip(merged, merged[1:]):
        assert after[0] == repeated_spans.shared_prefix(before[1], after[1])


def test_benchmark_items_in_documents(spark):
    item, other = words(10, 40), words(11, 30)
    edited = item[:]
    edited[0] = "changed"
    rows = [(1, " ".join(words(12, 300) + item + words(13, 50))), (2, " ".join(edited).upper().replace("É", "é")),
            (3, " ".join(words(14, 200))), (4, " ".join(item[:12])), (5, None), (6, "")]
    items = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(other)), (9, None), (10, "too short")], "item_id bigint, text string")
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {(r["doc_id"], r["item_id"]): (r["start"], round(r["similarity"], 3)) for r in decontamination.find_leaks(frame, items).collect()}
    assert got[(1, 7)] == (300, 1.0) and set(got) == {(1, 7), (2, 7)} and got[(2, 7)][1] >= 0.75
    assert decontamination.find_leaks(frame, items.limit(0)).count() == 0


def test_leak_whose_best_window_fits_no_shingle_in_place(spark):
    item = words(20, 49)
    leaked = ["first", *item[1:25], "two", "more", *item[25:48], "last"]
    frame = spark.createDataFrame([(1, " ".join(words(21, 100) + leaked + words(22, 100))), (2, " ".join(leaked))], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, " ".join(item))], "item_id bigint, text string")
    got = {r["doc_id"]: (r["start"], r["similarity"]) for r in decontamination.find_leaks(frame, items).collect()}
    assert got == {1: (101, 39 / 51), 2: (1, 39 / 51)}


@pytest.mark.parametrize("listed", [decontamination.LISTED_SHINGLES, 0])
def test_leaks_of_rows_without_id(spark, monkeypatch, listed):
    monkeypatch.setattr(decontamination, "LISTED_SHINGLES", listed)
    item = " ".join(words(23, 30))
    frame = spark.createDataFrame([(None, item), (1, item), (None, " ".join(words(24, 30)))], "doc_id bigint, text string")
    found = decontamination.find_leaks(frame, spark.createDataFrame([(7, item)], "item_id bigint, text string")).collect()
    assert {tuple(r) for r in found} == {(None, 7, 0, 1.0), (1, 7, 0, 1.0)}


def test_mix_reaches_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 7)), ["a", "b", "c", None][min(3, i % 9)]) for i in range(4000)]
    frame = spark.createDataFrame(rows + [(-1, None, "empty")], "doc_id bigint, text string, source string")
    targets = {r["source"]: r for r in source_mixing.source_targets(frame).collect()}
    assert abs(sum(t["target"] for t in targets.values()) - sum(t["source_size"] for t in targets.values())) < 1e-6
    assert all(t["target"] <= 3 * t["source_size"] + 1e-9 for t in targets.values())
    assert targets["a"]["target"] == 3 * targets["a"]["source_size"]
    mixed = source_mixing.mix_sources(frame)
    taken = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.sum(source_mixing.word_count(F.col("text"))).alias("n")).collect()}
    assert mixed.columns == frame.columns
    assert all(abs(taken.get(s, 0) - t["target"]) <= 0.1 * t["target"] + 1 for s, t in targets.items())


def test_mix_is_as_near_its_targets_as_documents_allow(spark):
    rng = random.Random(6)
    sizes = {i: 0 if i % 50 == 0 else rng.choice([1, 3, 40, 400]) for i in range(600)}
    rows = [(i, " ".join(["w"] * n), f"s{min(7, i % 11)}" if i % 13 else None, 1, 2, 3) for i, n in sizes.items()]
    rows += [(1000, "w " * 60_000, "long", 1, 2, 3), (1001, "", "empty", 1, 2, 3), (1002, None, "empty", 1, 2, 3)]
    rows += [(2000 + i % 2, "a b c", "repeated ids", 1, 2, 3) for i in range(40)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, source string, _copy int, _mix int, _rate int")
    targets = {r["source"]: r for r in source_mixing.source_targets(frame).collect()}
    mixed = source_mixing.mix_sources(frame)
    words_of = lambda t: t.groupBy("source").agg(F.sum(source_mixing.word_count(F.col("text"))).alias("n")).collect()
    taken = {r["source"]: r["n"] for r in words_of(mixed)}
    assert mixed.columns == frame.columns and taken == {r["source"]: r["n"] for r in words_of(source_mixing.mix_sources(frame.repartition(5)))}
    for source, t in targets.items():
        largest = {"long": 60_000, "repeated ids": 60}.get(source, 400)  # rows that share an id are taken together
        assert abs(taken.get(source, 0) - t["target"]) <= largest / 2 + 1e-6, source
    times = mixed.groupBy("doc_id").count().join(frame.groupBy("doc_id").agg(F.count("*").alias("rows")), "doc_id")
    assert times.where("`count` > 3 * `rows`").isEmpty()
    assert source_mixing.mix_sources(frame.limit(0)).count() == 0


def test_archive_round_trip(spark):
    rows = [(1, "http://a.example/ü x", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b.example/", None), (4, "", ""), (5, "u", "\r\n\r\nWARC/1.1")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    manifest = warc_archive.write_archive(pages, roll_bytes=300)
    got = {r["page_id"]: tuple(r)[1:] for r in warc_archive.read_archive(manifest).collect()}
    for i, _, html in rows:
        body = (html or "").encode()
        last = max(j for j, _, h in rows if (h or "") == (html or ""))
        assert got[i] == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(), *(("response", None) if i == last else ("revisit", last)))
    assert warc_archive.read_archive(warc_archive.write_archive(pages.limit(0))).count() == 0


def test_archives_of_the_same_pages_are_equal(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc_archive, "SHARD_BYTES", (3000, 9000))
    monkeypatch.setattr(warc_archive, "MANY_SHARDS", 7)
    rows = [(i if i % 41 else None, f"http://a.example/{i}", "<p>" + "x" * (i % 90), i) for i in range(900)]
    rows += [(5, "http://b.example/", "<p>xxxxx", 1), (5, "http://a.example/", "<p>xxxxx", 1)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, shard int")
    written = []
    for run, frame in enumerate((pages.repartition(3), pages.orderBy(F.desc("url")).repartition(11))):
        manifest = warc_archive.write_archive(frame, str(tmp_path / str(run)), roll_bytes=4000)
        files = {os.path.basename(r["path"]): r["path"] for r in manifest.collect()}
        written.append({name: open(path, "rb").read() for name, path in files.items()})
        assert warc_archive.read_archive(manifest).count() == len(rows)
    assert written[0] == written[1] and len({name[:12] for name in written[0]}) == 7
    ids = [warc_archive.read_archive(manifest.where(F.col("path") == files[name])).agg(F.min("page_id"), F.max("page_id")).first() for name in sorted(files)]
    ids = [r for r in ids if r[0] is not None]  # rows without an id come first
    assert all(a[1] <= b[0] for a, b in zip(ids, ids[1:]))


def test_tokens_round_trip(spark, docs, texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    got = {r["doc_id"]: tuple(r)[1:] for r in token_files.read_tokens(token_files.write_tokens(docs, path)).collect()}
    for i, t in enumerate(texts):
        ids = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4")
        assert got[i] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.read_tokens(token_files.write_tokens(docs.limit(0), path)).count() == 0


def test_words_with_signs_encode_like_whole_texts():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        encoder = token_files.WordEncoder(f.read())
    pieces = ["a", "Word", "é", "don't", "'s", "$$$", "%", ".", ",,", "!?", "=\u0338", "e\u0301", "1", "23", "_", "-", "#", "<", "|>", "(x)", "/", " ", "\n", "\u00a0", "日本"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 40))).replace("<|", "<") for _ in range(3000)]
    texts += [f"a {pair}b word" for pair in ("J\u030c", "H\u0331", "T\u0308", "W\u030a", "Y\u030a", "J\u0323\u030c", "J\u0591\u030c")]
    ids, counts = encoder.encode([t.encode() for t in texts])
    whole = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [e.ids for e in whole] == [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]


def test_secrets_by_pattern_and_novelty():
    key = "AKIA" + "Q7" * 8
    text = f'é api_key: "k9f8Zq7Lm2Xw4" {key} password=short deadbeefdeadbeef'
    assert [(secret_scan.KINDS[s.kind], text[s.start:s.end]) for s in secret_scan.scan(text)] == [
        ("assign", 'api_key: "k9f8Zq7Lm2Xw4'), ("access", key), ("hex", "deadbeefdeadbeef")]
    found = secret_scan.scan("the credential for it is >Zx8Qp2Lw9Vb4Nt7Rk3Ys6 and the private note is >configuration")
    assert [secret_scan.KINDS[s.kind] for s in found] == ["novel"]
    assert secret_scan.scan(None) == secret_scan.scan("") == []


def test_url_rules(spark):
    cases = {"http://A.Example.NET/en/1?x": ("net/", None), "https://example.com/de/": ("example.com/de/", "block"),
             "http://free-bets.example.com/x": (None, "block"), "http://better.example.com/x": (None, "allow"),
             "http://x.org/fr/1": ("org/fr/", "allow"), "http://x.net": (None, "allow"), "nothing": (None, "allow"), None: (None, "allow")}
    cases["http://A.Example.NET/en/1?x"] = ("example.net/en/", "allow")
    cases |= {f"https://a.example/{p}": (None, "block") for p in ("login", "login/", "cart?id=1", "checkout#top", "feed", "x/signin.php", "cart;id=1")}
    cases |= {f"https://a.example/{p}": (None, "allow") for p in ("feed-the-birds", "cartoons", "logins")}
    frame = spark.createDataFrame([(u, "clash") for u in cases], "url string, host string")
    assert {r["url"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(frame).collect()} == cases
    for u in cases:  # the index finds the same rules as running all of them
        whole = "".join(url_filter.split_url(u))
        assert any(url_filter.expression(r.pattern).match(whole) for r in url_filter.RULES) == (cases[u] != (None, "allow"))


def test_quality_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = quality_trees.document_quality(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    assert (rows["predicted"] == rows["quality"]).mean() > 0.95 and rows["score"].between(0, 1).all()
