"""Corpus operators against brute-force versions on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from vidpulse.llm import (
    decontaminate,
    language,
    packing,
    quality_classifier,
    quality_rules,
    secrets,
    simhash,
    suffix_dedup,
    toxicity,
    warc,
)
from vidpulse.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, removed string"


def made_up_texts() -> list[str | None]:
    """Made-up texts: nulls, empty and long ones, copies, near copies and shared passages."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(2, 8))) for _ in range(400)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(vocabulary, k=n))

    passage, original = prose(30), prose(120)
    words = original.split()
    near = [" ".join(words[:i] + ["changed"] + words[i + 1:]) for i in range(0, 120, 15)]
    return [None, "", " \n\t", "one", "one two", prose(20_000), original, original, *near, "a" * 500, "a" * 400,
            *[f"{prose(25)}. {passage}\n{prose(25)}!" for _ in range(6)], "x y z x y z x y z x y z x y z",
            *[f"{prose(40)}\n\nshared footer line of the host\n" for _ in range(25)], *[prose(60) for _ in range(20)]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, "host" if i % 3 else None, None, "clash") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (200, 300), (200, 400)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 200: 200, 300: 200, 400: 200}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_near_duplicates(docs, texts, monkeypatch):
    for bucket in (simhash.BUCKET, 1):  # the second cuts every bucket again
        monkeypatch.setattr(simhash, "BUCKET", bucket)
        found = by_id(simhash.near_duplicate_groups(docs))
        prints = {i: row.fingerprint % (1 << 64) for i, row in found.items()}
        group = {i: i for i in texts}
        for _ in texts:
            for i in texts:
                group[i] = min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 3)
        assert {i: row.component_id for i, row in found.items()} == group
    assert prints[0] == prints[1] == prints[2] == 0 and prints[6] == prints[7]


def test_fingerprint_bits():
    hashes = np.random.default_rng(1).integers(0, 1 << 64, 777, dtype=np.uint64)
    expected = sum(1 << b for b in range(64) if 2 * sum(int(h) >> b & 1 for h in hashes) > 777)
    assert simhash.fingerprint(hashes) == expected


def test_fragments_are_compared_alike_in_parts_of_any_size(texts):
    raw = [(text or "").encode() for text in texts.values()]
    data, offsets = np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])
    starts, sizes, anchors = suffix_dedup.fragments(data, offsets, suffix_dedup.T.prefix_hashes(data))
    docs = np.searchsorted(offsets, starts, "right") - 1

    def covered(part_bytes):
        spans = suffix_dedup.compare_fragments(docs, starts - offsets[docs], anchors, sizes,
                                               suffix_dedup.gather(data, starts, sizes), part_bytes)
        return {(doc, at) for doc, start, end in spans.tolist() for at in range(start, end)}

    assert covered(1) == covered(300) == covered(1 << 30) != set()


def test_repeated_passages(docs, texts):
    found, seen = by_id(suffix_dedup.without_repeated_passages(docs)), set()
    for i, text in texts.items():
        raw = (text or "").encode()
        strings = [raw[a:a + 50] for a in range(len(raw) - 49)]
        gone = np.zeros(len(raw), bool)
        for a, x in enumerate(strings):
            if x in seen:
                gone[a:a + 50] = True
        seen.update(strings)
        spans = int((np.diff(gone.astype(int), prepend=0) > 0).sum())
        kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
        assert tuple(found[i])[1:] == (len(raw), int(gone.sum()), spans, kept), i


def test_surroundings_of_a_frequent_phrase_do_not_meet(spark):
    rng = random.Random(6)

    def own() -> str:
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=80))

    phrase, passage = "a phrase of many documents, 40 bytes ok.", own()
    docs = spark.createDataFrame([(i, own() + (phrase if i % 2 else passage) + own()) for i in range(300)],
                                 "doc_id bigint, text string").repartition(4).cache()
    whole, cut = ({(r.doc_id, k) for r in suffix_dedup.repeated_spans(docs, many=many).collect()
                   for k in range(r.start, r.end)} for many in (10 ** 9, 20))
    assert whole == cut and {i for i, _ in cut} == set(range(2, 300, 2))
    texts = [r.text.encode() for r in docs.collect()]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    sums = suffix_dedup.T.prefix_hashes(data)
    starts, sizes, anchors = suffix_dedup.fragments(data, offsets, sums)
    most = Counter(anchors.tolist()).most_common(1)[0]
    same = anchors == np.uint64(most[0])
    _, _, strings, sent = suffix_dedup.single_strings(
        sums, starts[same], sizes[same], np.searchsorted(offsets, starts[same], "right"))
    assert most[1] >= 100 and max(Counter(strings[sent].tolist()).values()) == 1


def test_secrets(spark):
    # all credentials below are made up
    key, token, loose = "AKIA" + "ABCD1234" * 2, "0123456789abcdef" * 2, "ghp_a8Kd03LmQz71Xc5VbN29rTyUe4Ws6PjH"
    rows = [(1, f'É Password: "hunter22" then {key}'), (2, f"token={token}"), (3, "secret=token: abcdefgh"), (4, None),
            (5, f"please keep the value {loose} to yourself and never post it")]
    filler = [(10 + i, t) for i, t in enumerate(made_up_texts()[-40:])]
    docs = spark.createDataFrame(rows + filler, "doc_id bigint, text string")
    model = secrets.train(docs)
    found = {i: [tuple(s) for s in row.spans] for i, row in by_id(secrets.find_secrets(docs, model)).items()}
    text = rows[0][1]
    assert found[1] == [("assign", 2, 21), ("access", text.index(key), len(text))]
    assert found[2] == [("assign", 0, 38), ("hex", 6, 38)] and found[3] == [] and found[4] == []
    at = rows[4][1].index(loose)
    assert found[5] == [("tagged", at, at + len(loose))]
    assert not any(found[i] for i, _ in filler)
    cleaned = {i: row.text for i, row in by_id(secrets.redact(docs, model)).items()}
    assert cleaned[2] == "[removed]" and cleaned[4] is None and loose not in cleaned[5]
    assert all(cleaned[i] == t for i, t in filler)


def test_archive_round_trip(spark, tmp_path):
    long = "<p>é</p>" * 200
    rows = [(1, "http://a/ b\r\n", long), (2, None, long), (3, "u", long), (4, "u", "short"), (5, "u", "short"),
            (6, "u", None), (7, "u", "\r\n\r\nWARC-Type: x\r\n")]
    warc.write_archive(spark.createDataFrame(rows, "page_id bigint, url string, html string"), str(tmp_path / "a"))
    records = warc.read_archive(spark, str(tmp_path / "a")).select(
        warc.header("WARC-Record-ID").alias("id"), warc.header("WARC-Type").alias("type"),
        warc.header("WARC-Refers-To").alias("refers"), F.col("payload").cast("string")).collect()
    revisit = ("revisit", "<urn:page:3>")
    assert {tuple(r) for r in records} == {
        (f"<urn:page:{i}>", *(revisit if i < 3 else ("response", "")), html or "") for i, _, html in rows}
    assert spark.read.parquet(str(tmp_path / "a" / "payloads")).count() == 4


def test_archive_keeps_payloads_of_missing_and_repeated_ids(spark, tmp_path):
    rows = [(1, "copy"), (None, "copy"), (None, "only here"), (-1, "of page -1"), (2, "first"), (2, "second"), (3, "first")]
    warc.write_archive(spark.createDataFrame([(i, "u", html) for i, html in rows],
                                             "page_id bigint, url string, html string"), str(tmp_path / "a"))
    payloads = [bytes(r.payload).decode() for r in warc.read_archive(spark, str(tmp_path / "a")).collect()]
    assert sorted(payloads) == sorted(html for _, html in rows)


def test_quality_counts_and_boilerplate(docs, texts):
    found = by_id(quality_rules.judge(docs))
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if x.split()]
        windows = Counter(tuple(words[a:a + 5]) for a in range(len(words) - 4))
        repeated = {a + k for a in range(len(words) - 4) if windows[tuple(words[a:a + 5])] > 1 for k in range(5)}
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)), i
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_boilerplate_lines_go(spark):
    rows = [(i, f"{' '.join(f'w{i}x{k}' for k in range(20))}\nAll  Rights reserved", None, "h", None, None)
            for i in range(30)] + [(99, "all rights reserved\n" + "\n".join(["one two three four five"]), None, "h", 5, None)]
    kept = by_id(quality_rules.keep_good_documents(spark.createDataFrame(rows, SCHEMA)))
    assert set(kept) == set(range(30)) and all("ights" not in row.text for row in kept.values())


def test_template_lines_are_boilerplate_but_those_of_near_copies_are_not(spark):
    rng = random.Random(8)

    def line(n: int = 8) -> str:
        return " ".join("".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(n))

    rows, templates = [], {}
    for host in range(12):
        templates[f"t{host}"] = {line() for _ in range(6)}
        rows += [(f"t{host}", "\n".join([*templates[f"t{host}"], line(), line()])) for _ in range(30)]
    article = [line(40) for _ in range(3)]
    for i in range(40):
        words = article[i % 3].split()
        words[i % 40] = f"changed{i}"
        rows.append(("copies", "\n".join([*article[:i % 3], " ".join(words), *article[i % 3 + 1:]])))
    docs = spark.createDataFrame([(i, t, None, h, None, None) for i, (h, t) in enumerate(rows)], SCHEMA)
    found = {}
    for row in quality_rules.boilerplate_lines(quality_rules.measure(docs)).collect():
        found.setdefault(row.host, set()).add(row.hash)
    hashes = spark.createDataFrame([(h, x) for h, lines in templates.items() for x in lines], "host string, line string")
    expected = {}
    for row in hashes.select("host", quality_rules.line_hash(F.col("line")).alias("hash")).collect():
        expected.setdefault(row.host, set()).add(row.hash)
    assert found == expected


def test_boilerplate_share_is_the_same_on_large_hosts(spark):
    # 1 % of a host's pages share a line by chance, 5 % a footer, and 5 % the short line of a list
    def own(i: int, n: int) -> str:
        return " ".join(f"w{i}x{k}" for k in range(n))

    lines = {0: "a line that recurs by chance", 1: "the footer of this host", 2: "Les."}
    rows = [(i, own(i, 12), None, "h", None, None) for i in range(4000)]
    for first, count, k in ((0, 40, 0), (100, 200, 1), (400, 200, 2)):
        rows[first:first + count] = [(i, f"{own(i, 12)}\n{lines[k]}", None, "h", None, None)
                                     for i in range(first, first + count)]
    judged = by_id(quality_rules.judge(spark.createDataFrame(rows, SCHEMA)))
    assert {i for i, row in judged.items() if row.removed} == {*range(100, 300), *range(400, 600)}


def test_short_lines_deplete_only_what_is_too_short(spark):
    short = [f"go {i}" for i in range(20)]
    rows = [(i, "\n".join([" ".join(f"w{i}x{k}" for k in range(12 if i % 2 else 5)), *short]), None, "h", None, None)
            for i in range(40)]
    judged = by_id(quality_rules.judge(spark.createDataFrame(rows, SCHEMA)))
    assert all(len(row.removed) == 20 and row.kept == (i % 2 == 1) for i, row in judged.items())


def test_benchmark_overlap(spark, docs, texts):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    passage = texts[20].split("\n")[0].split(". ")[1]
    items = [(1, passage), (2, passage.upper().replace("É", "é")), (3, "one two"), (4, None), (5, "z x"), (6, "not there")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    windows = {}
    for item, text in items:
        words = word.findall((text or "").lower())
        n = min(13, len(words))
        for a in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[a:a + n]), set()).add(str(item))
    found = by_id(decontaminate.benchmark_overlap(docs, benchmark))
    for i, text in texts.items():
        words, hit, names = word.findall((text or "").lower()), set(), set()
        for n in {len(w) for w in windows}:
            for a in range(len(words) - n + 1):
                if tuple(words[a:a + n]) in windows:
                    hit.update(range(a, a + n))
                    names |= windows[tuple(words[a:a + n])]
        assert tuple(found[i]) == (i, len(words), len(hit), sorted(names)), i
    assert by_id(decontaminate.benchmark_overlap(docs, benchmark.limit(0)))[5].n_hit == 0


def test_packing(docs, texts):
    path = packing.default_tokenizer()
    library = tokenizers.Tokenizer.from_file(path)
    pieces = packing.pack(docs, path).orderBy("doc_id", "start").collect()
    for i, text in texts.items():
        own = [p for p in pieces if p.doc_id == i]
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == ids
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        assert zlib.crc32(own[0].ids) and own[0].doc_tokens == len(ids)
    sizes, padding = Counter(), 0
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sizes[p.sequence_id]
        sizes[p.sequence_id] += p.length
    for size in sizes.values():
        assert size <= 1024
        padding += 0 if size & (size - 1) == 0 else 1024 - size
    assert padding < 0.02 * sum(sizes.values())


def test_token_ids_equal_those_of_the_tokenizers_library():
    path = packing.default_tokenizer()
    encoding, ends = packing.byte_level_encoding(path)
    library = tokenizers.Tokenizer.from_file(path)
    for text in ["a <|endoftext|> b", "<|endoftext|><|endoftext|>", "x<|endoftext|", " é\n\n  ½² don't \u00a0 \U0001f600 ", ""]:
        ids = packing.token_ids(text, encoding)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids + [0]
        assert len(ends[ids]) == len(ids)


def test_cuts_are_optimal():
    rng = np.random.default_rng(2)
    for _ in range(30):
        cuts = np.concatenate([[0], np.cumsum(rng.integers(1, 9, 25))])
        costs = rng.integers(0, 4, 26)
        best = {0: 0}
        for i in range(1, 26):
            best[i] = min(best[j] + 20 - (cuts[i] - cuts[j]) for j in range(i) if cuts[i] - cuts[j] <= 20) + costs[i]
        ends = packing.choose_cuts(cuts, costs, 20)
        spent = sum(20 - (b - a) + costs[list(cuts).index(b)] for a, b in zip([0, *ends], ends))
        assert spent == best[list(cuts).index(ends[-1])]


def test_language_held_out(spark):
    # made-up prose from two sets of common words
    rng = random.Random(1)
    common = {"en": "the and of to in is that it was for on are with".split(),
              "fr": "le la les des est dans une que pour qui sur avec été".split()}
    rows = [(" ".join(rng.choices(common[x], k=12)), x) for x in ("en", "fr") for _ in range(60)]
    rng.shuffle(rows)
    model = language.fit(rows[:80], np.ones(language.SLOTS))
    table = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)] + [(900, None), (901, "12 !"), (902, "\u00b2 \u00bd 3")],
                                  "doc_id bigint, text string")
    found = by_id(language.identify(table, model))
    assert all(found[i].lang_pred == rows[i][1] and 0.5 < found[i].score <= 1 for i in range(80, 120))
    assert found[900][1:] == found[901][1:] == found[902][1:] == ("und", 0.0)


def test_tree_rules():
    text = ("RandomForestClassificationModel\n  Tree 0 (weight 1.0):\n    If (feature 0 <= 0.5)\n     If (feature 1 <= 2.0)\n"
            "      Predict: 0.0\n     Else (feature 1 > 2.0)\n      Predict: 1.0\n    Else (feature 0 > 0.5)\n     Predict: 1.0\n")
    assert quality_classifier.tree_rules(text, ["a", "b"]) == {
        (("a", "<=", 0.5),), (("a", ">", 0.5),), (("a", "<=", 0.5), ("b", "<=", 2.0)), (("a", "<=", 0.5), ("b", ">", 2.0))}


def test_quality_held_out(spark):
    rng = random.Random(3)
    words = "plain words of some quiet text that goes on".split()
    rows = [(i, " ".join(rng.choices(words, k=30)) if i % 2 else "### ".join(rng.choices(words, k=30)), i % 2, 1.0)
            for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, label int, weight double")
    intercept, rules = quality_classifier.train(table.where("doc_id < 150"))
    scored = quality_classifier.statistics(table.where("doc_id >= 150")).select(
        "label", quality_classifier.score_column(intercept, rules).alias("score")).collect()
    assert all((row.score > 0.7) == (row.label == 1) for row in scored)


def test_toxicity_held_out(spark):
    # made-up prose in which some texts carry two made-up insults
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(300)]
    rows = []
    for i in range(400):
        words = rng.choices(vocabulary, k=60)
        if i % 4 == 0:
            for at in rng.sample(range(60), 4):
                words[at] = rng.choice(["zwurbelkopf", "quatschtroll"])
        rows.append((" ".join(words), int(i % 4 == 0), 1.0))
    model = toxicity.train(rows[:300])
    table = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(rows)] + [(900, None)], "doc_id bigint, text string")
    found = by_id(toxicity.score(table, model))
    right = sum((found[i].score >= 0.5) == rows[i][1] for i in range(300, 400))
    assert right >= 95 and found[900].score < 0.5


def test_windows_that_only_share_some_bits_are_no_repeats(spark):
    words = spark.range(1).select(F.transform(F.concat(F.sequence(F.lit(0), F.lit(2999)), F.sequence(F.lit(70), F.lit(79))),
                                              lambda x: F.xxhash64(x)).alias("hashes"))
    bits = F.lit(54)  # leaves ten bits to tell 3,006 windows apart
    similar = words.select("hashes", quality_rules._packed_windows(F.col("hashes"), bits).alias("packed")).select(
        "hashes", quality_rules._similar_positions(F.col("packed"), bits).alias("at"))
    windows = similar.select("at", F.sort_array(F.transform("at", lambda x: F.struct(
        quality_rules._window_hash(F.col("hashes"), x.cast("int")).alias("hash"), x.alias("at")))).alias("windows"))
    row = windows.select(F.size("at").alias("n"), quality_rules._repeated_positions(F.col("windows")).alias("found")).first()
    assert row.n > 2000 and row.found == [*range(70, 76), *range(3000, 3006)]


def test_parts_of_tagged_spans_outside_matches():
    assert list(secrets.outside([(0, 10), (20, 30), (40, 50)], [(4, 0, 6), (18, 1, 25), (23, 2, 27), (40, 0, 55)])) == [
        (0, 4), (6, 10), (27, 30)]


def test_plain_archive_files_can_be_parsed(spark, tmp_path):
    long = "<p>é\r\n\r\n</p>" * 200
    pages = {1: long, 2: long, 3: "WARC/1.1\r\n", 4: "", None: long}
    table = spark.createDataFrame([(i, "http://a", html) for i, html in pages.items()], "page_id bigint, url string, html string")
    warc.write_archive(table, str(tmp_path / "a"))
    warc.write_warc_files(warc.read_archive(spark, str(tmp_path / "a")), str(tmp_path / "files"))
    records = []
    for file in (tmp_path / "files").glob("part-*"):
        rest = file.read_bytes()
        while rest:
            head, rest = rest.split(b"\r\n\r\n", 1)
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            size = int(fields["Content-Length"])
            assert head.startswith(b"WARC/1.1\r\n") and rest[size:size + 4] == b"\r\n\r\n"
            records.append((fields, rest[:size].decode()))
            rest = rest[size + 4:]
    assert len({fields["WARC-Record-ID"] for fields, _ in records}) == len(records) == 5
    revisits = [fields for fields, body in records if fields["WARC-Type"] == "revisit" and not body]
    assert [(x["WARC-Record-ID"], x["WARC-Refers-To"], x["WARC-Profile"]) for x in revisits] == [
        ("<urn:page:1>", "<urn:page:2>", warc.REVISIT_PROFILE)]
    assert sorted(body for fields, body in records if fields["WARC-Type"] == "response") == sorted([long, long, pages[3], ""])


def test_stages_treat_rows_without_or_with_repeated_ids_like_others(spark):
    rng = random.Random(6)

    def prose(n: int = 60) -> str:
        return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(n))

    footer = "this footer is on every page of the host"
    item, twice, clean = prose(20), f"{prose()}\n{footer}", prose()
    rows = [(i, f"{prose()}\n{footer}") for i in range(30)] + [
        (50, twice), (50, twice), (None, clean), (None, f"{prose()}\n{footer}"), (None, item), (None, "too short"), (60, item)]
    columns = "doc_id bigint, text string, source string, removed string, row_key string, _boilerplate string, row int, bad int"
    docs = spark.createDataFrame([(i, t, "host", "clash", "clash", "clash", 1, 1) for i, t in rows], columns)
    good = quality_rules.keep_good_documents(docs)
    assert good.columns == docs.columns
    kept = Counter((row.doc_id, row.text) for row in good.collect())
    assert kept == Counter((i, t.removesuffix(f"\n{footer}")) for i, t in rows if t != "too short")
    single = simhash.drop_near_duplicates(good)
    texts = Counter((row.doc_id, row.text) for row in single.collect())
    assert texts == Counter(set(kept))
    benchmark = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    left = decontaminate.drop_contaminated(single, benchmark)
    assert {(row.doc_id, row.text) for row in left.collect()} == {x for x in kept if x[1] != item}
    redacted = secrets.redact(left)
    assert Counter(redacted.select("doc_id", "text").collect()) == Counter(left.select("doc_id", "text").collect())
    pieces = packing.pack(redacted, packing.default_tokenizer())
    assert pieces.where("start = 0").count() == left.count()


def test_empty_tables(docs):
    empty = docs.limit(0)
    assert simhash.drop_near_duplicates(empty).count() == 0
    assert suffix_dedup.without_repeated_passages(empty).count() == 0
    assert quality_rules.keep_good_documents(empty).count() == 0
    assert secrets.redact(empty).count() == 0
    assert packing.pack(empty, packing.default_tokenizer()).count() == 0


def test_stages_keep_the_columns(spark, docs):
    import corpus_pipeline

    benchmark = docs.select(F.col("doc_id").alias("item_id"), "text").limit(0)
    kept = decontaminate.drop_contaminated(simhash.drop_near_duplicates(quality_rules.keep_good_documents(docs)), benchmark)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert [name for name, _ in corpus_pipeline.STAGES][-1] == "packing"
    assert hashlib.sha256(b"").hexdigest() == decontaminate.benchmark_overlap(docs, benchmark).select(
        F.sha2(F.array_join("items", ","), 256)).first()[0]
