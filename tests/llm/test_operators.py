"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import hashlib
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken

from tickscope.llm import (
    bpe, content, contamination, lines, quality, sharding, simhash, suffixes, token_counts, toxicity)

ODD = [(1, "a b c d e"), (2, None), (3, ""), (4, " \n\t "), (5, "word " * 3000), (None, "a b c d e"), (6, "a b c d e"),
       (6, "a b c d e"), (7, "Ünï çødé \U0001f600  twice  ")]
SCHEMA = "doc_id long, text string, lang string, shard string, key string, n_tokens int"


@pytest.fixture(scope="module")
def odd(spark):
    """Empty, blank, long and repeated texts, a missing id, and columns named like results."""
    return spark.createDataFrame([(i, t, None, "x", "y", 0) for i, t in ODD], SCHEMA)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(bpe.default_rank_file())


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_bpe_equals_the_public_encoder(spark, odd, ranks):
    expected = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec, rng = bpe.Codec(ranks), random.Random(1)
    for _ in range(500):
        text = "".join(rng.choice("aab  \n'stéß日\U0001f600 1.#") for _ in range(rng.randint(0, 60)))
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == expected.encode_ordinary(text)
    long = "the" * 20000
    assert codec.decode(codec.encode(long)) == long.encode()
    encoded = bpe.encode_documents(odd, ranks)
    rows = encoded.collect()
    assert Counter(r.decoded_sha256 for r in rows) == Counter(hashlib.sha256((t or "").encode()).hexdigest() for _, t in ODD)
    assert Counter(r.text for r in bpe.decode_documents(encoded, ranks).collect()) == Counter(t or "" for _, t in ODD)


def test_suffix_array_and_string_removal(spark, odd):
    rng = random.Random(2)
    for _ in range(100):
        raw = bytes(rng.choice(b"abc\xff") for _ in range(rng.randint(1, 60)))
        assert suffixes.suffix_array(np.frombuffer(raw, np.uint8)).tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
    parts = ["".join(rng.choice("abcdefé ") for _ in range(70)) for _ in range(6)]
    docs = [(i, "".join(rng.choice(parts)[rng.randint(0, 9):] for _ in range(3))) for i in range(30)]
    docs += [(i, "".join(rng.choice("xyz") for _ in range(30)) + "- " * 40 + parts[i % 6][:40]) for i in range(30, 60)]
    first = {}
    for i, text in docs:
        for at in range(len(raw := text.encode()) - 49):
            first.setdefault(raw[at:at + 50], i)
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    for split in (suffixes.SPLIT_SEGMENTS, 2):
        got = {r.doc_id: r for r in suffixes.drop_repeated_strings(frame, split=split).collect()}
        for i, text in docs:
            raw = text.encode()
            cut = {b for at in range(len(raw) - 49) if first[raw[at:at + 50]] < i for b in range(at, at + 50)}
            kept = bytes(b for at, b in enumerate(raw) if at not in cut)
            assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(raw), len(cut), sum(b - 1 not in cut for b in cut))
            assert (bytes(got[i].kept), got[i].kept_sha256) == (kept, hashlib.sha256(kept).hexdigest())
    names = spark.createDataFrame([("a", "word " * 30), ("b", "word " * 30)], "doc_id string, text string")
    assert [r.n_removed for r in suffixes.drop_repeated_strings(names).collect()] == [0, 0]
    assert suffixes.drop_repeated_strings(odd).count() == len(ODD)
    assert suffixes.drop_repeated_strings(odd.limit(0)).count() == 0


def test_lines_equal_brute_force(spark, odd):
    rng = random.Random(3)
    base = ["".join(rng.choice("abcdé ") for _ in range(rng.randint(5, 14))) for _ in range(12)]

    def edited(line):
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(line))
            line = rng.choice([line[:at] + "x" + line[at:], line[:at] + line[at + 1:], line[:at] + "y" + line[at + 1:]])
        return line

    docs = [(i, "\n".join(edited(rng.choice(base)) for _ in range(rng.randint(1, 4)))) for i in range(50)]
    got = {r.doc_id: r.text for r in
           lines.drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), 5, 2).collect()}
    seen = []
    for i, text in docs:
        kept = []
        for line in text.split("\n"):
            if not line.strip() or not any(line == other or edit_distance(line, other) <= min(2, min(len(line), len(other)) // 5)
                                           for other in seen):
                kept.append(line)
            seen.append(line)
        assert got[i] == "\n".join(kept)
    out = lines.drop_repeated_lines(odd)
    assert out.columns == odd.columns and out.count() == len(ODD)
    assert lines.drop_repeated_lines(odd.limit(0)).count() == 0


def test_short_lines_go_only_if_they_are_the_same(spark):
    docs = [(1, "All rights reserved.\n\nMay 3\n12:45\n \nAll rights are reserved by us"),
            (2, "All rights reserved.\n\nMay 9\n12:00\n \nAll rights are reserved by us."),
            (3, "May 3\n$95\nAll right are reserved by us!")]
    got = lines.drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: docs[0][1], 2: "\nMay 9\n12:00\n ", 3: "$95\nAll right are reserved by us!"}


def test_simhash_groups_equal_all_pairs(spark, odd):
    rng = random.Random(4)
    values = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(200):
        value = rng.choice(values)
        for bit in rng.sample(range(64), rng.randint(1, 4)):
            value ^= 1 << bit
        values.append(value)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    got = {r.doc_id: r.component_id for r in (lambda f: f.join(simhash.group_fingerprints(f), "f"))(
        spark.createDataFrame(list(enumerate(signed)), "doc_id long, f long")).collect()}
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= 3 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert [got[i] for i in range(len(values))] == group
    kept = simhash.keep_one_per_group(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [1, 2, 5, 7]
    assert simhash.keep_one_per_group(odd.limit(0)).count() == 0


def test_main_text_leaves_out_the_frame():
    def page(n):
        return (f"<html><body><nav><ul><li><a href='/'>home {n}</a></ul></nav><div class=\"ad\">Buy all of these {n} things now</div>"
                f"<article><h1>Title {n}</h1><p>One &amp; two\n three <b>{n}</b><br><form>name</form><p>Last.</article>"
                "<footer>&copy; all rights</footer></body></html>")

    weights = content.train_weights([page(n) for n in range(30)])
    assert content.main_text(page(99), weights) == "Title 99\nOne & two three 99\nLast."
    assert content.main_text(None, weights) == content.main_text("<html></html>", weights) == ""


@pytest.mark.parametrize("wrapper", ["form id=aspnetForm", "body class=no-sidebar", "div class='content-with-sidebar'"])
@pytest.mark.parametrize("holder", ["article", "main", "div"])
def test_wrappers_named_like_the_frame_keep_the_main_text(wrapper, holder):
    body = "<p>" + "</p><p>".join(["Some words of the main text."] * 5) + "</p>"
    page = (f"<html><nav><a href='/'>home</a></nav><{wrapper}><{holder}>{body}</{holder}><div class=sidebar>Other news</div>"
            f"</{wrapper.split()[0]}><footer>all rights</footer></html>")
    assert content.main_text(page, {}) == "\n".join(["Some words of the main text."] * 5)


@pytest.mark.parametrize("part", ["div class=ad", "form", "aside"])
@pytest.mark.parametrize("piece", ["p", "section"])
def test_frame_parts_between_paragraphs_do_not_end_the_main_text(part, piece):
    before, after = " ".join(["before"] * 200), " ".join(["after"] * 5)
    page = (f"<body><nav>home</nav><div class=post><{piece}>{before}</{piece}><{part}>{'buy ' * 30}</{part.split()[0]}>"
            f"<{piece}>{after}</{piece}></div><footer>all rights</footer></body>")
    assert content.main_text(page, {}) == f"{before}\n{after}"


PROSE = "Some words of the main text."


@pytest.mark.parametrize("page, text", [
    (f"<p title=it's>{PROSE}</p><p>Don't stop.</p><p class=\"a\"\">{PROSE}</p>", f"{PROSE}\nDon't stop.\n{PROSE}"),
    (f"<article><p>{PROSE * 9}</p><div class='block ad'>{PROSE}</div><div id=reader class=comments>{PROSE}</div></article>", PROSE * 9),
    (f"<article><p>{PROSE}</p><div class=social-science>Science.</div><div id=related-work>Work.</div></article>", f"{PROSE}\nScience.\nWork."),
    (f"<nav>home</nav><div class=post><p>{PROSE}</p><table><tr><td>1</td><td>2</td></tr><tr><td>3</td></tr></table></div><footer>x</footer>",
     f"{PROSE}\n1\n2\n3"),
    (f"<div class=adSlot2>{PROSE}</div><article><p>{PROSE}</article>", PROSE)])
def test_whole_article_and_nothing_else(page, text):
    assert content.main_text(f"<html><body>{page}</body></html>", {}) == text


def test_region_has_the_greatest_sum(monkeypatch):
    rng = random.Random(8)
    for _ in range(200):
        scores = {("w", str(i)): rng.choice([-3.0, -1.0, 1.0, 2.0]) for i in range(rng.randint(1, 12))}
        found = [("w", key, i, key) for i, (_, key) in enumerate(scores)]
        monkeypatch.setattr(content, "tokens", lambda page, found=found: (found, []))
        values = list(scores.values())
        best = max([0, *(sum(values[a:b]) for a in range(len(values)) for b in range(a + 1, len(values) + 1))])
        kept = [scores["w", line] for line in content.main_text("", scores).splitlines()]
        regions = [values[a:b] for a in range(len(values)) for b in range(a, len(values) + 1) if sum(values[a:b]) == best]
        assert kept in [[v for v in region if v > 0] for region in regions]


def test_long_pages_take_linear_time():
    began = time.perf_counter()
    content.main_text("<div>" * 30000 + "</form>" * 40000 + "</div>" * 30000, {})
    assert time.perf_counter() - began < 3


def test_pages_of_every_kind_give_a_row(spark):
    schema = "page_id long, url string, html string, text string, n_chars int"
    pages = spark.createDataFrame([(1, None, None, "x", 0), (2, "u", "", "x", 0), (None, "u", f"<p>{PROSE}", "x", 0), (2, "u", "<", "x", 0)], schema)
    rows = content.extract_text(pages, {}).collect()
    assert sorted(((r.page_id or 0), r.text, r.n_chars) for r in rows) == [(0, PROSE, 28), (1, "", 0), (2, "", 0), (2, "<", 1)]
    assert content.extract_text(pages.limit(0), {}).count() == 0


def test_token_counts_equal_plain_dynamic_programming(spark, odd, ranks):
    counter = token_counts.UnigramCounter(ranks)
    words = {" the", " then", " theory", "ß", "aaaaaaaaaa", " rethinking", " rethought", "\n\n"}
    counter.count_new(words)
    for word in words:
        raw, best = word.encode(), [(0.0, 0)]
        for end in range(1, len(raw) + 1):
            best.append(max((best[s][0] + counter.scores[raw[s:end]], best[s][1] - 1) for s in range(end) if raw[s:end] in counter.scores))
        assert counter.counts[word] == -best[-1][1]
    assert token_counts.count_tokens(odd, ranks).count() == len(ODD)


def test_quality_measures_equal_plain_counts(spark, odd):
    rng = random.Random(5)
    docs = [(i, " ".join(rng.choice(["the", "of", "a#", "é", "b\n", "of\n\n"]) for _ in range(rng.randint(0, 40))), "en") for i in range(60)]
    for r in quality.text_measures(spark.createDataFrame(docs, "doc_id long, text string, lang string")).collect():
        text = docs[r.doc_id][1]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        full = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), text.count("#"))
        assert r.n_dup_lines == len(full) - len(set(full))
        assert r.n_repeat_words == len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)})
    judged = quality.judge(odd).collect()
    assert len(judged) == len(ODD) and all(r.kept is False for r in judged)


def test_shards_are_exact_and_uniform(spark, odd):
    rows = spark.range(4007).withColumnRenamed("id", "doc_id")
    slots = defaultdict(list)
    for r in sharding.shuffle_into_shards(rows, ["doc_id"], 7).collect():
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {4007 // 7, 4007 // 7 + 1}
    rng = np.random.default_rng(1)
    drawn = [sharding.hypergeometric(rng, 30, 70, 20) for _ in range(4000)]
    assert abs(np.mean(drawn) - 6) < 0.15 and abs(np.var(drawn) - 20 * 0.3 * 0.7 * 80 / 99) < 0.3
    assert sharding.shuffle_into_shards(rows.limit(0), ["doc_id"]).count() == 0


def test_sharding_keeps_odd_rows_and_replaces_its_own_columns(spark, odd, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", 2)
    monkeypatch.setattr(sharding, "MAX_BLOCKS", 3)
    got = sharding.shuffle_into_shards(odd, ["doc_id", "text"], 4).collect()
    assert Counter((r.doc_id, r.text, r.key) for r in got) == Counter((i, t, "y") for i, t in ODD)
    assert sorted((r.shard, r.slot) for r in got) == [(0, 0), (0, 1), (0, 2)] + [(s, i) for s in (1, 2, 3) for i in (0, 1)]


def test_alignment_score_equals_a_plain_table():
    rng = random.Random(11)
    for _ in range(200):
        a, b = ([rng.randrange(4) for _ in range(rng.randint(1, 9))] for _ in range(2))
        table = [[0.0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a, 1):
            for j, y in enumerate(b, 1):
                table[i][j] = max(0, table[i - 1][j - 1] + (1 if x == y else -0.5), table[i - 1][j] - 0.5, table[i][j - 1] - 0.5)
        assert contamination.alignment_score(np.array(a), np.array(b)) == max(map(max, table))


def test_copies_with_every_third_word_edited_are_found(spark):
    """The items are made-up words; their ids are texts."""
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    items = [(f"item {i}", [word() for _ in range(31)]) for i in range(30)]
    changed = lambda words: [word() if i % 3 == 2 else w for i, w in enumerate(words)]
    added = lambda words: [w for i, old in enumerate(words) for w in ([word(), old] if i % 3 == 2 else [old])]
    dropped = lambda words: [w for i, w in enumerate(words) if i % 4 != 3]
    docs = [(10 * i + k, " ".join([word() for _ in range(40)] + edit(words) + [word()]))
            for i, (_, words) in enumerate(items) for k, edit in enumerate((changed, added, dropped))]
    found = contamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(
        [(i, " ".join(words)) for i, words in items], "item_id string, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(d, f"item {d // 10}") for d, _ in docs}


def test_edited_benchmark_passages_are_found(spark, odd):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    items = [(i, " ".join(word() for _ in range(30))) for i in range(5)] + [(9, None), (10, "short")]
    text = items[2][1].split()
    for at in (5, 12, 13, 21, 27):
        text[at] = word()
    docs = [(1, "x y z " + " ".join(text) + " and more"), (2, " ".join(word() for _ in range(300))), (3, items[4][1].upper()), (4, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contamination.contaminated(frame, benchmark).collect()} == {(1, 2), (3, 4)}
    assert {r.doc_id for r in contamination.drop_contaminated(frame, benchmark).collect()} == {2, 4}
    assert contamination.drop_contaminated(odd, benchmark).count() == len(ODD)
    assert contamination.contaminated(frame, benchmark.limit(0)).count() == 0


def test_toxicity_generalises_to_unseen_texts(spark, odd):
    """The marked words are made up for the test."""
    rng = random.Random(7)
    usual = ["".join(rng.choice(["ta", "ro", "mi", "ke", "lu", "so"]) for _ in range(3)) for _ in range(150)]
    marked = ["grumblefex", "snarkwodge", "vilequib"]

    def text(toxic):
        words = [rng.choice(usual) for _ in range(60)]
        for _ in range(5 * toxic):
            words[rng.randrange(60)] = rng.choice(marked)
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.train_model(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    right = sum((model.score(text(toxic)) >= 0.5) == toxic for toxic in [True, False] * 100)
    assert right >= 190
    assert toxicity.toxicity_scores(odd, model).count() == len(ODD)
    assert toxicity.drop_toxic(odd, model).columns == odd.columns


@pytest.mark.parametrize("marked", [["zub", "vex", "qy"], ["tarota milumi sokelu", "rokeso lutami kerolu", "somiro taluke mikeso"]])
def test_short_words_and_phrases_can_be_toxic(spark, marked):
    """The marked words are made up for the test; the phrases consist of words that ordinary texts hold too."""
    rng = random.Random(8)
    usual = ["".join(rng.choice(["ta", "ro", "mi", "ke", "lu", "so"]) for _ in range(3)) for _ in range(150)]
    usual += [word for phrase in marked if " " in phrase for word in phrase.split()]

    def text(toxic):
        words = [rng.choice(usual) for _ in range(60)]
        for _ in range(5 * toxic):
            words[rng.randrange(60)] = rng.choice(marked)
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.train_model(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert sum((model.score(text(toxic)) >= 0.5) == toxic for toxic in [True, False] * 100) >= 170
