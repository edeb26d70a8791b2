"""Corpus reports against plain Python versions, on made-up texts with odd rows."""

import hashlib
import itertools
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from murmuration.llm import (
    bpe, decontamination, licenses, passage_index, quality, repeats, resharding, set_join, suffix_order, texts,
    token_counts, warc,
)
from tests.llm import plain

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts():
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdefgéß日", k=pick.randint(1, 8))) for _ in range(800)]
    prose = lambda n: " ".join(pick.choices(words, k=n))
    passage, long_text = prose(90), prose(3000)
    near = long_text.split()
    near[1500] = "changed"
    texts = [prose(pick.randint(1, 300)) for _ in range(60)]
    texts += [f"{prose(40)} {passage}. {prose(60)}" for _ in range(6)]
    texts += [long_text, long_text, " ".join(near), None, None, "", " \n\t ", "one", "One", "two words", "ab " * 700, "x" * 3000]
    texts += ["line\nline\nline " + prose(30), "The MIT License. See the mit  license, General Public\nLicense", "\0\x01 a b | # $"]
    return [*enumerate(texts), (3, texts[3]), (3, "same id, other text"), (None, texts[5]), (None, "no id at all")]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, rows):
    table = [(i, t, "en" if n % 3 else None, f"s{n % 4}" if n % 5 else None, None) for n, (i, t) in enumerate(rows)]
    return spark.createDataFrame(table, SCHEMA).repartition(3).cache()


def same(found, expected):
    assert Counter(map(tuple, found)) == Counter(map(tuple, expected))


def test_known_passages(documents, rows):
    same(passage_index.passage_report(documents).collect(), plain.known_passages(rows))


def test_repeated_bytes(documents, rows):
    same(suffix_order.repeated_bytes_report(documents).collect(), plain.repeated_bytes(rows))


def test_pieces_keep_equal_anchors_together(monkeypatch):
    monkeypatch.setattr(repeats, "MATCHED_BYTES", 100)
    parts = np.repeat([3, 5, 8, 9, 12], [2, 1, 30, 2, 1])
    pieces = repeats._pieces(np.arange(36), parts, np.full(36, 30))
    assert [sorted({int(parts[i]) for i in piece}) for piece in pieces] == [[3, 5, 8], [9], [12]]
    assert np.concatenate(pieces).tolist() == list(range(36))
    assert repeats._pieces(np.arange(0), parts[:0], parts[:0]) == []


def test_text_is_searched_in_small_chunks_and_settled_in_large_ones():
    # Made-up texts of random letters.
    letters = np.random.default_rng(1).integers(97, 123, 4 << 20, np.uint8).tobytes()
    batch = pa.record_batch({"text": [letters[at:at + 4096].decode() for at in range(0, len(letters), 4096)]})
    matcher = suffix_order.RepeatedBytes(200)
    tracemalloc.start()
    try:
        for chunk in texts.chunks(iter([batch])):
            repeats.segments(matcher.units(chunk), matcher.window, matcher.seed)
        assert tracemalloc.get_traced_memory()[1] < 100 << 20
    finally:
        tracemalloc.stop()
    settled = repeats._gathered(iter([batch]), lambda chunk: (np.diff(chunk.offsets), chunk.rows.column("text")))
    found = [(int(sizes.sum()), len(values)) for sizes, values in settled]
    assert found == [(repeats.SETTLED_BYTES, repeats.SETTLED_BYTES // 4096)] * 2


@pytest.mark.parametrize("opening_words", [20, 70, 200])
def test_openings_that_most_texts_share(spark, monkeypatch, opening_words):
    # Made-up texts: one opening, or all but its first words, before different or equal lines.
    monkeypatch.setattr(repeats, "CROWDED_SEGMENTS", 20)
    pick = random.Random(opening_words)
    prose = lambda n: " ".join(f"w{pick.randrange(9999)}" for _ in range(n))
    opening, line = prose(opening_words), prose(30)
    rows = [(i, f"{prose(i % 3)} {opening}{' ' * (i % 2 + 1)}{line if i % 5 == 0 else ''} {prose(60)}") for i in range(150)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).cache()
    crowded, found_by = [], repeats.crowded_anchors

    def with_many_tasks(anchors, buckets):
        crowded.append(found_by(anchors, 10**9))
        return crowded[-1]

    monkeypatch.setattr(repeats, "crowded_anchors", with_many_tasks)
    same(passage_index.passage_report(table).collect(), plain.known_passages(rows))
    same(suffix_order.repeated_bytes_report(table).collect(), plain.repeated_bytes(rows))
    # A short opening needn't hold the anchor of a long window.
    assert len(crowded[0]) and (len(crowded[1]) or opening_words == 20)


def test_near_duplicates(documents, rows):
    same(set_join.near_duplicate_report(documents).collect(), plain.near_duplicates(rows))


def test_near_duplicates_among_texts_of_shared_paragraphs(spark):
    # Made-up paragraphs: many texts meet in each index list, but no two are similar enough to link.
    pick = random.Random(7)
    pool = [" ".join(f"w{pick.randrange(5000)}" for _ in range(30)) for _ in range(10)]
    rows = [*enumerate(" ".join(parts) for parts in itertools.combinations(pool, 3))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    same(set_join.near_duplicate_report(documents).collect(), plain.near_duplicates(rows))


def test_license_places(documents, rows):
    same([tuple(r)[:6] for r in licenses.license_report(documents).collect()], plain.license_places(rows))


def test_notices_with_changed_words(spark):
    notice = {n.label: n.text for n in licenses.NOTICES}
    rows = [(n, f"made up {label} file: {text.upper()}. {' '.join(m.key for m in licenses.NOTICES if m.label == label)}")
            for n, (label, text) in enumerate(notice.items())]
    changed = notice["zlib"].split()
    changed[3], changed[9] = "owners", "all"  # 17 of 19 words agree
    rows += [(100, " ".join(changed)), (101, " ".join(changed[::-1])), (102, "Licensed under CC BY-NC."),
             (103, "accepted by the licensed plumber under the sink"), (104, None),
             (105, notice["mit"].replace("software", "work")), (106, "the MIT license; licensed under CC0")]
    found = {r.doc_id: (r.labels, round(r.score, 3))
             for r in licenses.license_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(label in found[n][0].split(",") and found[n][1] == 1 for n, label in enumerate(notice))
    assert [found[n] for n in range(100, 107)] == [
        ("zlib", round(17 / 19, 3)), ("", 0), ("cc", 1), ("", 0), ("", 0), ("", 0), ("cc0,mit", 1)]


def test_own_notices(spark):
    own = [licenses.Notice("house", "for use inside the house only", "the house")]
    documents = spark.createDataFrame([(1, "For use inside this house only: the house"), (2, "licensed under cc by")], "doc_id long, text string")
    assert [tuple(r)[3:] for r in licenses.find_licenses(documents, own).select("key_id", "n_base", "base", "all", "score").collect()] == [
        (["house"], 5 / 6)]


def test_benchmark_hits(spark, documents, rows):
    items = [(1, " ".join(rows[0][1].split()[:25])), (2, rows[61][1][:400]), (3, "ONE"), (4, "two words"), (5, None),
             (6, ""), (7, "not in any text of this table"), (8, "two words")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    same(decontamination.contamination_report(documents, benchmark).collect(), plain.benchmark_hits(rows, items))


def test_archives(spark):
    pages = [(5, "http://a.example/x y", "<p>a</p>"), (2, "http://a.example/", "<p>a</p>"), (9, None, None), (4, "http://b.example/\r\n", ""),
             (7, "http://a.example/", "WARC/1.1\r\n\r\n\r\nü"), (7, "http://a.example/2", "other"), (None, "http://c.example/", "<p>a</p>"), (2, "http://a.example/", "<p>a</p>")]
    found = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    same([tuple(r)[:5] for r in found], plain.archive_entries([(p, h) for p, _, h in pages]))
    order = [(r.url_key, r.captured_at) for r in found]
    assert order == sorted(order)


def test_loser_tree_merges_runs():
    entry = lambda key, page: (key, "t", page, 0, "", "", None, "", 0)
    runs = [[entry("a", 1), entry("c", 1)], [], [entry("a", 0), entry("b", 2), entry("d", 3)], [entry("a", 1)]]
    assert list(warc.merge_runs(runs)) == sorted((e for run in runs for e in run), key=warc.order_of)
    assert list(warc.merge_runs([])) == []


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_tokens_equal_the_library(documents, rows, name):
    import tiktoken

    path = token_counts.default_rank_file(name)
    library = tiktoken.Encoding("t", pat_str=token_counts.SPLIT_PATTERN, mergeable_ranks=token_counts.read_ranks(path),
                                special_tokens={})
    ids = [(i, library.encode_ordinary(t or "")) for i, t in rows]
    digest = lambda b: hashlib.sha256(b).hexdigest()
    same(bpe.round_trip(documents, path).collect(),
         [(i, len(x), digest(",".join(map(str, x)).encode()), digest((t or "").encode())) for (i, x), (_, t) in zip(ids, rows)])
    lengths = Counter(len(x) for _, x in ids)
    for row in token_counts.token_histogram(documents, path).collect():
        assert row.n_documents == lengths[row.n_tokens]
        assert row.truncated_tokens == sum(min(n, row.n_tokens) * k for n, k in lengths.items())


def test_long_words_are_merged_in_the_same_order():
    import tiktoken

    path = token_counts.default_rank_file("byte_bpe_multi_50k.tiktoken")
    ranks = token_counts.read_ranks(path)
    library = tiktoken.Encoding("t", pat_str=token_counts.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec, pick = bpe.Codec(ranks, bpe.merge_table(ranks)), random.Random(2)
    words = ["".join(pick.choices(letters, k=size)) for letters in ("a", "acgt", "ethanosiré", "日本ñ")
             for size in (1, bpe.LONG_PIECE - 1, bpe.LONG_PIECE, bpe.LONG_PIECE + 1, 4000)]
    assert codec.encode(words).to_pylist() == [library.encode_ordinary(word) for word in words]
    assert codec.decode(codec.encode([*words, ""])) == [*(word.encode() for word in words), b""]


def test_quality_statistics(documents, rows):
    found = {(r.doc_id, r.n_words, r.word_chars): r for r in quality.quality_report(documents).collect()}
    for number, text in rows:
        words, lines = plain.PLAIN_WORD.findall(text or ""), (text or "").split("\n")
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
        row = found[number, len(words), sum(map(len, words))]
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert row.n_dup_lines == sum(bool(plain.PLAIN_WORD.search(x)) and x in lines[:i] for i, x in enumerate(lines))
        assert row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row.base_failed and row.kept)


def made_up_language(letters, pick, word_length=4):
    """A writer of texts in which few words can follow each word."""
    words = ["".join(pick.choices(letters, k=word_length)) for _ in range(300)]
    after = {word: pick.sample(words, 4) for word in words}

    def text(n):
        found = [pick.choice(words)]
        while len(found) < n:
            found.append(pick.choice(after[found[-1]]))
        return found

    return text


def test_garbled_and_shuffled_texts_fail_in_every_script(spark):
    # Made-up languages, with garbled and shuffled texts that are made up for this test too.
    pick, rows, bad = random.Random(3), [], set()
    for lang, letters in (("en", "abcdefghijklmnop"), ("ru", "абвгдежзиклмнопр")):
        text = made_up_language(letters, pick)
        rows += [(lang, " ".join(text(250))) for _ in range(150)]
        shuffled = text(250)
        pick.shuffle(shuffled)
        garbled = ["".join(pick.choices(letters, k=4)) for _ in range(250)]
        for words in (shuffled, garbled):
            bad.add(len(rows))
            rows.append((lang, " ".join(words)))
        copied = text(250)
        rows += [(lang, " ".join([*copied[:at], "new", *copied[at + 1:]])) for at in range(0, 250, 10)]
    documents = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, lang string, text string")
    assert {r.doc_id for r in quality.quality_report(documents).collect() if not r.kept} == bad


def test_characters_of_every_script_have_their_own_numbers():
    batch = pa.RecordBatch.from_pydict({"text": ["Ab\t日本x😀é", "", None, "日é ab日\n"]})
    (chunk,) = texts.chunks(iter([batch]))
    codes, first = quality.symbols(chunk)
    assert first.tolist() == [0, 8, 8, 8, 15]
    assert codes[:3].tolist() == [97, 98, 32] and len(set(codes[:8])) == 8
    assert codes[8] == codes[3] == codes[13] and codes[9] == codes[7] and codes[14] == 32
    (chunk,) = texts.chunks(iter([pa.RecordBatch.from_pydict({"text": ["日é" * 7, "short", "語é" + "日é" * 6]})]))
    grams, edges = quality.sequences(chunk)
    assert edges.tolist() == [0, 14, 19, 33]
    assert grams[4] == grams[6] == grams[25] != grams[5] == grams[7] == grams[24]
    assert len({*grams[:6].tolist(), *grams[14:24].tolist()}) == 16


def test_language_model_is_modified_kneser_ney(spark):
    pick = random.Random(11)
    rows = ["".join(pick.choices("abcdefgh ", [9, 5, 3, 1, 4, 4, 4, 4, 4], k=pick.randint(20, 200))) for _ in range(40)]
    occurrences = Counter(("\t" * 4 + row)[i:i + 5] for row in rows for i in range(len(row)))

    def by_length(longest):
        found = {5: longest}
        for size in (4, 3, 2, 1):
            found[size] = Counter()
            for gram, n in found[size + 1].items():
                # Sequences from a text's start keep their occurrences.
                found[size][gram[1:]] += n if gram[1] == "\t" else 1
        return found

    def discounts(counts):
        n = Counter(counts.values())
        if not all(n[k] for k in (1, 2, 3, 4)):
            return [0, 0.5, 0.75, 0.9]
        share = n[1] / (n[1] + 2 * n[2])
        return [0, *(min(max(k - (k + 1) * share * n[k + 1] / n[k], 0.05), k - 0.05) for k in (1, 2, 3))]

    off = {size: discounts(counts) for size, counts in by_length(occurrences).items()}

    def chance(gram, counts):
        if not gram:
            return 1 / 1024
        beside = {g: n for g, n in counts[len(gram)].items() if g[:-1] == gram[:-1]}
        lower, taken = chance(gram[1:], counts), lambda n: off[len(gram)][min(n, 3)]
        if not beside:
            return lower
        n = beside.get(gram, 0)
        return (n - taken(n) + sum(map(taken, beside.values())) * lower) / sum(beside.values())

    # Copies count once.
    found = {r.gram: r.surprise for r in quality.fit_model(
        spark.createDataFrame([(row,) for row in [*rows, *rows, None, ""]], "text string")).collect()}
    assert len(found) == len(occurrences)
    starts = [gram for gram in occurrences if gram[0] == "\t"]
    assert any(occurrences[gram] > 1 for gram in starts)
    for gram in [*starts, *list(occurrences)[::20]]:
        # Without one place of the sequence itself.
        others = by_length(+(occurrences - Counter([gram])))
        number = sum(ord(c) << 10 * k for k, c in enumerate(reversed(gram)))
        assert found[number] == pytest.approx(-np.log2(chance(gram, others)) * quality.STEPS, abs=0.51)


def test_only_copied_passages_are_sent_between_tasks(spark, monkeypatch):
    pick, sent = random.Random(5), []
    *own, copied = ("".join(pick.choices("abcdefghijklmnopqrstuvwxyz é", k=3000)) for _ in range(21))
    table = spark.createDataFrame([(text,) for text in [*own, copied, copied, None]], "text string")
    distinct = type(table).distinct
    monkeypatch.setattr(type(table), "distinct", lambda rows: sent.append(rows) or distinct(rows))
    counts = {r.gram: r.n for r in quality._occurrences(table).collect()}
    assert sum(counts.values()) == 21 * 3000
    size = sum(len(r.passage) for rows in sent for r in rows.collect())
    assert 2 * 3000 <= size < 4 * 3000


def test_quality_model_in_slices_gives_equal_scores(documents):
    whole, sliced = (quality.measure(documents, size).select("doc_id", "n_words", F.round("surprise", 6)).collect()
                     for size in (quality.GRAMS_PER_SLICE, 5000))
    same(whole, sliced)
    assert any(r[2] for r in whole)


def test_only_texts_of_pairs_are_sent_to_be_compared(spark):
    source = spark.range(2000).select(
        F.col("id").alias("key_id"), (F.col("id") * 7).alias("key_text"), F.col("id").cast("string").alias("text"))
    pairs = spark.createDataFrame([(n, 7 * n, n + 1, 7 * n + 7) for n in range(0, 100, 10)],
                                  "key_id_a long, key_text_a long, key_id_b long, key_text_b long")
    found = [r.text for r in set_join._texts_of(pairs, source).collect()]
    assert {str(n + k) for n in range(0, 100, 10) for k in (0, 1)} <= set(found)
    assert len(found) < 200
    assert len(set_join._texts_of(pairs.limit(0), source).collect()) == 0


def test_patterned_words_of_equal_length_differ():
    # Each letter of the second word is the other one of two; plain 64-bit sums can't tell them apart.
    signs = [bin(n).count("1") % 2 for n in range(4096)]
    for size in (512, 1024, 2048, 4096):
        one, other = ("".join("ab"[s ^ flip] for s in signs[:size]) for flip in (0, 1))
        (chunk,) = texts.chunks(iter([pa.RecordBatch.from_pydict({"text": [one, other, "x" + one]})]))
        hasher = texts.SpanHasher(chunk.data)
        found = hasher(np.array([0, size, 2 * size + 1]), np.array([size, 2 * size, 3 * size + 1]))
        assert found[0] != found[1] and found[0] == found[2]
        assert hasher.every(size)[0] == found[0]


def test_patterned_words_are_not_copies(spark):
    signs = [bin(n).count("1") % 2 for n in range(1024)]
    words = ["".join("ab"[s ^ flip] for s in signs) for flip in (0, 1)]
    before = " ".join(f"w{n}" for n in range(12))
    rows = [(1, words[0]), (2, words[1]), (3, f"{before} {words[0]}"), (4, f"{before} {words[1]}"), (5, "\n".join(words))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    same(set_join.near_duplicate_report(documents).collect(), plain.near_duplicates(rows))
    same(passage_index.passage_report(documents).collect(), plain.known_passages(rows))
    items = spark.createDataFrame([(1, words[0])], "item_id long, text string")
    same(decontamination.contamination_report(documents, items).collect(), plain.benchmark_hits(rows, [(1, words[0])]))
    texts_of = documents.withColumn("lang", F.lit("en"))
    assert {r.n_dup_lines for r in quality.quality_report(texts_of).collect()} == {0}


def test_rare_languages_have_their_own_band(spark):
    table = spark.range(5000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 3, "rare").when(F.col("id") > 4, "en").alias("lang"),
        F.lit(100).alias("n_words"), F.lit(0).alias("n_repeat_words"), F.lit(5000).alias("word_chars"),
        F.when(F.col("id") < 4, 20.0).otherwise(9 + F.col("id") % 10 / 10).alias("surprise"), F.lit(9.0).alias("word_surprise"))
    # Row 3 has no language and is far from the band of all.
    assert [r.doc_id for r in quality.judge(table).where("not kept").collect()] == [3]


def test_shards(documents, rows):
    found = resharding.rebalanced_layout(documents).collect()
    same([(r.doc_id, r.size, r.text_crc32) for r in found],
         [(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows])
    for shard in range(8):
        own = [r for r in found if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))


def test_empty_tables_and_clashing_columns(spark, documents):
    empty = documents.limit(0)
    clashing = documents.select("*", *[F.lit(n).alias(n) for n in ("kept", "ids", "starts", "key_id", "n_words", "size")])
    for table, some in ((empty, False), (clashing, True)):
        for report in (quality.keep_good, set_join.keep_one_per_group, passage_index.passage_report,
                       suffix_order.drop_repeated_bytes, licenses.license_report, set_join.near_duplicate_report,
                       lambda t: decontamination.drop_contaminated(t, t.limit(0).select(F.col("doc_id").alias("item_id"), "text")),
                       resharding.rebalanced_layout):
            assert (report(table).count() > 0) == some
