"""Corpus operators against brute force and the tokenizer libraries.

All texts, pages and keys are made up for the tests.
"""

import base64
import gzip
import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from reviewmart.llm import byte_bpe, exact_search, language_id, secret_scan, token_files, warc
from reviewmart.llm.components import connected_components
from reviewmart.llm.decontamination import nearest, with_leaks
from reviewmart.llm.exact_search import top_k
from reviewmart.llm.hashing import word_hashes
from reviewmart.llm.near_duplicates import meeting_components, near_duplicate_groups
from reviewmart.llm.repeated_passages import remove_repeats
from reviewmart.llm.token_counts import count_tokens
from reviewmart.llm.word_encoder import Encoder
from reviewmart.llm.worker_tables import ENTRY_BYTES, RecentTable

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
WORDS = os.path.join(FOLDER, "word_bpe_49k.json")
ODD = [None, "", " ", "a  b\n \n c ", "don't É…! <|endoftext|> <|ENDOFTEXT|>", "日本語 😀", "x  y", "12,5 ###&&& %", "long " * 3000]
SCHEMA = "doc_id long, text string, n_tokens string, score string"


def corpus():
    rnd = random.Random(3)
    words = ["tree", "Stone", "river", "cloud", "light", "road", "house", "wind", "grass", "night", "sea", "hill"]
    base = [" ".join(rnd.choices(words, k=rnd.choice([3, 30, 80, 200]))) for _ in range(60)]
    near = []
    for text in base[:30]:
        changed = text.split(" ")
        changed[rnd.randrange(len(changed))] = "other"
        near.append(" ".join(changed))
    passage = " ".join(rnd.choices(words, k=40))
    texts = ODD + base + base[:10] + near + [f"{b} {passage} {b[::-1]}" for b in base[40:50]]
    rnd.shuffle(texts)
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i * 3, t, "x", "y") for i, t in enumerate(corpus())], SCHEMA).repartition(3)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def assert_groups_equal_all_pairs(docs):
    sets = {}
    for r in docs.collect():
        w = (r.text or "").encode().lower().split()
        sets[r.doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    got = by_id(near_duplicate_groups(docs))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(s), group[i]) for i, s in sets.items()}
    return group


def test_near_duplicates_equal_all_pairs(docs):
    assert_groups_equal_all_pairs(docs)


@pytest.mark.parametrize("seed", [1, 2])
def test_variants_of_one_template_equal_all_pairs(spark, seed):
    """Texts that change more and more words of one template, some of them in like ways, so that links lie near the threshold."""
    draw = random.Random(seed)
    template = [f"w{i}" for i in range(100)]
    edits = [[(i, f"e{draw.randrange(10**6)}") for i in draw.sample(range(100), draw.randrange(2, 9))] for _ in range(12)]
    rows = []
    for doc_id in range(260):
        text = template[:]
        for i, word in draw.choice(edits) + [(draw.randrange(100), f"own{doc_id}x{k}") for k in range(draw.randrange(5))]:
            text[i] = word
        rows.append((doc_id, " ".join(text[draw.randrange(4):])))
    group = assert_groups_equal_all_pairs(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    assert 1 < len(set(group.values())) < len(rows)


def test_components_that_share_many_differences_meet_once(spark):
    """Their documents are then compared once, and not for each difference that they share."""
    flags = "7L AS pivot", "true AS far", "true AS far_first", "false AS near_first"
    shown = spark.range(80).selectExpr("id % 2 AS component", *flags)
    shown = shown.crossJoin(spark.range(50).withColumnRenamed("id", "key"))
    alone = spark.range(5).selectExpr("9L AS component", *flags, "100 + id AS key")
    assert [tuple(r) for r in meeting_components(shown.unionByName(alone)).collect()] == [(7, 0, 1)]


def test_words_of_long_texts_are_held_in_parts():
    texts = [b"some short words " * 5000] * 50
    tracemalloc.start()
    hashes, starts = word_hashes(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert starts.tolist() == list(range(0, 750_001, 15_000)) and len(set(hashes.tolist())) == 3
    assert peak < 5 * hashes.nbytes


def test_empty_tables(docs):
    none = docs.where("false")
    assert near_duplicate_groups(none).count() == 0
    assert remove_repeats(none).count() == 0
    assert language_id.learn_prototypes(none.withColumn("lang", F.lit("en"))) == {}


def test_components_of_a_chain(spark):
    got = connected_components(spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80)], "a long, b long"))
    assert {(r.node, r.component) for r in got.collect()} == {(i, 0) for i in range(41)} | {(80, 80), (90, 80)}


def test_repeated_windows_lose_their_words(docs):
    seen, want = set(), {}
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        w = (r.text or "").encode().split()
        gone = [False] * len(w)
        for i in range(len(w) - 19):
            window = tuple(w[i:i + 20])
            if window in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(window)
        want[r.doc_id] = (b" ".join(x for x, g in zip(w, gone) if not g).decode(), len(w), sum(gone))
    assert {i: (r.kept_text, r.n_words, r.n_removed) for i, r in by_id(remove_repeats(docs)).items()} == want


def test_byte_bpe_equals_the_library_and_decodes(docs):
    with open(RANKS, "rb") as f:
        ranks = {base64.b64decode(t): int(n) for t, n in map(bytes.split, f)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, RANKS, byte_bpe.SPLIT_PATTERN), RANKS, byte_bpe.SPLIT_PATTERN)
    for r in coded.collect():
        assert np.frombuffer(r.token_ids, "<u4").tolist() == library.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


def test_edits_give_the_table_of_the_new_text():
    bpe = byte_bpe.codec(RANKS, byte_bpe.SPLIT_PATTERN).bpe
    rnd = random.Random(1)
    for _ in range(100):
        data, at, removed, added = "".join(rnd.choices("the ing ab éñ!", k=30)).encode(), rnd.randrange(25), rnd.randrange(5), b"ing"[:rnd.randrange(4)]
        table, new = bpe.edited(bpe.extend([], data), data, at, removed, added)
        assert new == data[:at] + added + data[at + removed:] and table == bpe.extend([], new)


def test_token_counts_and_files_equal_the_library(spark, docs, tmp_path):
    library = Tokenizer.from_file(WORDS)
    ids = {r.doc_id: library.encode(r.text or "", add_special_tokens=False).ids for r in docs.collect()}
    counted = by_id(count_tokens(docs, WORDS, batch_bytes=50))
    assert {i: r.n_tokens for i, r in counted.items()} == {i: len(x) for i, x in ids.items()}
    token_files.write_token_files(docs, str(tmp_path / "ids"), WORDS, 2)
    start = 0
    for r in sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.doc_id):
        assert (r.start, r.ids) == (start, ids[r.doc_id] + [2])
        start += len(r.ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_token_counts_of_other_tokenizers(docs, name):
    path = os.path.join(FOLDER, name)
    json_file = Tokenizer.from_file(path) if name.endswith("json") else None
    ids = lambda text: json_file.encode(text).ids if json_file else sentencepiece.SentencePieceProcessor(model_file=path).encode(text)
    assert {i: r.n_tokens for i, r in by_id(count_tokens(docs, path, 500)).items()} == {r.doc_id: len(ids(r.text or "")) for r in docs.collect()}


def test_words_of_all_cases_and_accents_equal_the_library():
    library, own = Tokenizer.from_file(WORDS), Encoder(WORDS, most_bytes=20_000)
    rnd = random.Random(9)
    for _ in range(3000):
        text = " ".join("".join(rnd.choices("abcXYZéÉßÿÞñ'.,!3", k=rnd.randrange(1, 12))) for _ in range(4))
        assert np.frombuffer(own.encode(text.encode()), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_recent_entries_stay_within_their_bytes():
    table = RecentTable(100 * (ENTRY_BYTES + 8))
    for i in range(1000):
        table.keep(b"%04d" % i, b"abcd")
        assert (table.get(b"0000") or table.recall(b"0000")) == b"abcd", "asked for all the time"
        assert len(table) + len(table.older) <= 102
    assert table.get(b"0500") is None and table.recall(b"0500") is None


def test_repeated_rows_count_once(docs):
    """The same rows twice, and another, larger text for one of the ids."""
    longer = docs.where("doc_id = 60").withColumn("text", F.concat(F.lit("\U0010ffff "), "text"))
    for apply in (near_duplicate_groups, remove_repeats):
        assert by_id(apply(docs.unionAll(docs).unionAll(longer))) == by_id(apply(docs))


def test_every_language_of_copies_gets_a_prototype(spark):
    rows = [(i, f"text of language number {i % 12} " + "abcdefghijkl"[i % 12] * 9, f"l{i % 12}") for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert len(language_id.learn_prototypes(docs, texts_per_language=1)) == 12


def test_language_of_texts_not_seen(spark):
    rnd = random.Random(5)
    parts = {"aa": ["sch", "ung", "ein", "ver"], "bb": ["tion", "eau", "oi", "que"]}
    rows = [(i, "".join(rnd.choices([*parts[lang], " "], k=60)), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    prototypes = language_id.learn_prototypes(docs.where("doc_id < 40"))
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in language_id.predict_language(docs.where("doc_id >= 40"), prototypes).collect())
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {(r.lang_pred, r.score) for r in language_id.predict_language(odd, prototypes).collect()} == {("und", 0.0)}


def test_texts_in_no_known_language_go_at_any_length(spark):
    rnd = random.Random(8)
    words = "the river runs past a stone house and under the old bridge where children play in summer light".split()
    foreign = "за холмом стоит деревянный дом и шумит река "
    rows = [(i, " ".join(rnd.choices(words, k=60)), "en") for i in range(40)]
    rows += [(100, "the old house", None), (101, "river", None), (102, foreign, None), (103, foreign * 20, None), (104, "12 !", None)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert {r.doc_id for r in kept.collect()} == {*range(40), 100, 101}


def test_leaks_with_a_few_edits(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards watch from a hill"
    texts = [f"before {item} after", f"x {item.replace('lazy', 'lasy')} y", "nothing of the kind", None, item[:40]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, item.upper()), (9, None), (10, "short")], "item_id long, text string")
    got = {r.doc_id: [tuple(x) for x in r.leaks] for r in with_leaks(docs, items).collect()}
    assert got == {0: [(7, 0), (8, 0)], 1: [(7, 1), (8, 1)], 2: [], 3: [], 4: []}


def test_items_without_id_are_reported(spark):
    docs = spark.createDataFrame([(1, "in the old Lima and Cusco")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "lima"), (3, "cusco"), (None, "old")], "item_id long, text string")
    assert [tuple(x) for x in with_leaks(docs, items).first().leaks] == [(3, 0), (None, 0), (None, 0)]


def test_short_items_match_whole_words_unchanged(spark):
    texts = ["What is  the Capital of Peru? Lima.", "what is the capital of perus", "what is the capitol of peru", "xlima", "in lima-city"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "what is the capital of Peru"), (2, "Lima"), (3, " ")], "item_id long, text string")
    got = {r.doc_id: [tuple(x) for x in r.leaks] for r in with_leaks(docs, items).collect()}
    assert got == {0: [(1, 0), (2, 0)], 1: [], 2: [], 3: [], 4: [(2, 0)]}


def test_edit_distance_equals_the_full_table():
    rnd = random.Random(2)
    for _ in range(200):
        a, b = ("".join(rnd.choices("abc", k=rnd.randrange(1, 12))) for _ in range(2))
        row = list(range(len(a) + 1))
        best = row[-1]
        for c in b:
            new = [0]
            for i, x in enumerate(a):
                new.append(min(row[i] + (x != c), row[i + 1] + 1, new[i] + 1))
            row, best = new, min(best, new[-1])
        assert nearest(a, b) == best


def test_archives_give_pages_back(spark, tmp_path):
    pages = [(1, "http://a.example/ x", "<p>é</p>" * 300), (2, None, "same\r\n\r\nbody"), (3, "http://b.example", "same\r\n\r\nbody"), (4, "u", None), (5, "u", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_warc(table, str(tmp_path / "w"), "2024-01-01T00:00:00Z", segment_bytes=500, chunk_bytes=99)
    got = {int(r.record_id.strip("<>").split(":")[-1]): r for r in warc.read_warc(spark, str(tmp_path / "w")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("response", None), 2: ("revisit", "<urn:page:3>"), 3: ("response", None), 4: ("revisit", "<urn:page:5>"), 5: ("response", None)}
    for i, _, html in pages:
        data = (html or "").encode()
        assert got[i].payload_length == len(data) and got[i].payload in (None, data)
        assert got[i].payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_archives_of_repeated_pages_and_other_writers(spark, tmp_path):
    table = spark.createDataFrame([(1, "u", "long page " * 200)] * 2 + [(2, "u", "short")], "page_id long, url string, html string")
    warc.write_warc(table, str(tmp_path / "w"), "2024-01-01T00:00:00Z", segment_bytes=500)
    foreign = b"WARC/1.1\r\nWARC-Type: revisit\r\nWARC-Record-ID: <urn:x>\r\nContent-Length: 2\r\n\r\nab\r\n\r\n"
    (tmp_path / "w" / "other.gz").write_bytes(gzip.compress(foreign))
    got = warc.read_warc(spark, str(tmp_path / "w")).collect()
    assert sorted((r.record_id, r.payload_length) for r in got if r.record_id != "<urn:x>") == [("<urn:page:1>", 2000)] * 2 + [("<urn:page:2>", 5)]
    assert [(r.record_type, r.payload_length, r.payload) for r in got if r.record_id == "<urn:x>"] == [("revisit", None, None)]


def test_search_equals_all_products(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(150, 6)) / 3
    vectors[5:9] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(200, None), (201, [float("nan")] * 6), (202, [None] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    parts = np.floor(vectors * 256).astype(int)
    want = {(q, n + 1, i, int(parts[i] @ parts[q])) for q in range(0, 150, 50)
            for n, i in enumerate(sorted((i for i in range(150) if i != q), key=lambda i: (-(parts[i] @ parts[q]), i))[:5])}
    got = top_k(table, table.where("vec_id % 50 = 0"), block_rows=60)
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in got.collect()} == want


def test_rows_with_the_same_id_count_as_one(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(120, 6)) / 3
    ids = [*range(100), *[0] * 8, *[50] * 4, *range(1, 9)]
    vectors[100:108] = vectors[0]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, vectors)], "vec_id long, embedding array<double>")
    parts, score = np.floor(vectors * 256).astype(int), {}
    for i, x in zip(ids, parts):
        for j, y in zip(ids, parts):
            if i % 50 == 0 and i != j:
                score[i, j] = max(int(x @ y), score.get((i, j), -(10**9)))
    want = {(q, n + 1, j, score[q, j]) for q in (0, 50) for n, j in enumerate(sorted((j for i, j in score if i == q), key=lambda j: (-score[q, j], j))[:5])}
    for rows in (1000, 50):
        got = [(r.query_id, r["rank"], r.vec_id, r.score) for r in top_k(table, table.where("vec_id % 50 = 0"), block_rows=rows).collect()]
        assert set(got) == want and len(got) == 10


def test_search_blocks_are_bounded_and_copied_one_at_a_time(spark, monkeypatch, capsys):
    vectors = np.random.default_rng(2).normal(size=(1700, 6)) / 3
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    want = {tuple(r) for r in top_k(table, table).collect()}
    monkeypatch.setattr(exact_search, "BLOCK_COMPONENTS", 6 * 600)
    got = top_k(table, table)
    got.explain()
    # Spark's own explode holds all copies of a row at once.
    assert "Generate" not in capsys.readouterr().out
    assert {tuple(r) for r in got.collect()} == want and len(want) == 5 * 1700


def test_secrets_are_told_from_words_and_numbers(spark):
    rnd = random.Random(4)
    key = lambda n: "".join(rnd.choices("0123456789abcdef", k=n))
    secrets = [key(40) for _ in range(60)]
    rows = [(i, f'words before token = "{s}" and after') for i, s in enumerate(secrets)]
    rows += [(100 + i, "plain " + "".join(rnd.choices(["stone", "river", "cloud", "light"], k=5)) + " text") for i in range(60)]
    rows += [(200 + i, f"call {rnd.randrange(10**15, 10**16)} now") for i in range(60)] + [(300, None), (301, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = secret_scan.scan_secrets(docs)
    assert {(r.doc_id, r.candidate) for r in found.collect()} == set(enumerate(secrets))
    masked = by_id(secret_scan.redact_secrets(docs, found))
    assert masked[0].text == 'words before token = "[secret]" and after' and masked[300].text is None and len(masked) == len(rows)


def test_every_place_of_a_secret_is_found(spark):
    """The keys are invented for this test."""
    rnd = random.Random(6)
    key = lambda: "".join(rnd.choices("0123456789abcdef", k=40))
    one, other = key(), key()
    texts = [f'{one} 😀 é/{one}\n{"word " * 20}token = "{one}" {other}==' + other, one, None, "", "short"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secret_scan.find_candidates(docs).collect()
    want = {(i, m.start() + 1, m[0], t[max(0, m.start() - 40):m.start()], t[m.end():m.end() + 40])
            for i, t in enumerate(texts) for m in re.finditer(secret_scan.CANDIDATE, t or "")}
    assert {tuple(r) for r in found} == want and len(found) == len(want) == 6


def test_a_secret_named_at_a_later_place_only_is_masked_everywhere(spark):
    """The keys are invented for this test."""
    rnd = random.Random(7)
    key = lambda: "".join(rnd.choices("0123456789abcdef", k=40))
    late = key()
    rows = [(i, f'words before token = "{key()}" and after') for i in range(60)]
    rows += [(100 + i, f"see the long-and-plain-name-of-{rnd.choice(['stone', 'river'])} text") for i in range(60)]
    rows += [(200, f'see http://a.example/{late} and then {"word " * 20}token = "{late}"')]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = secret_scan.scan_secrets(docs)
    assert rows[-1][1].rindex(late) + 1 in {r.start for r in found.where("doc_id = 200").collect()}
    assert late not in by_id(secret_scan.redact_secrets(docs, found))[200].text
