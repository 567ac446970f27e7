"""URL rules, tokenizer alignment and ranked search against plain loops over small tables.

All texts and addresses are made up for the tests.
"""

import gc
import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from reviewmart.llm import queries
from reviewmart.llm.ranked_search import ranked_documents
from reviewmart.llm.tokenizer_alignment import LONE_SPACE, Aligner, align_tokens, byte_alphabet, cut_at_lone_spaces
from reviewmart.llm.url_filter import RULE_SCHEMA, judge_urls

FOLDER = os.environ["TOKENIZER_DIR"]
A, B = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
ODD = [
    None, "", " ", "  two  spaces ", "a\n b\tc", "x\x1c y", "no\u00a0break \u00a0x", "don't É…! <|endoftext|> </s>", "日本語 😀 ½", "low ▁ line",
    "tree tree tree", "tree", "12,5 ###&&& %", "long Trees " * 4000,
]


def texts():
    rnd = random.Random(5)
    words = ["tree", "Stone", "river", "clouds", "Licht", "straße", "día", "wind", "unforgettable", "7", "sea-side", "hill"]
    made = [" ".join(rnd.choices(words, range(12, 0, -1), k=rnd.choice([2, 9, 40, 150]))) for _ in range(300)]
    return ODD + made + made[:40]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Small tables as Parquet, with columns that clash with those of the results."""
    path = str(tmp_path_factory.mktemp("tables"))
    docs = [(i * 3, t, "x", i) for i, t in enumerate(texts())]
    spark.createDataFrame(docs, "doc_id long, text string, rank string, n_a int").repartition(4).write.parquet(f"{path}/documents.parquet")
    items = [(1, "Tree tree, RIVER 7!"), (2, "unforgettable día"), (3, None), (4, "absent"), (5, "straße"), (5, "STONE"), (None, "hill")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


URLS = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "/de/1": ("", "", None, "allow"),
    "http://a.net": ("a.net", "", None, "allow"),
    "http://a.net?x=/": ("a.net", "", None, "allow"),
    "http://NET/": ("net", "/", "net/", "block"),
    "HTTPS://Www.Example.NET/en/7?u=http://example.com/de/": ("www.example.net", "/en/7", "example.net/en/", "allow"),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    "http://example.com/de/#top": ("example.com", "/de/", "example.com/de/", "block"),
    "http://m.example.com/fr/de/": ("m.example.com", "/fr/de/", None, "allow"),
    "http://casino-win.org/fr/1": ("casino-win.org", "/fr/1", "org/fr/", "allow"),
    "http://casino-win.org/en/1": ("casino-win.org", "/en/1", None, "block"),
    "http://occasino.org/casino/": ("occasino.org", "/casino/", None, "allow"),
    "x://y://net/": ("y:", "//net/", None, "allow"),
    "http://a.net\n/x": ("a.net\n", "/x", None, "allow"),
}


def test_url_verdicts(spark, tmp_path):
    rows = [(i, url) for i, url in enumerate(URLS)] + [(1, ""), (5, "http://NET/")]
    spark.createDataFrame(rows, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    got = Counter(map(tuple, queries.url_verdicts(spark, str(tmp_path)).collect()))
    assert got == Counter((i, *URLS[url]) for i, url in rows)


def fits(rule: str, host: str, path: str) -> bool:
    """A rule without marks, spelled out."""
    at = (rule + "/").index("/")
    return (host == rule[:at] or host.endswith("." + rule[:at])) and path.startswith(rule[at:])


def test_longest_rule_wins_among_many(spark):
    rnd = random.Random(1)
    hosts, parts = ["a.b", "b", "c.b", "x.a.b", "b.c", "a+b"], ["/", "/e", "/en/", "/en/f", "/.*"]
    rules = [(h + p, rnd.choice(["allow", "block"]), 1) for h in hosts for p in parts if rnd.random() < 0.6]
    urls = [f"http://{rnd.choice(['', 'w.', 'ab'])}{h}{rnd.choice(parts)}{rnd.choice(['', 'g', '/en/'])}" for h in hosts for _ in range(12)]
    pages = spark.createDataFrame([(u, "old", "kept") for u in urls], "url string, verdict string, address string")
    table = spark.createDataFrame([*rules, rules[0], (None, "block", 9)], RULE_SCHEMA)
    want = []
    for url in urls:
        host, slash, path = url[7:].partition("/")
        best = max(((len(r), r, v) for r, v, _ in rules if fits(r, host, slash + path)), default=(0, None, "none"))
        want.append((url, "kept", host, slash + path, *best[1:]))
    assert Counter(map(tuple, judge_urls(pages, table, "none").collect())) == Counter(want)
    assert judge_urls(pages.limit(0), table).count() == 0
    assert {r.verdict for r in judge_urls(pages, table.limit(0)).collect()} == {"allow"}


def plain_alignment(all_texts):
    """Ids, groups and links of whole texts, by the libraries and sets of byte offsets."""
    a, b = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    alphabet = byte_alphabet()

    def bytes_b(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x..>", piece) else piece.replace("▁", " ").encode()

    def ends(tokens):
        out = []
        for token in tokens:
            out.append(len(token) + (out[-1] if out else 0))
        return out

    rows = []
    for text in all_texts:
        ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        in_a, in_b = [bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids_a], [bytes_b(i) for i in ids_b]
        if not text or not b"".join(in_a) == b"".join(in_b) == (" " + text).encode():
            rows.append((0, 0, "", []))
            continue
        ends_a, ends_b = ends(in_a), ends(in_b)
        groups, links, x, y = [], [], 0, 0
        for cut in sorted(set(ends_a) & set(ends_b)):
            i, j = ends_a.index(cut, x) + 1, ends_b.index(cut, y) + 1
            groups.append(",".join(map(str, ids_a[x:i])) + "|" + ",".join(map(str, ids_b[y:j])))
            links.append((ids_a[i - 1], ids_b[j - 1]))
            x, y = i, j
        rows.append((len(ids_a), len(ids_b), ";".join(groups), links))
    return rows


def test_token_alignment_equals_whole_texts(spark, folder):
    rows = plain_alignment(texts())
    assert sum(r[0] == 0 for r in rows) == 3, "null, empty and the text with U+2581"
    counts = Counter(link for r in rows for link in r[3])
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    want = {
        i * 3: (
            n_a, n_b, len(links), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links),
            hashlib.sha256(groups.encode()).hexdigest() if groups else "",
        )
        for i, (n_a, n_b, groups, links) in enumerate(rows)
    }
    got = {r.doc_id: tuple(r)[1:] for r in queries.token_alignment(spark, folder).collect()}
    assert got == want
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert {r.doc_id: r.groups for r in align_tokens(docs, A, B).collect()} == {i * 3: r[2] for i, r in enumerate(rows)}


def test_texts_are_cut_at_lone_spaces_only():
    rnd = random.Random(5)
    mixed = ["".join(rnd.choices("ab  \n\t é\x1c\u3000", k=rnd.randrange(1, 12))) for _ in range(5000)]
    assert [cut_at_lone_spaces(t) for t in mixed] == [LONE_SPACE.split(t) for t in mixed]


def test_alignment_makes_no_search_for_cycles():
    seen, watch = [], lambda phase, info: seen.append(phase)
    aligner = Aligner(A, B)
    gc.collect()
    gc.callbacks.append(watch)
    try:
        aligner.align([" ".join(map(str, range(20000)))])
        during = len(seen)
    finally:
        gc.callbacks.remove(watch)
    assert during <= 2 and gc.isenabled()  # one may begin just before or after


def test_alignment_of_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.token_alignment(spark, str(tmp_path)).count() == 0


def plain_ranking(docs, items, k):
    """Every document scored for every item."""
    found = lambda text: re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    counts = [(doc_id, Counter(found(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    out = []
    for item_id in {i for i, _ in items}:
        asked = {t for i, text in items if i == item_id for t in found(text)}
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for _, c in counts) + 1))) for t in asked}
        scores = []
        for doc_id, c in counts:
            m = 100 - 50 + 50 * sum(c.values()) * n_docs // n_terms
            scores.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weights.items()), doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1) if score]
    return Counter(out)


@pytest.mark.parametrize("k", [3, 50])
def test_ranked_search_equals_scoring_all(spark, folder, k):
    docs, items = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    want = plain_ranking([(r.doc_id, r.text) for r in docs.collect()], [tuple(r) for r in items.collect()], k)
    assert Counter(map(tuple, ranked_documents(docs, items, k, block_bytes=20).collect())) == want
    if k == 50:
        assert Counter(map(tuple, queries.benchmark_search(spark, folder).collect())) == want


def test_ranked_search_without_items_or_documents(spark, folder):
    docs, items = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    assert ranked_documents(docs, items.limit(0)).count() == 0
    assert ranked_documents(docs.limit(0), items).count() == 0
    copies = ranked_documents(docs.unionAll(docs), items.where("item_id = 2"), 4).orderBy("rank").collect()
    assert copies[0].doc_id == copies[1].doc_id and copies[2].doc_id == copies[3].doc_id
