"""The whole pipeline over a small corpus.  All texts and the key are made up for the test."""

import random

import numpy as np

import corpus_pipeline
from reviewmart.llm import byte_bpe
from reviewmart.llm.queries import tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_pipeline_drops_masks_and_encodes(spark, tmp_path):
    rnd = random.Random(3)
    words = "the river runs past a stone house and under old bridges where children play in summer light until night falls".split()
    key = lambda: "".join(rnd.choices("0123456789abcdef", k=40))
    texts = [" ".join(rnd.choices(words, k=60)) + f' token = "{key()}" end' for _ in range(40)]
    item = "seven quiet wizards watch the lazy fox jump over fences near the northern hill"
    texts += [texts[0] + " again", texts[5], f"{texts[1][:150]} {item} {texts[2][:150]}", None, ""]
    rows = [(i, t, "en", "made-up", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # Copies, the text with the benchmark item and those without letters are gone.
    assert set(got) == set(range(40)) and all(r.decodes for r in got.values())
    codec = byte_bpe.codec(tokenizer("byte_bpe_multi_50k.tiktoken"), byte_bpe.SPLIT_PATTERN)
    for i, r in got.items():
        text = codec.decode(bytes(r.token_ids)).decode()
        assert text == texts[i][: texts[i].index('"') + 1] + '[secret]" end' and r.n_tokens == len(np.frombuffer(r.token_ids, "<u4"))


def test_pipeline_over_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
