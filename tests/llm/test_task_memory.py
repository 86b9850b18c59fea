"""What a task holds in memory does not grow with the texts or with the tasks before it."""

import os

import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickerpulse.llm import tokenizing
from tickerpulse.llm.packing import pack_documents


def test_texts_reach_python_in_small_batches_and_tasks_share_an_encoder(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    def encoders(batches):
        for _ in batches:
            pass
        shared = tokenizing.worker_encoder.cache_info()
        yield pa.RecordBatch.from_arrays([pa.array([shared.misses]), pa.array([shared.hits])], ["built", "shared"])

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # 16 MB of made-up text in 2,000 rows, which were one batch for each task.
    texts = spark.range(0, 2000, numPartitions=16).select(F.col("id").alias("doc_id"), F.repeat(F.concat(F.lit("word"), "id", F.lit(" ")), 1000).alias("text"))
    assert pack_documents(texts, path).agg(F.countDistinct("doc_id")).first()[0] == 2000
    one = texts.coalesce(1)
    assert max(r.size for r in one.mapInArrow(sizes, "size long").collect()) < 3 << 20
    counts = spark.range(0, 8, numPartitions=8).mapInArrow(encoders, "built long, shared long").collect()
    assert all(r.built <= 1 for r in counts) and any(r.shared for r in counts)


def test_an_encoder_that_forgets_words_still_encodes_exactly(monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", 20)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    encoder, plain = tokenizing.WordEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)
    for k in range(30):
        text = " ".join(f"made{k + j} up{j} wörd." for j in range(5))
        assert encoder.encode(pa.array([text]))[0].tolist() == plain.encode(text, add_special_tokens=False).ids
        assert len(encoder.slot) <= 20
