"""The whole way from raw documents to token ids, over small written tables."""

from __future__ import annotations

import os

import sentencepiece

import corpus_pipeline
from tests.llm.rows import documents, odd_texts, words


def write(spark, folder, docs, labels, items) -> str:
    documents(spark, docs).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_unwanted_documents_go_and_the_rest_is_encoded(spark, tmp_path):
    # Made-up texts: a mild word stands for toxic ones, and the credential is invented.
    docs, labels = [], []
    for i in range(600):
        text = words(5_000 + i, 60)
        if i % 4 == 0:
            text[i % 60] = "blockhead"
        docs.append((i, " ".join(text)))
        labels.append((i, int(i % 4 == 0), 1))
    passage = " ".join(words(9_000, 20))
    near = words(9_001, 200)
    docs += [
        (1_001, " ".join(near)), (1_002, " ".join([*near[:100], "changed", *near[101:]])), (1_003, " ".join(near)),
        (1_004, f"{' '.join(words(9_002, 30))} {passage} {' '.join(words(9_003, 30))}"),
        (1_005, f"{' '.join(words(9_004, 30))} password=abcdefgh12345 end"),
    ]
    docs += [(2_000 + i, text) for i, text in odd_texts() if i is not None]
    folder = write(spark, tmp_path, docs, labels, [(1, passage), (2, None), (3, "")])
    kept = corpus_pipeline.run(spark, folder).collect()

    clean = {i for i, _ in docs if not (i < 600 and i % 4 == 0)} - {1_002, 1_003, 1_004}
    assert {r.doc_id for r in kept} == clean
    assert len(kept) == len(clean) + 1  # one id has two texts; of two equal rows one stays
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = dict(docs) | {1_005: f"{' '.join(words(9_004, 30))} [secret] end"}
    for r in kept:
        if r.doc_id != 2_006:
            assert r.token_ids == (None if texts[r.doc_id] is None else library.encode(texts[r.doc_id]))


def test_empty_tables_give_no_rows(spark, tmp_path):
    done = corpus_pipeline.run(spark, write(spark, tmp_path, [], [], []))
    assert done.count() == 0 and {"doc_id", "token_ids", "n_tokens"} <= set(done.columns)
