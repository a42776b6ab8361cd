"""End-to-end tests of each corpus pipeline stage on a small synthetic corpus."""

from __future__ import annotations

import corpus_pipeline
from gavelworks.llm.sentence_pieces import SentencePieceTokenizer
from gavelworks.llm.tables import read_corpus
from tests.llm.support import generate_prose, with_clashing_columns, write_corpus
from tests.support import rows


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean = {doc_id: generate_prose(doc_id, 60 + doc_id) for doc_id in range(200)}
    clean[7] += " Write to kim@example.org."
    spam = {
        300 + n: generate_prose(n, 60 + 5 * n).upper().replace(" ", "$$$ ")
        for n in range(40)
    }
    edge_cases = {400: clean[0], 401: f"{clean[199]} Ba de.", 402: None, 403: ""}
    texts = [*(clean | spam | edge_cases).items(), (1, clean[1])]
    documents = [
        (doc_id, text, None, "web" if doc_id % 5 else "books", len(text or ""))
        for doc_id, text in texts
    ]
    labels = [(doc_id, int(doc_id in clean)) for doc_id in clean | spam if doc_id % 2]
    data_dir = write_corpus(tmp_path, documents=documents, labels=labels)

    docs_df = read_corpus(spark, data_dir, "documents")
    outputs = {}
    schema = docs_df.schema
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.schema == schema
        stage(spark, with_clashing_columns(docs_df), data_dir).write.parquet(
            f"{tmp_path}/{name}"
        )
        docs_df = outputs[name] = spark.read.parquet(f"{tmp_path}/{name}")

    assert rows(outputs["quality"], "doc_id") == sorted(zip([*clean, 1, 400, 401]))
    assert rows(outputs["near_duplicates"], "doc_id") == sorted(zip(clean))
    clean[7] = clean[7].replace("kim@example.org", "[EMAIL]")
    masked_rows = rows(outputs["personal_data"], "doc_id", "text", "n_chars")
    assert masked_rows == [(doc_id, text, len(text)) for doc_id, text in clean.items()]
    sampled_counts = dict(rows(outputs["mixing"].groupBy("source").count()))
    assert 0.25 < sampled_counts["books"] / sum(sampled_counts.values()) < 0.45
    assert 80 < sum(sampled_counts.values()) < 120
    decoded_df = docs_df.select("doc_id", SentencePieceTokenizer().decode("token_ids"))
    assert rows(decoded_df) == rows(outputs["mixing"], "doc_id", "text")


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert result_df.columns == ["doc_id", "lang", "source", "n_tokens", "token_ids"]
    assert result_df.isEmpty()
