"""Test that each stage removes only what it targets. The toxic text and password are synthetic."""

import random

import corpus_pipeline
from tests.llm.corpus import prose, with_conflicting_columns, write_corpus
from tests.llm.test_packing import VOCABULARY_FILE, count_gapless_sequences
from tests.llm.test_tokens import whole_text_encoder
from tests.support import collect_tuples
from tillvoice.llm.tables import read_documents
from tillvoice.scratch import materialize


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(0)
    benchmark_text = prose(rng, 30)
    clean_texts = dict(enumerate([None, "", "", *(prose(rng, 150) for _ in range(60))]))
    expected_drops = {
        "toxicity": {
            100 + i: f"{prose(rng, 80)} stupid worthless idiot" for i in range(10)
        },
        "near_duplicates": {
            200: clean_texts[3],
            201: clean_texts[4] + " and more",
            202: "So " + clean_texts[4],
        },
        "decontamination": {
            300: f"{prose(rng, 100)} {benchmark_text.replace('.', ';')}"
        },
    }
    texts = clean_texts | {400: f"{prose(rng, 50)} password=made-up-for-a-test"}
    texts |= {
        doc_id: text
        for group in expected_drops.values()
        for doc_id, text in group.items()
    }
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, text and len(text) or None) for doc_id, text in texts.items()
        ],
        labels=[
            (doc_id, None, int(doc_id in expected_drops["toxicity"]))
            for doc_id in texts
            if doc_id % 2
        ],
        benchmark=[(1, benchmark_text)],
    )

    docs = with_conflicting_columns(read_documents(spark, data_dir))
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, data_dir))
        texts = {
            doc_id: text
            for doc_id, text in texts.items()
            if doc_id not in expected_drops.get(name, ())
        }
        if name == "secrets":
            texts[400] = texts[400].replace("password=made-up-for-a-test", "[SECRET]")
        expected = [
            (doc_id, text, text and len(text) or None)
            for doc_id, text in sorted(texts.items())
        ]
        assert docs.dtypes == input_dtypes
        assert (
            collect_tuples(docs["doc_id", "text", "n_chars"].orderBy("doc_id"))
            == expected
        )

    packed_df = pack(spark, docs, data_dir)
    count_gapless_sequences(packed_df, 2048)
    lengths = {
        doc_id: len(whole_text_encoder(VOCABULARY_FILE)(text or "")) + 1
        for doc_id, text in texts.items()
    }
    assert dict(collect_tuples(packed_df["doc_id", "length"])) == lengths


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert not corpus_pipeline.run(spark, write_corpus(tmp_path)).collect()
