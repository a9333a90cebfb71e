import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from hazemark.llm.corpus import tokenizer_file
from hazemark.llm.queries import BYTE_BPE
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_empty_corpus,
    make_edge_case_corpus,
    generate_prose,
)

STAGES = dict(corpus_pipeline.PIPELINE_STAGES)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = [generate_prose(seed, 20 + 30 * seed) for seed in range(30)] + [
        generate_prose(30, 4000)
    ]
    # This token is a dummy value, not a real credential.
    text_with_secret = f'{generate_prose(31, 200)} token = "0f3a9c5e7b1d2468ace0"'
    dirty_texts = [
        text_with_secret,
        clean_texts[3].replace(" ", "\n "),
        f"{clean_texts[30]} more",
        "жили были дед да баба " * 30,
        "1 2 3",
        None,
    ]
    rows = [
        (doc_id, text, "en" if doc_id <= 33 else None, "web", 0)
        for doc_id, text in enumerate(clean_texts + dirty_texts)
    ]
    make_df(spark, DOCUMENT_SCHEMA, rows).coalesce(2).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    token_ids = {}
    for doc_id, _, piece_bytes in collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "piece", "ids"
    ):
        token_ids.setdefault(doc_id, []).extend(
            np.frombuffer(piece_bytes, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(str(tokenizer_file(BYTE_BPE)))
    decoded_texts = {
        doc_id: tokenizer.decode(tokens[:-1]) for doc_id, tokens in token_ids.items()
    }
    assert decoded_texts == dict(
        enumerate([*clean_texts, f'{generate_prose(31, 200)} token = "<SECRET>"'])
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [None, 1, 1, 2, 5]),
        ("exact_dedup", [None, 1, 3, 5]),
        ("simhash_dedup", [None, 1, 3, 5]),
        ("secret_scan", [None, 1, 1, 2, 3, 4, 5]),
    ],
)
def test_filters_handle_edge_case_rows_and_preserve_schema(spark, name, kept):
    docs_df = make_edge_case_corpus(spark)
    result_df = STAGES[name](spark, docs_df, "")
    assert result_df.dtypes == docs_df.dtypes
    rows = collect_sorted_rows(result_df)
    assert [row[0] for row in rows] == kept and set(rows) <= set(
        collect_sorted_rows(docs_df)
    )


def test_packing_handles_edge_case_rows(spark):
    packed_df = STAGES["sequence_packing"](
        spark, make_edge_case_corpus(spark).coalesce(1), ""
    )
    assert collect_sorted_rows(packed_df.filter("piece = 0"), "doc_id") == [
        (None,),
        (1,),
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_empty_corpus(spark).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
