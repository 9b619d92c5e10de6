"""Tests that the packed sequences reflect every pipeline stage. Injected texts are synthetic."""

import re
import shutil

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from rowtide.llm import plans
from rowtide.llm.secret_scan import MASK
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    read_table_rows,
    with_conflicting_columns,
)


def test_drops_or_redacts_bad_documents_and_keeps_clean_ones(
    spark, sample_shop, tmp_path
):
    corpus = read_table_rows(
        sample_shop, "documents", "doc_id", "text", "lang", "source"
    )
    english_text = " ".join(text for _, text, lang, _ in corpus if lang == "en")
    sampled_words = re.findall(r"\b[a-z]+\b", english_text)[::-7]
    clean_text, secret_prefix, benchmark_prefix = (
        " ".join(sampled_words[i : i + 150]) for i in (0, 200, 400)
    )
    benchmark_text = read_table_rows(sample_shop, "benchmark", "text")[0][0]
    injected_rows = [
        (1000, clean_text),
        (1001, clean_text),
        (1002, f"{clean_text} the"),
        (1003, "qxz jkw vvbq zzkx " * 20),
        (1004, f"{benchmark_prefix} {benchmark_text}"),
        (1005, f'{secret_prefix} token = "0123456789abcdef0123"'),
    ]
    input_df = with_conflicting_columns(
        documents(spark, [*corpus, *EDGE_CASE_ROWS, *injected_rows])
    )
    input_df.write.parquet(f"{tmp_path}/documents.parquet")
    shutil.copy(f"{sample_shop}/benchmark.parquet", tmp_path)

    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()

    decode = Tokenizer.from_file(plans.tokenizer_file()).decode
    texts = {
        c.doc_id: decode(np.frombuffer(c.ids, "<u4")[:-1])
        for c in chunks
        if c.start == 0
    }
    assert {n: texts[n] for n, _ in injected_rows if n in texts} == {
        1000: clean_text,
        1005: f'{secret_prefix} token = "{MASK}"',
    }
    assert sum(doc_id in texts for doc_id, *_ in corpus) > 0.8 * len(corpus)


def test_non_final_stages_preserve_schema_on_empty_input(spark, sample_shop):
    empty_df = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, empty_df, sample_shop)
        assert result_df.dtypes == empty_df.dtypes and result_df.isEmpty()
