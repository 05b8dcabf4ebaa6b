import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from loadcast.llm.queries import PACKING_TOKENIZER, read_documents
from loadcast.llm.words import get_tokenizer_path
from tests.helpers import make_df, collect_sorted
from tests.llm.corpora import read_sample_texts, with_conflicting_columns


def test_each_stage_removes_its_injected_cases_and_remaining_docs_are_packed(
    spark, sample_dir, tmp_path
):
    sample = read_documents(spark, sample_dir)
    template_doc = (
        sample.filter("n_chars BETWEEN 3000 AND 5000 AND NOT text RLIKE '[0-9|#]'")
        .orderBy("doc_id")
        .first()
    )
    words = template_doc.text.split()
    reversed_text = " ".join(words[::-1])
    subsampled_text = " ".join(words[::2])

    # The password is a dummy test value.
    texts = [
        None,
        "",
        "совсем другой язык " * 30,
        reversed_text,
        reversed_text,
        f"{reversed_text} one more",
        f"{subsampled_text} password=Xk29vLq81",
    ]
    texts.append(" ".join(random.Random(1).choices(words, k=100_000)))
    injected_rows = [
        (10**6 + i, text, None, None, None) for i, text in enumerate(texts)
    ]
    injected_rows += [injected_rows[6], (None, reversed_text, None, None, None)]
    docs = with_conflicting_columns(
        sample.union(make_df(spark, injected_rows, sample.schema))
    )
    remaining_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, sample_dir)
        assert result.dtypes == docs.dtypes
        result.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        docs, texts_by_id = read_documents(
            spark, f"{tmp_path}/{name}"
        ), read_sample_texts(f"{tmp_path}/{name}")
        injected_indices = docs.filter(
            "doc_id >= 1000000 OR doc_id IS NULL"
        ).selectExpr("doc_id - 1000000")
        remaining_by_stage.append([i for (i,) in collect_sorted(injected_indices)])
    assert remaining_by_stage == [
        [None, 3, 4, 5, 6, 6, 7],
        [None, 4, 5, 6, 7],
        [None, 4, 6, 7],
        [None, 4, 6, 7],
    ]
    assert texts_by_id.pop(None) == reversed_text
    assert (
        texts_by_id[10**6 + 6] == f"{subsampled_text} password=<SECRET>"
        and len(texts_by_id) > 0.8 * sample.count()
    )
    assert docs.filter("n_chars != length(text)").isEmpty()

    token_bytes = {doc_id: b"" for doc_id in texts_by_id}
    for doc_id, _, chunk in collect_sorted(
        corpus_pipeline.STAGES[-1][1](spark, docs, sample_dir), "doc_id", "start", "ids"
    ):
        token_bytes[doc_id] += chunk
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    assert {
        doc_id: tokenizer.decode(np.frombuffer(data, "<u4")[:-1].tolist())
        for doc_id, data in token_bytes.items()
    } == texts_by_id


def test_empty_input(spark, sample_dir, tmp_path):
    read_documents(spark, sample_dir).limit(0).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted(corpus_pipeline.run(spark, str(tmp_path))) == []
