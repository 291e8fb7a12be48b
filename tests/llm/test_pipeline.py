"""End-to-end pipeline tests on a synthetic corpus with low-quality text, duplicates and fake credentials."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    make_document_table,
    make_documents_df,
    apply_random_edits,
    generate_low_quality_text,
    generate_prose,
    collect_sorted_rows,
)
from wardlake.llm.tokenizing import Vocabulary

CLEAN = range(100)
JUNK = range(100, 140)
COPIES = range(140, 160)
LEAK = 160


def write_labels(data_dir, doc_ids) -> None:
    ids = pa.array(doc_ids, pa.int64())
    quality = pa.array([int(doc_id not in JUNK) for doc_id in doc_ids], pa.int32())
    pq.write_table(
        pa.table({"doc_id": ids, "quality": quality}), data_dir / "labels.parquet"
    )


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> list[list[dict]]:
    """Run the pipeline once and return the input rows followed by each stage's output rows."""
    rng = Random(1)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        generate_prose(rng, 6_000 if doc_id == 1 else 100 + doc_id) for doc_id in CLEAN
    ]
    texts += [generate_low_quality_text(rng, 80, doc_id) for doc_id in JUNK]
    texts += [
        apply_random_edits(rng, texts[doc_id % 5], doc_id % 2) for doc_id in COPIES
    ]
    texts += [
        f"{generate_prose(rng, 90)} password=made-up-42 {generate_prose(rng, 90)}",
        None,
        "",
        texts[7],
    ]
    ids = [*range(len(texts) - 1), 7]
    sources = [("a", "b", None)[doc_id % 3] for doc_id in ids]
    docs_df = make_documents_df(spark, texts, ids=ids, sources=sources)
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    write_labels(data_dir, [doc_id for doc_id in (*CLEAN, *JUNK) if doc_id % 7])

    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs, sf_dir: stage_inputs.append(
            collect_sorted_rows(docs)
        ) or stage(spark, docs, sf_dir)

    with pytest.MonkeyPatch.context() as patch:
        wrapped_stages = [
            (name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES
        ]
        patch.setattr(corpus_pipeline, "STAGES", wrapped_stages)
        packed_rows = collect_sorted_rows(corpus_pipeline.run(spark, str(data_dir)))
    return [*stage_inputs, packed_rows]


def ids_with_text(rows: list[dict]) -> list[int]:
    return sorted(row["doc_id"] for row in rows if row["text"])


def test_all_stages_except_last_preserve_columns(stages):
    assert {tuple(rows[0]) for rows in stages[:-1]} == {tuple(stages[0][0])}


def test_filters_low_quality_documents_then_deduplicates(stages):
    assert ids_with_text(stages[1]) == sorted([*CLEAN, *COPIES, LEAK, 7])
    assert ids_with_text(stages[2]) == [*CLEAN, LEAK]


def test_only_the_secret_is_redacted(stages):
    (changed_row,) = [row for row in stages[3] if row not in stages[2]]
    assert len(stages[3]) == len(stages[2])
    assert (changed_row["doc_id"], changed_row["n_chars"]) == (
        LEAK,
        len(changed_row["text"]),
    )
    assert " password=[REDACTED] " in changed_row["text"]


def test_mixing_upsamples_word_count_by_fifty_percent(stages):
    words_before, words_after = (
        sum(len((row["text"] or "").split()) for row in rows) for rows in stages[3:5]
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=3_200)
    assert all(row in stages[3] for row in stages[4])
    assert max(Counter(ids_with_text(stages[4])).values()) == 2


def test_every_sampled_row_is_packed_with_redacted_text(stages):
    tokenizer = Tokenizer.from_file(Vocabulary.word_bpe().path)
    expected = Counter()
    for row in stages[4]:
        token_ids = [
            *tokenizer.encode(row["text"] or "", add_special_tokens=False).ids,
            1,
        ]
        for start in range(0, len(token_ids), 4_096):
            chunk = np.array(token_ids[start : start + 4_096], "<u4")
            expected[row["doc_id"], start, chunk.tobytes()] += 1
    assert (
        Counter((row["doc_id"], row["start"], row["ids"]) for row in stages[5])
        == expected
    )


def test_empty_corpus_passes_through_every_stage(spark, tmp_path):
    pq.write_table(make_document_table([]), tmp_path / "documents.parquet")
    write_labels(tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
