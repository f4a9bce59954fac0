"""Tests for each stage of the corpus pipeline. The injected documents are synthetic."""

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support import data_folder, collect_rows
from usagerank.runtime import materialize


def test_each_stage_filters_its_injected_document(spark, tokenizer_dir, tmp_path):
    source_dir = Path(data_folder("sf0.01"))
    for name in ("labels", "benchmark"):
        shutil.copyfile(source_dir / f"{name}.parquet", tmp_path / f"{name}.parquet")
    table = pq.read_table(source_dir / "documents.parquet")
    labelled = table.join(
        pq.read_table(source_dir / "labels.parquet"), "doc_id"
    ).sort_by("doc_id")
    clean_texts = [
        " ".join(row["text"].split()[::-1])
        for row in labelled.to_pylist()
        if (row["lang"], row["quality"], row["toxic"]) == ("en", 1, 0)
        and row["n_chars"] > 1500
    ]
    passage = pq.read_table(source_dir / "benchmark.parquet")["text"][2].as_py()
    text_by_stage = {
        "toxicity": f"{clean_texts[0]} you worthless stupid idiot, pathetic moron",
        "language_id": "12 345 !!! 678",
        "ngram_jaccard_join": f"{clean_texts[1]} and a new ending",
        "decontamination": f"{clean_texts[2]} {passage}",
    }
    texts = dict(enumerate([clean_texts[1], *text_by_stage.values()], 5000))
    injected = pa.Table.from_pylist(
        [{"doc_id": i, "text": t} for i, t in texts.items()], table.schema
    )
    previous = pa.concat_tables([table, injected])
    pq.write_table(previous, tmp_path / "documents.parquet")

    encoded = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).toArrow()
    for doc_id, stage in enumerate(text_by_stage, 5001):
        output = pq.read_table(tmp_path / "out" / f"{stage}.parquet")
        removed_ids = set(previous["doc_id"].to_pylist()) - set(
            output["doc_id"].to_pylist()
        )
        assert removed_ids & set(texts) == {doc_id} and len(removed_ids) < 0.15 * len(
            previous
        )
        assert (
            output.schema.names == table.schema.names
            and output.schema.types == table.schema.types
        )
        previous = output.sort_by("doc_id")

    tokenizer = SentencePieceProcessor(
        model_file=str(tokenizer_dir / "piece_bpe_32k.model")
    )
    expected = tokenizer.encode(previous["text"].to_pylist(), add_eos=True)
    assert encoded.sort_by("doc_id")["ids"].to_pylist() == expected
    assert all(encoded["lossless"].to_pylist())


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, name, stage):
    extra_rows = [
        (50, "the and of it is the"),
        (50, "the and of it is the"),
        (None, "and of the"),
    ]
    input_df = documents(spark, [*enumerate(EDGE_CASE_TEXTS), *extra_rows])
    output_df = materialize(stage(spark, input_df, data_folder("sf0.001")))
    ids = [doc_id for (doc_id,) in collect_rows(output_df.select("doc_id"))]
    assert None in ids and ids.count(50) == (1 if name == "ngram_jaccard_join" else 2)
    if name == "language_id":
        assert not {0, 1, 2, 3, 5} & set(ids)
    else:
        assert set(range(len(EDGE_CASE_TEXTS))) <= set(ids)
    assert name == "sentencepiece" or output_df.dtypes == input_df.dtypes
    assert (
        collect_rows(stage(spark, documents(spark, []), data_folder("sf0.001"))) == []
    )
