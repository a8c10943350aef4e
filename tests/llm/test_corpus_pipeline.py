import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from keelson.llm.vocabulary import default_file


@pytest.fixture
def run(spark, tmp_path):
    """The pipeline over the given documents, none of which is labelled."""
    def run(rows):
        spark.createDataFrame(rows, "doc_id long, text string, n_chars int").write.parquet(str(tmp_path / "documents.parquet"))
        spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
        return corpus_pipeline.run(spark, str(tmp_path))
    return run


def test_decisions_of_all_stages_take_effect(run):
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(1, text("a"), 1), (2, text("a"), 1), (3, text("b"), 1), (4, None, None), (5, "", 0),
            (6, 'see token = "abcdefgh12" there', 30)]  # a made-up credential
    ids = {}
    for row in run(rows).collect():
        all_ids, ends = np.frombuffer(row["input_ids"], "<u4"), row["cu_seqlens"]
        for doc_id, start, begin, end in zip(row["doc_ids"], row["starts"], ends, ends[1:]):
            ids.setdefault(doc_id, []).append((start, all_ids[begin:end].tolist()))
    decode = Tokenizer.from_file(default_file()).decode
    texts = {doc_id: decode(sum((part for _, part in sorted(parts)), [])[:-1], skip_special_tokens=False) for doc_id, parts in ids.items()}
    assert texts == {1: text("a"), 3: text("b"), 4: "", 5: "", 6: 'see [secret]" there'}


def test_no_documents_give_no_sequences(run):
    assert run([]).count() == 0


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(5, text("a")), (5, text("a")), (None, text("b")), (None, text("b")), (7, text("c")), (7, text("a")),
            (3, text("d")), (2, text("d") + " more"), (None, text("d")), (8, None), (8, None), (9, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, documents, "")
    assert kept.columns == ["doc_id", "text"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([
        (5, text("a")), (None, text("b")), (7, text("c")), (2, text("d") + " more"), (8, None), (8, None), (9, "")], key=str)
