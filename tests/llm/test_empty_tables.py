"""Every corpus operator takes a table without rows and returns one."""

import pytest

from keelson.llm import (
    balanced_packing, chat_format, fingerprints, packing, secrets, toxicity, warc_archives, word_table)
from keelson.session import scratch_path


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([], "doc_id long, text string, n_chars int")


@pytest.mark.parametrize("operator", [
    packing.pack_documents, balanced_packing.pack_balanced, secrets.find_secrets, secrets.redact_secrets,
    fingerprints.fingerprint_documents, word_table.encode_documents,
    lambda documents: word_table.decode_documents(word_table.encode_documents(documents)),
    lambda documents: packing.write_and_list(packing.pack_documents(documents)),
], ids=["pack", "balance", "secrets", "redact", "fingerprint", "encode", "decode", "list"])
def test_no_documents(documents, operator):
    assert operator(documents).count() == 0


def test_no_documents_to_learn_toxicity_from(spark, documents):
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        assert toxicity.score_documents(documents, toxicity.train_model(documents, known)).count() == 0


def test_no_pages(spark):
    path = scratch_path(spark, "archives")
    warc_archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc_archives.read_archives(spark, path).count() == 0


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_format.write_and_digest(spark, turns).count() == 0
