"""Check that results are unchanged when every task reading the documents fails midway through its first attempt."""

import pytest

from pairsim.llm.byte_pairs import BytePairEncoder
from pairsim.llm.jaccard_join import JaccardJoin
from pairsim.llm.packing import Layout, pack_documents, write_packed
from pairsim.llm.queries import BYTE_PAIR_FILE
from pairsim.llm.secret_scan import SecretLedger
from pairsim.llm.words import resolve_tokenizer_path
from tests.support import assert_same_rows, with_task_failures


def pack(docs, out_dir: str):
    encoder = BytePairEncoder(resolve_tokenizer_path(BYTE_PAIR_FILE))
    return write_packed(pack_documents(docs, encoder, Layout.of(encoder)), out_dir)


JOBS = {
    "classes": lambda docs, out_dir: JaccardJoin(docs).classes(),
    "ledger": lambda docs, out_dir: SecretLedger(docs.sparkSession, out_dir).redact(
        docs
    ),
    "pack": pack,
}


@pytest.mark.parametrize("name", JOBS)
def test_task_retries_do_not_drop_or_duplicate_rows(spark, tiny_dir, tmp_path, name):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet").repartition(2, "doc_id")
    expected = JOBS[name](docs, str(tmp_path / "calm")).toArrow()
    assert_same_rows(
        JOBS[name](with_task_failures(docs), str(tmp_path / "stormy")).toArrow(),
        expected,
    )
