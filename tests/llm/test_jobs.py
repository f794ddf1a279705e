"""The corpus jobs over whole small tables."""

from __future__ import annotations

import hashlib

import pytest

from tests.helpers import data_root
from tests.llm.test_text_operators import plain_pii
from trustscore.llm import jobs


@pytest.fixture(scope="module")
def folder():
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text for r in jobs.read_table(spark, folder, "documents").collect()}


def test_personal_data(spark, folder, texts):
    for r in jobs.personal_data(spark, folder).collect():
        base = plain_pii(texts[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == x for *_, k in base) for x in ("email", "ip", "card", "phone")]
        assert r.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, b, k in base).encode()).hexdigest()


def test_predicted_languages(spark, folder, texts):
    truth = {r.doc_id: r.lang for r in jobs.read_table(spark, folder, "documents").collect()}
    held_out = [r for r in jobs.predicted_languages(spark, folder).collect() if r.held_out]
    assert len(held_out) > 20
    assert sum(r.lang_pred == truth[r.doc_id] for r in held_out) >= 0.9 * len(held_out)


@pytest.mark.parametrize("job", [jobs.deduplicated_lines, jobs.tokens_in_files, jobs.encoded_and_decoded, jobs.near_duplicate_classes,
                                 jobs.language_model_scores, jobs.repeated_passages])
def test_one_row_per_document(spark, folder, texts, job):
    assert sorted(r.doc_id for r in job(spark, folder).collect()) == sorted(texts)
