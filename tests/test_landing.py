"""Tests for downloading and landing raw documents. The API is stubbed, so no network access is needed."""

import json
import re
from pathlib import Path
from urllib.error import HTTPError

import pytest

from rollcall.plans import download, landing
from rollcall.queries import ingestion
from rollcall.sources.raw import Delivery, RawStore
from rollcall.sources.remote import RemoteSource
from tests.comparing import connect_duckdb, sorted_rows
from tests.samples import make_files_df, make_df, voting_path, make_voting_json
from tests.stopping import stopped_after

API_RESPONSES = {
    "term": '[{"num": 1}, {"num": 2}]',
    "term1/MP": '[{"id": 1}]',
    "term2/MP": "[]",
    "term1/proceedings": '[{"number": 1}, {"number": 0}, {"number": 0}]',
    "term2/proceedings": "[]",
    "term1/votings/0": "[]",
    "term1/votings/1": '[{"votingNumber": 1}, {"votingNumber": 2}, {"votingNumber": 3}]',
    "term1/votings/1/1": make_voting_json(1, 1, 1, []),
    "term1/votings/1/2": "<html>Busy</html>",
}


def make_fake_source(responses: dict[str, str]) -> RemoteSource:
    def fake_get(url: str) -> str:
        resource = url.removeprefix("https://source.invalid/")
        if resource not in responses:
            raise HTTPError(url, 404, "Not Found", None, None)
        return responses[resource]

    return RemoteSource(
        "https://source.invalid/", connections=2, pause_seconds=0, get=fake_get
    )


def load_valid_documents(data_dir: str, from_clause: str) -> dict:
    """Return the selected files as parsed JSON keyed by path, skipping any that `json.loads` rejects."""
    documents = {}
    with connect_duckdb(data_dir) as connection:
        for path, text in connection.sql(
            f"SELECT file_path, json_text FROM {from_clause}"
        ).fetchall():
            try:
                documents[path] = json.loads(text)
            except json.JSONDecodeError:
                continue
    return documents


def test_landing_stores_every_new_valid_document(spark, data_dir):
    stored = ingestion.land_documents(spark, data_dir).collect()
    new_files_sql = "(FROM roster_files UNION ALL FROM voting_files) ANTI JOIN landed_files USING (file_path)"
    expected = load_valid_documents(data_dir, new_files_sql)
    assert len(stored) == len(expected)
    assert {row.file_path: json.loads(row.json_text) for row in stored} == expected
    for row in stored:
        term_match = re.match(r"term(\d+)", Path(row.file_path).name)
        assert row.term == (term_match and int(term_match[1]))


def test_extracted_ballot_arrays_match_source(spark, data_dir):
    documents = load_valid_documents(data_dir, "voting_files").items()
    source_arrays = {
        path: value["votes"]
        for path, value in documents
        if isinstance(value, dict) and "votes" in value
    }
    extracted = ingestion.extract_ballot_arrays(spark, data_dir).collect()
    assert {
        row.file_path: (json.loads(row.votes_json), row.n_ballots) for row in extracted
    } == {
        path: (votes, len(votes) if isinstance(votes, list) else None)
        for path, votes in source_arrays.items()
    }


def test_extraction_reports_skipped_files_and_returns_no_rows_for_its_own_output(
    spark, tmp_path
):
    files = make_files_df(
        spark, {"a": make_voting_json(1, 1, 1, [(1, "A", "YES")]), "b": "", "c": "{}"}
    )
    (extracted,) = landing.extract_ballot_arrays(files, f"{tmp_path}/first").collect()
    assert sorted_rows(spark.read.json(f"{tmp_path}/first/skipped")) == [
        ("b", "invalid_json"),
        ("c", "no_votes_key"),
    ]
    output_files = make_files_df(spark, {"a": extracted.votes_json})
    assert landing.extract_ballot_arrays(output_files, f"{tmp_path}/second").isEmpty()


def test_large_document_is_stored_without_truncation(spark, tmp_path):
    store = RawStore(spark, str(tmp_path))
    text = json.dumps(["word " * 200] * 30_000)
    landing.land_documents(
        Delivery(make_files_df(spark, {}), make_files_df(spark, {"term1.json": text})),
        store,
    )
    assert store.read().first().json_text == text


def test_download_resumes_and_fetches_only_missing_documents(spark, tmp_path):
    raw_dir = str(tmp_path)
    with stopped_after(RawStore, "append"):
        download.download(
            spark, make_fake_source(API_RESPONSES), raw_dir, documents_per_step=3
        )
    report = download.download(spark, make_fake_source(API_RESPONSES), raw_dir)
    assert sorted_rows(report.missing, "vote_id") == [(2,), (3,)]
    assert sorted_rows(
        report.progress.filter("sitting = 1"), "n_listed", "n_unanswered", "n_invalid"
    ) == [(3, 1, 1)]
    assert sorted_rows(ingestion.download_progress(spark, raw_dir)) == [
        (1, 0, 0, 0, 0),
        (1, 1, 3, 1, 2),
    ]
    assert sorted_rows(ingestion.term_ingest_summary(spark, raw_dir)) == [
        (1, 1, 2, 3, 1, True),
        (2, 0, 0, 0, 0, True),
    ]

    valid_responses = API_RESPONSES | {
        f"term1/votings/1/{number}": "{}" for number in (1, 2, 3)
    }
    assert download.download(
        spark, make_fake_source(valid_responses), raw_dir
    ).missing.isEmpty()
    delivery = Delivery.open(spark, raw_dir)
    assert delivery.roster_files.count() == 2
    assert sorted_rows(delivery.voting_files, "file_path", "json_text") == [
        (voting_path(1, 1, 1), API_RESPONSES["term1/votings/1/1"]),
        (voting_path(1, 1, 2), "{}"),
        (voting_path(1, 1, 3), "{}"),
    ]


def test_download_raises_on_invalid_listing(spark, tmp_path):
    with pytest.raises(download.ListingError, match="term2/proceedings"):
        download.download(
            spark,
            make_fake_source(API_RESPONSES | {"term2/proceedings": '{"code": 503}'}),
            str(tmp_path),
        )


def test_fetch_retries_transient_errors_but_not_404(spark):
    error_codes = {"/busy": [503, 429], "/missing": [404]}

    def fake_get(url: str) -> str:
        if error_codes[url]:
            raise HTTPError(url, error_codes[url].pop(), "refused", None, None)
        return "[]"

    requests = make_df(spark, "resource string", [("busy",), ("missing",)])
    responses = RemoteSource("", pause_seconds=0, get=fake_get).fetch(requests)
    assert sorted_rows(responses) == [
        ("busy", "[]", None),
        ("missing", None, "<HTTPError 404: 'refused'>"),
    ]


def test_fetch_decodes_responses_as_utf8_by_default(spark, tmp_path):
    (tmp_path / "term").write_text('["Łąka"]', encoding="utf-8")
    responses = RemoteSource(tmp_path.as_uri(), pause_seconds=0).fetch(
        make_df(spark, "resource string", [("term",)])
    )
    assert sorted_rows(responses) == [("term", '["Łąka"]', None)]
