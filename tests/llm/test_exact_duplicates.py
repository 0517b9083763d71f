from collections import defaultdict

from pyspark.sql import functions as F

from rollcall.llm import queries, sql
from rollcall.llm.exact_duplicates import DuplicateIndex, drop_exact_duplicates
from tests.comparing import sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_matches_sql,
    documents,
    get_executed_plan,
    load_sample_texts,
    with_conflicting_columns,
    write_documents,
)
from tests.stopping import stopped_after

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def brute_force(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[ascii_lower(text)].append(doc_id)
    return sorted(
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in groups.values()
        for doc_id in ids
    )


def test_report_matches_reference_sql(spark, sample_dir, tmp_path):
    long_text = "Word " * 200_000
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "École",
        "école",
        "ÉCOLE",
        "a b",
        "a  b",
        long_text,
        long_text.upper(),
        long_text + ".",
    ]
    input_dir = write_documents(
        tmp_path, enumerate([*texts, *load_sample_texts(sample_dir).values()])
    )
    report_df = queries.exact_duplicates(spark, input_dir)
    assert_matches_sql(report_df, sql.EXACT_DUPLICATES, input_dir)
    assert "Python" not in get_executed_plan(report_df)


def test_index_persists_across_batches_and_restarts_and_handles_hash_collisions(
    spark, tmp_path
):
    source_dir = tmp_path / "in box"
    work_dir = str(tmp_path / "index")
    batches = [
        [(5, "aa"), (6, "bb"), (7, "ccc")],
        [(1, "AA"), (9, "bB"), (2, "dd")],
        [(3, "CCC"), (8, "aa"), (4, "dd")],
    ]

    def open_index() -> DuplicateIndex:
        # All texts of the same length collide under this digest.
        return DuplicateIndex(
            spark,
            str(source_dir),
            work_dir,
            digest=lambda text: F.unhex(F.hex(F.length(text))),
        )

    write_documents(source_dir, batches[0], "day 0%20.parquet")
    assert sorted_rows(
        open_index().catch_up().decisions(), *DECISION_COLUMNS
    ) == brute_force(batches[0])
    write_documents(source_dir, batches[1], "day-1.parquet")
    with stopped_after(DuplicateIndex, "_log_batch"):
        open_index().catch_up()
    write_documents(source_dir, batches[2], "day-2.parquet")
    assert sorted_rows(
        open_index().catch_up().decisions(), *DECISION_COLUMNS
    ) == brute_force([row for batch in batches for row in batch])
    assert sorted_rows(open_index().log().filter("NOT is_hit"), "doc_id") == [
        (5,),
        (7,),
    ]

    state_df = spark.read.format("statestore").load(f"{work_dir}/state")
    assert sorted(row.value[0].doc_id for row in state_df.collect()) == [5, 7]
    assert list(
        (tmp_path / "index" / "state").rglob("*.zip")
    ), "the state is not kept by RocksDB"


def test_deduplicates_identical_rows_and_rows_with_null_ids(spark):
    rows = [
        (1, "a", "x"),
        (1, "a", "x"),
        (None, "b"),
        (None, "B"),
        (None, "c"),
        (2, "C"),
        (3, None),
        (4, ""),
        (4, "d"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted_rows(deduplicated_df.select("doc_id", F.lower("text"))) == [
        (None, "b"),
        (1, "a"),
        (2, "c"),
        (4, ""),
        (4, "d"),
    ]


def test_handles_empty_input_and_input_without_duplicates(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
    assert drop_exact_duplicates(documents(spark, [(1, "a"), (2, "b")])).count() == 2


def test_streams_in_place_only_for_full_untransformed_table(spark, tmp_path):
    table_path = str(tmp_path / "stored table")
    for rows in ([(1, "a"), (2, "b")], [(3, "A"), (4, "c")]):
        documents(spark, rows).coalesce(1).write.parquet(table_path, mode="append")
    table_df = spark.read.parquet(table_path)
    deduplicated_df = drop_exact_duplicates(table_df)
    assert sorted_rows(deduplicated_df, "doc_id") == [(2,), (3,), (4,)]
    assert set(table_df.inputFiles()) <= set(deduplicated_df.inputFiles())

    single_file_df = spark.read.parquet(
        str(min((tmp_path / "stored table").glob("*.parquet")))
    )
    assert sorted_rows(drop_exact_duplicates(single_file_df)) == sorted_rows(
        single_file_df
    )
    assert sorted_rows(
        drop_exact_duplicates(table_df.filter("doc_id != 3")), "doc_id"
    ) == [(1,), (2,), (4,)]
