"""End-to-end CLI tests, from raw files to query results. All documents are synthetic."""

import pytest
from rollcall.queries import members
from tests.comparing import assert_same_rows


def test_attendance_matches_equivalent_sql_query(spark, odd_dir):
    attendance = members.attendance(spark, odd_dir)
    sql_result = spark.sql(
        "SELECT term, mp_id, first_name, last_name, count(*), count_if(vote <> 'ABSENT') "
        "FROM votes_enriched GROUP BY ALL"
    )
    assert_same_rows(sql_result, attendance)
