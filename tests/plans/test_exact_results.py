"""Tests that plans with exact results match their reference SQL."""

import pytest

from rowtide.plans import topics, topics_sql
from tests.support.results import assert_matches_sql


def test_changelog_table_includes_all_envelopes_and_processing_time(spark, odd_shop):
    changelog_df = topics.topic_db_table(spark, odd_shop)
    assert_matches_sql(changelog_df.drop("pt"), topics_sql.CHANGELOG_TABLE, odd_shop)
    assert spark.sql("SELECT every(pt IS NOT NULL) FROM topic_db").first()[0]
