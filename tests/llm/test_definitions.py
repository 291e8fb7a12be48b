"""Check that corpus queries match their SQL definitions and that native queries avoid Python UDFs."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparison import assert_same_rows, run_sql_definition
from wardlake.llm import queries


@pytest.mark.parametrize(
    "query",
    [queries.near_duplicate_groups, queries.nearest_embeddings, queries.archived_pages],
)
def test_query_matches_sql_definition(spark, sample_dir, query):
    assert_same_rows(
        query(spark, sample_dir), run_sql_definition(query.__name__, sample_dir)
    )


@pytest.mark.parametrize(
    "query", [queries.document_licenses, queries.quality_verdicts, queries.source_mix]
)
def test_text_is_scanned_once_without_python_udfs_or_shuffle(
    spark, sample_dir, query, monkeypatch, capsys
):
    session = spark.newSession()

    def explain_and_write(
        writer, path, *args, original_write=DataFrameWriter.parquet, **kwargs
    ):
        if writer._spark is session:
            writer._df.explain("formatted")
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    query(session, sample_dir).explain("formatted")
    plans = capsys.readouterr().out
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plans)
    assert len(re.findall(r"ReadSchema: .*\btext:", plans)) == 1
    assert not re.search(r"\) Exchange\nInput .*\btext#", plans)
