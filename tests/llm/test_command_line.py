"""Test the corpus operator CLI in-process, using the shared Spark session."""

import pytest

from rollbook.llm.__main__ import main
from rollbook.llm.queries import QUERIES, read_table
from tests.support import data_folder


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(query.__name__ in help_text for query in QUERIES)


def test_query_writes_all_result_rows(spark, tmp_path):
    folder = data_folder("sf0.001")
    output_path = str(tmp_path / "shards")
    main(["shard_manifest", folder, output_path])
    assert (
        spark.read.parquet(output_path).count()
        == read_table(spark, folder, "documents").count()
    )
