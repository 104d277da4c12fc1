"""Tests for the CLI and for the physical plan properties that the corpus operators rely on to scale."""

import pytest

from forecourt.llm import queries
from forecourt.llm.__main__ import main
from forecourt.session import SETTINGS
from tests.builders import settings


def final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "name",
    ["page_main_texts", "toxicity_scores", "secret_findings", "quality_verdicts"],
)
def test_text_queries_use_one_scan_one_python_udf_and_no_shuffle(
    spark, sample_folder, name
):
    plan = final_plan(getattr(queries, name)(spark, sample_folder))
    assert plan.count("FileScan") == plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan and "pythonUDF1" not in plan and "source" not in plan


def test_mixing_does_not_shuffle_texts(spark, sample_folder):
    assert "Exchange hashpartitioning" not in final_plan(
        queries.mix(queries.read_table(spark, sample_folder, "documents"))
    )


def test_cli_runs_query_and_writes_output(spark, sample_folder, tmp_path):
    with settings(spark, SETTINGS):
        main(
            [
                "url_verdicts",
                "--folder",
                sample_folder,
                "--output",
                str(tmp_path / "verdicts"),
            ]
        )
    pages_df = queries.read_table(spark, sample_folder, "pages")
    assert spark.read.parquet(str(tmp_path / "verdicts")).count() == pages_df.count()
