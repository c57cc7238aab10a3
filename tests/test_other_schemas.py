"""Test the jobs on schemas with only numeric or only categorical features and a binary integer label."""

import pytest
from pyspark.sql import functions as F
from evenkeel.operators.weights import balanced
from evenkeel.plans.report import write_exploratory_report
from evenkeel.roles import ColumnRoles


@pytest.fixture(params=["int", "boolean"])
def table(spark, request):
    remainder = F.col("id") % 7
    is_minority = (remainder == 0).cast("int")
    return spark.range(200).select(
        "id", remainder.cast(request.param).alias("value"), is_minority.alias("label")
    )


def test_exploratory_report_supports_single_feature_type(table, tmp_path):
    roles = ColumnRoles.infer(table.schema, ["id"], "label")
    overview_df = write_exploratory_report(
        table, table.drop("label"), roles, {0: 0, 1: 1}, str(tmp_path)
    )
    assert [row.n_distinct for row in overview_df.collect()] == [
        7 if roles.numeric else 2
    ] * 2
