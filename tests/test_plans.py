"""Physical-plan properties the jobs are designed for."""

import os

from tidewatch.plans import jobs


def final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_build_has_no_python_and_no_cell_shuffle(spark, small):
    plan = final_plan(jobs.build_measurements(spark, small))
    assert "ArrowEvalPython" not in plan and "MapInPandas" not in plan
    assert "hashpartitioning(obs_seq" not in plan
    assert "hashpartitioning(latitude" not in plan


def test_similarity_runs_one_python_node(spark, data_root):
    plan = final_plan(jobs.name_similarity(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("ArrowEvalPython") == 1


def formatted(spark, df) -> str:
    return spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_tile_filters_reach_the_scan(spark, small):
    plan = formatted(spark, jobs.grid_subset(spark, small))
    pushed = [line for line in plan.split("\n") if line.startswith("PushedFilters")][0]
    assert "In(variable, [CHL,chl,chlor_a])" in pushed
    assert "GreaterThanOrEqual(time," in pushed and "LessThanOrEqual(time," in pushed
    schema = [line for line in plan.split("\n") if line.startswith("ReadSchema")][0]
    assert "tile_id" not in schema and "ingested_at" not in schema


def test_request_join_is_on_name_and_day(spark, small):
    plan = formatted(spark, jobs.request_measurements(spark, small))
    joins = [line for line in plan.split("\n") if line.startswith("Left keys")]
    assert any("_key" in line and "_day" in line for line in joins), joins
