from pathlib import Path
from types import SimpleNamespace

import pytest

from gridmatch.session import (
    new_output_path,
    materialize,
    materialize_with_metrics,
    get_checkpoint_dir,
)


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df, total, null_metric = materialize_with_metrics(
        spark.range(5), "sum(id)", "max(nullif(0, 0))"
    )
    assert (materialized_df.count(), total, null_metric) == (5, 10, 0)
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert new_output_path(spark, "output").startswith(checkpoint_dir)


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_size_estimates_do_not_compound_across_materializations(spark):
    df = materialize(spark.range(5))
    for _ in range(7):
        df = materialize(df.join(df.groupBy("id").count(), "id").drop("count"))
        assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**63
    assert sorted(row.id for row in df.collect()) == list(range(5))
