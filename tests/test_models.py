"""Churn models: held-out quality, one score per customer, stored and reused models."""

import os

from pyspark.sql import functions as F

from churnscope import runs
from churnscope.plans import models
from tests.conftest import data

SF = data("sf0.01")


def test_propensity_scores_quality_and_shape(spark, scratch_dir):
    t = runs.cleaned(spark, SF)
    path = os.path.join(scratch_dir, "model")
    result = models.churn_propensity(t, path)
    assert result.held_out_auc >= 0.70
    scores = result.scores
    joined_customers = t.customerinfo.join(t.churn, "customer_id").select("customer_id").distinct().count()
    assert scores.count() == joined_customers == scores.select("customer_id").distinct().count()
    assert scores.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    share = scores.agg(F.avg(F.col("in_training").cast("double"))).collect()[0][0]
    assert 0.75 < share < 0.85
    assert os.path.isdir(path)
    again = models.churn_propensity(t, path)
    assert again.held_out_auc == result.held_out_auc


def test_propensity_scores_are_read_again_without_the_tables(spark, scratch_dir):
    t = runs.cleaned(spark, SF)
    assert t.churn.inputFiles()
    assert not models.churn_propensity(t, os.path.join(scratch_dir, "model")).scores.inputFiles()


def test_importance_ranks_every_attribute(spark):
    rows = runs.churn_driver_importance(spark, SF).collect()
    assert [r.importance_rank for r in rows] == list(range(1, len(models.NUMERIC_FEATURES) + len(models.CATEGORICAL_FEATURES) + 1))
    assert abs(sum(r.importance for r in rows) - 1.0) < 1e-6
    assert "exited" not in {r.attribute for r in rows} and "is_active_member" not in {r.attribute for r in rows}


def test_segments_cover_every_joined_row(spark):
    t = runs.cleaned(spark, SF)
    seg = models.kmeans_customer_segments(t, k=4)
    rows = seg.collect()
    assert len(rows) == 4
    assert sum(r.rows for r in rows) == t.customerinfo.join(t.churn, "customer_id").count()
    assert all(0 <= r.exit_rate <= 100 for r in rows)


def test_segment_profiles_read_no_table_again(spark):
    seg = models.kmeans_customer_segments(runs.cleaned(spark, data("sf0.001")), k=4)
    assert "parquet" not in seg._jdf.queryExecution().executedPlan().toString()


def test_every_row_sits_in_its_nearest_segment(spark):
    import numpy as np

    assigned, model = models.segment_assignments(runs.cleaned(spark, data("sf0.001")), k=4)
    centers = np.array(model.clusterCenters())
    rows = assigned.select("features", "segment").collect()
    for r in rows:
        distances = ((centers - r.features.toArray()) ** 2).sum(axis=1)
        assert int(np.argmin(distances)) == r.segment
