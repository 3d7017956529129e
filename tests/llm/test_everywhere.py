"""The queries where executors lack this package, with few labels and on empty tables."""

import os
import subprocess
import sys

import numpy as np
import pytest
from pyspark import cloudpickle

from ledgerlake.llm import near_duplicates, quality, queries, repeated_passages, shingles, toxicity
from tests.conftest import ROOT, data_root

QUERIES = ["license_notices", "token_digests", "similar_vectors", "document_groups", "url_verdicts", "toxicity_scores",
           "repeated_passage_cuts", "page_languages", "benchmark_overlap", "quality_scores"]

ELSEWHERE = """
import sys
from pyspark.sql import SparkSession
root, lake, checkpoints, *names = sys.argv[1:]
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
         .config("spark.checkpoint.dir", checkpoints).getOrCreate())
sys.path.insert(0, root)
from ledgerlake.llm import queries
for name in names:
    getattr(queries, name)(spark, lake).write.format("noop").mode("overwrite").save()
"""


def test_queries_run_where_workers_lack_the_package(tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", ELSEWHERE, str(ROOT), str(data_root() / "sf0.001"), str(tmp_path / "checkpoints"), *QUERIES],
                          cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-3000:]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, f"text {i} of some plain words") for i in range(6)] + [(6, None), (7, ""), (7, "")]
    return spark.createDataFrame(rows, "doc_id long, text string")


@pytest.mark.parametrize("fit, score", [(quality.fit_quality, quality.score_quality), (toxicity.fit_toxicity, toxicity.score_toxicity)])
@pytest.mark.parametrize("labels, least, most", [([], 0.5, 0.5), ([(1, 1), (2, 1)], 0.75, 0.75), ([(1, 1), (2, 0), (3, 1), (4, 0)], 0.0, 1.0)])
def test_few_labels_give_every_text_a_score(spark, texts, fit, score, labels, least, most):
    model = fit(texts, spark.createDataFrame(labels, "doc_id long, label int"))
    found = [r.score for r in score(texts, model).collect()]
    assert len(found) == 9 and all(least - 1e-9 <= x <= most + 1e-9 for x in found)


def test_functions_for_executors_stay_small(spark, texts):
    toxicity.fit_toxicity(texts, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, label int"))
    near_duplicates.signatures(np.arange(5, dtype=np.uint64), np.array([0, 5]))
    for function in (near_duplicates._sketch, shingles.shingle_hashes, shingles.distinct_sets, repeated_passages._chunks(200), repeated_passages._without):
        assert len(cloudpickle.dumps(function)) < 100_000
