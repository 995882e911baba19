"""A session without any setting of ours runs jobs that store intermediate tables."""

import os
import subprocess
import sys

PROGRAM = """
from pyspark.sql import SparkSession
from corpforest.operators.hierarchy import hierarchy_index
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
relations = spark.createDataFrame([("A", "a", None), ("B", "b", "A")], "company_id string, name string, parent string")
print("rows", hierarchy_index(relations).count())
"""


def test_plain_session(scratch_dir):
    path = os.pathsep.join(p or os.getcwd() for p in sys.path)
    done = subprocess.run([sys.executable, "-c", PROGRAM], cwd=scratch_dir, env=os.environ | {"PYTHONPATH": path},
                          capture_output=True, text=True, timeout=300)
    assert "rows 2" in done.stdout, done.stderr[-2000:]
