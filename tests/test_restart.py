"""Jobs that go on in a new process where an earlier one stopped."""

import os
import subprocess
import sys
import tempfile

JOB = """
import sys
from pyspark.sql import SparkSession
from fieldprofile.plans import jobs
from fieldprofile.plans.resumable import ResumableRun, StopRequested
from fieldprofile.session import run_dir
from fieldprofile.streaming import jobs as streams

spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").config("spark.checkpoint.dir", sys.argv[1]).getOrCreate())
folder, stop = sys.argv[2], int(sys.argv[3]) or None
done = ResumableRun(spark, None, run_dir(spark, "resumable_schema_profile-0", folder) + "/progress").finished()
try:
    rows = jobs.resumable_schema_profile(spark, folder, stop_after=stop).count()
except StopRequested:
    rows = -1
counts = streams.stream_value_frequencies(spark, folder)
progress = streams._progress(spark, "stream_value_frequencies", folder, "payments")
batches = spark.read.text(progress + "/checkpoint/commits/*").select("_metadata.file_name").distinct().count()
print("RESULT", len(done), rows, counts.count(), batches)
"""


def run(checkpoints, folder, stop):
    out = subprocess.run(
        [sys.executable, "-c", JOB, checkpoints, folder, str(stop)], capture_output=True, text=True, timeout=600
    )
    assert "RESULT" in out.stdout, out.stderr[-3000:]
    return [int(x) for x in out.stdout.split("RESULT")[1].split()]


def test_a_second_process_goes_on_with_the_first_ones_run(data_root):
    checkpoints = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = os.path.join(data_root, "sf0.001")
    done, rows, values, batches = run(checkpoints, folder, 2)
    assert (done, rows) == (0, -1)
    done, rows, same_values, same_batches = run(checkpoints, folder, 0)
    assert done == 2 and rows > 41
    assert (same_values, same_batches) == (values, batches), "the stream counted its rows again"
