"""What the console sinks print, read from the output of a process of their own."""

from __future__ import annotations

import subprocess
import sys

PROGRAM = """
import sys, tempfile
from pyspark.sql import SparkSession
from feedlens.plans.streams import console_sinks
conf = {"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "2", "spark.sql.session.timeZone": "UTC"}
spark = SparkSession.builder.master("local[2]").config(map=conf).getOrCreate()
spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
console_sinks(spark, sys.argv[1])
"""


def test_console_shows_posts_and_changed_metrics(small):
    shown = subprocess.run([sys.executable, "-c", PROGRAM, small], capture_output=True, text=True, timeout=300, check=True).stdout
    header = {tuple(x.strip() for x in line.split("|")[1:-1]) for line in shown.splitlines() if line.startswith("|")}
    assert ("id", "source", "topic", "sentiment", "confidence", "text") in header
    assert ("window_start", "window_end", "source", "sentiment", "post_count", "avg_confidence") in header
    assert shown.count("Batch: 0") == 2 and "only showing top 20 rows" in shown


def test_only_shown_rows_reach_the_driver(tmp_path):
    # Posts made up for the test, over three times as many bytes as the driver takes.
    program = PROGRAM.replace('conf = {', 'conf = {"spark.driver.maxResultSize": "1m", ').replace("console_sinks(spark, sys.argv[1])", """
text = "concat_ws('', transform(sequence(1, 4), x -> sha2(concat(id, ' ', x), 512)))"
value = f"to_json(named_struct('id', string(id), 'source', 'a', 'sentiment', 'positive', 'confidence', 1.0D, 'text', {text}))"
log = spark.range(0, 8000, 1, 2).selectExpr("'enriched.nlp' topic", "0 partition", "id offset", "timestamp_seconds(id) timestamp", f"binary({value}) value")
log.write.parquet(sys.argv[1] + "/topic_messages.parquet")
console_sinks(spark, sys.argv[1])
""")
    shown = subprocess.run([sys.executable, "-c", program, str(tmp_path)], capture_output=True, text=True, timeout=300)
    assert shown.returncode == 0, shown.stderr[-2000:]
    assert "only showing top 20 rows" in shown.stdout
