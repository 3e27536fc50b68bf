"""Jobs that write rows as they come hold no more of them in memory when a task has more."""

from __future__ import annotations

import json
import subprocess
import sys

# Made-up students in one task, every third of an unknown municipality.  Any sort of over 1000 rows spills in this session.
VALIDATE = """
import sys
from litlake.plans.curation import quarantine_students
from litlake.session import build_session
from litlake.streaming.quarantine import stream_quarantine
from tests.helpers import REGISTER_DDL

folder = sys.argv[1]
spark = build_session("local[2]", **{
    "spark.shuffle.spill.numElementsForceSpillThreshold": "1000", "spark.checkpoint.dir": f"{folder}/out",
    "spark.eventLog.enabled": "true", "spark.eventLog.dir": f"file://{folder}/events",
    "spark.eventLog.compress": "false", "spark.eventLog.rolling.enabled": "false",
})
spark.range(0, 9000, 1, 1).selectExpr(
    "id AS id_aluno", "id % 3 AS co_municipio", "id AS co_escola", "2024 AS ano", "1 AS in_presenca_lp",
    "700D AS vl_proficiencia_lp", "TIMESTAMP_NTZ'2025-01-01 00:00:00' AS dt_carga", "'a' AS no_arquivo",
).write.parquet(f"{folder}/in/student_scores.parquet")
register = [(1, "A", "SP", 35, None, None), (2, "B", "SP", 35, None, None)]
spark.createDataFrame(register, REGISTER_DDL).write.parquet(f"{folder}/in/municipalities.parquet")
before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
for job in (quarantine_students, stream_quarantine):
    assert job(spark, f"{folder}/in").count() == 3000
assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
spark.stop()
"""


def test_validation_writes_rows_without_sorting_them(tmp_path):
    (tmp_path / "events").mkdir()
    subprocess.run([sys.executable, "-c", VALIDATE, str(tmp_path)], check=True, timeout=300)
    (log,) = (tmp_path / "events").iterdir()
    events = [json.loads(line) for line in log.read_text().splitlines()]
    tasks = [event["Task Metrics"] for event in events if event["Event"] == "SparkListenerTaskEnd"]
    assert [task["Output Metrics"]["Records Written"] for task in tasks].count(9000) == 3  # the input and both validated tables
    assert sum(task["Memory Bytes Spilled"] for task in tasks) == 0
