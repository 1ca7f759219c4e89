"""What the forest makes of assigned values: false alarms stay in the text, credentials go. All lines are invented."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from entwine.llm import secret_scan

REFERENCES = [
    "reset your password: https://example.com/a1",
    "SECRET_KEY = settings.SECRET_KEY_1",
    'secret_key=os.environ["K1"]',
    "api_key: ${API_KEY_2}",
]


def test_assigned_references_stay_and_credentials_go(spark):
    rnd = random.Random(1)
    key = lambda: "".join(rnd.choices("ABCDEFabcdef0123456789", k=32))
    rows = [(i, f'api_key = "{key()}"') for i in range(40)]
    rows += [(100 + i, line) for i, line in enumerate(REFERENCES * 5)]
    clean = secret_scan.redact(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {r.doc_id: r.text for r in clean.collect()}
    assert all(found[i] == (t if i >= 100 else f'api_key = "{secret_scan.SECRET}"') for i, t in rows)


def test_reviewed_findings_teach_what_assignments_cannot(spark):
    """Sample keys of a manual are assigned like real ones; only reviewed findings tell them apart."""
    rnd = random.Random(2)
    name = lambda: rnd.choice(["token", "api_key", "password", "auth_key"])
    real = lambda: "".join(rnd.choices("ABCDEFGHabcdefgh0123456789", k=rnd.randint(20, 40)))
    sample = lambda: "-".join(rnd.choices(["example", "sample", "test", "default", "value"], k=3)) + str(rnd.randint(1, 99))
    rows = [(i, f'{name()} = "{real() if i % 2 else sample()}"') for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    reviewed = secret_scan.find_candidates(docs.filter("doc_id < 200")).withColumn("is_secret", (F.col("doc_id") % 2).cast("int"))
    verdicts = secret_scan.scan(docs.filter("doc_id >= 200"), reviewed).collect()
    right = sum(r.is_secret and r.doc_id % 2 for r in verdicts)
    assert len(verdicts) == 200
    assert right / sum(r.is_secret for r in verdicts) >= 0.95
    assert right / 100 >= 0.95
