import random

import numpy as np

from pyspark.sql import functions as F

from silvertide.llm.toxicity import expected_severity, features, fit, train


def test_thresholds_order_the_grades():
    grade = np.array([0, 1, 2, 3] * 50)
    found = [features(b"plain " + b" ".join([b"bad", b"worse", b"worst"][:g])) for g in grade]
    model = fit(found, grade, {b"bad": 0, b"worse": 1, b"worst": 2})
    assert list(model.thresholds) == sorted(model.thresholds)
    expected = model.expected([b"plain", b"bad", b"bad worse", b"Bad, worse: worst!"])
    assert np.abs(expected - [0, 1, 2, 3]).max() < 0.25


def test_held_out_documents_are_told_apart(spark, documents):
    random.seed(3)
    plain, harsh = [f"w{i}" for i in range(300)], ["grumble", "snarl", "hiss", "growl"]  # stand-ins for insults
    toxic = [i % 4 == 0 for i in range(1200)]
    texts = [" ".join(random.choices(plain, k=80) + random.choices(harsh, k=random.randint(2, 6)) * t) for t in toxic]
    table = documents([*texts, None, ""])
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic[:800])] + [(None, 1), (5000, 1), (3, None)],
                                   "doc_id bigint, toxic int")
    scored = table.select("doc_id", expected_severity(F.col("text"), train(table, labels)).alias("s")).orderBy("doc_id").collect()
    right = sum((r.s >= 0.5) == t for r, t in list(zip(scored, toxic))[800:])
    assert right >= 396 and scored[1200].s == scored[1201].s < 0.5
    unlabelled = train(table, labels.limit(0))
    assert table.select(expected_severity(F.col("text"), unlabelled).alias("s")).filter("s IS NOT NULL").count() == 1202
