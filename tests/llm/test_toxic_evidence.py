from __future__ import annotations

import numpy as np
import pyarrow as pa

from tripflow.llm import toxicity


def test_calibration_sees_the_evidence_that_is_scored(spark):
    # Made-up texts: 150 passages of one bad word each, and some without any.
    rows = [(i, " ".join(["vile" + " calm" * 20] * 150 if i % 2 else ["calm"] * 500), i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    seen = []
    fit = toxicity._logistic
    toxicity._logistic = lambda x, y: seen.extend(zip(x, y)) or fit(x, y)
    try:
        model = toxicity.fit_toxicity(docs)
    finally:
        toxicity._logistic = fit
    scores = np.array([p[2] for p in toxicity.passages(model.words[toxicity._buckets(pa.RecordBatch.from_pydict({"text": [rows[1][1]]}))[0]])])
    assert len(scores) == 150 and (model.excess(scores, 150 * 21) > 0).all()
    assert np.allclose([x for x, y in seen if y], toxicity.evidence(model.excess(scores, 150 * 21)))
