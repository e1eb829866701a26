"""Moving a collection to another encoder, with an encoder that leaves a file for each text and can stop the run."""

from __future__ import annotations

import hashlib
import os
import sys
import uuid
from collections import Counter

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from lectern.operators import embedding, search
from lectern.plans import vectors
from lectern.session import current_output, new_output_dir

# The encoder below runs on Python workers, which cannot import this file.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Stopped(BaseException):
    """Ends a worker, as a lost executor would."""


class Recorder:
    """A made-up encoder of 4 dimensions; once `limit` texts are noted in `folder` it raises `error`."""

    def __init__(self, name: str, folder: str, limit: int | None = None, error: type | None = None):
        self.name, self.dim, self.folder, self.limit, self.error = name, 4, folder, limit, error

    def encode(self, texts):
        if self.error and len(os.listdir(self.folder)) >= self.limit:
            raise self.error("made-up failure")
        digests = [hashlib.md5(t.encode()).digest() for t in texts]
        for d in digests:
            open(f"{self.folder}/{d.hex()}-{uuid.uuid4().hex}", "w").close()
        return np.array([[1 + b for b in d[:4]] for d in digests], np.float32)


def noted(folder) -> Counter:
    return Counter(f.split("-")[0] for f in os.listdir(folder))


@pytest.mark.parametrize("error", [Stopped, ValueError])
def test_a_stopped_move_changes_nothing_and_goes_on(spark, data_root, tmp_path, monkeypatch, error):
    monkeypatch.setattr(embedding, "TEXTS_PER_COMMIT", 1)
    name, failing = (f"{kind}-{error.__name__}" for kind in ("steady", "failing"))  # workers keep one encoder for each name
    root, path, folder = os.path.join(data_root, "odd"), new_output_dir(spark, "test_vectors"), str(tmp_path)
    version = current_output(spark, "reencoded", root)
    with pytest.raises(Exception, match="made-up failure|Stopped|Job aborted|TASK_WRITE_FAILED|could not be embedded"):
        vectors.reencode_collection(spark, root, Recorder(failing, folder, 25, error), path)
    assert current_output(spark, "reencoded", root) == version
    saved = {r["key"] for r in spark.read.parquet(path).collect()}
    assert saved

    calls = noted(folder)
    moved = vectors.reencode_collection(spark, root, Recorder(name, folder), path).collect()
    stored = spark.read.parquet(f"{root}/points.parquet").where("collection = 'sci_papers'").collect()
    texts = {r["point_id"]: (r["payload"]["chunk"] or "").strip() for r in stored}
    assert {r["point_id"] for r in moved} == {p for p, t in texts.items() if t}
    for r in moved:
        assert r["vector"] == [1 + b for b in hashlib.md5(texts[r["point_id"]].encode()).digest()[:4]]
    again = noted(folder) - calls
    distinct = {t for t in texts.values() if t}
    assert set(again) == {hashlib.md5(t.encode()).hexdigest() for t in distinct if hashlib.sha256(t.encode()).hexdigest() not in saved}
    assert set(again.values()) <= {1}

    manifest, points = vectors.current_collection(spark, root)
    assert (manifest["encoder"], manifest["dim"], manifest["shards"]) == (name, 4, 2)
    assert search.search_vector(points, moved[0]["vector"], 4, 1).first()["score"] == pytest.approx(1)
    listed = spark.read.parquet(f"{current_output(spark, 'reencoded', root)}/not_embedded").select(F.collect_set("point_id")).first()[0]
    assert set(listed) == {p for p, t in texts.items() if not t}
