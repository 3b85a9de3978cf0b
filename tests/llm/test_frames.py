"""Memory of the batches that Python functions get."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from tidemart.llm.frames import BATCH_BYTES, stored


def test_batches_of_long_texts_are_bounded(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n", "bytes"])

    docs = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    found = stored(docs.mapInArrow(sizes, "n long, bytes long"), "sizes").agg(F.sum("n"), F.max("bytes")).first()
    assert found[0] == 3000
    assert found[1] < 2 * BATCH_BYTES
