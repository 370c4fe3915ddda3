"""Long texts reach Python in batches of limited size."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from tidepool.llm.wordhash import BATCH_BYTES, map_texts


def test_batches_of_long_texts_are_small(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], names=["rows", "bytes"])

    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    found = map_texts(texts, sizes, "rows long, bytes long").collect()
    assert sum(row.rows for row in found) == 3000 and max(row.bytes for row in found) < 1.5 * BATCH_BYTES
