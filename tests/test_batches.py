"""Batches handed to Python."""

import pyarrow as pa

from etoile.session import bound_batches


def test_python_gets_bounded_batches(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    try:
        bound_batches(spark)
        assert spark.range(0, 5000, 1, 1).mapInArrow(sizes, "n long").agg({"n": "max"}).first()[0] == 2000
        spark.conf.set(setting, 100)
        bound_batches(spark)
        assert spark.conf.get(setting) == "100"
    finally:
        spark.conf.set(setting, before)
