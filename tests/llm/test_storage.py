from pyspark.sql import functions as F

from spendlens.llm.storage import SHUFFLE_CLEANUP, stored, stored_alone
from spendlens.sources.inputs import path_exists


def folder(table):
    return table.inputFiles()[0].rsplit("/", 1)[0]


def test_tables_on_the_way_are_removed_and_others_stay(spark):
    before, inner = spark.conf.get(SHUFFLE_CLEANUP), []
    numbers = stored(spark.range(10), "numbers")

    def doubled():
        inner.append(folder(stored(numbers.select(F.col("id") * 2), "doubled")))
        nested = stored_alone(lambda: stored(numbers, "copy").groupBy((F.col("id") % 3).alias("rest")).count(), "nested")
        inner.append(folder(nested))
        return nested

    result = stored_alone(doubled, "result")
    assert sorted(map(tuple, result.collect())) == [(0, 4), (1, 3), (2, 3)]
    assert numbers.count() == 10
    assert not any(path_exists(spark, path) for path in inner)
    assert spark.conf.get(SHUFFLE_CLEANUP) == before
