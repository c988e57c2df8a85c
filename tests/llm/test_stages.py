import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from spinledger.llm.stages import StageStore
from tests.compare import rows
from tests.llm.samples import documents


def keep_even(spark, docs, data_dir):
    return docs.filter(F.col("doc_id") % 2 == 0)


def shout(spark, docs, data_dir):
    return docs.withColumn("text", F.upper("text"))


def stop_while_writing(spark, docs, data_dir):
    return docs.withColumn(
        "text", F.expr("if(doc_id < 4, 'half', raise_error('stop'))")
    )


def must_not_run(spark, docs, data_dir):
    pytest.fail("A finished stage was run again.")


@pytest.fixture
def docs(spark):
    return documents(spark, [(doc_id, "text") for doc_id in range(5)])


@pytest.fixture
def work(spark, tmp_path):
    return StageStore(spark, str(tmp_path / "work"))


def test_failed_run_resumes_and_ignores_partial_output(work, docs):
    with pytest.raises(SparkRuntimeException, match="stop"):
        work.run([("even", keep_even), ("shout", stop_while_writing)], docs, "data")
    assert (work.record("even").n_rows, work.record("shout")) == (3, None)

    resumed_df = work.run([("even", must_not_run), ("shout", shout)], docs, "data/")
    assert rows(resumed_df, "doc_id", "text") == [(0, "TEXT"), (2, "TEXT"), (4, "TEXT")]


def test_rejects_checkpoints_from_different_input_or_stage_order(work, docs):
    work.run([("even", keep_even)], docs, "data")
    with pytest.raises(ValueError, match="not other"):
        work.run([("even", keep_even)], docs, "other")
    with pytest.raises(ValueError, match="not shout"):
        work.run([("shout", shout), ("even", keep_even)], docs, "data")


def test_empty_input(spark, work):
    empty_df = documents(spark, [])
    result_df = work.run([("even", keep_even), ("shout", shout)], empty_df, "data")
    assert (result_df.dtypes, rows(result_df), work.record("shout").n_rows) == (
        empty_df.dtypes,
        [],
        0,
    )
