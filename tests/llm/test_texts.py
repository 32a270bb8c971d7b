"""Tests for batched text representations and the DataFrame wrapper that runs text kernels."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdover.llm.sampling import bounded_sample
from holdover.llm.texts import WordBatch, annotate, code_points


@given(st.lists(st.text("aB é\t\n\x1c\U0001f600"), min_size=1))
@settings(deadline=None, database=None)
def test_words_and_code_points_of_sliced_array_match_python_reference(texts):
    batch = pa.array(["before", *texts, "after"])[1:-1]
    words, (points, offsets) = WordBatch.of(batch), code_points(batch)
    for row, text in enumerate(texts):
        assert (
            words.values[words.bounds[row] : words.bounds[row + 1]].to_pylist()
            == text.encode().lower().split()
        )
        assert points[offsets[row] : offsets[row + 1]].tolist() == list(map(ord, text))


def test_kernel_receives_bounded_chunks_of_valid_utf8_and_is_evaluated_once(
    spark, capsys
):
    texts = [b"abc", None, b"\xff", b"x" * 50, b"de"]
    df = spark.createDataFrame(
        [(text, 1, 2) for text in texts], "text binary, Length int, `a.b` int"
    ).coalesce(1)

    def kernel(chunk):
        return {
            "length": pc.utf8_length(chunk),
            "neighbours": [len(chunk)] * len(chunk),
        }

    annotated_df = annotate(
        df,
        kernel,
        "length int, neighbours int",
        F.col("text").cast("string"),
        chunk_bytes=10,
    )
    assert annotated_df.columns == ["text", "a.b", "length", "neighbours"]
    assert annotated_df.select("length", "neighbours").collect() == [
        (3, 3),
        (0, 3),
        (1, 3),
        (50, 1),
        (2, 1),
    ]
    annotated_df.filter("length > 1").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_sample_is_bounded_deterministic_and_deduplicated(spark):
    df = spark.range(9000).selectExpr("greatest(id, 3000) AS value")
    sample = bounded_sample(df, 50).collect()
    assert (
        len(set(sample)) == 50
        and sample == bounded_sample(df.repartition(3), 50).collect()
    )
