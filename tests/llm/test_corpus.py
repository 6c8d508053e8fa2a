"""Tests for bounded sampling of model training data."""

from pressmark.llm.corpus import bounded_sample


def test_long_texts_do_not_displace_short_texts_from_sample(spark):
    short_texts = [f"text {i}" for i in range(100)]
    long_texts = [letter * 9000 for letter in "abcdefgh"]
    df = spark.createDataFrame(
        [(text,) for text in (*short_texts, *long_texts, None)], "text string"
    )
    sample = bounded_sample(df, "text", max_rows=200, max_bytes=10_000)[
        "text"
    ].to_pylist()
    assert set(sample[:-1]) == set(short_texts) and sample[-1] in long_texts
