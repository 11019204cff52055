import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from quotelake.llm.frames import checkpoint_and_cleanup
from quotelake.llm.words import (
    Words,
    iter_block_slices,
    normalise_whitespace,
    word_count,
)
from tests.llm.corpus import BLANK_TEXTS, documents, tokenize

TEXTS = st.lists(
    st.none() | st.text("ab \t\n\x0b\x00\x1c\xa0é漢", max_size=40), min_size=1
)


def decode_words(words: Words) -> list[str]:
    return [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]


@settings(deadline=None)
@given(TEXTS)
def test_split_matches_reference_tokenizer_and_fingerprints_identify_words(texts):
    words = Words.split(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in tokenize(text)]
    assert decode_words(words) == expected
    assert words.counts().tolist() == [len(tokenize(text)) for text in texts]
    fingerprints = words.fingerprints().tolist()
    assert (
        len(set(fingerprints))
        == len(set(expected))
        == len(set(zip(fingerprints, expected)))
    )


def test_long_word_fingerprints_depend_on_all_bytes_and_their_order():
    a, b = "a" * 8, "b" * 8
    texts = ["x" * n + "y" + "x" * (40 - n) for n in range(41)] + [
        a + a + b,
        a + b + a,
        b + a + a,
    ]
    assert len(np.unique(Words.split(pa.array(texts)).fingerprints())) == len(texts)


def test_normalisation_lowercases_strips_punctuation_and_splits_ideographs():
    texts = pa.array(["“Don’t,” SAID\xa0Émile—twice!", None, "漢字。abc字d 42"])
    expected = "don t said émile twice 漢 字 abc 字 d 42".split()
    assert decode_words(Words.normalised(texts)) == expected


def test_blocks_split_at_size_limit_without_splitting_texts():
    texts = pa.array(["aaaa", "bbbb", "c" * 50, None, "dd"])
    assert [(block.start, block.stop) for block in iter_block_slices(texts, 10)] == [
        (0, 2),
        (2, 3),
        (3, 5),
    ]


def test_checkpoint_preserves_session_config(spark):
    original_conf = spark.conf.getAll
    assert checkpoint_and_cleanup(spark.range(3).repartition(2)).count() == 3
    assert spark.conf.getAll == original_conf


def test_column_functions_match_reference_tokenizer(spark):
    texts = [*BLANK_TEXTS, " a  b\tc\r\nd\xa0e\x1cf ", "\nx"]
    text = col("text")
    result_df = documents(spark, list(enumerate(texts))).select(
        word_count(text), normalise_whitespace(text)
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (len(tokenize(text)), " ".join(tokenize(text))) for text in texts
    ]
