import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from bestiary.llm.arrays import rebatch_by_text_size
from bestiary.llm.parcels import BatchCodec
from bestiary.llm.words import Words
from tests.llm.corpus import lower_words_of, words_of

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aZ@[É\x00\x1c\u00a0😀 \t\n\x0b\x0c\r", max_size=40), max_size=8
)


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.booleans())
def test_splits_text_on_ascii_whitespace_only(texts, lower):
    words = Words.of(pa.array(["skipped", *texts], pa.string()).slice(1), lower=lower)
    expected = [(lower_words_of if lower else words_of)(text) for text in texts]
    assert [
        encoded_text.decode().split(" ")[:-1]
        for encoded_text in words.texts().to_pylist()
    ] == expected
    assert words.counts.tolist() == [len(tokens) for tokens in expected]


@settings(deadline=None)
@given(st.lists(st.text("ab\x00", min_size=1, max_size=30), max_size=30))
def test_hashes_are_equal_iff_words_are_equal(tokens):
    tokens = tokens * 2 + ["x" * 20 + middle + "x" * 20 for middle in "yz"]
    hashes = Words.of(pa.array([" ".join(tokens)])).hashes().tolist()
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


@settings(deadline=None)
@given(st.lists(TEXTS_STRATEGY, max_size=4), st.integers(1, 2000))
def test_rebatching_preserves_rows_and_order(batches, block_bytes):
    blocks = rebatch_by_text_size(
        [pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches],
        block_bytes,
    )
    assert [text for block in blocks for text in block["text"].to_pylist()] == sum(
        batches, []
    )


def test_batch_codec_round_trips_records():
    batch = pa.record_batch(
        {
            "small": np.array([0, -1, 5, 127], np.int8),
            "large": np.array([0, 2**64 - 1, 0, 7], np.uint64),
            "bytes": pa.array(
                [b"skipped", b"", b"\x00\xff", b"x" * 1000], pa.large_binary()
            ),
        }
    ).slice(1)
    codec = BatchCodec(batch.schema)
    assert codec.unpack(codec.pack(batch)) == batch
    assert codec.unpack(codec.pack(batch.slice(0, 1))) == batch.slice(0, 1)
