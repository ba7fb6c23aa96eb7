import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from claimhouse.llm.queries import PACKING_TOKENIZER, STORAGE_TOKENIZER
from claimhouse.llm.tokenization import BatchEncoder
from tests.llm import brute_force

TEXT_FRAGMENTS = [*" \n\t.,'sA7é́  　Σ\U0001f600\x00", " the", "'ll", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=6
)


def encode_texts(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=2)
    return [token_ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, STORAGE_TOKENIZER])
def named_encoder(request):
    return request.param, BatchEncoder(
        brute_force.tokenizer(request.param), cached_bytes=2000
    )


@settings(max_examples=300, deadline=None)
@given(texts=TEXTS)
def test_text_splitting_and_cache_overflow_preserve_token_ids(named_encoder, texts):
    tokenizer_name, encoder = named_encoder
    assert encode_texts(encoder, texts) == [
        brute_force.token_ids(tokenizer_name, text) for text in texts
    ]


def test_encodes_full_text_when_splitting_is_unsafe_for_tokenizer():
    tokenizer = Tokenizer.from_str(brute_force.tokenizer(PACKING_TOKENIZER).to_str())
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    text = "One line.\nAnother, too."
    expected = tokenizer.encode(text, add_special_tokens=False).ids + [2]
    assert encode_texts(BatchEncoder(tokenizer), [text, ""]) == [expected, [2]]
