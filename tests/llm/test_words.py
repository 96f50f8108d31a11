import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from lectern.llm.words import ALPHANUMERIC_UNCASED, WHITESPACE_UNCASED, TokenizedTexts
from tests.llm.corpora import lower_ascii

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aaaaaaB1_É😀\0 \n\x0b\x1c.", max_size=60), max_size=6
)
PATTERNS = {
    ALPHANUMERIC_UNCASED: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
    WHITESPACE_UNCASED: r"[^\x20\x09-\x0D]+",
}


@given(TEXTS_STRATEGY, st.sampled_from(list(PATTERNS)))
def test_words_and_hashes_match_regex_tokenization(texts, tokenization):
    expected = [re.findall(PATTERNS[tokenization], lower_ascii(text)) for text in texts]
    flat_words = [word.encode() for words in expected for word in words]
    tokenized = TokenizedTexts(pa.array(texts, pa.string()), tokenization)
    assert tokenized.counts.tolist() == [len(words) for words in expected]
    assert tokenized.strings().to_pylist() == flat_words
    assert tokenized.single_spaced()[0] == b"".join(word + b" " for word in flat_words)
    hashes = tokenized.hashes().tolist()
    assert len(set(zip(flat_words, hashes))) == len(set(flat_words)) == len(set(hashes))
