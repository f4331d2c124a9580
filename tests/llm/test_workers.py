"""What Python workers keep between tasks."""

from __future__ import annotations

from marketlens.llm.tokens import ENCODING, encoder, tokenizer_path
from marketlens.llm.workers import free_unused


def test_an_encoder_stays_for_its_own_work_and_goes_with_other_work():
    first = encoder(tokenizer_path())
    free_unused(ENCODING)
    assert encoder(tokenizer_path()) is first
    free_unused()
    assert encoder.cache_info().currsize == 0
    again = encoder(tokenizer_path())
    assert again is not first and again.encode("two words") == first.encode("two words")
    free_unused()
    assert encoder.cache_info().currsize == 0
