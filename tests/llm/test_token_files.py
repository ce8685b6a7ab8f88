import os
import random

import pytest

from tillcast.llm import token_files


@pytest.fixture
def tokenizer_json():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_units_give_the_ids_of_the_tokenizer(tokenizer_json, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "KNOWN_UNITS", 500)
    tokenizer, encoder = Tokenizer.from_str(tokenizer_json), token_files.UnitEncoder(tokenizer_json)
    parts = [*"ab1'stré._!<|>\n\t  　\x1c\x85​中😀", "<|endoftext|>", "  ", "'s", "'ll", " the"]
    pick = random.Random(3)
    for _ in range(2):
        texts = ["", "word " * 50_000] + ["".join(pick.choices(parts, k=pick.randint(0, 30))) for _ in range(2000)]
        ids, lengths = encoder.encode(texts, 7)
        want = [[*tokenizer.encode(t, add_special_tokens=False).ids, 7] for t in texts]
        assert lengths.tolist() == [len(w) for w in want]
        assert ids.tolist() == [i for w in want for i in w]
    assert len(encoder.number) == 500


def test_plain_texts_are_cut_like_all_others(monkeypatch):
    # Texts made up for the test.
    plain = ["one two\nthree", "中文 字\né ü", " first", "last ", "\n", ""]
    others = ["two  spaces", "tab\tand\xa0 wide", "nul\0 byte", "a\n\nb"]
    want = [token_files.UNIT.findall(t) for t in plain + others]
    assert [[u for u in token_files.text_units(t) if u] for t in plain + others] == want
    monkeypatch.setattr(token_files, "UNIT", None)
    assert [[u for u in token_files.text_units(t) if u] for t in plain] == want[:len(plain)]
