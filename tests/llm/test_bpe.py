import numpy as np

from emberflow.llm.bpe import encode, load_tokenizer, read_tokenizer


def test_words_joined_by_position_equal_whole_texts(docs, odd_texts):
    tokenizer_json = read_tokenizer()
    texts = odd_texts + ["the same words the same words"] * 3
    rows = encode(docs(texts), tokenizer_json).collect()
    tokenizer = load_tokenizer(tokenizer_json)
    assert len(rows) == len(texts)
    for row in rows:
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.n_tokens == len(ids)
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_empty_table(docs):
    assert encode(docs([]), read_tokenizer()).collect() == []
