import os

import numpy as np
from pyspark.sql import functions as F

from cabinlens.llm.token_counts import allocate, encoding, line_edges, section_tokens
from tests.llm.frames import documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_boundary_tokens_go_to_the_larger_part():
    assert allocate(np.array([4, 8, 10]), np.array([0, 5, 10])).tolist() == [1, 2]
    assert allocate(np.array([4, 8]), np.array([0, 6, 8])).tolist() == [2, 0]
    assert allocate(np.array([10]), np.array([0, 2, 2, 9])).tolist() == [0, 0, 1]
    assert allocate(np.array([2, 4, 6]), np.array([2, 4])).tolist() == [1]


def test_sections_add_up_to_the_whole_text(spark):
    texts = ["One line", "a\nb", "Ünïcode 漢字🙂\nmiddle <|endoftext|>\n\nmore\nend 🙂", "", None, "\n", "x" * 5000]
    rows = section_tokens(documents(spark, texts), line_edges(F.col("text")), VOCABULARY).collect()
    encoder, _ = encoding(VOCABULARY)
    for k, text in enumerate(texts):
        own = [r.n_tokens for r in sorted(rows, key=lambda r: r.section) if r.doc_id == k]
        assert len(own) == (0 if text is None else 3)
        assert sum(own) == len(encoder.encode_ordinary(text or ""))
    assert section_tokens(documents(spark, []), line_edges(F.col("text")), VOCABULARY).count() == 0
