import os
import random

from wattframe.llm.secret_scan import _encoder
from wattframe.llm.token_counts import count_redacted, edited, leaves_of


def test_counts_after_random_edits_equal_fresh_ones():
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rng = random.Random(3)
    parts = ["word", " ", "  ", "\n", "\n\n", "it's", "é", "12", "!?", " the", "'", "s", "\t "]

    def made_up(n):
        return "".join(rng.choice(parts) for _ in range(n))

    for size in (0, 3, 200, 2000):
        text = made_up(size)
        leaves = leaves_of(text, ranks)
        for _ in range(60):
            start = rng.randint(0, len(text))
            end = min(len(text), start + rng.choice([0, 0, 1, 5, 300]))
            text, leaves, _ = edited(text, leaves, start, end, made_up(rng.choice([0, 1, 4])), ranks)
            assert sum(c for c, _ in leaves) == len(text)
            assert sum(t for _, t in leaves) == len(_encoder(ranks).encode_ordinary(text))


def test_only_the_region_of_an_edit_is_encoded_again(documents):
    # The password is made up for the test.
    texts = ["some words " * 5000 + "password=abc123xyz " + "more words " * 5000, None, "", "no secret"]
    rows = {r.doc_id: r for r in count_redacted(documents(texts)).collect()}
    assert rows[0].n_edits == 1 and 0 < rows[0].n_chars_encoded < 2000
    assert (rows[1].n_tokens, rows[2].n_tokens, rows[3].n_edits) == (0, 0, 0)
    assert rows[3].n_tokens == rows[3].n_tokens_redacted == 2
