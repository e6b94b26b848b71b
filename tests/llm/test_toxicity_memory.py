import tracemalloc

import numpy as np

from homestat.llm.toxicity import ToxicityModel


def test_fitting_holds_the_words_of_few_texts_at_a_time():
    """Ten times the texts, with the same words, take hardly more memory."""

    def peak(copies: int) -> int:
        # Made-up words.
        texts = [" ".join(f"w{k % 50 + i % 2 * 25}" for k in range(20_000)) for i in range(10)] * copies
        labels = np.array([i % 2 for i in range(len(texts))], "f4")
        tracemalloc.start()
        ToxicityModel(texts, labels, steps=1)
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(10) < 1.2 * peak(1)
