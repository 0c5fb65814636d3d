"""What the masked language model is trained on."""

from __future__ import annotations

import numpy as np

from meterflow.llm import lm_score


def test_the_rounds_together_predict_every_word_once():
    for words in (0, 1, 2, 3, 50):
        targets = np.concatenate([lm_score.round_targets(words, turn) for turn in range(lm_score.ROUNDS)])
        assert sorted(targets.tolist()) == list(range(words))
